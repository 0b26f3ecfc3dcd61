"""Split texts into stretches (super-k-mers): runs of consecutive windows that share a minimiser.

A window is a fixed number of consecutive units (bytes or words). Its minimiser is the minimum hash of the shorter
n-grams it contains. The minimiser depends only on the window's content, so identical windows get the same key. Adjacent
windows usually share a minimiser, so they can be stored as one string. Tables of stretches follow ``SCHEMA``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import (
    chain_hashes,
    lookup_sorted,
    hash64,
    sliding_reduce,
    is_run_start,
)
from tallyard.llm.texts import ByteSequences, Texts, WordSequences

# ``doc`` and ``variant`` identify a document; ``start`` is the index of the stretch's first window within it.
POSITION_COLUMNS = ("doc", "variant", "start")
SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "key": pa.int64(),
        "text": pa.large_binary(),
    }
)

WINDOWS_PER_CHUNK = 1 << 15
REFINEMENT = 9


@dataclass(frozen=True)
class MinimiserWindows:
    """Sliding windows of ``length`` units, keyed by minimisers of ``gram`` units."""

    units: type[ByteSequences] | type[WordSequences]
    length: int
    gram: int

    def __post_init__(self):
        if not 1 <= self.gram <= self.length:
            raise ValueError(
                "a window needs at least one unit, and no fewer than its minimiser"
            )

    def grams(self) -> list[int]:
        """Return the increasing minimiser lengths used to split hot keys, ending with the full window length."""
        gram_counts = [self.length - self.gram + 1]
        while gram_counts[-1] > 1:
            gram_counts.append(max(1, gram_counts[-1] // REFINEMENT))
        return [self.length + 1 - count for count in gram_counts]

    def expansion(self) -> float:
        """Estimate the ratio of total stretch size to input size for typical text."""
        return 1 + 2 * (self.length - 1) / (self.length - self.gram + 2)

    def cut(self, batch: pa.RecordBatch, gram_length: int) -> pa.RecordBatch:
        """Split documents or coarser stretches, given as position columns and ``text``, into stretches.

        A run is also split where its minimiser recurs, about once per window length. This bounds the stretch size for
        periodic text and guarantees that a stretch with a unique key contains no duplicate windows.
        """
        units = self.units(Texts.of(batch["text"]))
        changes, keys, recurrences = _minimiser_changes(
            units.values(), self.length, gram_length
        )
        row_starts = units.offsets[:-1]
        row_ends = np.maximum(units.offsets[1:] - self.length + 1, row_starts)
        boundaries = _sorted_unique(changes, row_starts, row_ends)
        run_starts = boundaries[np.searchsorted(boundaries, recurrences) - 1]
        boundaries = _sorted_unique(
            boundaries,
            recurrences[
                is_run_start(run_starts, (recurrences - run_starts) // self.length)
            ],
        )

        row = np.searchsorted(row_starts, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < row_ends[row]
        row, starts, ends = (
            row[in_bounds],
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds],
        )
        doc, variant, base_offset = (
            column[row] for column in get_position_columns(batch)
        )
        key = hash64(keys[np.searchsorted(changes, starts, "right") - 1]).view(np.int64)
        text = units.passages(starts, ends + self.length - 1)
        return _table(
            doc,
            variant,
            base_offset + starts - row_starts[row],
            ends - starts,
            key,
            text,
        )

    def keyed(
        self, documents: pa.RecordBatch, crowded: list[np.ndarray]
    ) -> list[pa.RecordBatch]:
        """Return the pre-aggregated stretches of the documents for each refinement level.

        ``crowded`` lists the hot keys of each level. Stretches with a hot key are split further at the next level.
        """
        levels = [preaggregate_stretches(self.cut(documents, self.gram))]
        for hot_keys, gram_length in zip(crowded, self.grams()[1:]):
            coarse = levels.pop()
            needs_split = (
                lookup_sorted(hot_keys, coarse["key"].to_numpy()) >= 0
            ) & has_text(coarse)
            levels += [
                coarse.filter(~needs_split),
                preaggregate_stretches(
                    self.cut(coarse.filter(needs_split), gram_length)
                ),
            ]
        return levels


def _minimiser_changes(
    values: np.ndarray, length: int, gram_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window indices where the minimiser changes, the new minimisers, and the indices where it recurs.

    A minimiser recurs when its n-gram slides out of the window but the minimum hash stays the same.
    """
    changes = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    recurrences = [np.empty(0, np.int64)]
    for offset in range(0, len(values) - length + 1, WINDOWS_PER_CHUNK):
        hashes = sliding_reduce(
            values[offset : offset + WINDOWS_PER_CHUNK + length].astype(np.uint64),
            gram_length,
            chain_hashes,
        )
        minimisers = sliding_reduce(hashes, length - gram_length + 1, np.minimum)
        is_new = is_run_start(minimisers)
        # Each chunk starts with the last window of the previous chunk.
        is_new[0] = offset == 0
        changes.append(np.flatnonzero(is_new) + offset)
        keys.append(minimisers[is_new])
        recurrences.append(
            np.flatnonzero(
                ~is_new[1:] & (hashes[: len(minimisers) - 1] == minimisers[:-1])
            )
            + offset
            + 1
        )
    return np.concatenate(changes), np.concatenate(keys), np.concatenate(recurrences)


def _sorted_unique(*arrays: np.ndarray) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[is_run_start(values)]


def _table(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), SCHEMA.names).cast(SCHEMA)


def get_position_columns(stretches: pa.RecordBatch) -> list[np.ndarray]:
    """Return the columns that identify each stretch's position in the corpus."""
    return [stretches[name].to_numpy() for name in POSITION_COLUMNS]


def has_text(stretches: pa.RecordBatch) -> np.ndarray:
    """Return a mask of stretches that still need a duplicate check. Null text marks a known repeat of earlier text."""
    return stretches["text"].is_valid().to_numpy(zero_copy_only=False)


def find_shared_key_rows(stretches: pa.RecordBatch) -> np.ndarray:
    """Return the row indices of stretches that share a key, sorted by key. Stretches with null text are ignored."""
    indices = np.flatnonzero(has_text(stretches))
    keys = stretches["key"].to_numpy()
    indices = indices[np.argsort(keys[indices])]
    is_first = is_run_start(keys[indices])
    return indices[~(is_first & np.roll(is_first, -1))]


def build_repeat_markers(
    doc: np.ndarray, variant: np.ndarray, start: np.ndarray, windows: np.ndarray
) -> pa.RecordBatch:
    """Build null-text stretches from disjoint runs of duplicate windows in corpus order, merging adjacent runs."""
    is_new_run = is_run_start(doc, variant)
    is_new_run[1:] |= start[1:] != start[:-1] + windows[:-1]
    run_starts = np.flatnonzero(is_new_run)
    key = chain_hashes(
        hash64(doc[run_starts] ^ variant[run_starts]), hash64(start[run_starts])
    ).view(np.int64)
    run_lengths = np.add.reduceat(windows, run_starts)
    return _table(
        doc[run_starts],
        variant[run_starts],
        start[run_starts],
        run_lengths,
        key,
        pa.nulls(len(run_starts), pa.large_binary()),
    )


def preaggregate_stretches(stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Pre-aggregate identical stretches, keeping the first two and replacing the rest with repeat markers.

    Two occurrences are enough to detect that their windows repeat. Stretches at the same position, which come from
    duplicate rows of one document, are deduplicated.
    """
    indices = find_shared_key_rows(stretches)
    text_ids = stretches["text"].take(indices).dictionary_encode().indices.to_numpy()
    sort_keys = [
        text_ids,
        *(column[indices] for column in get_position_columns(stretches)),
    ]
    order = np.lexsort(sort_keys[::-1])
    order = order[is_run_start(*(column[order] for column in sort_keys))]
    is_redundant = np.zeros(len(order), bool)
    is_redundant[2:] = text_ids[order[2:]] == text_ids[order[:-2]]

    keep_mask = np.ones(len(stretches), bool)
    keep_mask[indices] = False
    keep_mask[indices[order[~is_redundant]]] = True
    repeats = stretches.select([*POSITION_COLUMNS, "windows"]).take(
        indices[order[is_redundant]]
    )
    repeats = repeats.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
    return pa.concat_batches(
        [
            stretches.filter(keep_mask),
            build_repeat_markers(
                *get_position_columns(repeats), repeats["windows"].to_numpy()
            ),
        ]
    )
