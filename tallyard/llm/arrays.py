"""NumPy utilities for hashing, sliding windows and ragged arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

SORT_KEY_BYTES = 8 << 20


def hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed = (mixed ^ mixed >> 30) * _FIRST_MIX
    mixed = (mixed ^ mixed >> 27) * _SECOND_MIX
    return mixed ^ mixed >> 31


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine pairs of uint64 values with a fast, order-sensitive hash."""
    combined = left * _GOLDEN
    combined += right
    combined *= _FIRST_MIX
    combined ^= combined >> 29
    return combined


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the span per pass. The last two spans may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and its index within that segment, given contiguous segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def lookup_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def chunk_ranges(
    sizes: np.ndarray, target_size: int, start_mask: np.ndarray | None = None
) -> Iterator[tuple[int, int]]:
    """Return row ranges whose sizes sum to about ``target_size``, starting only where ``start_mask`` allows, if set."""
    candidates = (
        np.arange(len(sizes)) if start_mask is None else np.flatnonzero(start_mask)
    )
    starts = candidates[
        is_run_start(sizes_to_offsets(sizes)[candidates] // target_size)
    ]
    return pairwise([*starts.tolist(), len(sizes)])


def sort_substrings(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the byte strings ``data[start:start + length]`` in exact lexicographic order.

    Returns the sort order, as indices into ``starts``, and each string's longest common prefix (LCP) length with its
    predecessor. Each pass compares as many bytes as fit in ``SORT_KEY_BYTES``, and only ties need another pass.
    """
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int32)
    tied, depth = np.arange(len(starts)), 0
    while len(tied) and depth < length:
        width = min(length - depth, max(8, SORT_KEY_BYTES // len(tied)))
        group_ids = (
            np.cumsum(lcp[tied] < depth).astype(">u4").view(np.uint8).reshape(-1, 4)
        )
        keys = np.hstack(
            [group_ids, sliding_window_view(data, width)[starts[order[tied]] + depth]]
        )
        key_order = np.argsort(keys.view(f"V{4 + width}").ravel(), kind="stable")
        order[tied], keys = order[tied][key_order], keys[key_order]
        mismatches = keys[1:] != keys[:-1]
        lcp[tied[1:]] += np.where(
            mismatches.any(axis=1), np.maximum(mismatches.argmax(axis=1) - 4, 0), width
        )
        depth += width
        tied = np.flatnonzero((lcp == depth) | np.roll(lcp == depth, -1))
    return order, lcp
