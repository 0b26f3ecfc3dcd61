"""NumPy kernels that run on a task's Arrow batches. Spark handles partitioning, shuffling and merging.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_CHUNK = 1024


def _to_numpy_view(column: pa.Array) -> np.ndarray:
    """Return a zero-copy view of a null-free column. Unlike ``to_numpy``, this avoids a pandas import per worker."""
    return np.from_dlpack(column)


def _to_bigint_array(numbers: np.ndarray) -> pa.Array:
    """Convert integers to an Arrow int64 array without importing pandas."""
    buffer = pa.py_buffer(np.ascontiguousarray(numbers, np.int64))
    return pa.Array.from_buffers(pa.int64(), len(numbers), [None, buffer])


def _to_record_batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        list(map(_to_bigint_array, columns.values())), list(columns)
    )


def without_copies(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``key``, keeping the first occurrence."""
    for batch in batches:
        _, first_indices = np.unique(_to_numpy_view(batch[key]), return_index=True)
        yield (
            batch
            if len(first_indices) == len(batch)
            else batch.take(_to_bigint_array(first_indices))
        )


def add_up_tiles(
    batches: Iterable[pa.RecordBatch], best: int | None
) -> Iterator[pa.RecordBatch]:
    """Aggregate each product's tiles into co-occurrence counts. Input must be sorted by ``product_id`` and ``lane``.

    Each (product, lane) group is aggregated as a whole, even if it spans a batch boundary.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        product_ids = _to_numpy_view(rows["product_id"])
        lanes = _to_numpy_view(rows["lane"])
        starts = np.flatnonzero(
            np.r_[
                True, (product_ids[1:] != product_ids[:-1]) | (lanes[1:] != lanes[:-1])
            ]
        )
        # Process a few groups at a time so that the working arrays fit in the CPU cache.
        boundaries = np.union1d(
            starts[np.unique(starts // _ROWS_PER_CHUNK, return_index=True)[1]],
            starts[-1:],
        )
        for start, end in pairwise(boundaries.tolist()):
            yield _count_cooccurrences(rows.slice(start, end - start), best)
        pending = [rows.slice(int(starts[-1]))]
    for rows in pending:
        yield _count_cooccurrences(rows, best)


def _count_cooccurrences(batch: pa.RecordBatch, best: int | None) -> pa.RecordBatch:
    """Count (product, other product) pairs in a single sort by packing each pair into a 64-bit key."""
    product_ids = _to_numpy_view(batch["product_id"])
    others = batch["other_product_id"].flatten().dictionary_encode()
    codes = _to_numpy_view(others.indices)
    first_rows = np.repeat(
        np.searchsorted(product_ids, product_ids),
        _to_numpy_view(batch["other_product_id"].value_lengths()),
    )
    pair_keys, basket_counts = np.unique(first_rows << 32 | codes, return_counts=True)
    row_idx = pair_keys >> 32
    other_idx = pair_keys & 0xFFFFFFFF

    code_positions = np.empty(len(others.dictionary), np.int64)
    code_positions[codes] = np.arange(len(codes))
    other_ids = _to_numpy_view(others.dictionary)[other_idx]
    other_buyers = _to_numpy_view(batch["other_buyers"].flatten())[code_positions][
        other_idx
    ]

    hub_counts = np.zeros(len(pair_keys), np.int64)
    if "hubs" in batch.column_names:
        masks = _to_numpy_view(batch["hubs"].flatten()).reshape(len(batch), -1)
        other_masks = _to_numpy_view(batch["other_hubs"].flatten().flatten()).reshape(
            len(codes), -1
        )[code_positions]
        for word, other_word in zip(masks.T, other_masks.T):
            hub_counts += np.bitwise_count(
                (word[row_idx] & other_word[other_idx]).view(np.uint64)
            )
    selected = (
        slice(None)
        if best is None
        else _top_k_indices(
            row_idx, (basket_counts + hub_counts) ** 2 / other_buyers, other_ids, best
        )
    )
    return _to_record_batch(
        product_id=product_ids[row_idx[selected]],
        buyers=_to_numpy_view(batch["buyers"])[row_idx[selected]],
        other_product_id=other_ids[selected],
        other_buyers=other_buyers[selected],
        shared_baskets=basket_counts[selected],
        shared_hubs=hub_counts[selected],
    )


def _top_k_indices(
    groups: np.ndarray, scores: np.ndarray, tiebreaker: np.ndarray, best: int
) -> np.ndarray:
    """Return the indices of the top ``best`` scores in each group. ``groups`` must be sorted."""
    group_starts = np.maximum.accumulate(
        np.where(np.diff(groups, prepend=-1), np.arange(len(groups)), 0)
    )
    # Find each group's threshold with a fast sort on float32 scores, then sort exactly only the entries that meet it.
    approx_keys = (groups << 32) - scores.astype(np.float32).view(np.int32)
    candidates = np.flatnonzero(
        approx_keys
        <= np.sort(approx_keys)[np.minimum(group_starts + best, len(groups)) - 1]
    )
    candidates = candidates[
        np.lexsort((tiebreaker[candidates], -scores[candidates], groups[candidates]))
    ]
    return candidates[
        np.arange(len(candidates))
        - np.searchsorted(groups[candidates], groups[candidates])
        < best
    ]


def local_leaders(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum-priority node in its connected component, per chunk of about ``max_edges`` edges."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= max_edges:
            yield _find_component_roots(pa.concat_batches(buffered))
            buffered = []
    if buffered:
        yield _find_component_roots(pa.concat_batches(buffered))


def _find_component_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    def concat_endpoints(suffix: str) -> np.ndarray:
        return np.r_[
            _to_numpy_view(edges[f"source{suffix}"]),
            _to_numpy_view(edges[f"target{suffix}"]),
        ]

    nodes, first_indices, endpoints = np.unique(
        concat_endpoints(""), return_index=True, return_inverse=True
    )
    priority = concat_endpoints("_priority")[first_indices]
    order = np.argsort(priority, kind="stable")
    nodes = nodes[order]
    priority = priority[order]
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return _to_record_batch(node=nodes, leader=nodes[parent], priority=priority[parent])
