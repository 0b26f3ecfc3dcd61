"""Brute-force reference implementations used to verify operator output."""

from collections import Counter
from itertools import groupby

import xxhash


def find_marked_ranges(mask: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open index range of each maximal run of True values."""
    runs = (
        list(indices)
        for is_marked, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_marked
    )
    return [(indices[0], indices[-1] + 1) for indices in runs]


def mark_repeated_units(
    documents: dict[int, bytes | tuple], window_size: int, keep_first: bool
) -> dict[int, list[bool]]:
    """Return a mask for each document marking the bytes or words covered by a repeated window."""
    windows_by_doc = {
        doc_id: [
            units[start : start + window_size]
            for start in range(len(units) - window_size + 1)
        ]
        for doc_id, units in sorted(documents.items())
    }
    counts = Counter(
        window for windows in windows_by_doc.values() for window in windows
    )
    seen = set()
    masks = {doc_id: [False] * len(units) for doc_id, units in documents.items()}
    for doc_id, windows in windows_by_doc.items():
        for start, window in enumerate(windows):
            if window in seen if keep_first else counts[window] > 1:
                masks[doc_id][start : start + window_size] = [True] * window_size
            seen.add(window)
    return masks


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint over three-word shingles."""
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
