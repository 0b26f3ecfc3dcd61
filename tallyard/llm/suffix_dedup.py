"""Deduplicate byte substrings using suffix arrays and longest-previous-factor arrays.

The earlier suffix with the longest common prefix (LCP) with a given suffix is its nearest left or right neighbour in
suffix order that has a smaller position (Crochemore and Ilie, 2008). It only matters whether the LCP reaches the
minimum length, so suffixes are compared up to that depth, and any that match to that depth share a minimiser. The
corpus suffix array can therefore be partitioned into independent arrays, which Spark builds per bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyard.llm.arrays import members, sort_substrings
from tallyard.llm.stretches import MinimiserWindows
from tallyard.llm.tasks import utf8, with_arrow_columns
from tallyard.llm.texts import ByteSequences, Texts
from tallyard.llm.window_buckets import (
    BucketingConfig,
    merge_spans,
    with_repeated_spans,
    without,
)

MINIMISER_BYTES = 32

_OUTPUT_FIELDS = "kept_bytes binary, removed_spans array<struct<start: int, end: int>>, n_bytes long, n_removed long"


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 400,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    layout: BucketingConfig = BucketingConfig(),
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    The corpus is ordered by document id, then by position; matches never cross documents. With ``keep_first=False``
    the first occurrence is also removed. Appends ``kept_bytes`` (which may end mid-character), ``removed_spans``
    (maximal half-open byte ranges), ``n_bytes`` and ``n_removed``.

    Nothing is removed from null or short texts, or from rows with a null id. Rows with the same id and text count as
    one document, not as duplicates, and get the same result. Different texts with the same id are ordered by hash.
    """
    windows = MinimiserWindows(
        ByteSequences, min_length, min(MINIMISER_BYTES, (min_length + 1) // 2)
    )
    find_duplicates = partial(
        _find_repeated_suffixes, min_length=min_length, keep_first=keep_first
    )
    marked, spans_column = with_repeated_spans(
        documents, id_column, text_column, windows, find_duplicates, layout
    )
    return with_arrow_columns(
        marked, _OUTPUT_FIELDS, _remove_spans, utf8(text_column), col(spans_column)
    ).drop(spans_column)


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source position of the longest earlier match at each position.

    The source position is only meaningful where the length is non-zero.
    """
    left_pos, left_lcp = _nearest_smaller(suffix_array, lcp)
    right_pos, right_lcp = (
        values[::-1]
        for values in _nearest_smaller(suffix_array[::-1], np.roll(lcp[::-1], 1))
    )
    length = np.empty_like(lcp)
    source = np.empty_like(suffix_array)
    length[suffix_array] = np.maximum(left_lcp, right_lcp)
    source[suffix_array] = np.where(left_lcp >= right_lcp, left_pos, right_pos)
    return length, source


def _nearest_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest smaller position to the left of each suffix, and the length of their common prefix.

    Uses pointer jumping: each suffix first points to its left neighbour, then follows the pointers of larger positions.
    """
    pointer = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(
        active := active[
            (positions[pointer[active]] > positions[active]) & (min_lcp[active] > 0)
        ]
    ):
        skipped = pointer[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointer[active] = pointer[skipped]
    return positions[pointer], min_lcp


def _find_repeated_suffixes(
    stretches: pa.RecordBatch, min_length: int, keep_first: bool
) -> np.ndarray:
    texts = Texts.of(stretches["text"])
    stretch_idx, offset = members(stretches["windows"].to_numpy())
    suffix_array, lcp = sort_substrings(
        texts.codes(), texts.offsets[stretch_idx] + offset, min_length
    )
    length, source = longest_previous_factors(suffix_array, lcp)
    is_duplicate = length >= min_length
    if not keep_first:
        is_duplicate[source[is_duplicate]] = True
    return is_duplicate


def _remove_spans(column: pa.Array, spans: pa.Array) -> tuple:
    texts = Texts.of(column)
    removed_spans = list(merge_spans(spans))
    removed_bytes = [
        sum(end - start for start, end in row_spans) for row_spans in removed_spans
    ]
    return (
        list(map(without, texts, removed_spans)),
        removed_spans,
        np.diff(texts.offsets),
        removed_bytes,
    )
