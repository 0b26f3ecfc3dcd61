"""Deduplicate word sequences using super-k-mer partitioning, as in k-mer counters (Deorowicz et al., 2015).

Consecutive windows that share a minimiser form a super-k-mer, which is shuffled to the minimiser's bucket as one
string. Within each bucket, words are dictionary-encoded and windows are sorted, so duplicates are detected by exact
comparison rather than by hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyard.llm.arrays import members, sort_substrings
from tallyard.llm.stretches import MinimiserWindows
from tallyard.llm.tasks import utf8, with_arrow_columns
from tallyard.llm.texts import Texts, WordSequences
from tallyard.llm.window_buckets import (
    BucketingConfig,
    merge_spans,
    with_repeated_spans,
    without,
)

MINIMISER_WORDS = 5

_OUTPUT_FIELDS = "kept_text binary, removed_spans array<struct<start: int, end: int>>, n_words long, n_removed long"


def remove_repeated_words(
    documents: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    layout: BucketingConfig = BucketingConfig(),
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. The corpus is ordered by document id, then
    by position. Appends ``kept_text``, ``removed_spans`` (maximal half-open word ranges), ``n_words`` and ``n_removed``.
    Removed words and their trailing whitespace are dropped from ``kept_text``; everything else is unchanged.

    Nothing is removed from null or short texts, or from rows with a null id. Rows with the same id and text count as
    one document, not as duplicates, and get the same result. Different texts with the same id are ordered by hash.
    """
    windows = MinimiserWindows(WordSequences, window, min(MINIMISER_WORDS, window))
    find_duplicates = partial(_find_duplicate_windows, window=window)
    marked, spans_column = with_repeated_spans(
        documents, id_column, text_column, windows, find_duplicates, layout
    )
    cleaned = with_arrow_columns(
        marked, _OUTPUT_FIELDS, _remove_spans, utf8(text_column), col(spans_column)
    ).drop(spans_column)
    return cleaned.withColumn("kept_text", col("kept_text").cast("string"))


def _find_duplicate_windows(super_kmers: pa.RecordBatch, window: int) -> np.ndarray:
    words = WordSequences(Texts.of(super_kmers["text"]))
    word_ids = words.column().dictionary_encode().indices.to_numpy()
    super_kmer_idx, offset = members(super_kmers["windows"].to_numpy())
    starts = (words.offsets[super_kmer_idx] + offset) * word_ids.itemsize
    window_bytes = window * word_ids.itemsize
    order, lcp = sort_substrings(word_ids.view(np.uint8), starts, window_bytes)
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(lcp < window_bytes))] = False
    return is_duplicate


def _remove_spans(column: pa.Array, spans: pa.Array) -> tuple:
    texts = Texts.of(column)
    removed_spans = list(merge_spans(spans))
    words = WordSequences(texts)
    cleaned_texts = list(texts)
    for row, row_spans in enumerate(removed_spans):
        if row_spans:
            starts = np.r_[
                words.starts[words.offsets[row] : words.offsets[row + 1]],
                texts.offsets[row + 1],
            ]
            cleaned_texts[row] = without(
                cleaned_texts[row],
                (starts[np.array(row_spans)] - texts.offsets[row]).tolist(),
            )
    return (
        cleaned_texts,
        removed_spans,
        np.diff(words.offsets),
        [sum(end - start for start, end in row_spans) for row_spans in removed_spans],
    )
