"""I-Match document fingerprints with lexicon randomisation (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains terms with mid-range inverse document frequency (IDF): frequent terms are uninformative, and rare
terms are mostly noise. A signature is the hash of a document's sorted distinct terms within one random subset of the
lexicon. An edit only changes the signatures of subsets containing an affected term. Subsets range from the full
lexicon, whose signature is the classic deduplication key, to very sparse ones that are robust to large edits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    lit,
    log,
    md5,
    reverse,
    size,
    sort_array,
    try_divide,
    unhex,
    when,
    zip_with,
)

from tallyard.llm.arrays import lookup_sorted, members, hash64, is_run_start
from tallyard.llm.tasks import (
    Batches,
    map_batches,
    broadcast_model,
    temp_column_name,
    materialize_durably,
    utf8,
    with_arrow_columns,
)
from tallyard.llm.texts import Texts, WordSequences

# Fraction of the lexicon sampled into each subset.
SUBSET_FRACTIONS = (
    1.0,
    2 / 3,
    2 / 3,
    2 / 3,
    *np.geomspace(1 / 4, 1 / 1024, 60).tolist(),
)
COMPARED_SUBSETS = 20
NO_TERMS = 0

# Lookup table for ``bytes.translate``: 1 for ASCII letters, digits and all non-ASCII bytes.
_TERM_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of ``term`` hashes and, if small enough, a broadcast of the hashes and subset masks."""

    terms: DataFrame
    in_memory: Broadcast | None


def build_lexicon(
    documents: DataFrame,
    idf_range: tuple[float, float] = (math.log(10), math.log(50_000)),
    text_column: str = "text",
    max_broadcast_terms: int = 1 << 22,
) -> Lexicon:
    """Build a lexicon of the terms whose IDF, ``ln(document count / document frequency)``, is within ``idf_range``.

    Terms are runs of letters and digits, with ASCII letters lowercased. Every row counts as a document, including
    duplicates and rows without text. The lower bound is ignored if the corpus is too small for any term to reach it.
    """
    texts = documents.select(utf8(text_column).alias("text"))
    num_documents = texts.count()
    min_idf = idf_range[0] if math.log(max(num_documents, 1)) >= idf_range[0] else 0.0
    filtered_terms = (
        map_batches(texts, "term long, documents long", _document_frequencies)
        .groupBy("term")
        .agg(log(num_documents / F.sum("documents")).alias("idf"))
        .filter(col("idf").between(min_idf, idf_range[1]))
    )
    terms = materialize_durably(filtered_terms.select("term"), "lexicon")
    if terms.count() > max_broadcast_terms:
        return Lexicon(terms, None)
    hashes = np.sort(terms.toArrow()["term"].to_numpy())
    return Lexicon(
        terms, broadcast_model(documents.sparkSession, (hashes, subset_masks(hashes)))
    )


def with_fingerprints(
    documents: DataFrame, lexicon: Lexicon, columns: dict[str, str] | None = None
) -> DataFrame:
    """Add fingerprint arrays with one signature per subset. ``columns`` maps text columns to output column names.

    The default maps ``text`` to ``fingerprint``. Identical texts have identical fingerprints. The signature is
    ``NO_TERMS`` for any subset containing none of the text's terms, which is every subset for a null or empty text.
    A broadcast lexicon avoids a shuffle; larger lexicons fall back to a join with the same result.
    """
    columns = columns or {"text": "fingerprint"}
    if (broadcast_lexicon := lexicon.in_memory) is None:
        for text_column, output_column in columns.items():
            documents = _fingerprint_via_join(
                documents, lexicon.terms, text_column, output_column
            )
        return documents

    def fingerprint(texts: pa.Array) -> pa.Array:
        lexicon_hashes, masks = broadcast_lexicon.value
        rows, terms = distinct_terms(texts)
        encoded_terms = pa.array(terms).dictionary_encode()
        indices = lookup_sorted(lexicon_hashes, encoded_terms.dictionary.to_numpy())[
            encoded_terms.indices.to_numpy()
        ]
        return _compute_signatures(
            len(texts),
            rows[indices >= 0],
            terms[indices >= 0],
            masks[indices[indices >= 0]],
        )

    schema = ", ".join(
        f"`{output_column}` array<long>" for output_column in columns.values()
    )
    return with_arrow_columns(
        documents,
        schema,
        lambda *texts: list(map(fingerprint, texts)),
        *map(utf8, columns),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints in [0, 1], or 1 if neither text contains a lexicon term.

    This is the fraction of matching signatures among the ``COMPARED_SUBSETS`` sparsest subsets in which either text has
    a term. Those contain only one or two terms per text, so it approximates the Jaccard index of their lexicon terms.
    """
    matches = zip_with(
        left, right, lambda x, y: when(x.bitwiseOR(y) != NO_TERMS, x == y)
    )
    sparsest = F.slice(reverse(array_compact(matches)), 1, COMPARED_SUBSETS)
    return coalesce(
        try_divide(size(array_remove(sparsest, False)), size(sparsest)), lit(1.0)
    )


def distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and term hashes, deduplicated and sorted ascending within each row."""
    texts = Texts.of(column)
    words = WordSequences(Texts(texts.data.lower(), texts.offsets), _TERM_BYTES)
    terms, (rows, _) = words.values().view(np.int64), members(np.diff(words.offsets))
    for start, end in pairwise(words.offsets.tolist()):
        terms[start:end].sort()
    is_first = is_run_start(rows, terms)
    return rows[is_first], terms[is_first]


def subset_masks(terms: np.ndarray) -> np.ndarray:
    """Return a subset membership bitmask for each term. Sampling is deterministic and depends only on the term."""
    masks = np.zeros(len(terms), np.uint64)
    hashes = terms
    for bit, fraction in enumerate(SUBSET_FRACTIONS):
        hashes = hash64(hashes)
        masks |= (hashes >> 11 < fraction * 2**53).astype(np.uint64) << bit
    return masks


def _document_frequencies(batches: Batches) -> Iterator[list[pa.Array]]:
    return (
        pa.array(distinct_terms(batch["text"])[1]).value_counts().flatten()
        for batch in batches
    )


def _compute_signatures(
    num_rows: int, rows: np.ndarray, terms: np.ndarray, masks: np.ndarray
) -> pa.Array:
    """Hash each row's sorted terms within each subset."""
    signatures = np.full((num_rows, len(SUBSET_FRACTIONS)), NO_TERMS, np.uint64)
    for bit in range(len(SUBSET_FRACTIONS)):
        selected = np.flatnonzero(masks & np.uint64(1 << bit) != 0)
        starts = np.flatnonzero(is_run_start(rows[selected]))
        term_lists = Texts(
            terms[selected].astype("<i8").tobytes(),
            np.append(starts, len(selected)) * terms.itemsize,
        )
        signatures[rows[selected[starts]], bit] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, term_lists), np.uint64
        )
    return pa.FixedSizeListArray.from_arrays(
        signatures.view(np.int64).ravel(), len(SUBSET_FRACTIONS)
    )


def _fingerprint_via_join(
    documents: DataFrame, lexicon: DataFrame, text_column: str, name: str
) -> DataFrame:
    """Compute fingerprints by joining to a lexicon of any size. Texts are deduplicated by digest before the join."""

    def extract_postings(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            rows, terms = distinct_terms(batch["text"])
            yield batch["digest"].take(rows), terms

    def fingerprint(term_lists: pa.Array) -> tuple:
        rows, _ = members(term_lists.value_lengths().fill_null(0).to_numpy())
        terms = term_lists.flatten().to_numpy()
        return (_compute_signatures(len(term_lists), rows, terms, subset_masks(terms)),)

    digest = unhex(md5(utf8(text_column)))
    join_key = temp_column_name()
    terms_col = temp_column_name()
    texts = documents.select(
        digest.alias("digest"), utf8(text_column).alias("text")
    ).dropDuplicates(["digest"])
    text_terms = (
        map_batches(texts, "digest binary, term long", extract_postings)
        .join(lexicon, "term", "left_semi")
        .groupBy(col("digest").alias(join_key))
        .agg(sort_array(collect_list("term")).alias(terms_col))
    )
    joined = documents.join(
        materialize_durably(text_terms, "terms").hint("merge"),
        digest == col(join_key),
        "left",
    )
    return with_arrow_columns(
        joined, f"`{name}` array<long>", fingerprint, col(terms_col)
    ).drop(join_key, terms_col)
