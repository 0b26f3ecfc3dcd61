"""Tests for byte-level and word-level substring deduplication against brute-force references."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import arrays, jobs, jobs_sql
from tallyard.llm.corpus import read_table
from tallyard.llm.stretches import MinimiserWindows, has_text
from tallyard.llm.substring_dedup import remove_repeated_words
from tallyard.llm.suffix_dedup import longest_previous_factors, remove_repeated_bytes
from tallyard.llm.texts import ByteSequences, WordSequences
from tallyard.llm.window_buckets import BucketingConfig
from tests.llm.brute_force import mark_repeated_units, find_marked_ranges
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

# Small enough to trigger hot keys, multi-hop packet routing and multiple reduction passes per bucket.
SMALL_BUCKET_LAYOUT = BucketingConfig(
    bucket_bytes=3000, fan_out=8, sample_one_in=1, crowded_in_sample=3
)


def make_repetitive_corpus() -> dict[int, str]:
    rng = random.Random(1)
    passage = generate_prose(0, 90)
    texts = [
        f"{generate_prose(seed, seed % 30)} {passage}\n{generate_prose(-seed, seed % 17, 'fr')}"
        for seed in range(1, 40)
    ]
    texts += [generate_prose(50, 150)] * 6 + [
        generate_prose(50, 150).replace(" ", "\t\n", 40),
        generate_prose(50, 150)[:500] + generate_prose(51, 70),
    ]
    texts += [
        "a" * 399,
        "b" * 400,
        "c" * 401,
        "c" * 3000,
        "xy " * 134,
        "no " * 21,
        "p q r " * 400,
        generate_prose(52, 80) * 3,
    ]
    texts += [" ".join(rng.choices("ab", [30, 1], k=300)) for _ in range(4)] + [
        generate_prose(53, 9000),
        passage[:450],
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def to_record_batch(texts: list[str]) -> pa.RecordBatch:
    zeros = np.zeros(len(texts), np.int32)
    return pa.record_batch(
        {"doc": np.arange(len(texts)), "variant": zeros, "start": zeros, "text": texts}
    )


@settings(deadline=None)
@given(
    st.text("ab\x00", min_size=20, max_size=70),
    st.integers(1, 20),
    st.sampled_from([1, 1 << 20]),
)
def test_longest_previous_factors_match_brute_force(text, depth, key_bytes):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text) - depth + 1)
    suffixes = [text[start : start + depth] for start in starts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "SORT_KEY_BYTES", key_bytes)
        suffix_array, lcp_array = arrays.sort_substrings(data, starts, depth)
    assert [suffixes[start] for start in suffix_array] == sorted(suffixes)
    for start, length, source in zip(
        starts, *longest_previous_factors(suffix_array, lcp_array)
    ):
        assert length == max(
            (len(commonprefix([suffixes[start], other])) for other in suffixes[:start]),
            default=0,
        )
        assert not length or (
            source < start and suffixes[source][:length] == suffixes[start][:length]
        )


@pytest.mark.parametrize(
    ("length", "keep_first", "layout"),
    [
        (400, False, BucketingConfig()),
        (400, False, SMALL_BUCKET_LAYOUT),
        (50, True, SMALL_BUCKET_LAYOUT),
    ],
)
def test_remove_repeated_bytes_matches_brute_force(spark, length, keep_first, layout):
    corpus = make_repetitive_corpus()
    masks = mark_repeated_units(
        {doc_id: text.encode() for doc_id, text in corpus.items()}, length, keep_first
    )
    result = remove_repeated_bytes(
        create_df(spark, corpus.items()), length, keep_first, layout=layout
    ).collect()
    assert len(result) == len(corpus)
    for row in result:
        mask = masks[row.doc_id]
        assert (row.n_bytes, row.n_removed, row.removed_spans) == (
            len(mask),
            sum(mask),
            find_marked_ranges(mask),
        )
        assert row.kept_bytes == bytes(
            byte for byte, is_removed in zip(row.text.encode(), mask) if not is_removed
        )


@pytest.mark.parametrize(
    ("window", "layout"),
    [(20, BucketingConfig()), (20, SMALL_BUCKET_LAYOUT), (1, BucketingConfig())],
)
def test_remove_repeated_words_matches_brute_force(spark, window, layout):
    corpus = make_repetitive_corpus()
    masks = mark_repeated_units(
        {doc_id: tuple(text.split()) for doc_id, text in corpus.items()},
        window,
        keep_first=True,
    )
    result = remove_repeated_words(
        create_df(spark, corpus.items()), window, layout=layout
    ).collect()
    assert len(result) == len(corpus)
    for row in result:
        mask = masks[row.doc_id]
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(mask),
            sum(mask),
            find_marked_ranges(mask),
        )
        assert row.kept_text.split() == [
            word for word, is_removed in zip(row.text.split(), mask) if not is_removed
        ]
        assert row.n_removed or row.kept_text == row.text


@pytest.mark.parametrize(
    "windows",
    [MinimiserWindows(ByteSequences, 400, 32), MinimiserWindows(WordSequences, 20, 5)],
)
def test_rekeying_resolves_skew_from_duplicates_and_shared_passages(windows):
    texts = [generate_prose(0, 100)] * 200 + [
        f"{generate_prose(n, 70)} {generate_prose(1, 80)} {generate_prose(n + 500, 70)}"
        for n in range(2, 202)
    ]
    hot_keys = []
    for _ in windows.grams():
        segments = pa.concat_batches(windows.keyed(to_record_batch(texts), hot_keys))
        key_counts = Counter(segments.filter(has_text(segments))["key"].to_pylist())
        hot_keys.append(
            np.array(
                sorted(key for key, count in key_counts.items() if count > 20), np.int64
            )
        )
    assert len(hot_keys[0]) and not len(hot_keys[-1])


@pytest.mark.parametrize(
    ("remove", "size"),
    [(remove_repeated_bytes, "n_bytes"), (remove_repeated_words, "n_words")],
)
def test_preserves_edge_case_text_except_duplicates_across_ids(spark, remove, size):
    documents = add_conflicting_columns(create_df(spark, edge_case_rows()), "n_removed")
    result = remove(documents).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        edge_case_rows()
    )
    assert [
        (row.doc_id, row.n_removed == row[size]) for row in result if row.n_removed
    ] == [(5, True)]
    assert {row.spans for row in result} == {"mine"}
    assert remove(documents.limit(0)).count() == 0


def test_repeated_words_job_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs_sql.REPEATED_WORDS_SQL).fetchall()
    assert_same_rows(jobs.repeated_words(spark, small_dir).collect(), expected)


def test_repeated_bytes_job_matches_brute_force(spark, small_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, small_dir, "documents").collect()
    }
    expected = []
    for doc_id, mask in mark_repeated_units(texts, 400, keep_first=False).items():
        expected_digest = hashlib.sha256(
            bytes(
                byte for byte, is_removed in zip(texts[doc_id], mask) if not is_removed
            )
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(find_marked_ranges(mask)),
                expected_digest,
            )
        )
    assert_same_rows(collect_rows(jobs.repeated_bytes(spark, small_dir)), expected)
