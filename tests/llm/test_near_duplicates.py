"""Tests for SimHash groups and I-Match fingerprints against brute-force references."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import avg, col

from tallyard.llm import imatch, jobs
from tallyard.llm.corpus import read_table
from tallyard.llm.golay import FuzzyKeys, GolayCode, syndromes
from tallyard.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_rows


def to_signed_int64(fingerprints: list[int]) -> np.ndarray:
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_golay_lookup_returns_codewords_within_hamming_distance_four():
    message_bits = np.arange(4096) << 11
    codewords = message_bits | syndromes(message_bits)
    words = np.random.default_rng(0).integers(0, 1 << 23, 300)
    assert np.bitwise_count(codewords[1:]).min() == 7
    expected_pairs = np.argwhere(np.bitwise_count(words[:, None] ^ codewords) <= 4)
    assert sorted(zip(*GolayCode().nearby_indices(words))) == list(
        map(tuple, expected_pairs)
    )


@pytest.mark.parametrize("distance", [3, 5, 8])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = random.Random(distance)
    bit_flips = (
        combinations(range(64), 3)
        if distance == 3
        else (rng.sample(range(64), distance) for _ in range(5000))
    )
    base = rng.getrandbits(64)
    variants = to_signed_int64(
        [base ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    )
    fuzzy_keys = FuzzyKeys(distance)
    base_keys = np.concatenate(
        [keys for keys, _ in fuzzy_keys.of(to_signed_int64([base]))]
    )
    assert {
        match
        for keys, fingerprints in fuzzy_keys.of(variants)
        for match in fingerprints[np.isin(keys, base_keys)]
    } == set(variants)


@pytest.mark.parametrize("tile", [8, 2048])
def test_sparse_edges_yield_same_components_as_all_close_pairs(spark, tile):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([3, 3, 3, 4])))
        )
    dense_cluster = [base ^ rng.getrandbits(9) for _ in range(600)] + [
        base ^ rng.getrandbits(20) for _ in range(300)
    ]
    nodes = sorted({*chain, *dense_cluster})
    close_pairs = [
        (left, right)
        for left, right in combinations(nodes, 2)
        if (left ^ right).bit_count() <= 3
    ]
    edges = build_fingerprint_edges(
        create_df(spark, zip(to_signed_int64(nodes).tolist()), "fingerprint long"),
        3,
        tile,
    ).collect()
    edges = [(source % 2**64, target % 2**64) for source, target in edges]
    assert brute_force.connected_components(
        nodes, edges
    ) == brute_force.connected_components(nodes, close_pairs)
    assert len(edges) < len(close_pairs) / 4


def test_simhash_job_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").collect()
    fingerprints = {row.doc_id: brute_force.simhash(row.text) for row in rows}
    close_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3
    ]
    component_ids = brute_force.connected_components(list(fingerprints), close_pairs)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(collect_rows(jobs.simhash_groups(spark, small_dir)), expected)


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    rows = [
        *edge_case_rows()[:-1],
        *enumerate(["One", "ONE", "É two", "é two", "a b " * 40_000], 10),
        (None, "one"),
    ]
    documents = add_conflicting_columns(
        create_df(spark, rows), "fingerprint", "component_id"
    )
    expected_groups = [1, 1, 1, 4, 4, 4, 6, 6, None, 1, -9, 10, 10, 12, 13, 14, 10]
    fingerprints = to_signed_int64(
        [brute_force.simhash(text) for _, text in rows]
    ).tolist()
    assert_same_rows(
        collect_rows(near_duplicate_groups(documents)),
        zip((row[0] for row in rows), fingerprints, expected_groups),
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 6, 6, None, -9, 10, 12, 13, 14]
    )
    assert drop_near_duplicates(documents.limit(0)).count() == 0


def test_signatures_hash_sorted_terms_in_idf_range_per_subset(spark):
    texts = [generate_prose(seed, 60) for seed in range(60)]
    terms_by_doc = [set(re.findall("[a-z]+", text.lower())) for text in texts]
    doc_frequencies = Counter(term for terms in terms_by_doc for term in terms)
    documents = create_df(spark, enumerate(texts))
    result = imatch.with_fingerprints(
        documents, imatch.build_lexicon(documents, (math.log(4.1), math.log(31)))
    )
    assert "Exchange" not in physical_plan(result)
    for row in result.collect():
        lexicon_terms = " ".join(
            term
            for term in terms_by_doc[row.doc_id]
            if 2 <= doc_frequencies[term] <= 14
        )
        hashes = np.sort(imatch.distinct_terms(pa.array([lexicon_terms]))[1])
        subsets = [
            hashes[imatch.subset_masks(hashes) >> bit & 1 == 1].tobytes()
            for bit in range(64)
        ]
        assert (
            row.fingerprint
            == to_signed_int64(
                [
                    xxhash.xxh3_64_intdigest(subset) if subset else 0
                    for subset in subsets
                ]
            ).tolist()
        )


def test_similarity_decreases_with_edit_size(spark):
    pairs = create_df(
        spark,
        [
            (generate_prose(seed, 300), generate_prose(seed + 1, 300))
            for seed in range(80)
        ],
        "a string, b string",
    )
    shuffled_expr = "upper(array_join(reverse(split(a, ' ')), '\n'))"
    edited_expr = "left(a, 1500) || left(b, 500)"
    documents = pairs.selectExpr(
        "a", f"{shuffled_expr} AS shuffled", f"{edited_expr} AS edited", "b"
    )
    columns = {name: f"of_{name}" for name in documents.columns}
    fingerprints = imatch.with_fingerprints(
        documents, imatch.build_lexicon(documents, text_column="a"), columns
    )
    means = fingerprints.agg(
        *(
            avg(imatch.fingerprint_similarity(col("of_a"), col(name)))
            for name in columns.values()
        )
    ).first()
    assert means[0] == means[1] == 1 and 0.3 < means[2] < 0.8 and means[3] < 0.05


def test_broadcast_and_joined_lexicons_agree_on_edge_case_fingerprints(spark):
    documents = add_conflicting_columns(
        create_df(spark, edge_case_rows()), "fingerprint"
    )
    broadcast_result, join_result = (
        imatch.with_fingerprints(
            documents,
            imatch.build_lexicon(documents, (0.5, 9), max_broadcast_terms=threshold),
        )
        for threshold in (10**6, 10)
    )
    assert_same_rows(collect_rows(broadcast_result), collect_rows(join_result))
    fingerprints_by_text = defaultdict(set)
    for text, fingerprint in collect_rows(broadcast_result, "text", "fingerprint"):
        fingerprints_by_text[(text or "").strip()].add(tuple(fingerprint))
    assert (
        fingerprints_by_text[""] == {(0,) * 64}
        and len(set.union(*fingerprints_by_text.values()))
        == sum(map(len, fingerprints_by_text.values()))
        == 7
    )
    assert (
        imatch.with_fingerprints(
            documents.limit(0), imatch.build_lexicon(documents.limit(0))
        ).count()
        == 0
    )
