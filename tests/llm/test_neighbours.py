"""Tests for Hilbert curve nearest-neighbour search against a brute-force reference."""

from collections import defaultdict
from itertools import product
from math import inf, nan

import numpy as np
import pytest

from tallyard.llm import jobs
from tallyard.llm.corpus import read_table
from tallyard.llm.hilbert import hilbert_keys
from tallyard.llm.neighbours import SearchConfig, nearest_neighbours
from tests.llm.corpora import create_df, add_conflicting_columns
from tests.support import collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(result, vectors: np.ndarray, k: int) -> float:
    neighbours_by_query = defaultdict(list)
    for row in sorted(result.collect()):
        assert row.score == np.cumsum(vectors[row.query_id] * vectors[row.vec_id])[-1]
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert len(neighbours) == k and neighbours == sorted(set(neighbours))
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-vectors @ vectors[query_id])[: k + 1]
            if vec_id != query_id
        ][:k]
        hits += len({vec_id for _, vec_id in neighbours} & set(ground_truth))
    return hits / k / len(neighbours_by_query)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_job_meets_recall_target_on_sample_data(spark, sample_root):
    input_dir = str(sample_root / "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, input_dir, "embeddings").collect())
        ]
    )
    result = jobs.embedding_neighbours(spark, input_dir)
    assert result.count() == len(vectors) and recall(result, vectors, 20) >= 0.95


@pytest.mark.parametrize(
    ("search", "spread_of_norms"),
    [(SearchConfig(window=40), 0.0), (SearchConfig(trial_queries=40), 0.3)],
)
def test_recall_with_narrow_window_on_clusters_and_tuned_window_on_varying_norms(
    spark, search, spread_of_norms
):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((150, 32))
    vectors = centroids[rng.integers(150, size=6000)] + 0.2 * rng.standard_normal(
        (6000, 32)
    )
    vectors *= (
        rng.lognormal(0, spread_of_norms, 6000) / np.linalg.norm(vectors, axis=1)
    )[:, None]
    df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert (
        recall(
            nearest_neighbours(df, df.filter("vec_id % 30 = 0"), 10, search),
            vectors,
            10,
        )
        >= 0.9
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [5.0, 5.0]),
        *[(1, [0.0, 2.0])] * 2,
        (2, [3.0, 1.0]),
        (2, [4.0, 1.0]),
    ]
    df = add_conflicting_columns(
        create_df(
            spark, rows + [(n, [1.0, 0.0]) for n in range(10, 90)], VECTORS_SCHEMA
        ),
        "score",
        "rank",
    )
    result = nearest_neighbours(
        df, df.filter("vec_id IN (1, 10, 89) OR vec_id >= 100 OR vec_id IS NULL"), 3
    )
    assert sorted(collect_rows(result)) == [
        *[(1, 1, 2, 2.0), (1, 2, 10, 0.0), (1, 3, 11, 0.0)],
        *[(10, 1, 2, 3.0), (10, 2, 11, 1.0), (10, 3, 12, 1.0)],
        *[(89, 1, 2, 3.0), (89, 2, 10, 1.0), (89, 3, 11, 1.0)],
    ]


def test_returns_no_rows_for_empty_inputs_or_self_match_only(spark):
    df = create_df(spark, [(0, [1.0])], VECTORS_SCHEMA)
    for vectors, queries in ((df.limit(0), df), (df, df.limit(0)), (df, df)):
        result = nearest_neighbours(vectors, queries, 5)
        assert (
            result.columns == ["query_id", "rank", "vec_id", "score"]
            and result.count() == 0
        )
