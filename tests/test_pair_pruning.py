"""Tests that candidate pairs that cannot reach the similarity threshold are pruned before comparing buyer sets."""

from tallyard.operators.affinity import cooccurrence, similar_pairs
from tallyard.session import estimate_aggregation_partitions, shuffle_partitions
from tests.support import collect_rows


def test_prunes_pairs_sharing_only_one_high_volume_buyer(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TILE_SIZE", 8)
    low_overlap_df = spark.range(200 * 8).selectExpr(
        "IF(id % 8 = 0, -1, id) AS customer_id", "id DIV 8 AS product_id"
    )
    same_buyers_df = low_overlap_df.filter("product_id = 0").selectExpr(
        "customer_id", "500L AS product_id"
    )
    candidates_df = similar_pairs._generate_candidate_pairs(
        low_overlap_df.union(same_buyers_df), threshold=0.6, recall=0.97
    )
    assert collect_rows(candidates_df) == [(0, 8, 500, 8)]


def test_aggregation_partitions_scale_with_row_count(spark):
    assert estimate_aggregation_partitions(spark, 0) == shuffle_partitions(spark)
    assert estimate_aggregation_partitions(
        spark, 10**9
    ) == 10 * estimate_aggregation_partitions(spark, 10**8)
