"""Test physical plans with automatic broadcast joins disabled, to simulate large datasets."""

import re
from functools import partial

import pytest

from tallyard.operators.affinity.purchases import purchase_lines, purchase_pairs
from tallyard.operators.core import grain, salting
from tallyard.operators.quality import profiling
from tallyard.plans import (
    customers,
    customers_sql,
    forecasting,
    recommending,
    recommending_sql,
    sales,
    sales_sql,
)
from tallyard.session import settings_applied
from tallyard.sources.retail import RetailTables
from tallyard.sources.scratch import materialize
from tests.support import assert_matches_sql, physical_plan


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def shuffle_keys(df) -> list[str]:
    """Return the partitioning columns of each hash shuffle, from the last shuffle to the first."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", physical_plan(df))
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def test_purchase_pairs_avoids_shuffle_by_order_and_variant(spark, small_dir):
    assert "order_id, product_variant_id" not in shuffle_keys(
        purchase_pairs(RetailTables(spark, small_dir))
    )


def test_demand_is_aggregated_by_variant_before_catalog_join(spark, small_dir):
    keys = shuffle_keys(forecasting.monthly_demand(spark, small_dir))
    assert keys[:2] == ["product_id, month", "product_variant_id"] and keys[
        2
    ].startswith("product_variant_id, ")


def test_duplicate_counts_avoid_expand_operator(spark, small_dir):
    orders = RetailTables(spark, small_dir)["shop_orders"]
    summary = profiling.with_duplicate_counts(
        orders.groupBy().count(), orders, {"ids": ["id"], "whole": orders.columns}
    )
    assert "Expand" not in physical_plan(summary) and "id" in shuffle_keys(summary)


def test_time_window_pairs_are_shuffled_once_without_customer_key(spark, small_dir):
    keys = shuffle_keys(recommending.time_window_similarity(spark, small_dir))
    assert [key for key in keys if "product_id" in key] == [
        "product_id, buyers, other_product_id, other_buyers"
    ]


@pytest.fixture(scope="module")
def one_best_seller(spark):
    skewed_variant_expr = "IF(id % 9 = 0, id, 0) AS product_variant_id"
    tables = {
        "shop_orders": spark.range(80_000).selectExpr(
            "id", "xxhash64(id) AS customer_id", "'paid' AS status"
        ),
        "order_items": spark.range(80_000).selectExpr(
            "id AS order_id", skewed_variant_expr
        ),
        "product_variants": spark.range(100).selectExpr(
            "id", "id AS product_id", "0 AS cost_price"
        ),
        "products": spark.range(100).selectExpr(
            "id", "'' AS name", "0 AS category_id", "0 AS brand_id"
        ),
    }
    return {name: materialize(df) for name, df in tables.items()}


def test_skewed_variant_is_evenly_partitioned_without_aqe(spark, one_best_seller):
    with settings_applied(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        partition_counts = (
            purchase_lines(one_best_seller)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == sum(n % 9 > 0 or n < 100 for n in range(80_000))
    assert max(sizes) < sum(sizes) / 6


def test_salting_is_skipped_for_small_catalog_or_empty_input(spark, one_best_seller):
    assert (
        salting.crowded_keys(
            one_best_seller["order_items"].limit(0), "product_variant_id"
        )
        == {}
    )
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "_lane" not in physical_plan(purchase_lines(one_best_seller))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (customers.customer_metrics, customers_sql.CUSTOMER_METRICS),
        (recommending.purchase_interactions, recommending_sql.PURCHASE_INTERACTIONS),
        (sales.category_brand_sales, sales_sql.CATEGORY_BRAND_SALES),
        (sales.category_tree_rollup, sales_sql.CATEGORY_TREE_ROLLUP),
    ],
    ids=["metrics", "purchases", "brands", "tree"],
)
def test_salting_preserves_results(spark, messy_dir, monkeypatch, job, sql):
    monkeypatch.setattr(
        grain, "crowded_keys", partial(salting.crowded_keys, sample_fraction=1.0)
    )
    monkeypatch.setattr(salting, "shuffle_partitions", lambda spark: 200)
    result = job(spark, messy_dir)
    assert "product_variant_id, _lane" in shuffle_keys(result)
    assert_matches_sql(result, messy_dir, sql)


def test_aqe_splits_unsalted_skewed_partition_without_library_session_defaults(
    spark, one_best_seller, monkeypatch
):
    monkeypatch.setattr(salting, "MAX_SALTED_KEYS", 0)
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings_applied(spark, skew_join_settings):
        purchases = purchase_pairs(one_best_seller)
        purchases.collect()
    assert re.search(
        r"Join\(skew=true\) \[product_variant_id", physical_plan(purchases)
    )
