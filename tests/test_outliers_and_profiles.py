"""Check exact quantiles against sorted data, sketches against error bounds and profiles against hand-computed values."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.operators.commerce.sales import approximate_category_buyers
from tallyard.operators.core import quantiles
from tallyard.operators.quality import outliers, profiling
from tallyard.plans import sales, sales_sql
from tallyard.plans.profiling import approx_outlier_fences
from tests.support import (
    assert_matches_sql,
    collect_rows,
    run_sql,
    create_source_tables,
    table,
)

PROBABILITIES = [0, 0.25, 0.5, 0.75, 1]
AMOUNTS = st.decimals(min_value=-(10**15), max_value=10**15, places=2)


def reference_quantile(values: list[Decimal], probability: float) -> Decimal:
    sorted_values = sorted(values)
    lower_index, fraction = divmod(
        Decimal(str(probability)) * (len(sorted_values) - 1), 1
    )
    low = sorted_values[int(lower_index)]
    high = sorted_values[min(int(lower_index) + 1, len(sorted_values) - 1)]
    return low + (high - low) * fraction


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(values=st.lists(AMOUNTS, min_size=1, max_size=40))
def test_exact_quantiles_match_sort_based_reference(spark, values):
    df = table(spark, "amount decimal(18,2)", zip([*values, None]))
    expected = [
        reference_quantile(values, probability) for probability in PROBABILITIES
    ]
    assert quantiles.exact_quantiles(df, "amount", PROBABILITIES) == expected


def test_quantiles_converge_over_multiple_passes_with_ties_and_extreme_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "BUCKETS", 4)
    rng = random.Random(3)
    values = [rng.random() for _ in range(300)] + [0.5] * 150 + [1e300]
    df = table(
        spark, "x double", zip([*values, float("nan"), float("inf")])
    ).repartition(3)
    actual = quantiles.exact_quantiles(df, "x", [0.1, 0.5, 0.75])
    assert list(map(float, actual)) == pytest.approx(
        np.quantile(values, [0.1, 0.5, 0.75]).tolist(), rel=1e-12
    )


def test_quantiles_handle_full_bigint_range_without_overflow(spark):
    df = table(spark, "n bigint", zip([-(2**63), -1, 2, 2**63 - 1]))
    assert quantiles.exact_quantiles(df, "n", [0.5]) == [Decimal("0.5")]


def test_iqr_fences_are_interpolated_and_boundary_values_are_not_outliers(spark):
    summary = outliers.iqr_summary(
        table(spark, "n int", zip([1, 2, 3, 10, None])), "n"
    ).first()
    assert (summary.q1, summary.q3, summary.iqr) == (1.75, 4.75, 3)
    assert (
        summary.lower_fence,
        summary.upper_fence,
        summary.outliers,
        summary.outlier_pct,
    ) == (-2.75, 9.25, 1, 20)
    boundary_df = table(spark, "n int", zip([-2, 2, 3, 4, 7]))
    assert collect_rows(outliers.iqr_outliers(boundary_df, "n")) == [(-2, "low")]


def test_all_null_column_has_no_outliers(spark):
    assert outliers.iqr_outliers(table(spark, "n int", [(None,)]), "n").isEmpty()


def test_approx_quartiles_are_within_rank_error_bound(spark, medium_dir):
    _, totals = run_sql(
        medium_dir,
        "SELECT year(placed_at)::VARCHAR, total FROM shop_orders WHERE total IS NOT NULL",
    )
    summaries = approx_outlier_fences(spark, medium_dir).collect()
    assert {summary.scope for summary in summaries} == {"all"} | {
        year for year, _ in totals if year
    }
    for summary in summaries:
        values = sorted(
            total for year, total in totals if summary.scope in ("all", year)
        )
        tolerance = 0.001 * len(values) + 1
        for quartile, probability in ((summary.q1, 0.25), (summary.q3, 0.75)):
            min_rank = bisect_left(values, quartile) + 1
            max_rank = bisect_right(values, quartile)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(values)
                <= max_rank + tolerance
            )
        fence_offset = (summary.q3 - summary.q1) * Decimal("1.5")
        assert summary.value_count == len(values)
        assert (summary.lower_fence, summary.upper_fence) == (
            summary.q1 - fence_offset,
            summary.q3 + fence_offset,
        )
        assert summary.outliers == sum(
            not summary.lower_fence <= value <= summary.upper_fence for value in values
        )


def test_approx_distinct_buyers_is_exact_at_low_cardinality(spark, data_dir):
    assert_matches_sql(
        sales.approx_distinct_buyers(spark, data_dir),
        data_dir,
        sales_sql.CATEGORY_BUYERS,
    )


def test_approx_distinct_buyers_is_within_tolerance_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    variants = [{"id": variant, "product_id": 1} for variant in range(3)]
    catalog = create_source_tables(
        spark, products=[{"id": 1, "category_id": 1}], product_variants=variants
    )

    def estimate_buyers(num_orders: int, num_partitions: int) -> dict[str, int]:
        ids_df = spark.range(num_orders, numPartitions=num_partitions)
        placed_at = "make_timestamp_ntz(2024, 1 + int(id % 2), 1, 0, 0, 0) AS placed_at"
        tables = catalog | {
            "shop_orders": ids_df.selectExpr(
                "id", "id % 120000 AS customer_id", "'paid' AS status", placed_at
            ),
            "order_items": ids_df.selectExpr(
                "id", "id AS order_id", "id % 3 AS product_variant_id"
            ),
        }
        return dict(
            collect_rows(approximate_category_buyers(tables), "period", "buyers")
        )

    baseline = estimate_buyers(120_000, 1)
    assert baseline == pytest.approx(
        {"2024-01": 60_000, "2024-02": 60_000, "2024": 120_000, "all": 120_000},
        rel=0.03,
    )
    assert estimate_buyers(200_000, 3) == baseline


def test_duplicate_counts_exclude_first_occurrence_and_treat_nulls_as_equal(spark):
    df = table(
        spark,
        "key int, note string",
        [(1, "a"), (1, "a"), (1, "A"), (None, None), (None, "")],
    )
    summary_df = profiling.summarize(
        df, profiling.null_aggregates({"nulls": df.columns})
    )
    summary_df = profiling.with_duplicate_counts(
        summary_df, df, {"by_key": ["key"], "by_row": ["key", "note"]}
    )
    assert collect_rows(summary_df, "by_key", "by_row", "nulls") == [(3, 1, 3)]


def test_null_profile_includes_columns_whose_null_percentage_rounds_to_zero(spark):
    df = spark.range(32_000).selectExpr(
        "id", "nullif(id, 7) AS rare", "IF(id % 800 = 0, NULL, id) AS half_way"
    )
    null_percentages = collect_rows(
        profiling.null_profile(df), "column_name", "null_pct"
    )
    assert null_percentages == [("rare", 0), ("half_way", Decimal("0.13"))]
