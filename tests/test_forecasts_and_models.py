"""Tests for moving-average forecasts on hand-computed series and for trained models on holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tallyard.operators.affinity.taste_model import TasteModel
from tallyard.operators.commerce.segments import with_segments
from tallyard.operators.demand.demand_model import DemandModel
from tallyard.operators.demand.forecast import (
    MovingAverage,
    forecast_accuracy,
    month_after,
    moving_average_forecast,
)
from tallyard.plans import (
    customers,
    customers_sql,
    forecasting,
    forecasting_sql,
    recommending,
)
from tallyard.plans.common_sql import SOLD
from tests.support import assert_matches_sql, collect_rows, run_sql, table

DECEMBER = date(2025, 12, 1)


def create_monthly_series(spark, **units_by_offset: dict[int, int]):
    rows = [
        (name, month_after(DECEMBER, offset), units)
        for name, history in units_by_offset.items()
        for offset, units in history.items()
    ]
    return table(spark, "name string, month date, units bigint", rows)


@pytest.mark.parametrize(
    ("history", "method", "expected"),
    [
        ({-2: 10, -1: 20, 0: 31, 1: 1000}, MovingAverage(), [21, 24, 26]),
        ({-40: 500, -30: 10, -9: 20, -5: 31}, MovingAverage(), [21, 24, 26]),
        ({0: 4}, MovingAverage(), [2, 2, 3]),
        ({0: -8}, MovingAverage(), [-2, -3, -4]),
        ({-5: 90, -1: 9}, MovingAverage(fill_gaps=True), [3, 4, 3]),
        ({0: 9}, MovingAverage(round_up=False), [3, 4, 16 / 3]),
        ({-2: 100, -1: 2, 0: 5}, MovingAverage(window=2), [4, 5, 5]),
        ({1: 7}, MovingAverage(), []),
    ],
)
def test_moving_average_forecasts_recursively(spark, history, method, expected):
    forecast_df = moving_average_forecast(
        create_monthly_series(spark, a=history), ["name"], DECEMBER, method=method
    )
    assert [
        float(row.predicted_units) for row in forecast_df.orderBy("step").collect()
    ] == pytest.approx(expected)


def test_month_without_sales_has_zero_actual_units(spark):
    forecast_df = moving_average_forecast(
        create_monthly_series(spark, a={-2: 10, -1: 20, 0: 31, 1: 25, 3: 30}),
        ["name"],
        DECEMBER,
    )
    assert sorted(
        collect_rows(forecast_df, "step", "actual_units", "absolute_error")
    ) == [(1, 25, 4), (2, 0, 24), (3, 30, 4)]
    assert collect_rows(forecast_accuracy(forecast_df, ["name"])) == [
        ("a", 3, 71, 55, -16, 32)
    ]


def test_product_without_sales_has_zero_forecast(spark, small_dir):
    forecast_df = forecasting.product_demand_forecast(
        spark, small_dir, product_name="no such product"
    )
    assert sorted(collect_rows(forecast_df)) == [
        (date(2026, month, 1), 0, 0, 0, 0, 0, 0, 0) for month in (1, 2, 3)
    ]


def test_learned_forecast_outperforms_moving_average_baseline(spark, medium_dir):
    forecast_df = forecasting.learned_demand_forecast(spark, medium_dir)
    predicted, actual, baseline = np.array(
        collect_rows(forecast_df, "predicted_units", "actual_units", "baseline_units")
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert (
        np.mean((predicted - actual) ** 2)
        < 0.8 * np.mean((baseline - actual) ** 2)
        < np.mean(actual**2)
    )
    actuals_sql = f"SELECT product_id, month, actual_units FROM ({forecasting_sql.CATALOG_DEMAND_FORECAST})"
    assert_matches_sql(
        forecast_df.select("product_id", "month", "actual_units"),
        medium_dir,
        actuals_sql,
    )


def collect_predicted_units(spark, **history: dict[int, int]) -> list[tuple]:
    series_df = create_monthly_series(spark, **history)
    forecast_df = DemandModel.fit(series_df, ["name"], DECEMBER).predict(
        series_df, ["name"]
    )
    return collect_rows(forecast_df.orderBy("name", "month"), "name", "predicted_units")


def test_demand_model_fits_trend_and_seasonality_despite_outlier_without_leakage(spark):
    def true_demand(offset: int) -> float:
        return 1000 * 1.01**offset * (1.5 + math.cos(offset * math.pi / 6))

    history = {offset: round(true_demand(offset)) for offset in range(-47, 1)}
    history[-23] *= 30
    predictions = collect_predicted_units(spark, a=history)
    assert [units for _, units in predictions] == pytest.approx(
        [true_demand(step) for step in (1, 2, 3)], rel=0.03
    )
    assert (
        collect_predicted_units(spark, a=history | {1: 10**6}, launched_later={2: 50})
        == predictions
    )


def test_demand_model_handles_sparse_history(spark):
    assert collect_predicted_units(spark, a={1: 5}) == []
    assert collect_predicted_units(spark, a={-3: -5, 0: 0}) == [("a", 0.0)] * 3
    predictions = collect_predicted_units(spark, a={0: 6}, b={-9: 0})
    assert [units for _, units in predictions] == pytest.approx(
        [6] * 3 + [0] * 3, rel=1e-3
    )


def test_learned_recommendations_outperform_popularity_baseline_on_holdout(
    spark, medium_dir
):
    purchases_sql = f"""WITH {SOLD} SELECT DISTINCT customer_id, product_id, placed_at >= '2026-01-01' FROM paid_lines
                    WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL"""
    baskets, holdout_pairs = defaultdict(set), set()
    for customer, product, is_holdout in run_sql(medium_dir, purchases_sql)[1]:
        if is_holdout:
            holdout_pairs.add((customer, product))
        else:
            baskets[customer].add(product)
    buyer_counts = Counter(product for basket in baskets.values() for product in basket)
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        (c, p)
        for c, basket in baskets.items()
        for p in [p for p in ranked_products if p not in basket][:5]
    }

    rows = sorted(recommending.learned_recommendations(spark, medium_dir).collect())
    recommended_pairs = {(row.customer_id, row.product_id) for row in rows}
    assert [row[:2] for row in rows] == [
        (customer, rank) for customer in sorted(baskets) for rank in range(1, 6)
    ]
    assert len(recommended_pairs) == len(rows) and all(
        p in buyer_counts and p not in baskets[c] for c, p in recommended_pairs
    )
    assert all(
        previous.score >= current.score
        for previous, current in zip(rows, rows[1:])
        if current.rank > 1
    )
    assert len(recommended_pairs & holdout_pairs) > 1.5 * len(
        baseline_pairs & holdout_pairs
    )


def test_prior_downweights_product_bought_only_by_resellers(spark):
    resellers = [100, 101]
    buyers = {1: [*range(12), *resellers], 2: [*range(9, 24), *resellers], 3: resellers}
    purchases_df = table(
        spark,
        "customer_id bigint, product_id bigint",
        [(c, p) for p in buyers for c in buyers[p]],
    )

    def get_nearest_neighbor(**options: int) -> int:
        return (
            TasteModel.fit(purchases_df, 1, **options)
            .weights.filter("product_id = 1")
            .first()
            .other_product_id
        )

    assert (get_nearest_neighbor(prior_buyers=0), get_nearest_neighbor()) == (3, 2)


def test_recommendations_fall_back_to_best_sellers_until_candidates_are_exhausted(
    spark,
):
    baskets = {
        1: [10],
        2: [10, 11],
        3: [12, 13],
        4: [13],
        5: [13],
        6: [14],
        7: [10, 11, 12, 13],
    }
    purchases_df = table(
        spark,
        "customer_id bigint, product_id bigint",
        [(c, p) for c in baskets for p in baskets[c]],
    )
    recs = defaultdict(list)
    for customer, _, product, _ in sorted(
        TasteModel.fit(purchases_df).recommend(purchases_df, k=3).collect()
    ):
        recs[customer].append(product)
    assert (recs[1], recs[2], recs[6], recs[7]) == (
        [11, 13, 12],
        [13, 12, 14],
        [13, 10, 11],
        [14],
    )


def test_segments_are_compact_and_cover_all_customers(spark, medium_dir):
    segments_df = customers.customer_segments(spark, medium_dir)
    assert_matches_sql(
        segments_df.drop("segment"), medium_dir, customers_sql.SEGMENT_METRICS
    )
    metrics = np.array(collect_rows(segments_df))
    log_features = np.log1p(metrics[:, 1:4].clip(0))
    labels = metrics[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.45 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


def test_identical_customers_form_one_segment(spark):
    assert (
        collect_rows(with_segments(table(spark, "n int", zip([3, 3, 3])), ["n"]))
        == [(3, 0)] * 3
    )
    assert with_segments(table(spark, "n int", []), ["n"]).isEmpty()
