"""Test each analysis against hand-calculated results on a synthetic dataset with nulls, ties and duplicate rows."""

from datetime import date
from decimal import Decimal

import pytest

from tallyard.operators.affinity import recommendations, similarity
from tallyard.operators.commerce import (
    back_office,
    cohorts,
    loyalty,
    returns,
    sales,
    weekdays,
)
from tallyard.operators.core.grain import variant_catalog
from tallyard.operators.modeling.wide_orders import unified_order_lines
from tallyard.operators.quality.order_review import unreconciled_orders
from tallyard.plans import forecasting
from tests.support import collect_rows, create_source_tables, table


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def collect_row_set(df, *columns: str) -> set[tuple]:
    """Collect rows into a set, converting decimals to floats and asserting that there are no duplicates."""
    rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in collect_rows(df, *columns)
    ]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def tables(spark):
    return create_source_tables(
        spark,
        shop_orders=rows_to_dicts(
            "id customer_id status channel location_id salesperson_id subtotal discount_amount total placed_at",
            *[(1, 1, "paid", "pos", 1, 1, 110, 10, 100, "2024-01-01T09:00:00")] * 2,
            (2, 2, "paid", "pos", 1, 2, 100, None, 100, "2024-01-08T09:00:00"),
            (3, 1, "paid", None, None, 1, None, None, None, "2025-02-04T09:00:00"),
            (4, None, "paid", "pos", 1, 9, 0.01, 0, 0.01, "2024-01-02T09:00:00"),
            (5, 2, "cancelled", "pos", 1, 1, 5, 0, 5, "2024-01-03T09:00:00"),
            (6, 3, "paid", "pos", 1, 1, 7, 0, 7, None),
            (7, 2, "confirmed", "pos", 1, 1, 8, 0, 8, "2024-03-15T09:00:00"),
        ),
        order_items=rows_to_dicts(
            "id order_id product_variant_id quantity line_total",
            *[(1, 1, 1, 2, 60)] * 2,
            *[
                (2, 1, 2, 1, 50),
                (3, 2, 1, 4, 99),
                (4, 3, 3, None, None),
                (5, 5, 1, 9, 5.01),
            ],
            *[(6, 99, 1, 1, 3), (7, 6, 2, 5, 7), (8, 7, 1, 3, 8), (9, 7, 77, 1, 0)],
        ),
        order_returns=rows_to_dicts(
            "id order_id status total_refund_amount",
            *[(1, 1, "completed", 30)] * 2,
            *[
                (2, 1, "completed", None),
                (3, 2, "Completed", 99),
                (4, 5, "completed", 5),
            ],
        ),
        return_items=rows_to_dicts(
            "id return_id order_item_id quantity action",
            *[(1, 1, 1, 1.5, "exchange")] * 2,
            *[(2, 2, 1, 1.5, "refund"), (3, 3, 3, 4, "refund")],
        ),
        product_variants=rows_to_dicts(
            "id product_id cost_price is_active",
            (1, 1, 10, True),
            (2, 2, None, True),
            (3, 3, 1, True),
        ),
        products=rows_to_dicts(
            "id name category_id brand_id is_active",
            *[
                (1, "rope", 1, 1, True),
                (2, "hook", 2, None, True),
                (3, None, 3, 1, True),
            ],
        ),
        categories=rows_to_dicts(
            "id name parent_category_id",
            (1, "deck", None),
            (2, "anchor", 1),
            (3, "deck", 3),
        ),
        brands=rows_to_dicts("id name", (1, "Knot")),
        locations=rows_to_dicts(
            "id name location_type", (1, "Quay", "store"), (2, "Depot", "warehouse")
        ),
        employees=rows_to_dicts("id full_name", (1, "Ana"), (2, "Rui")),
        customers=rows_to_dicts("id", (1,), (2,), (4,)),
    )


def test_rollup_distinguishes_subtotals_from_null_groups(tables):
    rollup = collect_row_set(sales.dashboard_rollup(tables))
    assert len(rollup) == 15
    assert {row for row in rollup if row[0] in (0, 6, 7)} == {
        (0, "2024-01", "pos", 1, "Quay", 3, 2, 200.01, 10, 66.67),
        (0, "2025-02", None, None, None, 1, 1, 0, 0, 0),
        (6, None, None, 1, "Quay", 3, 2, 200.01, 10, 66.67),
        (6, None, None, None, None, 1, 1, 0, 0, 0),
        (7, None, None, None, None, 4, 2, 200.01, 10, 50),
    }


def test_salesperson_ranking_breaks_ties_by_lowest_id_and_includes_prior_year(tables):
    assert collect_row_set(sales.salesperson_ranking(tables)) == {
        (2024, 1, "Ana", 1, 100, 100, 1, None),
        (2024, 2, "Rui", 1, 100, 100, 2, None),
        (2025, 1, "Ana", 1, 0, 0, 1, 100),
    }


def test_margin_excludes_lines_with_null_cost(tables):
    assert collect_row_set(sales.category_brand_sales(tables)) == {
        ("2024-01", 1, 1, "deck", "Knot", 2, 6, 159, 99),
        ("2024-01", 2, None, "anchor", None, 1, 1, 50, 0),
        ("2025-02", 3, 1, "deck", "Knot", 1, 0, 0, 0),
    }


def test_category_rollup_counts_each_line_and_buyer_once_per_subtree(tables):
    expected = {(1, 0, 2, 6, 12, 216, 3), (2, 1, 1, 6, 6, 57, 2), (3, 0, 1, 0, 0, 0, 1)}
    assert collect_row_set(sales.category_tree_rollup(tables)) == expected


def test_multiple_returns_do_not_fan_out_orders_or_lines(tables):
    net_revenue = {(1, 2, 100, 2, 30, 70), (2, 1, 100, 0, 0, 100), (4, 0, 0, 0, 0, 0)}
    assert collect_row_set(returns.customer_net_revenue(tables)) == net_revenue
    assert collect_row_set(returns.product_return_rates(tables)) == {
        (1, 6, 3, 1.5, 0.5),
        (2, 6, 0, 0, 0),
        (3, 0, 0, 0, None),
    }


def test_null_order_total_lowers_loyal_customer_ranking(tables):
    assert collect_row_set(
        loyalty.loyal_customers_history(tables, 2023, 2025, min_categories=1)
    ) == {
        (2024, 1, 1, 1, 100, 2, None),
        (2024, 2, 2, 1, 100, 1, None),
        (2025, 1, 2, 1, 100, 1, 2),
        (2025, 2, 1, 2, 50, 3, 1),
    }


@pytest.mark.parametrize(
    ("min_categories", "expected"),
    [(1, {("anchor", 6)}), (2, {("deck", 2)}), (3, set())],
)
def test_top_category_groups_by_name_and_breaks_ties_alphabetically(
    tables, min_categories, expected
):
    assert (
        collect_row_set(loyalty.elite_top_category(tables, min_categories)) == expected
    )


def test_store_and_calendar_sales_include_days_without_orders(tables):
    assert collect_row_set(
        weekdays.weekday_sales_by_store(tables["shop_orders"], tables["locations"])
    ) == {
        (1, 1, 58, 56, 3.45, 7),
        (1, 2, 58, 57, 0, 1),
        *((1, weekday, 57, 57, 0, weekday - 1) for weekday in range(3, 8)),
    }
    days = collect_row_set(
        weekdays.sales_on_calendar(tables["shop_orders"]),
        "date_key",
        "order_count",
        "sales_total",
    )
    assert len(days) == 2922
    assert {day for day in days if day[1:] != (0, 0)} == {
        (20240101, 1, 100),
        (20240102, 1, 0.01),
        (20240108, 1, 100),
    }


def test_reconciliation_reports_first_discrepancy_per_order(tables):
    assert collect_row_set(
        unreconciled_orders(tables["shop_orders"], tables["order_items"])
    ) == {
        (2, "mismatch", 100, 1, 99),
        (3, "null_amount", None, 1, None),
        (4, "no_lines", 0.01, 0, None),
        (99, "no_header", None, 1, 3),
    }


def test_payment_mismatches_include_unpaid_orders_and_invalid_payments(spark, tables):
    settled = [
        (1, 1, 60),
        (1, 1, 60),
        (2, 1, 39.98),
        (3, 2, None),
        (4, 5, 5),
        (5, None, 1),
        (6, None, 2),
        (7, 99, 3),
    ]
    payments = [
        (*payment, "settled") for payment in [*settled, (8, 4, 1), (9, 7, 8.01)]
    ] + [(10, 6, 7, "pending")]
    mismatches = back_office.find_payment_mismatches(
        tables["shop_orders"], table(spark, back_office.PAYMENTS_SCHEMA, payments)
    )
    assert collect_row_set(mismatches) == {
        (1, "underpaid", "paid", 100, 2, 99.98, None),
        (2, "unreadable_amount", "paid", 100, 1, 0, None),
        (3, "unpaid", "paid", None, 0, 0, None),
        (4, "overpaid", "paid", 0.01, 1, 1, None),
        (5, "order_not_due", "cancelled", 5, 1, 5, None),
        (6, "unpaid", "paid", 7, 0, 0, None),
        (99, "unknown_order", None, None, 1, 3, None),
        (None, "no_order_id", None, None, 1, 1, 5),
        (None, "no_order_id", None, None, 1, 2, 6),
    }


def test_stock_cover_uses_latest_count_per_variant_and_location(spark, tables):
    old_ts = "2024-01-01T00:00:00"
    new_ts = "2024-02-01T00:00:00"
    counts = [
        (1, 1, 50, old_ts),
        (1, 1, 2.5, new_ts),
        (1, 1, 2.5, new_ts),
        (1, 2, -4, new_ts),
        (2, 1, 9, old_ts),
        (2, 1, None, new_ts),
    ]
    forecast = table(
        spark,
        "product_id bigint, predicted_units bigint",
        [(1, 3), (1, 4), (2, 1), (3, 2)],
    )
    cover = back_office.stock_cover(
        forecast,
        table(spark, back_office.STOCK_SCHEMA, counts),
        variant_catalog(tables),
    )
    assert collect_row_set(cover) == {(1, 7, 2.5, 5), (2, 1, 9, 0), (3, 2, 0, 2)}


def test_forecasts_are_evaluated_per_cutoff_and_method(spark, tables, monkeypatch):
    monkeypatch.setattr(forecasting, "RetailTables", lambda *_: tables)
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    assert collect_row_set(
        forecasting.rolling_forecast_backtest(spark, "", february, march)
    ) == {
        *[
            (february, 1, 2, 3, 3, 1),
            (february, 2, 2, 4, 0, 2),
            (february, 3, 2, 5, 0, 2.5),
        ],
        *[(march, 1, 2, 4, 0, 2), (march, 2, 2, 5, 0, 2.5), (march, 3, 2, 5, 0, 2.5)],
    }
    assert collect_row_set(
        forecasting.catalog_forecast_accuracy(spark, "", february)
    ) == {
        ("rope", "rounded_up", 9, 3, -6, 2.67),
        ("rope", "unrounded", 8.22, 3, -5.22, 2.41),
        ("rope", "zero_filled", 7, 3, -4, 2),
        ("hook", "rounded_up", 3, 0, -3, 1),
        ("hook", "unrounded", 1.37, 0, -1.37, 0.46),
        ("hook", "zero_filled", 3, 0, -3, 1),
    }


def test_customer_recommendations_use_neighbours_of_purchased_products(spark):
    train_pairs = [(1, 1), (1, 2), (2, 1), (2, 3), (3, 2), (3, 3), (3, 4), (4, 1)]
    rows = [(*pair, True, pair == (1, 1)) for pair in train_pairs] + [
        (4, 3, False, True),
        (1, 4, False, True),
    ]
    purchases = table(
        spark,
        "customer_id bigint, product_id bigint, before boolean, since boolean",
        rows,
    )
    train_df = purchases.filter("before").drop("before", "since")
    assert collect_row_set(
        recommendations.customer_recommendations(
            train_df, similarity.nearest_neighbours(train_df, 5)
        )
    ) == {
        *[
            (1, 1, 3, 0.908248, 2),
            (1, 2, 4, 0.707107, 1),
            (2, 1, 2, 0.908248, 2),
            (2, 2, 4, 0.707107, 1),
        ],
        *[(3, 1, 1, 0.816496, 2), (4, 1, 2, 0.408248, 1), (4, 2, 3, 0.408248, 1)],
    }
    expected = {
        (1, 4, 1, 3, 1, 1 / 4),
        (2, 6, 2, 3, 2, 2 / 6),
        *((k, 7, 2, 4, 2, 2 / 7) for k in (3, 4, 5)),
    }
    assert collect_row_set(recommendations.backtest_neighbours(purchases)) == expected


def test_cohort_retention_uses_calendar_months(tables):
    expected = {
        (date(2024, 1, 1), 0, 2, 2, 1, 2, 200, 200),
        (date(2024, 1, 1), 13, 2, 1, 0.5, 1, 0, 200),
    }
    assert collect_row_set(cohorts.cohort_retention(tables["shop_orders"])) == expected


def test_unified_order_lines_preserve_all_orders_and_orphaned_foreign_keys(tables):
    assert collect_row_set(
        unified_order_lines(tables),
        "id_order",
        "id_order_item",
        "product_variant_id",
        "id_product",
    ) == {
        *[
            (1, 1, 1, 1),
            (1, 2, 2, 2),
            (2, 3, 1, 1),
            (3, 4, 3, 3),
            (4, None, None, None),
        ],
        *[(5, 5, 1, 1), (6, 7, 2, 2), (7, 8, 1, 1), (7, 9, 77, None)],
    }
