"""Edge-case tests for customer and sales metrics, with hand-computed expected values."""

from datetime import date
from decimal import Decimal

from tallyard.operators.commerce import loyalty, weekdays
from tallyard.operators.modeling.calendars import dim_date
from tests.support import collect_rows, create_source_tables, table


def make_order(order_id: int, total: int | None, **overrides) -> dict:
    return {
        "id": order_id,
        "customer_id": 1,
        "status": "paid",
        "total": total,
        **overrides,
    }


def test_join_fanout_and_duplicate_orders_do_not_inflate_revenue(spark):
    tables = create_source_tables(
        spark,
        shop_orders=[
            make_order(1, 100),
            make_order(1, 100),
            make_order(2, 50),
            make_order(3, None),
            make_order(4, 999, status="cancelled"),
        ],
        order_items=[
            {"id": n, "order_id": 1, "product_variant_id": n} for n in (1, 2, 3)
        ],
        product_variants=[{"id": n, "product_id": n} for n in (1, 2, 3)],
        products=[
            {"id": 1, "category_id": 1},
            {"id": 2, "category_id": 2},
            {"id": 3, "category_id": 99},
        ],
        categories=[{"id": 1, "name": "ropes"}, {"id": 2, "name": "ropes"}],
    )
    assert collect_rows(loyalty.customer_metrics(tables)) == [
        (1, 3, Decimal(150), 50.0, 2)
    ]
    assert collect_rows(
        loyalty.customer_metrics(tables, by="category_name"), "category_diversity"
    ) == [(1,)]
    assert collect_rows(
        loyalty.lenient_customer_metrics(tables), "category_diversity"
    ) == [(3,)]


def test_customers_rank_by_exact_average_order_value_then_id_with_nulls_last(spark):
    metrics_df = table(
        spark,
        "customer_id bigint, paid_revenue decimal(28,2), paid_orders bigint, category_diversity bigint",
        [
            (1, None, 1, 13),
            (2, "0.30", 3, 13),
            (3, "0.10", 1, 13),
            (4, "1000000000000000.01", 1_000_000_000, 13),
            (5, "999999999000000.01", 999_999_999, 13),
            (6, "-0.10", 3, 13),
            (7, "9999999.00", 1, 12),
        ],
    )
    assert collect_rows(loyalty.select_top_customers(metrics_df), "customer_id") == [
        (5,),
        (4,),
        (2,),
        (3,),
        (6,),
        (1,),
    ]


def test_weekday_average_includes_days_without_sales(spark):
    orders = [
        make_order(1, 100, channel="pos", placed_at="2024-01-01T09:00:00"),
        make_order(2, None, channel="pos", placed_at="2024-01-02T09:00:00"),
        make_order(3, 999, channel="ecommerce", placed_at="2024-01-08T09:00:00"),
    ]
    averages = collect_rows(
        weekdays.weekday_sales(
            create_source_tables(spark, shop_orders=orders)["shop_orders"]
        )
    )
    assert averages[0] == (2, "Terça-feira", 1, 0, 0)
    assert [row[2:] for row in averages[1:-1]] == [(1, 1, 0)] * 5
    assert averages[-1] == (1, "Segunda-feira", 2, 1, 50)


def test_dim_date_uses_calendar_year_and_iso_week(spark):
    days = collect_rows(dim_date(spark))
    assert (len(days), days[0][0], days[-1][0]) == (
        2922,
        date(2020, 1, 1),
        date(2027, 12, 31),
    )
    assert days[368][1:] == (
        20210103,
        2021,
        3,
        3,
        7,
        "domingo",
        53,
        1,
        "2021-01",
        "Janeiro",
        1,
        "Q1",
        1,
        "T1",
        True,
    )
