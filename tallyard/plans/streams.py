"""Streaming jobs that process all available source data and return the updated output table.

Reusing a ``state_dir`` resumes a job from its checkpoint. Without one, the job starts with empty state in scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.functions.dates import start_of_day
from tallyard.operators.affinity.purchases import find_product_id
from tallyard.operators.core.grain import variant_catalog
from tallyard.plans.defaults import FEATURED_PRODUCT, FIRST_TEST_DAY
from tallyard.sources.retail import RetailTables
from tallyard.sources.scratch import scratch_path
from tallyard.streaming import demand, orders, similarity
from tallyard.streaming.job import read_table_stream


def _folder(spark: SparkSession, state_dir: str | None) -> str:
    return state_dir or scratch_path(spark, "stream")


def stream_fact_orders(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Load incoming orders into the order fact table exactly once."""
    return orders.fact_orders(
        read_table_stream(spark, data_dir, "shop_orders"), _folder(spark, state_dir)
    ).catch_up()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily sales per channel, correcting past days for late-arriving orders."""
    return orders.daily_sales(
        read_table_stream(spark, data_dir, "shop_orders"), _folder(spark, state_dir)
    ).catch_up()


def stream_customer_ticket(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's paid revenue and average ticket."""
    return orders.customer_ticket(
        read_table_stream(spark, data_dir, "shop_orders"), _folder(spark, state_dir)
    ).catch_up()


def stream_order_alerts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    fences_before: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Emit alerts for incoming orders that are outliers or violate an amount, customer or timestamp rule."""
    tables = RetailTables(spark, data_dir)
    state_path = _folder(spark, state_dir)
    fences = orders.load_or_compute_fences(
        tables["shop_orders"].filter(col("placed_at") < start_of_day(fences_before)),
        state_path,
    )
    return orders.order_alerts(
        read_table_stream(spark, data_dir, "shop_orders"),
        tables["customers"],
        fences,
        state_path,
    ).catch_up()


def stream_monthly_demand(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Join the order header and line streams and incrementally update monthly units per active product."""
    headers, lines = (
        read_table_stream(spark, data_dir, table)
        for table in ("shop_orders", "order_items")
    )
    catalog = variant_catalog(RetailTables(spark, data_dir), active_only=True)
    return demand.monthly_demand(
        headers, lines, catalog, _folder(spark, state_dir)
    ).catch_up()


def stream_product_similarity(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    product_name: str = FEATURED_PRODUCT,
) -> DataFrame:
    """Incrementally update each product's similarity to the target product as order lines arrive."""
    tables = RetailTables(spark, data_dir)
    target_product_id = find_product_id(tables["products"], product_name)
    lines = read_table_stream(spark, data_dir, "order_items")
    return similarity.product_similarity(
        lines, tables, target_product_id, _folder(spark, state_dir)
    ).catch_up()
