"""Jobs that build the dashboard's gold tables, individually from raw sources or as a complete cleaned layer.

Tables are validated before they are returned. A failed check raises ``DataQualityError``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyard.operators.affinity import recommendations
from tallyard.operators.affinity.purchases import purchase_pairs
from tallyard.operators.commerce import loyalty
from tallyard.operators.ingest.incremental import insert_missing
from tallyard.operators.modeling import gold_rules, star_schema
from tallyard.operators.modeling.calendars import (
    REPORTING_PERIOD,
    Period,
    extend_reporting_calendar,
)
from tallyard.operators.modeling.gold_export import (
    export_gold_layer,
    release_gold_layer,
)
from tallyard.operators.modeling.gold_figures import (
    RELEASE_METRICS_SCHEMA,
    compute_release_metrics,
)
from tallyard.operators.modeling.gold_layer import gold_layer
from tallyard.operators.modeling.gold_rules import GOLD_KEYS
from tallyard.operators.quality import checks
from tallyard.plans.defaults import FEATURED_PRODUCT
from tallyard.sources.retail import RetailTables
from tallyard.sources.scratch import materialize, scratch_path
from tallyard.sources.stored_table import StoredTable


def _validate_table(df: DataFrame, name: str, *extra_checks: DataFrame) -> DataFrame:
    checks.enforce(checks.check_key(df, name, GOLD_KEYS[name]), *extra_checks)
    return df


def gold_layer_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    product_name: str = FEATURED_PRODUCT,
) -> DataFrame:
    """Build all twelve tables from the valid rows, validate them, export them as CSV and verify the exports."""
    with gold_layer(spark, RetailTables(spark, data_dir), product_name) as layer:
        return export_gold_layer(
            spark, layer, output_dir or scratch_path(spark, "gold")
        )


def gold_release_figures(
    spark: SparkSession, data_dir: str, product_name: str = FEATURED_PRODUCT
) -> DataFrame:
    """Compute the gold layer's row counts, KPIs and rankings, to be saved and approved before a release."""
    with gold_layer(spark, RetailTables(spark, data_dir), product_name) as layer:
        return materialize(
            compute_release_metrics(layer.tables, layer.metrics), "figures"
        )


def gold_release(
    spark: SparkSession,
    data_dir: str,
    expected_figures: str,
    output_dir: str,
    product_name: str = FEATURED_PRODUCT,
) -> DataFrame:
    """Build the gold layer and export it only if its metrics match the Parquet table at ``expected_figures``."""
    expected_df = spark.read.parquet(expected_figures).to(
        StructType.fromDDL(RELEASE_METRICS_SCHEMA)
    )
    with gold_layer(spark, RetailTables(spark, data_dir), product_name) as layer:
        return release_gold_layer(spark, layer, expected_df, output_dir)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return _validate_table(
        star_schema.dim_customer(RetailTables(spark, data_dir)), "dim_customer"
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per variant, with product, category and brand attributes."""
    tables = RetailTables(spark, data_dir)
    df = star_schema.dim_product(tables)
    return _validate_table(df, "dim_product", *gold_rules.product_checks(df, tables))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, covering stores and warehouses."""
    return _validate_table(
        star_schema.dim_location(RetailTables(spark, data_dir)), "dim_location"
    )


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee dimension, including former employees."""
    return _validate_table(
        star_schema.dim_employee(RetailTables(spark, data_dir)), "dim_employee"
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table: one row per order regardless of status, with a date key for the sale date."""
    tables = RetailTables(spark, data_dir)
    df = materialize(star_schema.fact_orders(tables), "fact_orders")
    return _validate_table(df, "fact_orders", *gold_rules.order_checks(df, tables))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table, excluding order header amounts."""
    df = materialize(
        star_schema.fact_order_items(RetailTables(spark, data_dir)), "fact_order_items"
    )
    return _validate_table(df, "fact_order_items", *gold_rules.order_item_checks(df))


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the return fact table: one row per return."""
    df = materialize(
        star_schema.fact_returns(RetailTables(spark, data_dir)), "fact_returns"
    )
    return _validate_table(df, "fact_returns")


def fact_return_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the return line fact table: one row per returned or exchanged item."""
    df = materialize(
        star_schema.fact_return_items(RetailTables(spark, data_dir)),
        "fact_return_items",
    )
    return _validate_table(df, "fact_return_items")


def aux_loyal_customers(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = loyalty.MIN_CATEGORIES,
    k: int = loyalty.LIST_LENGTH,
) -> DataFrame:
    """Return the dashboard's top ``k`` loyal customers with all their metrics and attributes."""
    tables = RetailTables(spark, data_dir)
    metrics_df = materialize(
        loyalty.lenient_customer_metrics(tables), "customer-metrics"
    )
    checks.enforce(*gold_rules.customer_metric_checks(metrics_df, tables))
    return loyalty.loyal_customers(
        tables, loyalty.select_top_customers(metrics_df, min_categories, k)
    )


def aux_loyal_categories(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = loyalty.MIN_CATEGORIES,
    k: int = loyalty.LIST_LENGTH,
) -> DataFrame:
    """Return all categories purchased by the top ``k`` loyal customers, ranked by units."""
    tables = RetailTables(spark, data_dir)
    top_customers_df = loyalty.select_top_customers(
        loyalty.lenient_customer_metrics(tables), min_categories, k
    )
    return loyalty.loyal_categories(tables, top_customers_df)


def aux_recommendations(
    spark: SparkSession,
    data_dir: str,
    product_name: str = FEATURED_PRODUCT,
    k: int = recommendations.DEFAULT_TOP_K,
) -> DataFrame:
    """Build dashboard recommendations for one product. Fails if the product is unknown, ambiguous or has no sales."""
    tables = RetailTables(spark, data_dir)
    purchases_df = materialize(purchase_pairs(tables), "purchases")
    df = materialize(
        recommendations.product_recommendations(
            purchases_df, tables["products"], product_name, k
        )
    )
    checks.enforce(*gold_rules.recommendation_checks(df, k))
    return df


def extend_calendar(
    spark: SparkSession,
    table_dir: str,
    first_day: date = REPORTING_PERIOD.first_day,
    last_day: date = REPORTING_PERIOD.last_day,
) -> DataFrame:
    """Create the stored reporting calendar or insert its missing dates, and return the table."""
    table = StoredTable(spark, table_dir)
    extend_reporting_calendar(table, Period(first_day, last_day))
    return table.read()


def load_new_orders(
    spark: SparkSession, data_dir: str, table_dir: str, load_batch: int
) -> DataFrame:
    """Insert new orders into the stored fact table, tagged with ``load_batch``, and return the table."""
    table = StoredTable(spark, table_dir)
    batch_df = star_schema.order_facts(RetailTables(spark, data_dir)["shop_orders"])
    insert_missing(
        table, batch_df.withColumn("load_batch", lit(load_batch)), ["order_id"]
    )
    return table.read()
