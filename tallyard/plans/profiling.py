"""Jobs that profile the raw source tables, including duplicates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyard.operators.core.joins import union_all
from tallyard.operators.quality import order_review, outliers, profiling
from tallyard.operators.quality.export_audit import export_path
from tallyard.operators.quality.order_review import CODED_COLUMNS, OUTLIER_COLUMNS
from tallyard.session import map_concurrently
from tallyard.sources.csv_export import export_csv
from tallyard.sources.retail import RetailTables
from tallyard.sources.scratch import scratch_path

EXPECTED_ROWS = {
    "shop_orders": 100_000,
    "customers": 5_000,
    "locations": 12,
    "employees": 60,
}


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailTables(spark, data_dir)["shop_orders"]


def source_summary(
    spark: SparkSession, data_dir: str, expected_rows: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Summarize each source table in one row: actual and expected row counts, duplicate keys and nulls."""
    return profiling.source_summary(RetailTables(spark, data_dir), expected_rows)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each source column that contains nulls."""
    return union_all(
        profiling.null_profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in RetailTables(spark, data_dir).items()
    )


def orders_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders: row count, creation date range, and minimum, maximum and mean total."""
    orders_df = _orders(spark, data_dir)
    return profiling.summarize(
        orders_df,
        profiling.size_aggregates(orders_df, "created_at"),
        profiling.amount_aggregates("total"),
    )


def orders_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a one-row data quality summary for orders and write the detail tables to ``output_dir`` as CSV."""
    report = order_review.review_orders(_orders(spark, data_dir))
    output_dir = output_dir or scratch_path(spark, "order-review")
    paths = {name: export_path(output_dir, name) for name in report.details}
    map_concurrently(
        spark, lambda name: export_csv(report.details[name], paths[name]), paths
    )
    return report.summary


def order_total_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, IQR bounds and outlier count for order totals."""
    return outliers.iqr_summary(_orders(spark, data_dir), "total")


def order_total_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total is outside the IQR bounds, for review."""
    return outliers.iqr_outliers(
        _orders(spark, data_dir).select(*OUTLIER_COLUMNS), "total"
    )


def extreme_order_outliers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` smallest and ``n`` largest outliers by order total."""
    outliers_df = outliers.extreme_outliers(_orders(spark, data_dir), "total", "id", n)
    return outliers_df.select("side", "position", *OUTLIER_COLUMNS)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR bounds for order totals, overall and per year of sale."""
    bounds_df = outliers.approximate_fences_by_year(
        _orders(spark, data_dir), "total", "placed_at"
    )
    bound_cols = (
        col(name).cast("decimal(22,3)") for name in ("lower_fence", "upper_fence")
    )
    return bounds_df.select("scope", "value_count", "q1", "q3", *bound_cols, "outliers")


def salesperson_nulls_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with and without a salesperson per channel to distinguish expected nulls from data errors."""
    return order_review.salesperson_null_counts(_orders(spark, data_dir))


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct order channels and statuses to reveal unexpected spellings."""
    return profiling.value_domains(_orders(spark, data_dir), CODED_COLUMNS)
