"""Customer analytics jobs: revenue, category diversity, rankings, retention and segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyard.operators.commerce import cohorts, loyalty, returns, segments
from tallyard.operators.commerce.loyalty import LIST_LENGTH, MIN_CATEGORIES
from tallyard.sources.retail import RetailTables
from tallyard.sources.scratch import materialize


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, average ticket and category diversity per paying customer, highest ticket first."""
    return loyalty.customer_metrics(RetailTables(spark, data_dir)).orderBy(
        desc("average_ticket"), "customer_id"
    )


def elite_customers(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` customers by average ticket, with their names.

    Only customers who bought from at least ``min_categories`` categories qualify.
    """
    return loyalty.elite_customers(RetailTables(spark, data_dir), min_categories, k)


def elite_top_category(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = MIN_CATEGORIES,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the category with the most units sold to elite customers."""
    return loyalty.elite_top_category(RetailTables(spark, data_dir), min_categories, k)


def loyal_customers_history(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2020,
    last_year: int = 2026,
    min_categories: int = MIN_CATEGORIES,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return year-end snapshots of the loyal customer ranking, showing new entries and rank changes."""
    return loyalty.loyal_customers_history(
        RetailTables(spark, data_dir), first_year, last_year, min_categories, k
    )


def customer_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's paid revenue net of completed refunds."""
    return returns.customer_net_revenue(RetailTables(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue per cohort, grouping customers by the month of their first paid order."""
    return cohorts.cohort_retention(RetailTables(spark, data_dir)["shop_orders"])


def customer_segments(
    spark: SparkSession, data_dir: str, segment_count: int = 5
) -> DataFrame:
    """Cluster all paying customers by order count, average ticket and category diversity."""
    metrics_df = loyalty.lenient_customer_metrics(RetailTables(spark, data_dir)).drop(
        "paid_revenue"
    )
    return segments.with_segments(
        materialize(metrics_df, "customer-metrics"), segments=segment_count
    )
