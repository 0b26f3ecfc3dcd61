"""Jobs that report sales by day, weekday, store, salesperson, category and brand, and net of returns."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.commerce import returns, sales, weekdays
from tallyard.operators.commerce.weekdays import STORE_CHANNEL
from tallyard.operators.modeling import wide_orders
from tallyard.sources.retail import RetailTables


def paid_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: paid orders, revenue, average order value and discount."""
    return sales.paid_kpis(RetailTables(spark, data_dir)["shop_orders"])


def unified_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize all orders with their lines, variants and products into one wide table, keeping all columns."""
    return wide_orders.unified_order_lines(RetailTables(spark, data_dir))


def daily_sales(
    spark: SparkSession, data_dir: str, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Aggregate store sales by day across all order statuses."""
    return weekdays.daily_sales(
        RetailTables(spark, data_dir)["shop_orders"], channel=channel
    )


def calendar_daily_sales(
    spark: SparkSession, data_dir: str, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Return paid store sales for every date in the reporting calendar, so charts include days with no sales."""
    return weekdays.sales_on_calendar(
        RetailTables(spark, data_dir)["shop_orders"], channel
    )


def weekday_sales(
    spark: SparkSession, data_dir: str, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Compute average daily store sales per weekday, lowest first, counting days without sales as 0."""
    return weekdays.weekday_sales(RetailTables(spark, data_dir)["shop_orders"], channel)


def weekday_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's weekdays by average paid sales, lowest first."""
    tables = RetailTables(spark, data_dir)
    return weekdays.weekday_sales_by_store(tables["shop_orders"], tables["locations"])


def sales_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid sales by month, channel and location, with all subtotals.

    Reports orders, buyers, revenue, discount and average order value.
    """
    return sales.dashboard_rollup(RetailTables(spark, data_dir))


def salesperson_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople by paid revenue within each year, including former employees."""
    return sales.salesperson_ranking(RetailTables(spark, data_dir))


def category_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly orders, units, line revenue and margin by category and brand."""
    return sales.category_brand_sales(RetailTables(spark, data_dir))


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up paid units, line revenue and buyers through the category hierarchy."""
    return sales.category_tree_rollup(RetailTables(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct paying customers in each category per month, per year and overall."""
    return sales.approximate_category_buyers(RetailTables(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate and units sold, returned and exchanged."""
    return returns.product_return_rates(RetailTables(spark, data_dir))
