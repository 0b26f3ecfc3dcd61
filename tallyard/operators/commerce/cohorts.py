"""Cohort analysis of customers by the month of their first paid order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, months_between

from tallyard.functions.columns import sum_or_zero
from tallyard.functions.dates import month_start
from tallyard.functions.money import AMOUNT_SUM
from tallyard.operators.core.grain import customer_orders


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Return the retention rate, order count and revenue for each cohort and active month.

    Orders are pre-aggregated to one row per customer and month, so the partition size of both windows is bounded
    by the number of months, regardless of how many orders a customer has.
    """
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        customer_orders(
            orders.filter("placed_at IS NOT NULL"),
            month_start("placed_at").alias("month"),
            "total",
        )
        .groupBy("customer_id", "month")
        .agg(count("*").alias("orders"), F.sum("total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            F.sum("orders").alias("paid_orders"),
            sum_or_zero("revenue").cast(AMOUNT_SUM).alias("paid_revenue"),
        )
        .withColumn("cohort_customers", first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_customers",
            "active_customers",
            expr("active_customers / cohort_customers AS retention"),
            "paid_orders",
            "paid_revenue",
            F.sum("paid_revenue").over(cohort_window).alias("cumulative_revenue"),
        )
    )
