"""Sales net of returns. Returns are pre-aggregated per order or line to avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyard.functions.columns import sum_or_zero
from tallyard.functions.money import AMOUNT_SUM
from tallyard.operators.core.grain import (
    customer_orders,
    distinct_lines,
    distinct_orders,
    has_status,
    variant_catalog,
)
from tallyard.operators.core.joins import skew_join_aggregate
from tallyard.sources.retail import Tables

COMPLETED = ("completed",)
UNITS = "decimal(22,3)"


def customer_net_revenue(tables: Tables) -> DataFrame:
    """Compute paid order revenue net of completed refunds for every customer in the customer table."""
    refunds = (
        tables["order_returns"]
        .filter(has_status(COMPLETED))
        .select("id", "order_id", "total_refund_amount")
        .distinct()
        .groupBy("order_id")
        .agg(count("*").alias("returns"), F.sum("total_refund_amount").alias("refund"))
    )
    customer_totals = (
        customer_orders(tables["shop_orders"], "total")
        .join(refunds, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("paid_orders"),
            F.sum("total").alias("paid_revenue"),
            F.sum("returns").alias("completed_returns"),
            F.sum("refund").cast(AMOUNT_SUM).alias("refunds"),
        )
    )
    return (
        tables["customers"]
        .selectExpr("id AS customer_id")
        .join(customer_totals, "customer_id", "left")
        .fillna(0)
        .withColumn("net_revenue", expr("paid_revenue - refunds").cast(AMOUNT_SUM))
    )


def product_return_rates(tables: Tables) -> DataFrame:
    """Compute the return rate and units sold, returned and exchanged per product.

    Each returned item is attributed to the product on its original order line.
    """
    completed_returns = (
        tables["order_returns"]
        .filter(has_status(COMPLETED))
        .selectExpr("id AS return_id")
        .distinct()
    )
    return_items = (
        tables["return_items"]
        .select("id", "return_id", "order_item_id", "quantity", "action")
        .distinct()
    )
    returns_by_line = (
        skew_join_aggregate(return_items, completed_returns, "return_id", "left_semi")
        .groupBy("order_item_id")
        .agg(
            F.sum("quantity").alias("returned"),
            expr("sum(IF(action = 'exchange', quantity, 0)) AS exchanged"),
        )
    )
    lines = distinct_lines(tables["order_items"], "quantity")
    return (
        skew_join_aggregate(
            lines, distinct_orders(tables["shop_orders"]), "order_id", "left_semi"
        )
        .join(returns_by_line, "order_item_id", "left")
        .groupBy("product_variant_id")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("quantity", "returned", "exchanged")
            )
        )
        .join(variant_catalog(tables), "product_variant_id")
        .groupBy("product_id")
        .agg(
            sum_or_zero("quantity").alias("sold_units"),
            sum_or_zero("returned").cast(UNITS).alias("returned_units"),
            sum_or_zero("exchanged").cast(UNITS).alias("exchanged_units"),
        )
        .withColumn(
            "return_rate",
            expr("IF(sold_units > 0, double(returned_units) / sold_units, NULL)"),
        )
    )
