"""Reconcile ingested payment and stock files against orders and forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from tallyard.functions.money import AMOUNT_SUM, exceeds_tolerance
from tallyard.operators.core.grain import PAID, distinct_orders, has_status
from tallyard.operators.core.joins import checked_join

PAYMENTS_SCHEMA = "id bigint, order_id bigint, amount decimal(18,2), status string"
STOCK_SCHEMA = "product_variant_id bigint, location_id bigint, quantity_on_hand decimal(18,3), updated_at timestamp_ntz"

SETTLED_STATUSES = ("settled",)
NOT_DUE_STATUSES = ("cancelled", "draft")


def find_payment_mismatches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders that do not reconcile with their settled payments, labelled with the first matching ``problem``.

    An order is 'unpaid' if its status is paid but it has no settled payments. Each payment with a null ``order_id``
    is reported separately with its ``payment_id``. A missing or unparseable amount makes the order's balance unknown.
    """
    settled_payments = (
        payments.filter(has_status(SETTLED_STATUSES))
        .distinct()
        .groupBy("order_id", expr("IF(order_id IS NULL, id, NULL) AS payment_id"))
        .agg(
            count("*").alias("payments"),
            count("amount").alias("amounts"),
            F.sum("amount").cast(AMOUNT_SUM).alias("settled_amount"),
        )
    )
    headers = distinct_orders(orders, "status", "total", statuses=None).withColumn(
        "has_header", lit(True)
    )
    mismatch_reason = (
        when(isnull("order_id"), "no_order_id")
        .when(isnull("has_header"), "unknown_order")
        .when(
            col("payments") == 0,
            when(has_status(PAID) & ~col("total").eqNullSafe(0), "unpaid"),
        )
        .when(has_status(NOT_DUE_STATUSES), "order_not_due")
        .when(expr("amounts < payments"), "unreadable_amount")
        .when(isnull("total"), "no_total")
        .when(
            exceeds_tolerance("settled_amount", "total"),
            expr("IF(settled_amount > total, 'overpaid', 'underpaid')"),
        )
    )
    # Exclude null order ids from the join to avoid skew: they would all hash to the same partition.
    return (
        settled_payments.filter("order_id IS NOT NULL")
        .join(headers, "order_id", "full")
        .unionByName(
            settled_payments.filter("order_id IS NULL"), allowMissingColumns=True
        )
        .fillna(0, ["payments", "settled_amount"])
        .select(
            "order_id",
            mismatch_reason.alias("problem"),
            "status",
            "total",
            "payments",
            "settled_amount",
            "payment_id",
        )
        .filter("problem IS NOT NULL")
    )


def stock_cover(forecast: DataFrame, stock: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return demand over the horizon, units on hand and units to order for each forecast product.

    Uses the latest stock count per variant and location. Negative counts are clamped to zero.
    """
    latest_stock = (
        stock.filter("quantity_on_hand IS NOT NULL")
        .groupBy("product_variant_id", "location_id")
        .agg(
            expr(
                "max(struct(updated_at, quantity_on_hand)).quantity_on_hand AS counted"
            )
        )
    )
    on_hand = (
        checked_join(latest_stock, catalog, "product_variant_id", "inner")
        .groupBy("product_id")
        .agg(expr("sum(greatest(counted, 0)) AS units_on_hand"))
    )
    return (
        forecast.groupBy("product_id")
        .agg(F.sum("predicted_units").alias("forecast_units"))
        .join(on_hand, "product_id", "left")
        .fillna(0)
        .withColumn(
            "units_to_order",
            expr("bigint(ceil(greatest(forecast_units - units_on_hand, 0)))"),
        )
    )
