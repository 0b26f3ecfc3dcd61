"""Data quality review of the orders table, and reconciliation of order headers with line items."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from tallyard.functions import order_rules
from tallyard.functions.money import exceeds_tolerance
from tallyard.functions.order_rules import HEADER_AMOUNTS, HEADER_TIMES
from tallyard.operators.core.grain import distinct_orders
from tallyard.operators.quality import outliers, profiling
from tallyard.sources.scratch import materialize

OUTLIER_COLUMNS = ("id", "order_number", *HEADER_AMOUNTS)
CODED_COLUMNS = ("channel", "status")


@dataclass(frozen=True)
class OrderReview:
    """A single-row ``summary`` and the supporting ``details`` DataFrames, keyed by name."""

    summary: DataFrame
    details: dict[str, DataFrame]


def amount_quality_aggregates() -> profiling.Aggregates:
    """Return aggregates that count inconsistent or negative header amounts."""
    return {
        "total_mismatches": count_if(order_rules.total_mismatch()),
        "total_above_subtotal": count_if(order_rules.total_above_subtotal()),
        "discount_above_subtotal": count_if(order_rules.discount_above_subtotal()),
        "negative_cells": sum(count_if(col(column) < 0) for column in HEADER_AMOUNTS),
    }


def timestamp_quality_aggregates() -> profiling.Aggregates:
    """Return aggregates that count null timestamps and orders updated before they were created."""
    return {
        **profiling.null_aggregates({"missing_timestamps": HEADER_TIMES}),
        "updated_before_created": count_if(order_rules.updated_before_created()),
    }


def salesperson_null_counts(orders_df: DataFrame) -> DataFrame:
    """Count orders with and without a salesperson per channel. Nulls are expected online, but not in stores."""
    return profiling.null_crosstab(orders_df, "channel", "salesperson_id").toDF(
        "channel", "with_salesperson", "without_salesperson"
    )


def review_orders(orders_df: DataFrame) -> OrderReview:
    """Profile the raw orders, including duplicates. No rows are removed or corrected."""
    fences = outliers.exact_fences(orders_df, "total")
    key_sets = {
        "repeated_ids": ["id"],
        "repeated_numbers": ["order_number"],
        "repeated_rows": orders_df.columns,
    }
    profile_aggs = outliers.outlier_aggregates(
        fences, "total"
    ) | profiling.null_aggregates({"null_cells": orders_df.columns})
    violation_aggs = amount_quality_aggregates() | timestamp_quality_aggregates()
    summary_df = profiling.summarize(
        orders_df,
        profiling.column_null_aggregates(orders_df),
        profile_aggs,
        violation_aggs,
    )
    summary_df = materialize(
        profiling.with_duplicate_counts(summary_df, orders_df, key_sets), "summary"
    )
    details = {
        "nulls_per_column": profiling.null_profile_from_summary(summary_df),
        "salesperson_gaps": salesperson_null_counts(orders_df),
        "extreme_outliers": outliers.extreme_outliers(
            orders_df.select(*OUTLIER_COLUMNS), "total", "id", fences=fences
        ),
        "value_domains": profiling.value_domains(orders_df, CODED_COLUMNS),
    }
    return OrderReview(
        summary_df.select("row_count", *profile_aggs, *key_sets, *violation_aggs),
        details,
    )


def unreconciled_orders(orders_df: DataFrame, order_items_df: DataFrame) -> DataFrame:
    """Return orders whose header and line items do not reconcile, each with the first matching ``problem``."""
    line_totals_df = (
        order_items_df.filter("order_id IS NOT NULL")
        .select("id", "order_id", "line_total")
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count("line_total").alias("priced_lines"),
            F.sum("line_total").alias("lines_total"),
        )
    )
    headers_df = distinct_orders(orders_df, "subtotal", statuses=None).withColumn(
        "has_header", lit(True)
    )
    problem = (
        when(isnull("has_header"), "no_header")
        .when(isnull("line_count"), "no_lines")
        .when(expr("subtotal IS NULL OR priced_lines < line_count"), "null_amount")
        .when(exceeds_tolerance("subtotal", "lines_total"), "mismatch")
    )
    return (
        headers_df.join(line_totals_df, "order_id", "full")
        .select(
            "order_id",
            problem.alias("problem"),
            "subtotal",
            "line_count",
            "lines_total",
        )
        .fillna(0, ["line_count"])
        .filter("problem IS NOT NULL")
    )
