"""Streaming jobs over order headers. Each order is counted exactly once, even if it is duplicated or arrives late."""

import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    to_date,
    when,
)

from tallyard.functions import order_rules
from tallyard.functions.columns import sum_or_zero
from tallyard.functions.money import rounded_mean
from tallyard.operators.core.grain import PAID, distinct_orders, has_status
from tallyard.operators.modeling.star_schema import order_facts
from tallyard.operators.quality.outliers import Fences, exact_fences
from tallyard.sources import files
from tallyard.sources.retail import AUDIT_COLUMNS
from tallyard.sources.scratch import materialize, temporary_table
from tallyard.sources.stored_table import StoredTable
from tallyard.streaming.job import (
    StreamJob,
    deduplicate_map_side,
    write_batch_idempotently,
)
from tallyard.streaming.keyed_log import KeyedLog
from tallyard.streaming.running_totals import RunningTotals


def _deduplicate_by_key(df: DataFrame, key: str = "id") -> DataFrame:
    return deduplicate_map_side(df, key).dropDuplicates([key])


def _build_totals_job(
    df: DataFrame,
    job_dir: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    latest: Sequence[str] = (),
) -> StreamJob:
    totals = RunningTotals(
        df.sparkSession, f"{job_dir}/table", aggregate_fn(df).schema, keys, latest
    )
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: totals.add(aggregate_fn(batch_df), batch_id)
    )
    return StreamJob(df.sparkSession, job_dir, writer, totals.read)


def fact_orders(orders_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that appends each order to the fact table. The file sink's metadata log hides uncommitted files."""
    spark = orders_df.sparkSession
    table_path = f"{job_dir}/table"
    facts_df = _deduplicate_by_key(order_facts(orders_df), "order_id")
    writer = facts_df.writeStream.format("parquet").option("path", table_path)
    return StreamJob(
        spark,
        job_dir,
        writer,
        lambda: spark.read.schema(facts_df.schema).parquet(table_path),
    )


def daily_sales(orders_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that totals orders and sales per day and channel. Late orders update the day they were placed."""

    def aggregate_sales(batch_df: DataFrame) -> DataFrame:
        flagged_df = batch_df.withColumn("is_paid", has_status(PAID))
        return flagged_df.groupBy(
            to_date("placed_at").alias("sales_date"), "channel"
        ).agg(
            count("*").alias("order_count"),
            sum_or_zero("total").alias("sales_total"),
            count_if("is_paid").alias("paid_orders"),
            sum_or_zero("IF(is_paid, total, NULL)").alias("paid_revenue"),
        )

    valid_df = orders_df.dropna(subset=["placed_at", "channel"]).select(
        "id", "placed_at", "channel", "status", "total"
    )
    return _build_totals_job(
        _deduplicate_by_key(valid_df),
        job_dir,
        aggregate_sales,
        ["sales_date", "channel"],
    )


def customer_ticket(orders_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that maintains each customer's paid order count, revenue, average ticket and latest sale time."""

    def aggregate_by_customer(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("customer_id").agg(
            count("*").alias("paid_orders"),
            sum_or_zero("total").alias("paid_revenue"),
            F.max("placed_at").alias("last_placed_at"),
        )

    paid_df = orders_df.filter(has_status(PAID) & isnotnull("customer_id")).select(
        "id", "customer_id", "total", "placed_at"
    )
    job = _build_totals_job(
        _deduplicate_by_key(paid_df),
        job_dir,
        aggregate_by_customer,
        ["customer_id"],
        latest=["last_placed_at"],
    )
    average_ticket = rounded_mean("paid_revenue", "paid_orders").alias("average_ticket")
    columns = [
        "customer_id",
        "paid_orders",
        "paid_revenue",
        average_ticket,
        "last_placed_at",
    ]
    return replace(job, result=lambda: job.result().select(*columns))


def find_rule_violations(
    orders_df: DataFrame, customers_df: DataFrame, fences: Fences
) -> DataFrame:
    """Return one row per order and violated rule, with columns ``order_id``, ``rule`` and ``total``."""
    rules = {
        "outlier": fences.is_outside("total"),
        "total_mismatch": order_rules.total_mismatch(),
        "negative_amount": order_rules.negative_amount(),
        "discount_above_subtotal": order_rules.discount_above_subtotal(),
        "updated_before_created": order_rules.updated_before_created(),
        "unknown_customer": isnull("known"),
    }
    return (
        orders_df.select(
            "id", "customer_id", *order_rules.HEADER_AMOUNTS, *AUDIT_COLUMNS
        )
        .distinct()
        .join(
            customers_df.selectExpr("id AS customer_id", "true AS known"),
            "customer_id",
            "left",
        )
        .withColumn(
            "rule",
            explode(
                array(*(when(is_violated, name) for name, is_violated in rules.items()))
            ),
        )
        .selectExpr("id AS order_id", "rule", "total")
        .filter("rule IS NOT NULL")
    )


def load_or_compute_fences(historical_orders_df: DataFrame, job_dir: str) -> Fences:
    """Return a stream's outlier fences. They are computed and saved on the first run, then reused unchanged."""
    spark = historical_orders_df.sparkSession
    path = f"{job_dir}/fences.json"
    if not files.exists(spark, path):
        totals_df = materialize(
            distinct_orders(historical_orders_df, "total", statuses=None).select(
                "total"
            ),
            "totals",
        )
        files.create_text(
            spark, path, json.dumps(vars(exact_fences(totals_df, "total")), default=str)
        )
    return Fences(
        **{
            name: value and Decimal(value)
            for name, value in json.loads(files.read_text(spark, path)).items()
        }
    )


def order_alerts(
    orders_df: DataFrame, customers_df: DataFrame, fences: Fences, job_dir: str
) -> StreamJob:
    """Build a job that appends an alert for each rule that an incoming order violates.

    Few orders trigger alerts, so alerts are deduplicated against a log instead of keeping order IDs in state.
    """
    schema = find_rule_violations(orders_df, customers_df, fences).schema
    table = StoredTable(orders_df.sparkSession, f"{job_dir}/table")
    table.create(schema)
    alert_log = KeyedLog(
        orders_df.sparkSession, f"{job_dir}/raised", schema, "order_id"
    )

    def write_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(
            find_rule_violations(batch_df, customers_df, fences), "alerts"
        ) as alerts_df:
            new_alerts_df = alerts_df.join(
                alert_log.earlier(batch_id, around=alerts_df),
                ["order_id", "rule"],
                "left_anti",
            )
            write_batch_idempotently(
                table, alert_log.add(new_alerts_df, batch_id), batch_id
            )

    return StreamJob(
        orders_df.sparkSession,
        job_dir,
        orders_df.writeStream.foreachBatch(write_new_alerts),
        table.read,
    )
