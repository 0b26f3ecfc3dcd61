"""Monthly demand from two streams, order headers and order lines, which may arrive in either order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tallyard.functions.columns import sum_or_zero
from tallyard.functions.dates import month_start
from tallyard.operators.core.grain import has_status
from tallyard.operators.demand.forecast import DEMAND_STATUSES
from tallyard.streaming.job import StreamJob, deduplicate_map_side
from tallyard.streaming.keyed_log import KeyedLog
from tallyard.streaming.running_totals import RunningTotals


def _select_order_headers(events_df: DataFrame) -> DataFrame:
    return events_df.filter("is_header").select("order_id", "month")


def _select_order_lines(events_df: DataFrame) -> DataFrame:
    return events_df.filter("NOT is_header").select(
        "order_id", "product_variant_id", "quantity"
    )


def monthly_demand(
    orders_df: DataFrame, order_items_df: DataFrame, catalog_df: DataFrame, job_dir: str
) -> StreamJob:
    """Build a job that maintains ``line_count`` and ``units`` per product and month for variants in ``catalog_df``.

    A line is counted once both it and its header have arrived, however late. Without a watermark, a stream-stream
    join would keep every full row in state and send all lines of an order to one task. Instead, the state holds
    only IDs, deduplicated events are logged to Parquet, and each micro-batch is joined to the part of the log that
    covers its order IDs. These are batch joins, so a heavily skewed order can be split across tasks.
    """
    spark = orders_df.sparkSession
    headers_df = orders_df.filter(
        has_status(DEMAND_STATUSES) & isnotnull("placed_at")
    ).select(
        lit(True).alias("is_header"),
        "id",
        col("id").alias("order_id"),
        month_start("placed_at").alias("month"),
    )
    lines_df = order_items_df.selectExpr(
        "false AS is_header", "id", "order_id", "product_variant_id", "quantity"
    )
    combined_df = deduplicate_map_side(headers_df, "id").unionByName(
        deduplicate_map_side(lines_df, "id"), allowMissingColumns=True
    )
    events_df = combined_df.dropDuplicates(["is_header", "id"]).drop("id")

    def aggregate_demand(matched_df: DataFrame) -> DataFrame:
        return (
            matched_df.groupBy("product_variant_id", "month")
            .agg(count("*").alias("lines"), F.sum("quantity").alias("quantity"))
            .join(catalog_df, "product_variant_id")
            .groupBy("product_id", "month")
            .agg(
                F.sum("lines").alias("line_count"),
                sum_or_zero("quantity").alias("units"),
            )
        )

    event_log = KeyedLog(spark, f"{job_dir}/arrivals", events_df.schema, "order_id")
    totals = RunningTotals(
        spark,
        f"{job_dir}/table",
        aggregate_demand(events_df).schema,
        ["product_id", "month"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = event_log.add(batch_df, batch_id)
        matched_df = _select_order_lines(new_df).join(
            _select_order_headers(new_df), "order_id"
        )
        if batch_id > 0:
            history_df = event_log.earlier(batch_id, around=new_df)
            for incoming_df, buffered_df in (
                (_select_order_lines(new_df), _select_order_headers(history_df)),
                (_select_order_headers(new_df), _select_order_lines(history_df)),
            ):
                matched_df = matched_df.unionByName(
                    incoming_df.join(buffered_df, "order_id")
                )
        totals.add(aggregate_demand(matched_df), batch_id)

    return StreamJob(
        spark, job_dir, events_df.writeStream.foreachBatch(process_batch), totals.read
    )
