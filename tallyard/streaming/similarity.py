"""Incrementally compute each product's similarity to a target product from a stream of order items."""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from tallyard.operators.affinity.purchases import PURCHASE_KEY, purchase_pairs
from tallyard.operators.affinity.similarity import cosine
from tallyard.sources.retail import Tables
from tallyard.sources.scratch import temporary_table
from tallyard.streaming.job import StreamJob
from tallyard.streaming.keyed_log import KeyedLog, filter_by_key_ranges
from tallyard.streaming.running_totals import RunningTotals

_PURCHASES_SCHEMA = "customer_id bigint, product_id bigint"
_COUNTS_SCHEMA = "product_id bigint, buyers bigint, shared_buyers bigint"


def product_similarity(
    order_items: DataFrame, tables: Tables, product_id: int | None, output_dir: str
) -> StreamJob:
    """Maintain buyer counts, shared buyer counts and cosine similarity for products co-purchased with ``product_id``.

    Each micro-batch looks up its customers' purchase history once and appends new purchases to the log. A customer
    counts as a shared buyer in the batch containing the later of their two purchases. Only the counts are stored;
    cosine similarity is computed on read, because one new buyer of the target would otherwise update every row.
    """
    spark = order_items.sparkSession
    is_target = col("product_id") == lit(product_id)
    purchase_log = KeyedLog(
        spark,
        f"{output_dir}/purchases",
        StructType.fromDDL(_PURCHASES_SCHEMA),
        "customer_id",
    )
    totals = RunningTotals(
        spark, f"{output_dir}/table", StructType.fromDDL(_COUNTS_SCHEMA), ["product_id"]
    )

    def compute_count_deltas(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        purchases = existing_df.withColumn("is_new", lit(False)).unionByName(
            new_df.withColumn("is_new", lit(True))
        )
        target_buyers = purchases.filter(is_target).selectExpr(
            "customer_id", "is_new AS joined_now"
        )
        return (
            purchases.join(target_buyers, "customer_id", "left")
            .filter("is_new OR joined_now")
            .groupBy("product_id")
            .agg(
                count_if("is_new").alias("buyers"),
                count("joined_now").alias("shared_buyers"),
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = filter_by_key_ranges(
            tables["shop_orders"], batch_df.selectExpr("order_id AS id"), "id"
        )
        with temporary_table(
            purchase_pairs(
                ChainMap({"order_items": batch_df, "shop_orders": orders}, tables)
            )
        ) as incoming_df:
            history = purchase_log.earlier(batch_id, around=incoming_df).join(
                incoming_df, "customer_id", "left_semi"
            )
            with temporary_table(history) as existing_df:
                totals.add(
                    compute_count_deltas(
                        existing_df,
                        purchase_log.add(
                            incoming_df.join(existing_df, PURCHASE_KEY, "left_anti"),
                            batch_id,
                        ),
                    ),
                    batch_id,
                )

    def read_similarities() -> DataFrame:
        counts = totals.read()
        return (
            counts.filter(~is_target & (col("shared_buyers") > 0))
            .withColumn(
                "other_buyers", counts.filter(is_target).select("buyers").scalar()
            )
            .select("product_id", "buyers", "shared_buyers", cosine())
        )

    return StreamJob(
        spark,
        output_dir,
        order_items.writeStream.foreachBatch(process_batch),
        read_similarities,
    )
