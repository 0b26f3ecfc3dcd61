"""Product similarity that counts only customers who bought both products within a time window.

Purchases are binned into blocks of ``max_days`` + 1 days. Two purchases in the same block always qualify, and any
other qualifying pair spans adjacent blocks, which avoids a self-join over a customer's full history.
Repeat purchases within a block are aggregated to one row with the first and last day. Large blocks are split into
tiles, and each tile pair can be processed independently. A product maps to the same tile in all of a customer's
blocks, so duplicate product pairs are co-located and can be deduplicated without another shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, greatest, least

from tallyard.operators.affinity.cooccurrence import (
    PAIR_COLUMNS,
    wide_baskets,
    with_tiles,
)
from tallyard.operators.affinity.purchases import PURCHASE_KEY, buyer_counts
from tallyard.operators.affinity.similarity import cosine
from tallyard.operators.core.joins import skew_join_aggregate
from tallyard.session import shuffle_partitions
from tallyard.sources.scratch import materialize

# Skip pairs the customer also bought together in an earlier block, since they were already counted there.
_NEWLY_CLOSE = """
    IF(gap = 0,
       a.product_id < b.product_id AND bit_count(a.recent & b.recent) = 1,
       a.recent & b.recent = 0 AND datediff(b.first_day, a.last_day) <= {max_days})"""


def _blocks(purchase_days: DataFrame, block_days: int) -> DataFrame:
    """Aggregate by customer, product and block. ``recent`` is a bitmask of purchases in the last 63 blocks."""
    window_spec = "PARTITION BY customer_id, product_id ORDER BY block"
    return (
        purchase_days.groupBy(
            *PURCHASE_KEY, expr(f"int(floor(unix_date(day) / {block_days})) AS block")
        )
        .agg(expr("min(day) AS first_day"), expr("max(day) AS last_day"))
        .selectExpr(
            "*",
            f"bit_or(shiftleft(1L, pmod(block, 64))) OVER ({window_spec} RANGE 62 PRECEDING) AS recent",
            f"row_number() OVER ({window_spec}) = 1 AS is_first",
        )
    )


def _block_tiles(blocks: DataFrame) -> DataFrame:
    wide_blocks = wide_baskets(blocks.groupBy("customer_id", "block").count())
    max_block_sizes = wide_blocks.groupBy("customer_id").agg(
        expr("max(count) AS count")
    )
    return (
        skew_join_aggregate(
            with_tiles(blocks, max_block_sizes, "customer_id"),
            buyer_counts(blocks.filter("is_first")),
            "product_id",
        )
        .repartition("customer_id", "block", "tile")
        .groupBy("customer_id", "block", "tile", "tiles")
        .agg(
            expr(
                "collect_list(struct(product_id, buyers, first_day, last_day, recent)) AS items"
            )
        )
    )


def time_window_similarity(purchase_days: DataFrame, max_days: int = 30) -> DataFrame:
    """Score product pairs (lower id first) by ``close_buyers``: customers who bought both within ``max_days``."""
    blocks = materialize(_blocks(purchase_days, max_days + 1), "blocks")
    tiles = materialize(_block_tiles(blocks), "tiles")
    tiles = tiles.selectExpr("*", "explode(sequence(0, tiles - 1)) AS partner")
    join_keys = ["customer_id", "block", "tile", "partner"]
    num_partitions = shuffle_partitions(tiles.sparkSession)
    earlier = tiles.selectExpr("*", "explode(array(0, 1)) AS gap").withColumn(
        "block", expr("block + gap")
    )
    later = tiles.selectExpr(
        "customer_id",
        "block",
        "partner AS tile",
        "tile AS partner",
        "items AS later_items",
    )
    a_fields = "a.product_id, a.buyers"
    b_fields = "b.product_id, b.buyers"
    partition_keys = ["customer_id", "low_tile", "high_tile"]
    # Small tiles explode into many rows, so fix the partition count to stop AQE from coalescing by input size.
    return (
        earlier.join(later.hint("merge"), join_keys)
        .withColumns(
            {
                "low_tile": least("tile", "partner"),
                "high_tile": greatest("tile", "partner"),
            }
        )
        .repartition(num_partitions, *partition_keys)
        .selectExpr(*partition_keys, "gap", "later_items", "explode(items) AS a")
        .selectExpr(*partition_keys, "gap", "a", "explode(later_items) AS b")
        .filter(_NEWLY_CLOSE.format(max_days=max_days))
        .selectExpr(
            *partition_keys,
            f"IF(a.product_id < b.product_id, array({a_fields}, {b_fields}), array({b_fields}, {a_fields})) AS pair",
        )
        .selectExpr(
            *partition_keys,
            *(f"pair[{index}] AS {name}" for index, name in enumerate(PAIR_COLUMNS)),
        )
        .distinct()
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("close_buyers"))
        .select(
            "product_id",
            "other_product_id",
            "close_buyers",
            cosine(shared="close_buyers"),
        )
    )
