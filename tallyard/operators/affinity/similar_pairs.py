"""Find highly similar products without an all-pairs comparison within each basket.

MinHash LSH (Broder, 1997) over all buyers generates candidate pairs with high overlap, and a join then counts their
shared buyers exactly. No buyers are dropped, and row size is independent of a product's buyer count.

Most candidates share only one high-volume buyer. A fixed-size buyer bitmap per product gives an upper bound on the
overlap (Sandes, Teodoro and Melo, 2020), which prunes them before the shuffle without introducing false negatives.
"""

from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, shiftright, xxhash64

from tallyard.operators.affinity import cooccurrence
from tallyard.operators.affinity.cooccurrence import (
    PAIR_COLUMNS,
    generate_basket_pairs,
    with_tiles,
)
from tallyard.operators.affinity.similarity import cosine
from tallyard.session import estimate_aggregation_partitions, shuffle_partitions
from tallyard.sources.scratch import materialize

_BAND_HASH_SQL = "xxhash64(min(xxhash64(buyer + {0})), min(xxhash64(buyer - {0})))"

# Cap the number of aggregates per pass to stay within Spark's whole-stage codegen limits.
_BANDS_PER_PASS = 20

_BITMAP_WORDS = [f"word_{index}" for index in range(8)]


def _band_count(threshold: float, recall: float) -> int:
    """Return the number of two-hash bands needed to find the worst-case qualifying pair with probability ``recall``.

    A cosine of t implies a Jaccard index of at least t**2, so each band collides with probability at least t**4.
    """
    return 1 if threshold >= 1 else ceil(log(1 - recall) / log(1 - threshold**4))


def _colliding_buckets(purchases: DataFrame, num_bands: int) -> DataFrame:
    """Assign each product an LSH bucket (``basket``) per band from two MinHash values, dropping singleton buckets."""
    # Rebalancing co-locates a product's buyers so its partial minima are shuffled once, but still splits hot products.
    buckets = (
        purchases.hint("rebalance", "product_id")
        .selectExpr(
            "*",
            f"explode(sequence(0, {num_bands - 1}, {_BANDS_PER_PASS})) AS first_band",
        )
        .withColumn("buyer", shiftright(xxhash64("customer_id", "first_band"), 1))
        .groupBy("product_id", "first_band")
        .agg(
            F.expr(
                f"array({', '.join(map(_BAND_HASH_SQL.format, range(1, _BANDS_PER_PASS + 1)))}) AS buckets"
            )
        )
        .selectExpr("product_id", "explode(buckets) AS basket")
    )
    # Each bucket is counted in a single task. Pair generation, the expensive step, is then distributed by tile.
    [num_products] = purchases.select(approx_count_distinct("product_id")).first()
    collisions = (
        buckets.repartition(
            estimate_aggregation_partitions(
                purchases.sparkSession, num_products * num_bands
            ),
            "basket",
        )
        .withColumn("count", count("*").over(Window.partitionBy("basket")))
        .filter("count > 1")
        .selectExpr(
            "product_id",
            "basket",
            f"int(ceil(count / {cooccurrence.TILE_SIZE})) AS tiles",
        )
        .selectExpr("*", "pmod(hash(product_id), tiles) AS tile")
    )
    return materialize(collisions, "crowded-buckets")


def _generate_candidate_pairs(
    purchases: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Return pairs that share an LSH bucket, pruning those whose bitmap upper bound is below the threshold."""
    buckets = _colliding_buckets(purchases, _band_count(threshold, recall))
    bitmap_exprs = {
        word: f"bit_or(IF(bit DIV 64 = {index}, shiftleft(1L, int(bit % 64)), 0L))"
        for index, word in enumerate(_BITMAP_WORDS)
    }
    bitmaps = (
        purchases.selectExpr(
            "product_id",
            f"pmod(xxhash64(customer_id), {64 * len(bitmap_exprs)}) AS bit",
        )
        .hint("rebalance", "product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("buyers"),
            *(F.expr(f"{expr} AS {word}") for word, expr in bitmap_exprs.items()),
        )
    )
    entries = buckets.unionByName(bitmaps, allowMissingColumns=True)
    # Each bit set in only one of the two bitmaps implies at least one buyer exclusive to that product.
    left_only_bits = " + ".join(
        f"bit_count({word} & ~other_{word})" for word in bitmap_exprs
    )
    right_only_bits = " + ".join(
        f"bit_count(other_{word} & ~{word})" for word in bitmap_exprs
    )
    max_overlap = (
        f"least(buyers - ({left_only_bits}), other_buyers - ({right_only_bits}))"
    )
    return (
        generate_basket_pairs(
            entries, {name: f"max({name})" for name in ["buyers", *bitmap_exprs]}
        )
        .filter(cosine(max_overlap) >= threshold - 1e-9)
        .select(*PAIR_COLUMNS)
        .distinct()
    )


def similar_pairs(
    purchases: DataFrame, threshold: float = 0.4, recall: float = 0.97
) -> DataFrame:
    """Return pairs with cosine similarity of at least ``threshold``, each found with probability at least ``recall``.

    ``similarity`` is exact: the buyers of the less popular product are semi-joined against those of the other.
    """
    candidates = _generate_candidate_pairs(purchases, threshold, recall).selectExpr(
        "*",
        "IF(buyers <= other_buyers, product_id, other_product_id) AS rarer",
        "IF(buyers <= other_buyers, other_product_id, product_id) AS commoner",
    )
    # The join fans out each pair, so balance partitions by row count rather than byte size.
    return (
        candidates.repartition(
            shuffle_partitions(purchases.sparkSession), "product_id", "other_product_id"
        )
        .join(purchases.selectExpr("product_id AS rarer", "customer_id"), "rarer")
        .join(
            purchases.selectExpr("product_id AS commoner", "customer_id"),
            ["commoner", "customer_id"],
            "left_semi",
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("shared_buyers"))
        .select("product_id", "other_product_id", cosine())
        .filter(F.round("similarity", 12) >= threshold)
    )
