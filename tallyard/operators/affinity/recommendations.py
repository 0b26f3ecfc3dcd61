"""Product and customer recommendations based on item-item similarity.

``purchases`` is a materialized table of distinct (``customer_id``, ``product_id``) pairs, and ``neighbours`` is the
materialized output of ``similarity.nearest_neighbours``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
)

from tallyard.errors import ProductLookupError
from tallyard.operators.affinity.purchases import (
    PURCHASE_KEY,
    require_unique_product_id,
)
from tallyard.operators.affinity.similarity import (
    nearest_neighbours,
    rank_neighbours,
    similarity_to,
)
from tallyard.operators.core.grain import names
from tallyard.operators.core.graphs import connected_components
from tallyard.operators.core.joins import skew_join_aggregate
from tallyard.operators.core.ordering import top_k, top_k_per_group
from tallyard.sources.scratch import materialize

DEFAULT_TOP_K = 5


def similar_products(
    purchases: DataFrame,
    products: DataFrame,
    product_id: int | None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank the ``k`` purchased products most similar to ``product_id``, padding with zero-similarity products."""
    candidates = similarity_to(purchases, product_id).filter(
        col("product_id") != lit(product_id)
    )
    top_products = materialize(
        top_k(candidates, [desc("similarity"), "product_id"], k, "rank"), "best"
    )
    product_names = names(products, "product").join(
        broadcast(top_products), "product_id", "left_semi"
    )
    return top_products.join(broadcast(product_names), "product_id", "left").selectExpr(
        "rank", "product_id", "product_name AS name", "similarity"
    )


def product_recommendations(
    purchases: DataFrame, products: DataFrame, product_name: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return ``similar_products`` with both ids and names. The name must be unique and the product must have sales."""
    product_id = require_unique_product_id(products, product_name)
    if purchases.filter(col("product_id") == product_id).isEmpty():
        raise ProductLookupError(f"nobody has bought {product_name!r}")
    return similar_products(purchases, products, product_id, k).select(
        "rank",
        lit(product_id).cast("bigint").alias("reference_product_id"),
        lit(product_name).alias("reference_product_name"),
        col("product_id").alias("recommended_product_id"),
        col("name").alias("recommended_product_name"),
        "similarity",
    )


def catalog_recommendations(
    purchases: DataFrame, products: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most similar products for every purchased product.

    Short lists are padded with the lowest product ids at similarity 0. The lowest k + 1 ids are sufficient, since
    each one is either usable as padding, already in the list, or the product itself.
    """
    purchased_products = purchases.select("product_id").distinct()
    lowest_ids = [
        row.product_id for row in purchased_products.orderBy("product_id").take(k + 1)
    ]
    padding = purchased_products.select(
        "product_id",
        explode(lit(lowest_ids).cast("array<bigint>")).alias("other_product_id"),
        lit(0.0).alias("similarity"),
    ).filter("product_id != other_product_id")
    candidates = (
        nearest_neighbours(purchases, k)
        .select(*padding.columns)
        .unionByName(padding)
        .groupBy("product_id", "other_product_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return (
        rank_neighbours(candidates, k)
        .withColumnRenamed("other_product_id", "recommended_product_id")
        .join(names(products, "recommended_product"), "recommended_product_id", "left")
        .select(
            "product_id",
            "rank",
            "recommended_product_id",
            "recommended_product_name",
            "similarity",
        )
    )


def join_purchase_neighbours(purchases: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return one row per purchase and neighbour, with the neighbour's id as ``product_id``."""
    joined = purchases.select(*PURCHASE_KEY).join(neighbours, "product_id")
    return joined.drop("product_id").withColumnRenamed("other_product_id", "product_id")


def customer_recommendations(
    purchases: DataFrame, neighbours: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend up to ``k`` unpurchased products per customer, scored by total similarity to their purchases.

    Similarities are rounded to 6 decimal places before summing so that scores and ties are exact.
    """
    weight = expr(
        "CAST(round(shared_buyers / sqrt(double(buyers) * other_buyers), 6) AS decimal(7,6))"
    )
    candidates = (
        join_purchase_neighbours(purchases, neighbours.withColumn("weight", weight))
        .groupBy(*PURCHASE_KEY)
        .agg(
            F.sum("weight").cast("decimal(18,6)").alias("score"),
            count("*").alias("support"),
        )
        .join(purchases, PURCHASE_KEY, "left_anti")
    )
    top_products = top_k_per_group(
        candidates, ["customer_id"], [desc("score"), "product_id"], k, "rank"
    )
    return top_products.select("customer_id", "rank", "product_id", "score", "support")


def backtest_neighbours(purchases: DataFrame, max_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compute the hit rate at each ``k``, training on purchases ``before`` the cutoff and testing on those ``since``.

    ``purchases`` is the materialized output of ``split_purchases_by_date``. Recommendations are deduplicated per
    customer and product, keeping the minimum rank, and count towards every ``k`` greater than or equal to that rank.
    """
    train_purchases = purchases.filter("before").select(*PURCHASE_KEY)
    metrics_by_k = (
        join_purchase_neighbours(
            train_purchases,
            materialize(nearest_neighbours(train_purchases, max_k), "neighbours"),
        )
        .groupBy(*PURCHASE_KEY)
        .agg(F.min("rank").alias("shortest"))
        .join(purchases, PURCHASE_KEY, "left")
        .filter("before IS NOT TRUE")
        .withColumn("k", explode(sequence("shortest", lit(max_k))))
        .groupBy("k", "customer_id")
        .agg(count("*").alias("offers"), count_if("since").alias("hits"))
        .groupBy("k")
        .agg(
            F.sum("offers").alias("offers"),
            F.sum("hits").alias("hits"),
            count("*").alias("customers_offered"),
            expr("count_if(hits > 0) AS customers_hit"),
        )
    )
    k_values = purchases.sparkSession.range(1, max_k + 1, numPartitions=1).selectExpr(
        "int(id) AS k"
    )
    return (
        k_values.join(metrics_by_k, "k", "left")
        .fillna(0)
        .withColumn("hit_rate", try_divide("hits", "offers"))
    )


def product_families(purchases: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Assign each purchased product to a family: its connected component in the mutual nearest-neighbour graph."""
    edges = materialize(
        neighbours.groupBy(
            least("product_id", "other_product_id").alias("source"),
            greatest("product_id", "other_product_id").alias("target"),
        )
        .count()
        .filter("count = 2"),
        "links",
    )
    degrees = (
        edges.selectExpr("explode(array(source, target)) AS product_id")
        .groupBy("product_id")
        .count()
    )
    members = materialize(
        purchases.select("product_id")
        .distinct()
        .join(degrees, "product_id", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "product_id"),
            "product_id",
            "left",
        )
        .selectExpr(
            "product_id",
            "coalesce(component, product_id) AS component",
            "int(coalesce(count, 0)) AS links",
        ),
        "members",
    )
    families = members.groupBy("component").agg(
        F.min("product_id").alias("family_id"), count("*").alias("family_size")
    )
    return skew_join_aggregate(members, families, "component").select(
        "product_id", "family_id", "family_size", "links"
    )
