"""Item-item cosine similarity based on product buyers.

For binary vectors, cosine similarity is shared_buyers / sqrt(buyers * other_buyers), so it can be computed from
counts without a dense matrix. ``purchases`` is always a DataFrame of distinct ``customer_id`` and ``product_id``
pairs. It is scanned several times, so materialize it first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from tallyard.functions.columns import literals
from tallyard.operators.affinity import cooccurrence
from tallyard.operators.affinity.cooccurrence import (
    PAIR_COLUMNS,
    shared_buyers,
    wide_baskets,
    with_tiles,
)
from tallyard.operators.core.joins import skew_join_aggregate
from tallyard.operators.core.ordering import top_k_per_group
from tallyard.sources.scratch import materialize

# Baskets spanning only a few tiles are too small to benefit from hub handling.
MIN_HUB_TILES = 4

_WORD_BITS = 64


def cosine(
    shared: str = "shared_buyers",
    buyers: str = "buyers",
    other_buyers: str = "other_buyers",
) -> Column:
    """Compute cosine similarity from buyer counts. A single division ensures equal ratios yield identical doubles."""
    return expr(
        f"sqrt(double({shared}) * {shared} / (double({buyers}) * {other_buyers}))"
    ).alias("similarity")


def _build_baskets(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the basket items (one basket per customer) and the baskets that exceed the tile size."""
    basket_items = purchases.selectExpr("customer_id AS basket", "product_id")
    return basket_items, wide_baskets(basket_items.groupBy("basket").count())


def item_similarity(purchases: DataFrame) -> DataFrame:
    """Return the sparse similarity matrix: all ordered pairs with a shared buyer, including the diagonal."""
    pair_counts = shared_buyers(with_tiles(*_build_baskets(purchases)))
    return pair_counts.select(
        "product_id", "other_product_id", "shared_buyers", cosine()
    )


def similarity_to(purchases: DataFrame, product_id: int | None) -> DataFrame:
    """Return the similarity of ``product_id`` to every purchased product, including zero scores.

    The result is empty if ``product_id`` is ``None`` or has no buyers. This computes one row of the similarity
    matrix, and its cost is linear in the number of purchases.
    """
    target_buyers = purchases.filter(col("product_id") == lit(product_id)).selectExpr(
        "customer_id", "true AS shared"
    )
    target_buyer_count = target_buyers.count()
    return (
        purchases.filter(lit(target_buyer_count > 0))
        .join(target_buyers, "customer_id", "left")
        .groupBy("product_id")
        .agg(count("*").alias("buyers"), count("shared").alias("shared_buyers"))
        .select("*", cosine(other_buyers=str(target_buyer_count)))
    )


def rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar candidates per product with their ``rank``, breaking ties by lowest id."""
    return top_k_per_group(
        candidates, ["product_id"], [desc("similarity"), "other_product_id"], k, "rank"
    )


def nearest_neighbours(
    purchases: DataFrame, k: int, prior_buyers: int = 0
) -> DataFrame:
    """Return up to ``k`` exact nearest neighbours per product, among other products that share a buyer with it.

    Columns: ``product_id``, ``buyers``, ``other_product_id``, ``other_buyers``, ``shared_buyers``, ``similarity``
    and ``rank``. ``prior_buyers`` is added to every buyer count to discount chance co-occurrences of rare products.

    A walk-in account or reseller may have bought most of the catalogue, and the quadratic cost of expanding its
    basket into pairs would dominate the job. The largest baskets are therefore treated as *hubs*: each is encoded
    as one bit in a per-product bitmask instead of being expanded. The number of bits set in both products' masks
    is their shared hub count, which is added to the pair counts from non-hub baskets. Pairs that share only hubs
    come from ``_hub_candidates``.
    """
    basket_items, large_baskets = _build_baskets(purchases)
    buyers_sql = f"count(*) + {prior_buyers}"
    if hubs := _select_hubs(basket_items, large_baskets):
        hub_index_sql = f"int(array_position(array({literals(hubs)}), basket) - 1)"
        basket_items = basket_items.selectExpr(
            "*", f"IF(basket IN ({literals(hubs)}), {hub_index_sql}, NULL) AS hub"
        )
        tiled_items = with_tiles(
            basket_items.withColumn("basket", expr("IF(hub IS NULL, basket, NULL)")),
            large_baskets,
        )
        agg_exprs = {"buyers": buyers_sql, "hubs": _hub_mask(len(hubs))}
        masks = basket_items.groupBy("product_id").agg(
            *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        )
        candidates = (
            shared_buyers(tiled_items, agg_exprs, best=k + 1)
            .unionByName(
                _hub_candidates(
                    materialize(
                        masks.filter("exists(hubs, word -> word != 0)"), "hub-masks"
                    ),
                    k,
                )
            )
            .groupBy(*PAIR_COLUMNS)
            .agg(expr("max(shared_buyers) AS shared_buyers"))
        )
    else:
        candidates = shared_buyers(
            with_tiles(basket_items, large_baskets), {"buyers": buyers_sql}, best=k + 1
        )
    return rank_neighbours(
        candidates.filter("product_id != other_product_id").select("*", cosine()), k
    )


def _select_hubs(basket_items: DataFrame, large_baskets: DataFrame) -> list[int]:
    """Return the ids of all baskets that are cheaper to encode in the bitmask than to expand into pairs.

    Each mask word is carried through all non-hub processing, so a basket qualifies if its squared size exceeds
    1/64 of that processing cost. With N purchases, at most 8 * sqrt(N) baskets qualify, which bounds the result.
    """
    size_threshold = MIN_HUB_TILES * cooccurrence.TILE_SIZE
    candidates = large_baskets.filter(f"count > {size_threshold}")
    if len(hubs := candidates.take(_WORD_BITS + 1)) > _WORD_BITS:
        cost_sql = f"sum(IF(count > {size_threshold}, count, pow(count, 2)))"
        [base_cost] = (
            basket_items.groupBy("basket").count().selectExpr(cost_sql).first()
        )
        hubs = candidates.filter(F.pow("count", 2) > base_cost / _WORD_BITS).collect()
    return sorted(row.basket for row in hubs)


def _hub_mask(hubs: int) -> str:
    """Build a SQL aggregate that encodes a product's ``hub`` indexes as a bitmask (an array of 64-bit words)."""
    word_template = f"bit_or(IF(hub DIV {_WORD_BITS} = {{}}, shiftleft(1L, hub % {_WORD_BITS}), 0L))"
    return f"array({', '.join(word_template.format(offset // _WORD_BITS) for offset in range(0, hubs, _WORD_BITS))})"


def _hub_candidates(products: DataFrame, k: int) -> DataFrame:
    """Return candidates for each product's top ``k`` neighbours, based on shared hubs only.

    Products with the same mask share the same hubs with any third product, so those with the fewest buyers score
    highest. Only the top k + 1 products per mask can qualify (one may be a self-match), so only these are
    compared. The neighbours of each mask's top product are then reused for all products with that mask.
    Pairs that also share non-hub buyers are undercounted here, but the non-hub pairs provide their full count.
    """
    candidates = top_k_per_group(
        products, ["hubs"], ["buyers", "product_id"], k + 1, "place"
    )
    candidates = materialize(candidates, "contenders")
    is_bit_set_sql = f"getbit(hubs[int(hub DIV {_WORD_BITS})], hub % {_WORD_BITS}) = 1"
    set_bits_sql = (
        f"filter(sequence(0, {_WORD_BITS} * size(hubs) - 1), hub -> {is_bit_set_sql})"
    )
    basket_items = candidates.selectExpr("*", f"explode({set_bits_sql}) AS basket")
    basket_items = with_tiles(
        basket_items, wide_baskets(basket_items.groupBy("basket").count())
    )
    pair_counts = shared_buyers(
        basket_items,
        {"buyers": "max(buyers)", "place": "max(place)"},
        k + 1,
        seekers="place = 1",
    )
    neighbours_by_mask = (
        rank_neighbours(pair_counts.select("*", cosine()), k + 1)
        .join(candidates.select("product_id", "hubs"), "product_id")
        .select("hubs", "other_product_id", "other_buyers", "shared_buyers")
    )
    return skew_join_aggregate(products, neighbours_by_mask, "hubs").drop("hubs")
