"""Count product co-occurrences without exploding baskets into one row per pair.

The counts are the purchase matrix multiplied by its transpose, computed row by row (Gustavson, 1978). Each basket
is packed into tiles (bounded-length arrays). Tiles are shuffled to every product in their basket, so one task can
aggregate a product's entire matrix row and prune it to the top entries immediately. Products that appear in very
many baskets are salted by ``lane``, and their partial counts are summed afterwards.
Tiling and salting split large baskets and hot products into bounded units of work, distributed across all tasks.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyard.functions.arrow_steps import add_up_tiles
from tallyard.operators.core.joins import skew_join_aggregate
from tallyard.session import shuffle_partitions
from tallyard.sources.scratch import materialize

TILE_SIZE = 512
TILES_PER_LANE = 8192

PAIR_COLUMNS = ["product_id", "buyers", "other_product_id", "other_buyers"]

_COUNTS_SCHEMA = ", ".join(
    f"{name} bigint" for name in [*PAIR_COLUMNS, "shared_baskets", "shared_hubs"]
)


def wide_baskets(basket_sizes: DataFrame) -> DataFrame:
    """Return the few baskets whose ``count`` exceeds one tile, materialized so Spark has accurate size statistics."""
    return materialize(basket_sizes.filter(f"count > {TILE_SIZE}"), "wide-baskets")


def with_tiles(
    entries: DataFrame, basket_sizes: DataFrame, key: str = "basket", how: str = "left"
) -> DataFrame:
    """Add ``tiles`` (the basket's tile count, 1 if not in ``basket_sizes``) and ``tile`` (the product's tile index)."""
    return entries.join(
        basket_sizes.selectExpr(key, f"int(ceil(count / {TILE_SIZE})) AS needed"),
        key,
        how,
    ).selectExpr(
        *entries.columns,
        "coalesce(needed, 1) AS tiles",
        "coalesce(pmod(hash(product_id), needed), 0) AS tile",
    )


def shared_buyers(
    entries: DataFrame,
    aggregates: Mapping[str, str] | None = None,
    best: int | None = None,
    seekers: str = "true",
) -> DataFrame:
    """Return ``PAIR_COLUMNS`` and ``shared_buyers`` for products that share a basket, including self-pairs.

    ``entries`` holds distinct (``basket``, ``product_id``) pairs, passed through ``with_tiles``. ``aggregates`` maps
    names to per-product SQL aggregates, which include rows with a null basket. ``buyers`` defaults to the row count.
    ``hubs`` is a bitmask of additional baskets; each bit set for both products counts as a shared basket.

    Only products whose aggregates match the SQL predicate ``seekers`` get rows. If ``best`` is set, only each
    product's top ``best`` neighbours by cosine similarity are guaranteed to be included, with ties broken by lower id.
    """
    aggregates = {"buyers": "count(*)", **(aggregates or {})}
    product_columns = [
        "product_id",
        *(name for name in ("buyers", "hubs") if name in aggregates),
    ]
    product_tiles = _expand_product_tiles(
        _pack_tiles(entries, aggregates), product_columns
    ).filter(seekers)

    def aggregate_tiles(df: DataFrame, top_k: int | None) -> DataFrame:
        return (
            df.select(
                "lane", *product_columns, *(f"other_{name}" for name in product_columns)
            )
            .repartition(shuffle_partitions(entries.sparkSession), "product_id", "lane")
            .sortWithinPartitions("product_id", "lane")
            .mapInArrow(partial(add_up_tiles, best=top_k), _COUNTS_SCHEMA)
        )

    unsalted_counts = aggregate_tiles(product_tiles.filter("lanes = 1"), best)
    salted_counts = aggregate_tiles(product_tiles.filter("lanes > 1"), None).groupBy(
        *PAIR_COLUMNS, "shared_hubs"
    )
    counts = unsalted_counts.unionByName(
        salted_counts.agg(expr("sum(shared_baskets) AS shared_baskets"))
    )
    return counts.selectExpr(
        *PAIR_COLUMNS, "shared_baskets + shared_hubs AS shared_buyers"
    )


def generate_basket_pairs(
    entries: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return each basket's product pairs, lower id first, with ``aggregates`` for both (the second as ``other_*``).

    See ``shared_buyers`` for the arguments. Pairs are generated in the same partition as their tiles, so downstream
    filters apply before any pairs are shuffled.
    """
    product_columns = ["product_id", *aggregates]
    inline_expr = (
        f"inline(arrays_zip({', '.join(f'other_{name}' for name in product_columns)}))"
    )
    pairs = _expand_product_tiles(
        _pack_tiles(entries, aggregates), product_columns
    ).selectExpr(*product_columns, inline_expr)
    return pairs.filter("product_id < other_product_id")


def _pack_tiles(entries: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Materialize one row per tile. ``items`` holds its products with their aggregates and salt counts (``lanes``)."""
    product_stats = entries.groupBy("product_id").agg(
        expr(f"ceil(sum(tiles) / {TILES_PER_LANE}) AS lanes"),
        *(expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()),
    )
    basket_entries = entries.filter("basket IS NOT NULL").select(
        "basket", "tile", "tiles", "product_id"
    )
    tiles = (
        skew_join_aggregate(basket_entries, product_stats, "product_id")
        .repartition(shuffle_partitions(entries.sparkSession), "basket", "tile")
        .groupBy("basket", "tile", "tiles")
        .agg(expr(f"collect_list(struct({', '.join(product_stats.columns)})) AS items"))
    )
    return materialize(tiles, "tiles")


def _expand_product_tiles(
    tiles: DataFrame, product_columns: Sequence[str]
) -> DataFrame:
    """Pair each product with every tile of its baskets. Only multi-tile baskets require a join."""
    other_columns = [f"items.{name} AS other_{name}" for name in product_columns]
    single_tile = tiles.filter("tiles = 1")
    multi_tile = tiles.filter("tiles > 1")
    tile_pairs = multi_tile.selectExpr(
        "basket", "explode(sequence(0, tiles - 1)) AS tile", "items"
    ).join(multi_tile.selectExpr("basket", "tile", *other_columns), ["basket", "tile"])
    # These rows are about to be exploded, so balance partitions by row count rather than byte size.
    tile_pairs = tile_pairs.repartition(shuffle_partitions(tiles.sparkSession))
    return (
        single_tile.selectExpr("basket", "tile", "items", *other_columns)
        .unionByName(tile_pairs)
        .selectExpr("* EXCEPT (items)", "inline(items)")
        .selectExpr("*", "pmod(hash(basket, tile), lanes) AS lane")
    )
