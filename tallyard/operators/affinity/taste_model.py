"""Recommender that scores how likely a customer is to buy a product, given their purchase history.

Implements the item-based conditional probability model of Deshpande and Karypis (2004). Unlike a latent factor
model it is sparse, so inference joins purchases to a short neighbour list per product instead of scoring every
customer against the whole catalogue.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, rank

from tallyard.operators.affinity.cooccurrence import wide_baskets, with_tiles
from tallyard.operators.affinity.purchases import PURCHASE_KEY, buyer_counts
from tallyard.operators.affinity.recommendations import DEFAULT_TOP_K
from tallyard.operators.affinity.similarity import nearest_neighbours
from tallyard.operators.core.joins import skew_join_aggregate
from tallyard.operators.core.ordering import top_k_per_group, with_row_number
from tallyard.session import estimate_aggregation_partitions, shuffle_partitions
from tallyard.sources.scratch import materialize

NEIGHBOURS_PER_PRODUCT = 20

# Without a prior, a product bought only by resellers would appear highly similar to every other product.
PRIOR_BUYERS = 10

_PLACES_PER_ROW = 1024


@dataclass(frozen=True)
class TasteModel:
    """Item-based collaborative filtering model.

    ``weights`` estimates P(bought ``other_product_id`` | bought ``product_id``); ``popularity`` holds buyer counts.
    """

    weights: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(
        cls,
        purchases: DataFrame,
        neighbour_count: int = NEIGHBOURS_PER_PRODUCT,
        prior_buyers: int = PRIOR_BUYERS,
    ) -> "TasteModel":
        """Fit the model on materialized, deduplicated purchases, keeping each product's nearest neighbours."""
        neighbours = nearest_neighbours(purchases, neighbour_count, prior_buyers)
        # Decimal weights make scores independent of summation order.
        weight_sql = "CAST(shared_buyers / buyers AS decimal(8,7)) AS weight"
        weights = neighbours.selectExpr(
            "product_id", "other_product_id", "other_buyers AS buyers", weight_sql
        )
        return cls(materialize(weights, "taste-weights"), buyer_counts(purchases))

    def recommend(self, purchases: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top ``k`` unpurchased products per customer, padding with best sellers if too few are scored."""
        basket_sizes = materialize(
            purchases.groupBy("customer_id").count(), "basket-sizes"
        )
        # Buyer counts only break ties, so join them only to candidates that reach the k-th highest score.
        score_rank = rank().over(
            Window.partitionBy("customer_id", "lane").orderBy(desc("score"))
        )
        top_scores = (
            self._scores(purchases, basket_sizes)
            .withColumn("standing", score_rank)
            .filter(f"standing <= {k}")
        )
        buyers = (
            self.weights.groupBy("other_product_id")
            .max("buyers")
            .toDF("product_id", "buyers")
        )
        candidates = skew_join_aggregate(
            top_scores.select(*PURCHASE_KEY, "score"), buyers, "product_id"
        )
        ranked = materialize(_rank_candidates(candidates, k), "taste-lists")
        fallback_customers = basket_sizes.join(
            ranked.filter(f"rank = {k}"), "customer_id", "left_anti"
        )
        if not fallback_customers.isEmpty():
            fallback_items = (
                self._best_sellers(fallback_customers, k)
                .join(purchases, PURCHASE_KEY, "left_anti")
                .join(ranked, PURCHASE_KEY, "left_anti")
            )
            ranked = _rank_candidates(
                ranked.drop("rank").unionByName(fallback_items), k
            )
        return ranked.select("customer_id", "rank", "product_id", "score")

    def _scores(self, purchases: DataFrame, basket_sizes: DataFrame) -> DataFrame:
        """Score the unpurchased neighbours of each customer's purchases, partitioned by customer and ``lane``.

        Each purchase is shuffled as one row holding an array of its neighbours and exploded after the shuffle. The
        purchased product is included with a null weight to flag it as bought. For wide baskets, candidates are
        instead shuffled as individual rows and spread across partitions, using ``lane`` as the salt.
        """
        neighbour_lists = materialize(
            self.weights.groupBy("product_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(weight, other_product_id))) AS neighbours"
                )
            )
            .selectExpr(
                "product_id",
                "array_append(neighbours.other_product_id, product_id) AS candidates",
                "neighbours.weight AS weights",
            ),
            "taste-neighbours",
        )
        [max_candidates] = neighbour_lists.selectExpr(
            "coalesce(max(size(candidates)), 0)"
        ).first()
        num_partitions = estimate_aggregation_partitions(
            purchases.sparkSession, purchases.count() * max_candidates
        )
        return (
            with_tiles(
                purchases.select(*PURCHASE_KEY),
                wide_baskets(basket_sizes),
                "customer_id",
            )
            .join(neighbour_lists, "product_id")
            .selectExpr("*", "IF(tiles = 1, size(candidates), 1) AS together")
            .selectExpr(
                "*", "explode(sequence(1, size(candidates), together)) AS first"
            )
            .selectExpr(
                "customer_id",
                "pmod(hash(element_at(candidates, first)), tiles) AS lane",
                "slice(candidates, first, together) AS candidates",
                "slice(weights, first, together) AS weights",
            )
            .repartition(num_partitions, "customer_id", "lane")
            .selectExpr(
                "customer_id",
                "lane",
                "inline(arrays_zip(candidates, weights)) AS (product_id, weight)",
            )
            .groupBy("lane", *PURCHASE_KEY)
            .agg(
                F.sum("weight").cast("double").alias("score"),
                expr("bool_or(weight IS NULL) AS bought"),
            )
            .filter("NOT bought")
        )

    def _best_sellers(self, basket_sizes: DataFrame, k: int) -> DataFrame:
        """Return the top n + k best sellers for a customer who bought n products, so at least k are unpurchased."""
        popularity_ranks = with_row_number(
            self.popularity, [], [desc("buyers"), "product_id"], "place"
        )
        return (
            basket_sizes.selectExpr("customer_id", f"count + {k} AS last")
            .withColumn("first", expr(f"explode(sequence(1, last, {_PLACES_PER_ROW}))"))
            .repartition(
                shuffle_partitions(popularity_ranks.sparkSession),
                "customer_id",
                "first",
            )
            .withColumn(
                "place",
                expr(
                    f"explode(sequence(first, least(first + {_PLACES_PER_ROW - 1}, last)))"
                ),
            )
            .join(popularity_ranks, "place")
            .select(*PURCHASE_KEY, lit(0.0).alias("score"), "buyers")
        )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        candidates,
        ["customer_id"],
        [desc("score"), desc("buyers"), "product_id"],
        k,
        "rank",
    )
