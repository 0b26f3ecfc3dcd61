"""Jobs that compute product similarity from shared buyers and generate recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyard.operators.affinity import (
    close_purchases,
    purchases,
    recommendations,
    similar_pairs,
    similarity,
)
from tallyard.operators.affinity.purchases import PURCHASE_KEY
from tallyard.operators.affinity.recommendations import DEFAULT_TOP_K
from tallyard.operators.affinity.taste_model import NEIGHBOURS_PER_PRODUCT, TasteModel
from tallyard.operators.core import graphs
from tallyard.plans.defaults import FEATURED_PRODUCT, FIRST_TEST_DAY
from tallyard.sources.retail import RetailTables, Tables
from tallyard.sources.scratch import materialize

SETTLED_STATUSES = ("paid", "completed")


def _materialize_purchases(tables: Tables) -> DataFrame:
    return materialize(purchases.purchase_pairs(tables), "purchases")


def resolve_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name to its ID, flagging names shared by multiple products."""
    return purchases.resolve_product_names(RetailTables(spark, data_dir)["products"])


def purchase_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer-product pairs from paid orders as a sparse interaction matrix."""
    return purchases.purchase_pairs(RetailTables(spark, data_dir)).withColumn(
        "interaction", lit(1)
    )


def interaction_matrix(
    spark: SparkSession, data_dir: str, width: int = 10
) -> DataFrame:
    """Build a binary customer-product matrix for the ``width`` products with the most buyers."""
    purchases_df = _materialize_purchases(RetailTables(spark, data_dir))
    product_ids = purchases.top_product_ids(purchases_df, width)
    return purchases.interaction_matrix(
        purchases_df, product_ids + [None] * (width - len(product_ids))
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for each pair of products that share a buyer."""
    return similarity.item_similarity(
        _materialize_purchases(RetailTables(spark, data_dir))
    )


def time_window_similarity(
    spark: SparkSession, data_dir: str, max_days: int = 30
) -> DataFrame:
    """Compute product similarity, counting only co-purchases at most ``max_days`` apart."""
    return close_purchases.time_window_similarity(
        purchases.purchase_days(RetailTables(spark, data_dir)), max_days
    )


def approx_similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.4
) -> DataFrame:
    """Find highly similar product pairs, using hashing to avoid an all-pairs comparison."""
    return similar_pairs.similar_pairs(
        _materialize_purchases(RetailTables(spark, data_dir)), threshold
    )


def similarity_to_product(
    spark: SparkSession, data_dir: str, product_name: str = FEATURED_PRODUCT
) -> DataFrame:
    """Compute cosine similarity between the given product and every purchased product, including zero scores."""
    tables = RetailTables(spark, data_dir)
    target_id = purchases.find_product_id(tables["products"], product_name)
    return similarity.similarity_to(_materialize_purchases(tables), target_id)


def similar_products(
    spark: SparkSession,
    data_dir: str,
    product_name: str = FEATURED_PRODUCT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` products most similar to the given product, based on buyers in paid or completed orders."""
    tables = RetailTables(spark, data_dir)
    purchases_df = materialize(
        purchases.purchase_pairs(tables, SETTLED_STATUSES, listed_only=False),
        "purchases",
    )
    target_id = purchases.find_product_id(tables["products"], product_name)
    return recommendations.similar_products(
        purchases_df, tables["products"], target_id, k
    )


def catalog_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build a recommendation serving table with the ``k`` most similar products for each purchased product."""
    tables = RetailTables(spark, data_dir)
    return recommendations.catalog_recommendations(
        _materialize_purchases(tables), tables["products"], k
    )


def customer_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend unpurchased products to each customer from the nearest neighbours of their purchases."""
    purchases_df = _materialize_purchases(RetailTables(spark, data_dir))
    neighbours_df = materialize(
        similarity.nearest_neighbours(purchases_df, k), "neighbours"
    )
    return recommendations.customer_recommendations(purchases_df, neighbours_df, k)


def recommendation_backtest(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Backtest nearest-neighbour recommendations on a temporal train/test split, reporting the hit rate at each k."""
    purchases_df = purchases.split_purchases_by_date(
        RetailTables(spark, data_dir), first_test_day
    )
    return recommendations.backtest_neighbours(materialize(purchases_df, "purchases"))


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    first_test_day: date = FIRST_TEST_DAY,
    k: int = DEFAULT_TOP_K,
    neighbours_per_product: int = NEIGHBOURS_PER_PRODUCT,
) -> DataFrame:
    """Fit a preference model on purchases before ``first_test_day`` and recommend unpurchased products per customer."""
    purchases_df = purchases.split_purchases_by_date(
        RetailTables(spark, data_dir), first_test_day
    )
    train_df = materialize(
        purchases_df.filter("before").select(*PURCHASE_KEY), "purchases"
    )
    return TasteModel.fit(train_df, neighbours_per_product).recommend(train_df, k)


def product_families(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Group products into connected components of the mutual k-nearest-neighbour graph."""
    purchases_df = _materialize_purchases(RetailTables(spark, data_dir))
    return recommendations.product_families(
        purchases_df, similarity.nearest_neighbours(purchases_df, k)
    )


def random_walk_recommendations(
    spark: SparkSession,
    data_dir: str,
    product_name: str = FEATURED_PRODUCT,
    steps: int = 10,
    restart: float = 0.15,
) -> DataFrame:
    """Score products by random walk with restart from the given product. Can reach products with no shared buyer."""
    tables = RetailTables(spark, data_dir)
    target_id = purchases.find_product_id(tables["products"], product_name)
    return graphs.random_walk_with_restart(
        _materialize_purchases(tables),
        "product_id",
        "customer_id",
        target_id,
        steps,
        restart,
    )
