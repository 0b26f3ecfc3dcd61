"""Build the sparse customer-product interaction matrix and look up products by name."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, to_date

from tallyard.errors import ProductLookupError
from tallyard.functions.columns import ColumnOrName
from tallyard.functions.dates import start_of_day
from tallyard.operators.core.grain import (
    PAID,
    Statuses,
    customer_orders,
    join_variants,
    ordered_variants,
    variant_catalog,
)
from tallyard.sources.retail import Tables

PURCHASE_KEY = ["customer_id", "product_id"]


def purchase_lines(
    tables: Tables,
    *order_columns: ColumnOrName,
    statuses: Statuses = PAID,
    listed_only: bool = True,
) -> DataFrame:
    """Return ``customer_id``, ``product_id`` and ``order_columns`` for each order line, keeping duplicates.

    If ``listed_only`` is false, include variants whose product is missing from the product table.
    """
    variants = (
        tables["product_variants"]
        .filter("product_id IS NOT NULL")
        .withColumnRenamed("id", "product_variant_id")
    )
    products = (variant_catalog(tables) if listed_only else variants).select(
        "product_variant_id", "product_id"
    )
    return (
        ordered_variants(tables["order_items"])
        .join(
            customer_orders(tables["shop_orders"], *order_columns, statuses=statuses),
            "order_id",
        )
        .transform(join_variants, products, tables)
        .drop("order_id", "product_variant_id")
    )


def purchase_pairs(
    tables: Tables, statuses: Statuses = PAID, listed_only: bool = True
) -> DataFrame:
    """Return distinct (``customer_id``, ``product_id``) pairs, ignoring quantities and repeat purchases."""
    return purchase_lines(tables, statuses=statuses, listed_only=listed_only).distinct()


def purchase_days(tables: Tables) -> DataFrame:
    """Return ``customer_id``, ``product_id`` and ``day`` for paid lines, keeping duplicates and dropping null dates."""
    return purchase_lines(tables, to_date("placed_at").alias("day")).filter(
        "day IS NOT NULL"
    )


def split_purchases_by_date(tables: Tables, cutoff_date: date) -> DataFrame:
    """Flag distinct purchase pairs as bought ``before`` the cutoff, ``since`` it, or both. Null dates are dropped."""
    is_before_cutoff = (col("placed_at") < start_of_day(cutoff_date)).alias("early")
    return (
        purchase_lines(tables, is_before_cutoff)
        .filter("early IS NOT NULL")
        .groupBy(*PURCHASE_KEY)
        .agg(expr("bool_or(early) AS before"), expr("bool_or(NOT early) AS since"))
    )


def buyer_counts(purchases: DataFrame) -> DataFrame:
    """Count ``buyers`` per product."""
    return purchases.groupBy("product_id").agg(count("*").alias("buyers"))


def top_product_ids(purchases: DataFrame, k: int) -> list[int]:
    """Return the ids of the top ``k`` products by buyer count, breaking ties by lower id."""
    return [
        row.product_id
        for row in buyer_counts(purchases).orderBy(desc("buyers"), "product_id").take(k)
    ]


def interaction_matrix(
    purchases: DataFrame, product_ids: Sequence[int | None]
) -> DataFrame:
    """Pivot to one row per customer with a 0/1 column (``p1``, ``p2``, ...) per product id. ``None`` gives zeros."""
    indicator_columns = (
        F.max(col("product_id").eqNullSafe(product_id).cast("int")).alias(
            f"p{position}"
        )
        for position, product_id in enumerate(product_ids, start=1)
    )
    return purchases.groupBy("customer_id").agg(*indicator_columns)


def resolve_product_names(products: DataFrame) -> DataFrame:
    """Return one row per exact name with its ``matches`` count. ``product_id`` is null for ambiguous names."""
    return (
        products.filter("name IS NOT NULL")
        .groupBy(col("name").alias("product_name"))
        .agg(
            count("*").alias("matches"),
            expr("count(*) > 1 AS ambiguous"),
            F.min("id").alias("first_product_id"),
            expr("IF(count(*) = 1, min(id), NULL) AS product_id"),
        )
    )


def find_product_id(products: DataFrame, name: str) -> int | None:
    """Return the lowest product id with an exact name match, or ``None`` if there is no match."""
    return products.filter(col("name") == name).agg(F.min("id")).first()[0]


def require_unique_product_id(products: DataFrame, name: str) -> int:
    """Return the product id for an exact name. Raise ``ProductLookupError`` unless exactly one product matches."""
    match = resolve_product_names(products.filter(col("name") == name)).first()
    if match is None or match.ambiguous:
        raise ProductLookupError(
            f"expected one product named {name!r}, found {match.matches if match else 0}"
        )
    return match.product_id
