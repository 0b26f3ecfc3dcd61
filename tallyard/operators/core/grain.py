"""Base datasets for analyses: orders, order lines and catalogue lookups, each at its own grain.

Revenue is at the order header grain and units are at the line grain. They are aggregated separately before being
combined, so join fan-out never multiplies an order's total by its number of lines.

Rows are deduplicated after selecting the required columns. This reduces shuffle size and allows map-side
deduplication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyard.functions.columns import ColumnOrName, literals
from tallyard.operators.core.salting import crowded_keys, fits_broadcast, salted_join
from tallyard.sources.retail import Tables

Statuses = Sequence[str] | None

PAID = ("paid",)


def has_status(statuses: Statuses) -> Column:
    """Return a predicate for an exact match on any of ``statuses``. ``None`` matches all rows."""
    return expr("true" if statuses is None else f"status IN ({literals(statuses)})")


def distinct_orders(
    orders: DataFrame, *columns: ColumnOrName, statuses: Statuses = PAID
) -> DataFrame:
    """Return deduplicated orders matching ``statuses``, with ``order_id`` and ``columns``."""
    return (
        orders.filter(has_status(statuses))
        .select(expr("id AS order_id"), *columns)
        .distinct()
    )


def customer_orders(
    orders: DataFrame, *columns: ColumnOrName, statuses: Statuses = PAID
) -> DataFrame:
    """Return deduplicated orders that have a customer, with ``order_id``, ``customer_id`` and ``columns``."""
    return distinct_orders(
        orders.filter("customer_id IS NOT NULL"),
        "customer_id",
        *columns,
        statuses=statuses,
    )


def distinct_lines(order_items: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """One row per order line: ``order_item_id``, ``order_id``, ``product_variant_id`` and the given columns."""
    return order_items.select(
        expr("id AS order_item_id"), "order_id", "product_variant_id", *columns
    ).distinct()


def ordered_variants(order_items: DataFrame) -> DataFrame:
    """``order_id`` and ``product_variant_id`` with their repeats, for analyses that drop repeats later anyway."""
    return order_items.select("order_id", "product_variant_id")


def variant_catalog(tables: Tables, active_only: bool = False) -> DataFrame:
    """Return one row per variant with a matching product, including the attributes used to group sales."""
    variants = tables["product_variants"]
    products = tables["products"]
    if active_only:
        variants = variants.filter("is_active")
        products = products.filter("is_active")
    return variants.selectExpr(
        "id AS product_variant_id", "product_id", "cost_price"
    ).join(
        products.selectExpr(
            "id AS product_id", "name AS product_name", "category_id", "brand_id"
        ),
        "product_id",
    )


def join_variants(lines: DataFrame, variants: DataFrame, tables: Tables) -> DataFrame:
    """Join unaggregated order lines to ``variants``, salting hot keys unless the catalogue can be broadcast."""
    can_broadcast = fits_broadcast(
        tables["product_variants"].select("id", "product_id")
    )
    salt_buckets = (
        {}
        if can_broadcast
        else crowded_keys(tables["order_items"], "product_variant_id")
    )
    return salted_join(
        lines, variants, "product_variant_id", salt_buckets, spread_by="order_id"
    )


def names(table: DataFrame, entity: str) -> DataFrame:
    """Return an ``(<entity>_id, <entity>_name)`` lookup from a master data table."""
    return table.selectExpr(f"id AS {entity}_id", f"name AS {entity}_name")
