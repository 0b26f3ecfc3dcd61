"""A denormalized table of orders, order lines, variants and products, for analyses that need every column."""

from pyspark.sql import DataFrame

from tallyard.operators.core.joins import join_suffixed
from tallyard.session import estimate_aggregation_partitions
from tallyard.sources.retail import AUDIT_COLUMNS, Tables


def _with_audit_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed({name: name + suffix for name in AUDIT_COLUMNS})


def unified_order_lines(tables: Tables) -> DataFrame:
    """Return one row per order and line, with nulls for orders without lines and for unmatched foreign keys.

    Duplicate orders and lines are dropped. Column names shared by two tables get a suffix; the rest are unchanged.

    A single shuffle by order ID serves both deduplication and the join to the lines. Variants are joined to products
    separately, so the wide rows are shuffled at most once.
    """
    orders = _with_audit_suffix(tables["shop_orders"], "_order")
    lines = tables["order_items"]
    num_partitions = estimate_aggregation_partitions(
        lines.sparkSession, orders.count() + lines.count()
    )
    orders = orders.repartition(num_partitions, "id").distinct()
    lines = lines.repartition(num_partitions, "order_id").distinct()
    variants = _with_audit_suffix(
        tables["product_variants"], "_variant"
    ).withColumnRenamed("id", "id_variant")
    products = tables["products"].withColumnRenamed("id", "id_product")
    sales = join_suffixed(orders, lines, "id", "order_id", ("_order", "_order_item"))
    catalog = join_suffixed(
        variants, products, "product_id", "id_product", ("_variant", "_product")
    )
    return join_suffixed(
        sales, catalog, "product_variant_id", "id_variant", ("_order", "_variant")
    )
