"""Dimension and fact tables for the dashboard. These transforms rename and join, but never clean or filter values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from tallyard.functions.dates import date_key
from tallyard.operators.core.joins import UNMATCHED, join_with_indicator
from tallyard.operators.core.key_sets import deduplicate_rows
from tallyard.sources.retail import AUDIT_COLUMNS, Tables

PRODUCT_LOOKUPS = {"products": "product", "categories": "category", "brands": "brand"}
JOIN_INDICATORS = tuple(f"{entity}_join" for entity in PRODUCT_LOOKUPS.values())


def _prepare_source(df: DataFrame, key: str) -> DataFrame:
    return df.drop(*AUDIT_COLUMNS).withColumnRenamed("id", key)


def dim_customer(tables: Tables) -> DataFrame:
    """Return one row per customer, including inactive customers."""
    return _prepare_source(tables["customers"], "customer_id")


def dim_location(tables: Tables) -> DataFrame:
    """Return one row per store or warehouse."""
    return _prepare_source(tables["locations"], "location_id")


def dim_employee(tables: Tables) -> DataFrame:
    """Return one row per employee. Former employees are kept because the fact tables still reference them."""
    date_columns = {name: to_date(name) for name in ("hire_date", "termination_date")}
    return _prepare_source(tables["employees"], "employee_id").withColumns(date_columns)


def _variants_with_lookups(tables: Tables) -> DataFrame:
    df = _prepare_source(
        tables["product_variants"], "product_variant_id"
    ).withColumnRenamed("is_active", "is_active_variant")
    for table, entity in PRODUCT_LOOKUPS.items():
        join_key = f"{entity}_id"
        column_renames = {"name": f"{entity}_name", "is_active": f"is_active_{entity}"}
        lookup_df = _prepare_source(tables[table], join_key).withColumnsRenamed(
            column_renames
        )
        joined_df = join_with_indicator(df, lookup_df, join_key, f"{entity}_join")
        df = joined_df.select(*dict.fromkeys([*df.columns, *joined_df.columns]))
    return df


def dim_product(tables: Tables) -> DataFrame:
    """Return one row per variant with its product, category and brand. Unmatched lookups yield nulls."""
    return _variants_with_lookups(tables).drop(*JOIN_INDICATORS)


def unmatched_variants(tables: Tables) -> DataFrame:
    """Return variants with an unmatched product, category or brand, with a join indicator for each lookup."""
    return (
        _variants_with_lookups(tables)
        .filter(lit(UNMATCHED).isin(*map(col, JOIN_INDICATORS)))
        .select("product_variant_id", "product_id", *JOIN_INDICATORS)
    )


def order_facts(orders: DataFrame) -> DataFrame:
    """Map batch or streaming orders to the fact table schema. ``date_key`` uses event time, not ingestion time."""
    return _prepare_source(orders, "order_id").withColumn(
        "date_key", date_key("placed_at")
    )


def fact_orders(tables: Tables) -> DataFrame:
    """Return one row per order, regardless of status."""
    return deduplicate_rows(order_facts(tables["shop_orders"]), "order_id")


def fact_order_items(tables: Tables) -> DataFrame:
    """Return one row per order line. Lines carry no header amounts, so sums cannot double-count revenue."""
    return deduplicate_rows(tables["order_items"], "id").withColumnRenamed(
        "id", "order_item_id"
    )


def fact_returns(tables: Tables) -> DataFrame:
    """Return one row per order return. Audit timestamps are kept because returns have no other date."""
    return tables["order_returns"].withColumnRenamed("id", "return_id").distinct()


def fact_return_items(tables: Tables) -> DataFrame:
    """Return one row per returned or exchanged item."""
    return tables["return_items"].withColumnRenamed("id", "return_item_id").distinct()
