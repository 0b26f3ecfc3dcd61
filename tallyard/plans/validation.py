"""Jobs that validate the source tables against the data quality rules the analyses rely on."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyard.errors import DataQualityError
from tallyard.operators.commerce import back_office
from tallyard.operators.core.joins import union_all
from tallyard.operators.ingest.records import read_columns
from tallyard.operators.modeling import gold_rules, star_schema
from tallyard.operators.modeling.gold_export import export_gold_layer
from tallyard.operators.modeling.gold_layer import gold_layer
from tallyard.operators.modeling.gold_rules import (
    EXCHANGE_FOREIGN_KEY,
    SOURCE_FOREIGN_KEYS,
)
from tallyard.operators.quality import checks, order_review
from tallyard.operators.quality.integrity import ForeignKey, KeyFrequencies
from tallyard.plans.defaults import FEATURED_PRODUCT
from tallyard.plans.ingestion import open_csv_folder
from tallyard.sources.retail import RetailTables
from tallyard.sources.scratch import materialize

log = logging.getLogger(__name__)

CHANNELS = ("pos", "ecommerce")
STATUSES = ("paid", "confirmed", "completed", "cancelled", "draft")

# Foreign keys on the join paths from a sale or return to its customer and product.
FACT_LOOKUPS = (
    "order_items.order_id",
    "order_items.product_variant_id",
    "product_variants.product_id",
    "shop_orders.customer_id",
    "return_items.return_id",
    "return_items.order_item_id",
)


def _build_key_census(
    spark: SparkSession, data_dir: str, links: list[ForeignKey]
) -> KeyFrequencies:
    primary_keys = {table: "id" for fk in links for table in (fk.table, fk.parent)}
    return KeyFrequencies(RetailTables(spark, data_dir), primary_keys, links)


def gold_validation_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    product_name: str = FEATURED_PRODUCT,
) -> DataFrame:
    """Validate the raw sources and publish the gold layer to ``output_dir`` only if every check passes.

    Returns all check results either way. If publishing is blocked, logs a warning naming the failed checks.
    """
    sources = RetailTables(spark, data_dir)
    report = materialize(gold_rules.source_report(sources), "gate")
    try:
        checks.enforce(report)
    except DataQualityError as error:
        log.warning("publishing is refused: %s", error)
        return report
    if output_dir:
        with gold_layer(spark, sources, product_name) as layer:
            export_gold_layer(spark, layer, output_dir)
    return report


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign key values in orders, returns and employees so they can be repaired."""
    links = [
        fk
        for fk in SOURCE_FOREIGN_KEYS.values()
        if fk.parent not in star_schema.PRODUCT_LOOKUPS
    ]
    return _build_key_census(
        spark, data_dir, [*links, EXCHANGE_FOREIGN_KEY]
    ).missing_ids()


def check_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each many-to-one join has unique parent keys, and report any fan-out."""
    return _build_key_census(
        spark, data_dir, [SOURCE_FOREIGN_KEYS[name] for name in FACT_LOOKUPS]
    ).fan_out()


def check_product_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variants with no matching product, category or brand, with a match indicator for each join."""
    return star_schema.unmatched_variants(RetailTables(spark, data_dir))


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the range, allowed-value and decimal scale rules on source columns."""
    tables = RetailTables(spark, data_dir)
    rule = checks.value_rule
    rules = {
        "shop_orders": [
            rule("total", low=0),
            rule("channel", allowed=CHANNELS),
            rule("status", allowed=STATUSES),
        ],
        "order_items": [
            rule("quantity", low=1),
            rule("icms_rate", low=0, high=100),
            rule("ipi_rate", low=0, high=100),
        ],
        "product_variants": [rule("weight_kg", decimals=2)],
        "return_items": [rule("quantity", decimals=0)],
    }
    return union_all(
        checks.rule_statistics(tables[name], name, table_rules)
        for name, table_rules in rules.items()
    )


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header and lines do not reconcile."""
    tables = RetailTables(spark, data_dir)
    return order_review.unreconciled_orders(
        tables["shop_orders"], tables["order_items"]
    )


def payment_reconciliation(
    spark: SparkSession, data_dir: str, file_name: str = "payments.csv"
) -> DataFrame:
    """Reconcile a file's settled payments, returning orders that are unpaid, overpaid, underpaid, unknown or not due."""
    payments = read_columns(
        open_csv_folder(spark, data_dir), file_name, back_office.PAYMENTS_SCHEMA
    )
    return back_office.find_payment_mismatches(
        RetailTables(spark, data_dir)["shop_orders"], payments
    )
