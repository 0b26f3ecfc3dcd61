"""Data quality rules for the dashboard's gold tables and their raw sources."""

from pyspark.sql import DataFrame

from tallyard.functions.order_rules import HEADER_AMOUNTS
from tallyard.operators.core.grain import (
    PAID,
    customer_orders,
    has_status,
    names,
    variant_catalog,
)
from tallyard.operators.core.key_sets import semi_join_keys
from tallyard.operators.modeling.calendars import DASHBOARD_PERIOD, Period
from tallyard.operators.modeling.star_schema import PRODUCT_LOOKUPS
from tallyard.operators.quality import checks
from tallyard.operators.quality.integrity import ForeignKey, KeyFrequencies
from tallyard.session import estimate_aggregation_partitions
from tallyard.sources.retail import Tables

GOLD_KEYS = {
    "dim_date": "date_key",
    "dim_customer": "customer_id",
    "dim_product": "product_variant_id",
    "dim_location": "location_id",
    "dim_employee": "employee_id",
    "fact_orders": "order_id",
    "fact_order_items": "order_item_id",
    "fact_returns": "return_id",
    "fact_return_items": "return_item_id",
    "aux_loyal_customers": "customer_id",
    "aux_loyal_categories": "category_id",
    "aux_recommendations": "rank",
}

GOLD_FOREIGN_KEYS = (
    ForeignKey("dim_employee", "primary_location_id", "dim_location"),
    ForeignKey("fact_orders", "customer_id", "dim_customer"),
    ForeignKey("fact_orders", "location_id", "dim_location"),
    ForeignKey("fact_orders", "salesperson_id", "dim_employee", nullable=True),
    ForeignKey("fact_orders", "date_key", "dim_date"),
    ForeignKey("fact_order_items", "order_id", "fact_orders"),
    ForeignKey("fact_order_items", "product_variant_id", "dim_product"),
    ForeignKey("fact_returns", "order_id", "fact_orders"),
    ForeignKey("fact_returns", "customer_id", "dim_customer", nullable=True),
    ForeignKey("fact_return_items", "return_id", "fact_returns"),
    ForeignKey("fact_return_items", "order_item_id", "fact_order_items"),
)

# The product dimension denormalizes three sources, so its foreign keys to them only apply when flagging invalid rows.
SCREENED_FOREIGN_KEYS = (
    *GOLD_FOREIGN_KEYS,
    *(
        ForeignKey("dim_product", f"{entity}_id", table)
        for table, entity in PRODUCT_LOOKUPS.items()
    ),
)

# Foreign keys between the source tables, keyed by "table.column".
SOURCE_FOREIGN_KEYS = {
    f"{fk.table}.{fk.column}": fk
    for fk in (
        ForeignKey("employees", "primary_location_id", "locations"),
        ForeignKey("products", "category_id", "categories"),
        ForeignKey("products", "brand_id", "brands"),
        ForeignKey("product_variants", "product_id", "products"),
        ForeignKey("shop_orders", "customer_id", "customers"),
        ForeignKey("shop_orders", "location_id", "locations"),
        ForeignKey("shop_orders", "salesperson_id", "employees", nullable=True),
        ForeignKey("order_items", "order_id", "shop_orders"),
        ForeignKey("order_items", "product_variant_id", "product_variants"),
        ForeignKey("order_returns", "order_id", "shop_orders"),
        ForeignKey("order_returns", "customer_id", "customers", nullable=True),
        ForeignKey("return_items", "return_id", "order_returns"),
        ForeignKey("return_items", "order_item_id", "order_items"),
    )
}

# The dashboard never joins on this foreign key, so violations should be fixed but do not block publishing.
EXCHANGE_FOREIGN_KEY = ForeignKey(
    "return_items", "exchange_variant_id", "product_variants", nullable=True
)

ORDER_EQUATION = checks.equation_rule("total", "subtotal - discount_amount")


def source_report(sources: Tables, period: Period = DASHBOARD_PERIOD) -> DataFrame:
    """Check primary keys, foreign keys, date ranges and amounts on the raw sources, without deduplicating."""
    key_frequencies = KeyFrequencies(
        sources, dict.fromkeys(sources, "id"), list(SOURCE_FOREIGN_KEYS.values())
    )
    rules = [checks.calendar_rule("placed_at", *period), ORDER_EQUATION]
    return key_frequencies.checks().unionByName(
        checks.check_rows(sources["shop_orders"], "shop_orders", rules)
    )


def product_checks(dim_product: DataFrame, sources: Tables) -> list[DataFrame]:
    """Check that lookup keys are unique and that there is exactly one row per variant."""
    key_frequencies = KeyFrequencies(sources, dict.fromkeys(PRODUCT_LOOKUPS, "id"), [])
    return [
        key_frequencies.checks(),
        checks.check_row_count(dim_product, "dim_product", sources["product_variants"]),
    ]


def order_checks(fact_orders: DataFrame, sources: Tables) -> list[DataFrame]:
    """Reconcile the order count, revenue and order timestamps with the source."""
    source_df = sources["shop_orders"].selectExpr(
        "id AS order_id", "placed_at", "total"
    )
    # Co-partition both sides so that deduplicating the source and comparing them need no further shuffle.
    num_partitions = estimate_aggregation_partitions(
        source_df.sparkSession, source_df.count()
    )
    fact_df, source_df = (
        df.select(*source_df.columns).repartition(num_partitions, "order_id")
        for df in (fact_orders, source_df)
    )
    return [
        checks.check_unchanged(
            fact_df,
            "fact_orders",
            source_df.distinct(),
            ["order_id", "placed_at"],
            "total",
        )
    ]


def order_item_checks(fact_order_items: DataFrame) -> list[DataFrame]:
    """Check that order lines contain no order header amount columns."""
    return [
        checks.check_columns(
            fact_order_items, "fact_order_items", forbidden=HEADER_AMOUNTS
        )
    ]


def paid_line_checks(sources: Tables) -> list[DataFrame]:
    """Check that the variant, product and category joins neither drop nor duplicate paid order lines."""
    paid_orders = (
        sources["shop_orders"].filter(has_status(PAID)).selectExpr("id AS order_id")
    )
    line_counts = (
        semi_join_keys(sources["order_items"], "order_id", paid_orders)
        .groupBy("product_variant_id")
        .count()
    )
    catalog = variant_catalog(sources).join(
        names(sources["categories"], "category"), "category_id"
    )
    match_counts = (
        catalog.groupBy("product_variant_id")
        .count()
        .toDF("product_variant_id", "matches")
    )
    row_count_check = checks.AggregateCheck(
        "paid_lines",
        checks.WHOLE_TABLE,
        "row_count",
        "sum(count * abs(zeroifnull(matches) - 1))",
    )
    return [
        checks.build_report(
            line_counts.join(match_counts, "product_variant_id", "left"),
            [row_count_check],
        )
    ]


def customer_metric_checks(metrics: DataFrame, sources: Tables) -> list[DataFrame]:
    """Check that total customer revenue matches the total of their paid orders."""
    orders = customer_orders(sources["shop_orders"], "total").withColumnRenamed(
        "total", "paid_revenue"
    )
    return [checks.check_totals(metrics, "customer_metrics", orders, ["paid_revenue"])]


def loyalty_checks(
    customers: DataFrame, categories: DataFrame, min_categories: int
) -> list[DataFrame]:
    """Check that both loyalty rankings are ordered by their metric and that every ranked customer is eligible."""
    eligibility_rule = checks.value_rule("category_diversity", low=min_categories)
    return [
        checks.check_ranking(
            customers, "aux_loyal_customers", "ranking_position", "average_ticket"
        ),
        checks.check_rows(customers, "aux_loyal_customers", [eligibility_rule]),
        checks.check_ranking(
            categories, "aux_loyal_categories", "ranking_position", "total_quantity"
        ),
    ]


def recommendation_checks(recommendations: DataFrame, k: int) -> list[DataFrame]:
    """Check that ranks run from 1 to k, scores are non-increasing and in [0, 1], and no product recommends itself."""
    rules = [
        checks.value_rule("similarity", low=0, high=1),
        checks.RowRule(
            "recommended_product_id",
            "not_itself",
            "recommended_product_id = reference_product_id",
        ),
    ]
    return [
        checks.check_ranking(
            recommendations, "aux_recommendations", "rank", "similarity", k
        ),
        checks.check_rows(recommendations, "aux_recommendations", rules),
    ]
