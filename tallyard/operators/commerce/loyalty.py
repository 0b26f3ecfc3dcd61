"""Customer loyalty rankings based on average ticket (average order value) and category diversity.

Two definitions are in use. The *elite* rankings are strict: a category must exist in the category table, and a
customer whose totals are all null has a null ticket. The dashboard's *loyal* rankings are lenient: any category
id counts, and null totals are treated as 0. On clean data, both select the same customers.
"""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    isnotnull,
    lit,
    row_number,
    sequence,
    when,
)

from tallyard.functions.columns import sum_or_zero
from tallyard.functions.dates import calendar_year
from tallyard.functions.money import (
    AMOUNT_SUM,
    mean_sort_key,
    rounded_mean,
    unrounded_mean,
)
from tallyard.operators.core.grain import (
    PAID,
    Statuses,
    customer_orders,
    distinct_lines,
    distinct_orders,
    join_variants,
    names,
    ordered_variants,
    variant_catalog,
)
from tallyard.operators.core.ordering import top_k, top_k_per_group
from tallyard.operators.modeling.star_schema import dim_customer
from tallyard.sources.retail import Tables
from tallyard.sources.scratch import materialize

MIN_CATEGORIES = 13
LIST_LENGTH = 10

CategoryKey = Literal["category_id", "category_name"]


def customer_ticket(orders: DataFrame, statuses: Statuses = PAID) -> DataFrame:
    """Return order count, revenue and unrounded average ticket per customer, counting orders with null totals."""
    return (
        customer_orders(orders, "total", statuses=statuses)
        .groupBy("customer_id")
        .agg(count("*").alias("paid_orders"), F.sum("total").alias("paid_revenue"))
        .withColumn("average_ticket", unrounded_mean("paid_revenue", "paid_orders"))
    )


def _variant_categories(tables: Tables, listed_only: bool) -> DataFrame:
    variants = (
        variant_catalog(tables)
        .filter("category_id IS NOT NULL")
        .select("product_variant_id", "category_id")
    )
    return (
        variants.join(names(tables["categories"], "category"), "category_id")
        if listed_only
        else variants
    )


def _order_categories(
    tables: Tables, orders: DataFrame, listed_only: bool
) -> DataFrame:
    """Join ``orders`` to their lines and categories, dropping variants without a category."""
    lines = ordered_variants(tables["order_items"]).join(orders, "order_id")
    return join_variants(lines, _variant_categories(tables, listed_only), tables)


def category_diversity(
    tables: Tables, by: CategoryKey = "category_id", listed_only: bool = True
) -> DataFrame:
    """Count distinct categories, by id or name, in each customer's paid orders. Customers with none are omitted."""
    return (
        _order_categories(tables, customer_orders(tables["shop_orders"]), listed_only)
        .groupBy("customer_id")
        .agg(count_distinct(by).alias("category_diversity"))
    )


def customer_metrics(tables: Tables, by: CategoryKey = "category_id") -> DataFrame:
    """Return strict loyalty metrics for customers who bought from a category in the category table."""
    return customer_ticket(tables["shop_orders"]).join(
        category_diversity(tables, by), "customer_id"
    )


def _category_diversity_from_purchases(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    categories = products.filter("category_id IS NOT NULL").selectExpr(
        "id AS product_id", "category_id"
    )
    purchased_categories = purchases.join(categories, "product_id")
    return purchased_categories.groupBy("customer_id").agg(
        count_distinct("category_id").alias("category_diversity")
    )


def lenient_customer_metrics(
    tables: Tables, purchases: DataFrame | None = None
) -> DataFrame:
    """Return lenient loyalty metrics for every paying customer, defaulting to 0 for missing totals or categories.

    Pass the materialized ``purchase_pairs`` of the same tables as ``purchases`` to avoid rejoining the order lines.
    """
    if purchases is None:
        diversity = category_diversity(tables, listed_only=False)
    else:
        diversity = _category_diversity_from_purchases(purchases, tables["products"])
    return (
        customer_ticket(tables["shop_orders"])
        .join(diversity, "customer_id", "left")
        .fillna(0, ["paid_revenue", "average_ticket", "category_diversity"])
    )


def _filter_eligible_customers(metrics: DataFrame, min_categories: int) -> DataFrame:
    return metrics.filter(col("category_diversity") >= min_categories).withColumn(
        "_ticket",
        when(isnotnull("paid_revenue"), mean_sort_key("paid_revenue", "paid_orders")),
    )


def select_top_customers(
    metrics: DataFrame, min_categories: int = MIN_CATEGORIES, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` customers meeting ``min_categories`` by exact average ticket, breaking ties by lowest id."""
    sort_order = [desc_nulls_last("_ticket"), "customer_id"]
    return top_k(
        _filter_eligible_customers(metrics, min_categories),
        sort_order,
        k,
        "ranking_position",
    ).drop("_ticket")


def _units_by_category(
    tables: Tables, best: DataFrame, by: CategoryKey, listed_only: bool
) -> DataFrame:
    """Sum the units bought per category by the top customers in ``best``.

    Their orders are materialized first so the optimizer has accurate size statistics for this small subset.
    """
    matched_orders = tables["shop_orders"].join(
        broadcast(best.select("customer_id")), "customer_id", "left_semi"
    )
    matched_lines = tables["order_items"].join(
        materialize(distinct_orders(matched_orders), "orders"), "order_id", "left_semi"
    )
    return (
        distinct_lines(matched_lines, "quantity")
        .join(_variant_categories(tables, listed_only), "product_variant_id")
        .groupBy(by)
        .agg(sum_or_zero("quantity").alias("total_quantity"))
    )


def elite_customers(
    tables: Tables, min_categories: int = MIN_CATEGORIES, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the elite customers with their names.

    Names are joined after ranking, so customers missing from the dimension are dropped and not replaced.
    """
    return (
        broadcast(select_top_customers(customer_metrics(tables), min_categories, k))
        .join(dim_customer(tables), "customer_id")
        .orderBy("ranking_position")
        .limit(k)
        .select("customer_id", "legal_name", "average_ticket")
    )


def elite_top_category(
    tables: Tables, min_categories: int = MIN_CATEGORIES, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the elite customers' top category by units bought. Categories are keyed by name throughout."""
    top_customers = select_top_customers(
        customer_metrics(tables, by="category_name"), min_categories, k
    )
    units = _units_by_category(tables, top_customers, "category_name", listed_only=True)
    return units.orderBy(desc("total_quantity"), asc_nulls_last("category_name")).limit(
        1
    )


def loyal_customers(tables: Tables, best: DataFrame) -> DataFrame:
    """Format ``select_top_customers`` output for display, rounding the ticket and adding any customer attributes."""
    attributes = dim_customer(tables).join(
        broadcast(best.select("customer_id")), "customer_id", "left_semi"
    )
    return best.join(broadcast(attributes), "customer_id", "left").select(
        "customer_id",
        "paid_orders",
        "paid_revenue",
        rounded_mean("paid_revenue", "paid_orders").alias("average_ticket"),
        "category_diversity",
        *attributes.drop("customer_id").columns,
        "ranking_position",
    )


def loyal_categories(tables: Tables, best: DataFrame) -> DataFrame:
    """Rank categories by units bought by the customers from ``select_top_customers``, breaking ties by lowest id.

    The unpartitioned window processes only one row per category, regardless of the number of order lines.
    """
    rank_window = Window.orderBy(desc("total_quantity"), "category_id")
    return (
        _units_by_category(tables, best, "category_id", listed_only=False)
        .join(names(tables["categories"], "category"), "category_id", "left")
        .withColumn("ranking_position", row_number().over(rank_window))
    )


def loyal_customers_history(
    tables: Tables,
    first_year: int,
    last_year: int,
    min_categories: int = MIN_CATEGORIES,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return year-end snapshots of the loyal customer ranking, with each customer's prior-year rank.

    The facts are read once for all years and aggregated into yearly increments per customer (orders, revenue and
    categories bought for the first time). Only those increments are carried forward to later years.
    """
    dated_orders = tables["shop_orders"].filter(calendar_year("placed_at") <= last_year)
    effective_year = greatest(calendar_year("placed_at"), lit(first_year)).alias(
        "since"
    )
    yearly_spend = (
        customer_orders(dated_orders, effective_year, "total")
        .groupBy("customer_id", "since")
        .agg(count("*").alias("orders"), F.sum("total").alias("revenue"))
    )
    new_categories = (
        _order_categories(
            tables, customer_orders(dated_orders, effective_year), listed_only=False
        )
        .groupBy("customer_id", "category_id")
        .agg(F.min("since").alias("since"))
    )
    cumulative_metrics = (
        yearly_spend.unionByName(new_categories, allowMissingColumns=True)
        .withColumn("year", explode(sequence("since", lit(last_year))))
        .groupBy("year", "customer_id")
        .agg(
            F.sum("orders").alias("paid_orders"),
            sum_or_zero("revenue").cast(AMOUNT_SUM).alias("paid_revenue"),
            count("category_id").alias("category_diversity"),
        )
    )
    sort_order = [desc("_ticket"), "customer_id"]
    rankings = top_k_per_group(
        _filter_eligible_customers(cumulative_metrics, min_categories),
        ["year"],
        sort_order,
        k,
        "ranking_position",
    )
    prior_year_window = (
        Window.partitionBy("customer_id").orderBy("year").rangeBetween(-1, -1)
    )
    return rankings.select(
        "year",
        "ranking_position",
        "customer_id",
        "paid_orders",
        rounded_mean("paid_revenue", "paid_orders").alias("average_ticket"),
        "category_diversity",
        F.max("ranking_position").over(prior_year_window).alias("previous_position"),
    )
