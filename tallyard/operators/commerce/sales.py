"""Sales metrics and rollups for the dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_format,
    desc,
    explode,
    expr,
    grouping_id,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from tallyard.functions.columns import ColumnOrName, sum_or_zero
from tallyard.functions.dates import calendar_year, month_label, month_start
from tallyard.functions.money import AMOUNT_SUM, rounded_mean
from tallyard.operators.core.grain import (
    PAID,
    customer_orders,
    distinct_orders,
    has_status,
    join_variants,
    names,
    ordered_variants,
    variant_catalog,
)
from tallyard.operators.core.graphs import ancestors
from tallyard.session import estimate_aggregation_partitions
from tallyard.sources.retail import Tables


def _dated_orders(tables: Tables) -> DataFrame:
    return tables["shop_orders"].filter("placed_at IS NOT NULL")


def _paid_order_lines(
    tables: Tables, orders: DataFrame, *order_columns: ColumnOrName
) -> DataFrame:
    """Return one row per paid order line, with ``order_columns`` and the variant's cost, category and brand.

    Rows are repartitioned by ``order_id`` into partitions of bounded size, so deduplication, the header join and
    distinct order counts can all run within each partition.
    """
    lines = tables["order_items"].select(
        "id", "order_id", "product_variant_id", "quantity", "line_total"
    )
    headers = orders.filter(has_status(PAID)).select(
        expr("id AS order_id"), *order_columns
    )
    num_partitions = estimate_aggregation_partitions(lines.sparkSession, lines.count())
    return (
        join_variants(
            lines, variant_catalog(tables).drop("product_id", "product_name"), tables
        )
        .repartition(num_partitions, "order_id")
        .distinct()
        .join(headers.repartition(num_partitions, "order_id").distinct(), "order_id")
    )


def paid_kpis(orders: DataFrame) -> DataFrame:
    """Return a single row with the count, revenue, average ticket and total discount of paid orders."""
    return distinct_orders(orders, "total", "discount_amount").agg(
        count("*").alias("paid_orders"),
        sum_or_zero("total").alias("paid_revenue"),
        rounded_mean(sum_or_zero("total"), count("*")).alias("average_ticket"),
        sum_or_zero("discount_amount").alias("paid_discount"),
    )


def dashboard_rollup(tables: Tables) -> DataFrame:
    """Build a cube of paid order metrics by month, channel and location.

    ``level`` is the grouping id: 4 if month is rolled up, plus 2 for channel, plus 1 for location. It distinguishes
    subtotals from groups whose channel or location is null in the source data.
    """
    month = month_label("placed_at").alias("year_month")
    dimensions = ["year_month", "channel", "location_id"]
    return (
        distinct_orders(
            _dated_orders(tables),
            month,
            "channel",
            "location_id",
            "customer_id",
            "total",
            "discount_amount",
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            count("*").alias("paid_orders"),
            count_distinct("customer_id").alias("buyers"),
            sum_or_zero("total").alias("revenue"),
            sum_or_zero("discount_amount").alias("discount"),
        )
        .join(names(tables["locations"], "location"), "location_id", "left")
        .select(
            "level",
            *dimensions,
            "location_name",
            "paid_orders",
            "buyers",
            "revenue",
            "discount"
        )
        .withColumn("average_ticket", rounded_mean("revenue", "paid_orders"))
    )


def salesperson_ranking(tables: Tables) -> DataFrame:
    """Rank salespeople by paid revenue within each year, and include their prior-year revenue."""
    year = calendar_year("placed_at").alias("year")
    employee_id = col("salesperson_id").alias("employee_id")
    rank_window = Window.partitionBy("year").orderBy(desc("revenue"), "employee_id")
    prior_year_window = (
        Window.partitionBy("employee_id").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        distinct_orders(_dated_orders(tables), year, employee_id, "total")
        .groupBy("year", "employee_id")
        .agg(count("*").alias("paid_orders"), sum_or_zero("total").alias("revenue"))
        .join(
            tables["employees"].selectExpr("id AS employee_id", "full_name"),
            "employee_id",
        )
        .select(
            "year",
            "employee_id",
            "full_name",
            "paid_orders",
            "revenue",
            rounded_mean("revenue", "paid_orders").alias("average_ticket"),
            row_number().over(rank_window).alias("ranking_position"),
            F.max("revenue").over(prior_year_window).alias("previous_revenue"),
        )
    )


def category_brand_sales(tables: Tables) -> DataFrame:
    """Aggregate paid lines into order count, units, line revenue and margin per month, category and brand."""
    dimensions = ["category_id", "brand_id", "category_name", "brand_name"]
    return (
        _paid_order_lines(
            tables, _dated_orders(tables), month_start("placed_at").alias("month")
        )
        .groupBy("month", "category_id", "brand_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("line_total").alias("line_revenue"),
            sum_or_zero("line_total - quantity * cost_price").alias("margin"),
        )
        .join(names(tables["categories"], "category"), "category_id", "left")
        .join(names(tables["brands"], "brand"), "brand_id", "left")
        .withColumn("year_month", month_label("month"))
        .select(
            "year_month", *dimensions, "order_count", "units", "line_revenue", "margin"
        )
    )


def approximate_category_buyers(tables: Tables, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct paying customers per category and ``period`` (each month, each year and 'all').

    Builds one Theta sketch per category and month, then unions them for the longer periods. A sketch keeps the
    2 ** ``sketch_bits`` smallest hashes, so it is exact up to that many buyers. Above that, the standard error is
    0.8% at the default size. Duplicates and row order do not affect the result.
    """
    monthly_sketches = (
        ordered_variants(tables["order_items"])
        .join(
            customer_orders(
                _dated_orders(tables), month_start("placed_at").alias("month")
            ),
            "order_id",
        )
        .transform(
            join_variants,
            variant_catalog(tables).filter("category_id IS NOT NULL"),
            tables,
        )
        .groupBy("category_id", "month")
        .agg(theta_sketch_agg("customer_id", sketch_bits).alias("sketch"))
    )
    periods = array(month_label("month"), date_format("month", "yyyy"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("category_id", "period")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", sketch_bits)).alias(
                "buyers"
            )
        )
    )


def category_tree_rollup(tables: Tables) -> DataFrame:
    """Roll up paid units, line revenue and buyers for each category, including its descendants.

    Lines are pre-aggregated to one row per category and customer before fanning out to each ancestor.
    """
    hierarchy = ancestors(
        tables["categories"].selectExpr("id AS node", "parent_category_id AS parent")
    )
    node_stats = (
        hierarchy.selectExpr(
            "stack(2, node, 1, 0, ancestor, 0, 1) AS (category_id, above, below)"
        )
        .groupBy("category_id")
        .agg(
            expr("int(sum(above) - 1) AS depth"),
            expr("int(sum(below)) AS subtree_size"),
        )
    )
    sales = (
        _paid_order_lines(tables, tables["shop_orders"], "customer_id")
        .groupBy(col("category_id").alias("node"), "customer_id")
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
        .join(hierarchy, "node")
        .groupBy(col("ancestor").alias("category_id"))
        .agg(
            expr("sum(IF(node = ancestor, units, 0)) AS own_units"),
            F.sum("units").alias("subtree_units"),
            F.sum("revenue").cast(AMOUNT_SUM).alias("subtree_revenue"),
            count_distinct("customer_id").alias("subtree_buyers"),
        )
    )
    return node_stats.join(sales, "category_id", "left").fillna(0)
