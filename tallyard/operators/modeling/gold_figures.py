"""Metrics used to approve a gold layer release: row counts, KPIs and rankings."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, expr

from tallyard.functions.columns import inline_rows, literal
from tallyard.operators.affinity import recommendations
from tallyard.operators.commerce import loyalty
from tallyard.operators.commerce.sales import paid_kpis
from tallyard.operators.core.grain import PAID, has_status
from tallyard.operators.core.joins import union_all
from tallyard.operators.core.key_sets import semi_join_keys
from tallyard.operators.core.multisets import compare_with_expected
from tallyard.session import create_literal_df
from tallyard.sources.retail import Tables

RELEASE_METRICS_SCHEMA = "figure string, position int, value decimal(38,6)"
SIMILARITY_TOLERANCE = Decimal("0.000001")

_KEY = ["figure", "position"]
_LIST_LENGTHS = {
    "loyal_customer": loyalty.LIST_LENGTH,
    "recommended_product": recommendations.DEFAULT_TOP_K,
    "similarity": recommendations.DEFAULT_TOP_K,
}


def _unpivot_metrics(df: DataFrame, position: str = "0", **values: str) -> DataFrame:
    return df.selectExpr(
        inline_rows(
            {
                "figure": literal(name),
                "position": position,
                "value": f"CAST({value} AS decimal(38,6))",
            }
            for name, value in values.items()
        )
    )


def compute_release_metrics(
    tables: Tables,
    customer_metrics: DataFrame,
    min_categories: int = loyalty.MIN_CATEGORIES,
) -> DataFrame:
    """Compute release metrics from the twelve tables and ``customer_metrics``, using ``RELEASE_METRICS_SCHEMA``.

    ``position`` is the rank for ranking metrics and 0 otherwise. Unfilled ranks have a null value.
    """
    orders = tables["fact_orders"]
    kpis = paid_kpis(orders.withColumnRenamed("order_id", "id"))
    paid_lines = semi_join_keys(
        tables["fact_order_items"],
        "order_id",
        orders.filter(has_status(PAID)).select("order_id"),
    )
    top_category_exprs = {
        "leading_category": "max(category_id)",
        "leading_units": "max(total_quantity)",
    }
    recommendation_exprs = {
        "recommended_product": "recommended_product_id",
        "similarity": "similarity",
    }
    rank_placeholders = [
        {"figure": name, "position": rank + 1}
        for name, size in _LIST_LENGTHS.items()
        for rank in range(size)
    ]
    metric_dfs = [
        *(_unpivot_metrics(df, **{name: "count(*)"}) for name, df in tables.items()),
        _unpivot_metrics(kpis, **{name: name for name in kpis.columns}),
        _unpivot_metrics(paid_lines, paid_lines="count(*)"),
        _unpivot_metrics(
            customer_metrics,
            eligible_customers=f"count_if(category_diversity >= {min_categories})",
        ),
        _unpivot_metrics(
            tables["aux_loyal_categories"].filter("ranking_position = 1"),
            **top_category_exprs,
        ),
        _unpivot_metrics(
            tables["aux_loyal_customers"],
            "ranking_position",
            loyal_customer="customer_id",
        ),
        _unpivot_metrics(tables["aux_recommendations"], "rank", **recommendation_exprs),
        create_literal_df(
            customer_metrics.sparkSession, rank_placeholders, RELEASE_METRICS_SCHEMA
        ),
    ]
    return union_all(metric_dfs).groupBy(*_KEY).agg(F.max("value").alias("value"))


def compare_release_metrics(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each metric's ``actual`` and ``expected`` value, a ``passed`` flag, and ``published`` (all passed).

    A metric missing from either side is treated as null. Similarity scores may differ by ``SIMILARITY_TOLERANCE``.
    """
    is_close = (
        f"figure = 'similarity' AND abs(actual - expected) <= {SIMILARITY_TOLERANCE}"
    )
    return (
        compare_with_expected(actual, expected, _KEY)
        .selectExpr(*_KEY, "actual_value AS actual", "expected_value AS expected")
        .withColumn("passed", expr(f"actual <=> expected OR ({is_close}) IS TRUE"))
        .withColumn("published", bool_and("passed").over(Window.partitionBy()))
    )
