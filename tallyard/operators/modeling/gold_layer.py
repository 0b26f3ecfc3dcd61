"""The gold layer: the twelve tables behind the dashboard, built from valid rows only."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.affinity.purchases import purchase_pairs
from tallyard.operators.affinity.recommendations import (
    DEFAULT_TOP_K,
    product_recommendations,
)
from tallyard.operators.commerce import loyalty
from tallyard.operators.core.joins import union_all
from tallyard.operators.modeling import gold_rules, star_schema
from tallyard.operators.modeling.calendars import DASHBOARD_PERIOD, Period, dim_date
from tallyard.operators.modeling.gold_rules import (
    GOLD_FOREIGN_KEYS,
    GOLD_KEYS,
    SCREENED_FOREIGN_KEYS,
)
from tallyard.operators.quality import checks, screening
from tallyard.operators.quality.integrity import KeyFrequencies
from tallyard.session import map_concurrently, run_concurrently
from tallyard.sources.retail import Tables
from tallyard.sources.scratch import materialize, temporary_folder, temporary_table


@dataclass(frozen=True)
class GoldLayer:
    """The twelve gold ``tables``, plus the ``screened`` dimensions and facts, which still include invalid rows.

    ``metrics`` covers all paying customers and is the input to the loyalty rankings. ``reports`` holds the data
    quality results for primary keys, foreign keys, date coverage, column names, totals and rankings.
    """

    tables: Tables
    screened: Tables
    metrics: DataFrame
    reports: list[DataFrame]


@contextmanager
def gold_layer(
    spark: SparkSession,
    sources: Tables,
    product_name: str,
    period: Period = DASHBOARD_PERIOD,
    min_categories: int = loyalty.MIN_CATEGORIES,
) -> Iterator[GoldLayer]:
    """Build the gold layer with recommendations for ``product_name``. The sources are not modified.

    The fact tables are materialized in temporary storage and deleted when the context exits.
    """
    with temporary_folder(spark, "gold-layer") as folder:
        screened = _screen_star_tables(
            spark, star_tables(spark, sources, period), sources, folder
        )
        star = {name: screening.get_valid_rows(df) for name, df in screened.items()}
        (tables, metrics), reports = run_concurrently(
            spark,
            lambda: with_ranking_tables(
                spark, star, sources, product_name, min_categories
            ),
            lambda: _star_reports(star, screened, sources, period),
        )
        yield GoldLayer(
            tables,
            screened,
            metrics,
            _layer_reports(tables, metrics, sources, min_categories) + reports,
        )


def with_ranking_tables(
    spark: SparkSession,
    star: Tables,
    sources: Tables,
    product_name: str,
    min_categories: int = loyalty.MIN_CATEGORIES,
) -> tuple[Tables, DataFrame]:
    """Return the star schema with the three ranking tables added, and the underlying customer metrics."""
    valid_sources = _build_valid_sources(star, sources)

    def build_loyalty_tables() -> list[DataFrame]:
        metrics = materialize(
            loyalty.lenient_customer_metrics(valid_sources, purchases),
            "customer-metrics",
        )
        top_customers = loyalty.select_top_customers(metrics, min_categories)
        rankings = [
            loyalty.loyal_customers(valid_sources, top_customers),
            loyalty.loyal_categories(valid_sources, top_customers),
        ]
        return [metrics, *map_concurrently(spark, materialize, rankings)]

    def build_recommendations() -> DataFrame:
        return materialize(
            product_recommendations(purchases, sources["products"], product_name)
        )

    with temporary_table(
        purchase_pairs(valid_sources), "purchases", compact=True
    ) as purchases:
        (metrics, customers, categories), recommendations = run_concurrently(
            spark, build_loyalty_tables, build_recommendations
        )
    rankings = {
        "aux_loyal_customers": customers,
        "aux_loyal_categories": categories,
        "aux_recommendations": recommendations,
    }
    return {**star, **rankings}, metrics


def _star_reports(
    star: Tables, screened: Tables, sources: Tables, period: Period
) -> list[DataFrame]:
    return [
        checks.check_calendar(star["dim_date"], "dim_date", "date", *period),
        checks.check_rows(
            star["fact_orders"], "fact_orders", [gold_rules.ORDER_EQUATION]
        ),
        *gold_rules.product_checks(screened["dim_product"], sources),
        *gold_rules.order_checks(screened["fact_orders"], sources),
        *gold_rules.order_item_checks(star["fact_order_items"]),
        *gold_rules.paid_line_checks(_build_valid_sources(star, sources)),
    ]


def _layer_reports(
    tables: Tables, metrics: DataFrame, sources: Tables, min_categories: int
) -> list[DataFrame]:
    """Build the reports for checks that also depend on the three ranking tables."""
    return [
        KeyFrequencies(tables, GOLD_KEYS, GOLD_FOREIGN_KEYS).bitmap_checks(),
        union_all(checks.check_columns(df, name) for name, df in tables.items()),
        *gold_rules.customer_metric_checks(
            metrics, _build_valid_sources(tables, sources)
        ),
        *gold_rules.loyalty_checks(
            tables["aux_loyal_customers"],
            tables["aux_loyal_categories"],
            min_categories,
        ),
        *gold_rules.recommendation_checks(tables["aux_recommendations"], DEFAULT_TOP_K),
    ]


def star_tables(
    spark: SparkSession, sources: Tables, period: Period = DASHBOARD_PERIOD
) -> Tables:
    """Build the five dimensions and four fact tables without quarantining any rows."""
    return {
        "dim_date": dim_date(spark, period),
        "dim_customer": star_schema.dim_customer(sources),
        "dim_product": star_schema.dim_product(sources),
        "dim_location": star_schema.dim_location(sources),
        "dim_employee": star_schema.dim_employee(sources),
        "fact_orders": star_schema.fact_orders(sources),
        "fact_order_items": star_schema.fact_order_items(sources),
        "fact_returns": star_schema.fact_returns(sources),
        "fact_return_items": star_schema.fact_return_items(sources),
    }


def _screen_star_tables(
    spark: SparkSession, star: Tables, sources: Tables, folder: str
) -> Tables:
    lookups = {name: sources[name] for name in star_schema.PRODUCT_LOOKUPS}
    screened = screening.flag_invalid_rows(
        spark,
        star | lookups,
        keys=GOLD_KEYS | dict.fromkeys(lookups, "id"),
        foreign_keys=SCREENED_FOREIGN_KEYS,
        rules={"fact_orders": [gold_rules.ORDER_EQUATION]},
        folder=folder,
    )
    return {name: screened[name] for name in star}


def _build_valid_sources(star: Tables, sources: Tables) -> Tables:
    """Return the sources with the raw orders, order lines and variants replaced by their valid rows."""
    source_to_gold = {
        "shop_orders": "fact_orders",
        "order_items": "fact_order_items",
        "product_variants": "dim_product",
    }
    valid_tables = {
        source: star[name].withColumnRenamed(GOLD_KEYS[name], "id")
        for source, name in source_to_gold.items()
    }
    return {**sources, **valid_tables}
