"""DuckDB SQL equivalents of the moving-average forecasting jobs."""

from tallyard.operators.commerce.back_office import STOCK_SCHEMA
from tallyard.plans.common_sql import DEMAND, union_all
from tallyard.plans.defaults import FORECAST_PRODUCT
from tallyard.plans.ingestion_sql import typed_file_query

DEMAND_LINES = f"""
    WITH {DEMAND}
    SELECT id AS order_item_id, order_id, status, placed_at, product_variant_id, product_id, product_name, quantity
    FROM demand WHERE placed_at < '2026-04-01'"""

MONTHLY_DEMAND = f"""
    WITH {DEMAND}
    SELECT product_id, month, coalesce(sum(quantity), 0)::BIGINT AS units,
           if(month < '2026-01-01', 'train', 'test') AS split
    FROM demand WHERE placed_at < '2026-04-01' GROUP BY product_id, month"""

_DEFAULT_CUTOFF = "SELECT DATE '2025-12-01' AS cutoff"
_DEMAND_BY_PRODUCT_ID = "SELECT product_id AS series, month, quantity FROM demand"


def _forecast_query(
    demand_sql: str,
    cutoffs_sql: str = _DEFAULT_CUTOFF,
    rounding: str = "ceil",
    fill_gaps: bool = False,
) -> str:
    """Build a forecast query over ``(series, month, quantity)`` with one row per series, cutoff and step."""
    age_expr = (
        "date_diff('month', month, cutoff)"
        if fill_gaps
        else "row_number() OVER newest_first - 1"
    )
    return f"""
        WITH monthly AS (SELECT series, month, coalesce(sum(quantity), 0)::BIGINT AS units FROM ({demand_sql}) GROUP BY ALL),
        history AS (
            SELECT *, {age_expr} AS age FROM monthly JOIN ({cutoffs_sql}) ON month <= cutoff
            WINDOW newest_first AS (PARTITION BY series, cutoff ORDER BY month DESC)),
        steps AS (
            SELECT series, cutoff, sum(if(age = 2, units, 0)) AS a, sum(if(age = 1, units, 0)) AS b,
                   sum(if(age = 0, units, 0)) AS c, {rounding}((a + b + c) / 3) AS d, {rounding}((b + c + d) / 3) AS e,
                   {rounding}((c + d + e) / 3) AS f
            FROM history GROUP BY series, cutoff),
        predictions AS (
            SELECT *, (cutoff + to_months(step))::DATE AS month
            FROM (SELECT series, cutoff, unnest([1, 2, 3]) AS step, unnest([d, e, f]) AS predicted FROM steps))
        SELECT series, cutoff, step, month, predicted, coalesce(units, 0) AS actual, abs(actual - predicted) AS error
        FROM predictions LEFT JOIN monthly USING (series, month)"""


CATALOG_DEMAND_FORECAST = f"""
    WITH {DEMAND}
    SELECT series AS product_id, month, predicted::BIGINT AS predicted_units, actual AS actual_units,
           error::BIGINT AS absolute_error
    FROM ({_forecast_query(_DEMAND_BY_PRODUCT_ID)})"""

_SINGLE_PRODUCT_DEMAND = f"""
    SELECT 1 AS series, month, quantity FROM demand WHERE product_name = '{FORECAST_PRODUCT}'
    UNION ALL SELECT 1, DATE '1000-01-01', 0"""

PRODUCT_DEMAND_FORECAST = f"""
    WITH {DEMAND}
    SELECT month, predicted::BIGINT AS predicted_units, actual AS actual_units, error::BIGINT AS absolute_error,
           (avg(error) OVER ())::DECIMAL(18,2) AS mae, (sum(predicted) OVER ())::BIGINT AS predicted_total,
           (sum(actual) OVER ())::BIGINT AS actual_total, actual_total - predicted_total AS shortfall
    FROM ({_forecast_query(_SINGLE_PRODUCT_DEMAND)})"""

_DEMAND_BY_PRODUCT_NAME = "SELECT product_name AS series, month, quantity FROM demand WHERE product_name IS NOT NULL"

CATALOG_FORECAST_ACCURACY = f"WITH {DEMAND}" + union_all(
    f"""SELECT series AS product_name, '{method}' AS method, sum(predicted)::DECIMAL(18,2) AS predicted_total,
               sum(actual)::BIGINT AS actual_total, sum(actual - predicted)::DECIMAL(18,2) AS shortfall,
               avg(error)::DECIMAL(18,2) AS mae
        FROM ({forecast_sql}) GROUP BY series"""
    for method, forecast_sql in {
        "rounded_up": _forecast_query(_DEMAND_BY_PRODUCT_NAME),
        "unrounded": _forecast_query(_DEMAND_BY_PRODUCT_NAME, rounding=""),
        "zero_filled": _forecast_query(_DEMAND_BY_PRODUCT_NAME, fill_gaps=True),
    }.items()
)

_BACKTEST_CUTOFFS = "SELECT range::DATE AS cutoff FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)"

ROLLING_FORECAST_BACKTEST = f"""
    WITH {DEMAND}
    SELECT cutoff, step, count(*) AS series, sum(predicted)::BIGINT AS predicted_total,
           sum(actual)::BIGINT AS actual_total, sum(error) / count(*) AS mae
    FROM ({_forecast_query(_DEMAND_BY_PRODUCT_ID, _BACKTEST_CUTOFFS)}) GROUP BY cutoff, step"""

STOCK_COVER = f"""
    WITH counts AS (
        FROM ({typed_file_query("stock_levels.csv", STOCK_SCHEMA)}) WHERE quantity_on_hand IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY product_variant_id, location_id ORDER BY updated_at DESC NULLS LAST, quantity_on_hand DESC)),
    stock AS (
        SELECT product_id, sum(quantity_on_hand) AS units FROM counts JOIN product_variants ON id = product_variant_id
        WHERE is_active AND quantity_on_hand > 0 GROUP BY product_id)
    SELECT product_id, sum(predicted_units)::BIGINT AS forecast_units,
           coalesce(any_value(units), 0)::DECIMAL(28,3) AS units_on_hand,
           ceil(greatest(forecast_units - units_on_hand, 0))::BIGINT AS units_to_order
    FROM ({CATALOG_DEMAND_FORECAST}) LEFT JOIN stock USING (product_id) GROUP BY product_id"""
