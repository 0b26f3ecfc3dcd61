"""Monthly demand and its recursive moving-average forecast, for any number of series in one job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from tallyard.functions.columns import inline_rows, literal, sum_or_zero
from tallyard.functions.dates import month_start, start_of_day
from tallyard.functions.money import AMOUNT, rounded_mean
from tallyard.operators.core.grain import (
    Statuses,
    distinct_lines,
    distinct_orders,
    variant_catalog,
)
from tallyard.operators.core.joins import union_all
from tallyard.operators.core.ordering import top_k_per_group
from tallyard.session import create_literal_df
from tallyard.sources.retail import Tables
from tallyard.sources.scratch import materialize

DEMAND_STATUSES = ("paid", "confirmed")
HORIZON = 3

_FRACTIONAL_UNITS = "decimal(28,10)"
_DEMAND_LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "status",
    "placed_at",
    "product_variant_id",
    "product_id",
    "product_name",
    "quantity",
)


@dataclass(frozen=True)
class MovingAverage:
    """Each month is predicted as the sum of the last ``window`` values over ``window``, and then joins them.

    The divisor stays the same for a shorter history. ``round_up`` makes every prediction a whole number before
    it is used again. Months without sales are skipped, unless ``fill_gaps`` counts them as 0.
    """

    window: int = 3
    round_up: bool = True
    fill_gaps: bool = False

    def next_value(self, history: Sequence[str]) -> str:
        """SQL for the prediction that follows the columns of ``history``, oldest first."""
        total = " + ".join(history[-self.window :])
        if self.round_up:
            return f"({total} + pmod(-({total}), {self.window})) DIV {self.window}"
        return f"CAST(CAST({total} AS {_FRACTIONAL_UNITS}) / {self.window} AS {_FRACTIONAL_UNITS})"


def month_after(month: date, months: int = 1) -> date:
    """The first day of the month that lies ``months`` later."""
    year, index = divmod(month.year * 12 + month.month - 1 + months, 12)
    return date(year, index + 1, 1)


def demand_lines(
    tables: Tables,
    before: date,
    product_name: str | None = None,
    statuses: Statuses = DEMAND_STATUSES,
    active_only: bool = True,
) -> DataFrame:
    """The order lines that count as demand and were placed before a day, of all products or of one name."""
    lines = tables["order_items"]
    catalog = variant_catalog(tables, active_only)
    if product_name is not None:
        # Once stored, the few variants are known to be few, and their lines are picked out during the scan.
        catalog = materialize(
            catalog.filter(f"product_name = {literal(product_name)}"), "variants"
        )
        lines = lines.join(catalog, "product_variant_id", "left_semi")
    dated = _join_order_dates(lines, tables, before, statuses)
    return dated.join(catalog, "product_variant_id").select(*_DEMAND_LINE_COLUMNS)


def _join_order_dates(
    lines: DataFrame, tables: Tables, before: date, statuses: Statuses
) -> DataFrame:
    orders = tables["shop_orders"].filter(col("placed_at") < start_of_day(before))
    headers = distinct_orders(orders, "status", "placed_at", statuses=statuses)
    return distinct_lines(lines, "quantity").join(headers, "order_id")


def catalog_demand(tables: Tables, before: date, keys: Sequence[str]) -> DataFrame:
    """The monthly demand of all active products, by ``keys`` of the catalogue.

    Lines are summed per variant and month before they meet the catalogue, so a best seller is no hot key.
    """
    lines = _join_order_dates(tables["order_items"], tables, before, DEMAND_STATUSES)
    return (
        monthly_demand(lines, ["product_variant_id"])
        .join(variant_catalog(tables, active_only=True), "product_variant_id")
        .groupBy(*keys, "month")
        .agg(sum_or_zero("units").alias("units"))
    )


def monthly_demand(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``units`` per series and ``month``. Months without lines are absent."""
    return lines.groupBy(*keys, month_start("placed_at").alias("month")).agg(
        sum_or_zero("quantity").alias("units")
    )


def temporal_split(
    series: DataFrame, cutoff: date, horizon: int = HORIZON
) -> DataFrame:
    """Label the months up to the cutoff 'train' and the next ``horizon`` months 'test'; later ones are dropped."""
    return series.filter(col("month") <= month_after(cutoff, horizon)).withColumn(
        "split", when(col("month") <= cutoff, "train").otherwise("test")
    )


def _forecast_origins(
    series: DataFrame,
    keys: Sequence[str],
    first_cutoff: date,
    last_cutoff: date,
    near: Mapping[int, str],
) -> DataFrame:
    """Per series and ``cutoff``, its last month up to then, with the months around it as the structs in ``near``.

    A month ends the history for all cutoffs until the series' next month, so one window serves any number of
    cutoffs. Older months than any cutoff can need are dropped before the shuffle.
    """
    later_cutoffs = (
        (last_cutoff.year - first_cutoff.year) * 12
        + last_cutoff.month
        - first_cutoff.month
    )
    in_time = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY month)"
    neighbours = (
        f"lead(struct(month, units), {offset}) {in_time} AS {name}"
        for offset, name in near.items()
    )
    first = f"greatest(month, {literal(first_cutoff)})"
    last = f"least(add_months({near[1]}.month, -1), {literal(last_cutoff)})"
    return (
        top_k_per_group(
            series, keys, [desc("month")], len(near) + later_cutoffs, "recency"
        )
        .selectExpr("*", *neighbours)
        .filter(f"{first} <= {last}")
        .selectExpr(
            "*", f"explode(sequence({first}, {last}, INTERVAL 1 MONTH)) AS cutoff"
        )
    )


def moving_average_forecast(
    series: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    last_cutoff: date | None = None,
    method: MovingAverage = MovingAverage(),
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast every series that has history from a cutoff month, or from each month up to ``last_cutoff``.

    One row per series, ``cutoff`` and ``step``, with the predicted ``month``, ``predicted_units``,
    ``actual_units`` (0 without sales) and ``absolute_error``. Months after a cutoff never affect its predictions.
    """
    near = {
        offset: f"near_{index}"
        for index, offset in enumerate(range(1 - method.window, horizon + 1))
    }
    last_cutoff = last_cutoff or cutoff
    origins = _forecast_origins(
        temporal_split(series, last_cutoff, horizon), keys, cutoff, last_cutoff, near
    )

    def units_at(months_after_cutoff: int) -> str:
        cases = " ".join(
            f"WHEN {name}.month THEN {name}.units" for name in near.values()
        )
        return f"CASE add_months(cutoff, {months_after_cutoff}) {cases} ELSE 0 END"

    history = [f"value_{index}" for index in range(method.window)]
    past = range(1 - method.window, 1)
    known = [
        units_at(offset) if method.fill_gaps else f"coalesce({near[offset]}.units, 0)"
        for offset in past
    ]
    origins = origins.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in zip(history, known))
    )
    steps = []
    for step in range(1, horizon + 1):
        predicted = f"value_{len(history)}"
        origins = origins.selectExpr(
            "*", f"{method.next_value(history)} AS {predicted}"
        )
        history.append(predicted)
        steps.append(
            {
                "step": literal(step),
                "predicted_units": predicted,
                "actual_units": units_at(step),
            }
        )
    return origins.selectExpr(*keys, "cutoff", inline_rows(steps)).selectExpr(
        "*",
        "add_months(cutoff, step) AS month",
        "abs(actual_units - predicted_units) AS absolute_error",
    )


def forecast_accuracy(forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: the number of ``predictions``, both totals, the ``shortfall`` and the summed error."""
    return forecast.groupBy(*keys).agg(
        count("*").alias("predictions"),
        F.sum("predicted_units").alias("predicted_total"),
        F.sum("actual_units").alias("actual_total"),
        expr("sum(actual_units - predicted_units) AS shortfall"),
        F.sum("absolute_error").alias("total_error"),
    )


def rounded_mae() -> Column:
    """The mean absolute error of a ``forecast_accuracy`` row, to 2 places."""
    return rounded_mean(col("total_error").cast(_FRACTIONAL_UNITS), "predictions")


def compare_methods(
    series: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    methods: Mapping[str, MovingAverage],
) -> DataFrame:
    """Totals, shortfall and mean absolute error of each series under each named method, to 2 places."""
    return union_all(
        forecast_accuracy(
            moving_average_forecast(series, keys, cutoff, method=method), keys
        ).select(
            *keys,
            lit(name).alias("method"),
            F.round("predicted_total", 2).cast(AMOUNT).alias("predicted_total"),
            "actual_total",
            F.round("shortfall", 2).cast(AMOUNT).alias("shortfall"),
            rounded_mae().alias("mae"),
        )
        for name, method in methods.items()
    )


def product_forecast(
    tables: Tables,
    product_name: str,
    cutoff: date,
    method: MovingAverage = MovingAverage(),
    horizon: int = HORIZON,
) -> DataFrame:
    """The forecast for one product name, pooling its ids, with the accuracy over the horizon on every row."""
    keys = ["product_name"]
    sold = monthly_demand(
        demand_lines(tables, month_after(cutoff, horizon + 1), product_name), keys
    )
    # A zero before all history changes no sum, and gives a product that never sold a forecast too.
    start = create_literal_df(
        sold.sparkSession,
        [{"product_name": product_name, "month": date.min, "units": 0}],
        sold.schema,
    )
    forecast = moving_average_forecast(
        sold.unionByName(start), keys, cutoff, method=method, horizon=horizon
    )
    per_month = ["month", "predicted_units", "actual_units", "absolute_error"]
    return (
        forecast.join(forecast_accuracy(forecast, keys), keys)
        .withColumn("mae", rounded_mae())
        .select(*per_month, "mae", "predicted_total", "actual_total", "shortfall")
    )
