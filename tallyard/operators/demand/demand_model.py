"""Top-down demand forecast: the market's trend and seasonality, multiplied by each series' market share.

Most products have sales too sparse to estimate seasonality individually, but it is clear in aggregate. The trend and
twelve month effects are therefore fitted to the monthly totals, and only the share is estimated per product. That
share is an exponentially weighted mean of its history, with the decay factor selected on held-out training months.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, least, lit, month, year

from tallyard.functions.columns import inline_rows, literal, literals, sum_or_zero
from tallyard.operators.demand.forecast import HORIZON, month_after
from tallyard.session import create_literal_df

# Candidate decay factors: the fraction of its weight that an observation retains per month.
DECAY_FACTORS = (0.99, 0.97, 0.94, 0.88, 0.75)

BASELINE_MONTHS = 3

# Trend and seasonality cannot be separated with only one year of data.
MIN_MONTHS_FOR_SEASONALITY = 13

_HELD_OUT_MONTHS = 6
_MARKET_DECAY = 0.95

# A month with a log-scale residual of this size gets half weight.
_OUTLIER_RESIDUAL_THRESHOLD = 0.2
_FIT_ITERATIONS = 25


@dataclass(frozen=True)
class DemandModel:
    """A model fitted up to the ``cutoff`` month. Months are indexed by age: 0 is the cutoff, -1 the month after."""

    cutoff: date
    market_history: Mapping[int, int]
    market_coefficients: np.ndarray
    memory: float

    @classmethod
    def fit(
        cls,
        series: DataFrame,
        keys: Sequence[str],
        cutoff: date,
        min_seasonal_months: int = MIN_MONTHS_FOR_SEASONALITY,
    ) -> "DemandModel":
        """Fit the model to a materialized ``monthly_demand`` table, ignoring months after the cutoff.

        With fewer than ``min_seasonal_months`` months of history, trend and seasonality are regularised to near zero.
        """
        history = _with_age(series, cutoff).filter("age >= 0")
        market = dict(
            history.groupBy("age")
            .agg(F.sum("units").alias("units"))
            .filter("units > 0")
            .collect()
        )
        return cls(
            cutoff,
            market,
            _fit_market(market, min_seasonal_months),
            _select_decay_factor(history, keys, market),
        )

    def market_units(self, age: int) -> float:
        """Return the expected total units across all series for the month at ``age``."""
        return (
            float(np.exp(_market_design_matrix([age]) @ self.market_coefficients)[0])
            if self.market_history
            else 0.0
        )

    def predict(
        self, series: DataFrame, keys: Sequence[str], horizon: int = HORIZON
    ) -> DataFrame:
        """Return predicted, actual and recent-average units per forecast ``month`` for each series with history."""
        steps = range(1, horizon + 1)
        actuals = [
            expr(f"sum(IF(age = {-step}, units, 0)) AS actual_{step}") for step in steps
        ]
        is_recent = f"age BETWEEN 0 AND {BASELINE_MONTHS - 1}"
        baseline = expr(
            f"sum(IF({is_recent}, units, 0)) / {BASELINE_MONTHS} AS baseline_units"
        )
        series_with_age = _with_age(series, self.cutoff)
        shares = _compute_market_shares(
            series_with_age,
            keys,
            self.market_history,
            [self.memory],
            0,
            baseline,
            *actuals,
        )
        forecast_rows = (
            {
                "month": literal(month_after(self.cutoff, step)),
                "predicted_units": f"share_0 * {literal(self.market_units(-step))}",
                "actual_units": f"actual_{step}",
            }
            for step in steps
        )
        return shares.selectExpr(*keys, inline_rows(forecast_rows), "baseline_units")


def _with_age(series: DataFrame, cutoff: date) -> DataFrame:
    return series.withColumn(
        "age", (cutoff.year - year("month")) * 12 + cutoff.month - month("month")
    )


def _market_design_matrix(ages: Sequence[int]) -> np.ndarray:
    """Build the regressors for log demand: an intercept, an annual trend and one-hot month-of-year indicators."""
    ages = np.array(ages, dtype=int)
    return np.column_stack([np.ones(len(ages)), -ages / 12, np.eye(12)[ages % 12]])


def _fit_market(market: Mapping[int, int], min_seasonal_months: int) -> np.ndarray:
    """Fit log monthly totals by iteratively reweighted least squares, downweighting partial months and outliers."""
    ages = sorted(market)
    features = _market_design_matrix(ages)
    target = np.log([float(market[age]) for age in ages])
    recency_weights = _MARKET_DECAY ** np.array(ages, dtype=float)
    penalty = np.diag(
        [1e-9]
        + [1e-3 if len(ages) >= min_seasonal_months else 1e3] * (features.shape[1] - 1)
    )
    # Start with weak recency weighting so that a single recent outlier cannot dominate the fit.
    weights = recency_weights**0.25
    for _ in range(_FIT_ITERATIONS):
        coefficients = np.linalg.solve(
            (features.T * weights) @ features + penalty, (features.T * weights) @ target
        )
        weights = recency_weights / (
            1 + ((target - features @ coefficients) / _OUTLIER_RESIDUAL_THRESHOLD) ** 2
        )
    return coefficients


def _cumulative_decayed_market(
    spark: SparkSession, market: Mapping[int, int], decay_factors: Sequence[float]
) -> DataFrame:
    """Return, for each possible first month of a series, the decayed ``market`` total since then per decay factor."""
    ages = range(max(market, default=0) + 1)
    cumulative_units = np.cumsum(
        [[market.get(age, 0) * decay**age for decay in decay_factors] for age in ages],
        axis=0,
    )
    rows = [
        {"first_age": age, "market": cumulative_units[age].tolist()} for age in ages
    ]
    return create_literal_df(spark, rows, "first_age int, market array<double>")


def _compute_market_shares(
    series: DataFrame,
    keys: Sequence[str],
    market: Mapping[int, int],
    decay_factors: Sequence[float],
    min_age: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each series' market share per decay factor (``share_<i>``), from its first month through ``min_age``.

    Any ``extra_aggs`` are computed in the same aggregation.
    """
    market = {age: units for age, units in market.items() if age >= min_age}
    decayed_units = (
        expr(f"sum(IF(age >= {min_age}, units * pow({decay}D, age), 0))")
        for decay in decay_factors
    )
    shares = {
        f"share_{i}": expr(f"greatest(try_divide(own[{i}], market[{i}]), 0)")
        for i in range(len(decay_factors))
    }
    return (
        series.groupBy(*keys)
        .agg(
            F.max("age").alias("first_age"),
            array(*decayed_units).alias("own"),
            *extra_aggs,
        )
        .filter(col("first_age") >= min_age)
        .withColumn("first_age", least("first_age", lit(max(market, default=0))))
        .join(
            broadcast(
                _cumulative_decayed_market(series.sparkSession, market, decay_factors)
            ),
            "first_age",
            "left",
        )
        .withColumns(shares)
    )


def _select_decay_factor(
    history: DataFrame, keys: Sequence[str], market: Mapping[int, int]
) -> float:
    """Hold out the last training months and return the decay factor whose shares minimise squared error on them."""
    holdout_totals = [float(market.get(age, 0)) for age in range(_HELD_OUT_MONTHS)]
    cross_term = sum_or_zero(
        f"units * get(array({literals(holdout_totals)}), age)"
    ).alias("overlap")
    shares = _compute_market_shares(
        history, keys, market, DECAY_FACTORS, _HELD_OUT_MONTHS, cross_term
    )
    # Squared error of share * market, omitting the term that is constant across decay factors.
    sum_squares = sum(units**2 for units in holdout_totals)
    errors = (
        sum_or_zero(f"share_{i} * (share_{i} * {sum_squares}D - 2 * overlap)")
        for i in range(len(DECAY_FACTORS))
    )
    return DECAY_FACTORS[int(np.argmin(shares.agg(*errors).first()))]
