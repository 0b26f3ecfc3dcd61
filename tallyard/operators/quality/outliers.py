"""Outlier detection using the interquartile range (IQR) rule. Outliers are reported for review, never removed."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tallyard.functions.columns import ColumnOrName, as_column
from tallyard.functions.dates import calendar_year
from tallyard.operators.core.joins import union_all
from tallyard.operators.core.ordering import top_k
from tallyard.operators.core.quantiles import exact_quantiles

IQR_MULTIPLIER = Decimal("1.5")


@dataclass(frozen=True)
class Fences:
    """A column's quartiles and Tukey fences. All fields are ``None`` if the column has no non-null values."""

    q1: Decimal | None = None
    q3: Decimal | None = None
    lower_fence: Decimal | None = None
    upper_fence: Decimal | None = None

    def is_below(self, value: ColumnOrName) -> Column:
        """Check whether the value is strictly below the lower fence."""
        return as_column(value) < lit(self.lower_fence)

    def is_outside(self, value: ColumnOrName) -> Column:
        """Check whether the value is strictly outside the fences."""
        return self.is_below(value) | (as_column(value) > lit(self.upper_fence))


def exact_fences(
    df: DataFrame, column: str, multiplier: Decimal = IQR_MULTIPLIER
) -> Fences:
    """Compute fences at ``multiplier`` times the IQR beyond the exact quartiles."""
    quartiles = exact_quantiles(df, column, [0.25, 0.75])
    if quartiles is None:
        return Fences()
    q1, q3 = quartiles
    return Fences(q1, q3, q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))


def outlier_aggregates(fences: Fences, column: str) -> dict[str, Column]:
    """Return aggregates for the quartiles, fences, outlier count and outlier percentage of all rows."""
    outlier_count = count_if(fences.is_outside(column))
    fence_columns = {
        name: lit(value).cast("double") for name, value in vars(fences).items()
    }
    return fence_columns | {
        "outliers": outlier_count,
        "outlier_pct": try_divide(outlier_count * 100, count("*")),
    }


def iqr_summary(
    df: DataFrame, column: str, multiplier: Decimal = IQR_MULTIPLIER
) -> DataFrame:
    """Return a single row with the quartiles, ``iqr``, fences, and outlier count and percentage."""
    aggregates = outlier_aggregates(exact_fences(df, column, multiplier), column)
    return df.agg(*(expr.alias(name) for name, expr in aggregates.items())).withColumn(
        "iqr", F.expr("q3 - q1")
    )


def iqr_outliers(df: DataFrame, column: str, fences: Fences | None = None) -> DataFrame:
    """Return the rows strictly outside the fences, with ``side`` set to 'low' or 'high'."""
    fences = fences or exact_fences(df, column)
    side = when(fences.is_below(column), "low").otherwise("high")
    return df.filter(fences.is_outside(column)).withColumn("side", side)


def extreme_outliers(
    df: DataFrame, column: str, key: str, n: int = 5, fences: Fences | None = None
) -> DataFrame:
    """Return the ``n`` smallest and ``n`` largest outliers, with ``side`` and ``position``. The sets may overlap."""
    outliers_df = iqr_outliers(df, column, fences)
    return union_all(
        top_k(outliers_df, [sort_order, key], n, "position").withColumn(
            "side", lit(side)
        )
        for side, sort_order in (("smallest", asc(column)), ("largest", desc(column)))
    )


def approximate_fences_by_year(
    df: DataFrame,
    column: str,
    date_column: str,
    multiplier: Decimal = IQR_MULTIPLIER,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate quartiles and fences, with exact outlier counts, per year and overall (``scope`` 'all').

    Each quartile is an actual column value with a rank error of at most n / ``accuracy``.
    """
    scopes = array_compact(array(lit("all"), calendar_year(date_column).cast("string")))
    values_df = df.filter(isnotnull(column)).select(
        col(column).alias("value"), explode(scopes).alias("scope")
    )
    quartiles = percentile_approx("value", [0.25, 0.75], accuracy)
    fence_offset = F.expr("q3 - q1") * multiplier
    fences_df = (
        values_df.groupBy("scope")
        .agg(quartiles[0].alias("q1"), quartiles[1].alias("q3"))
        .withColumns(
            {
                "lower_fence": col("q1") - fence_offset,
                "upper_fence": col("q3") + fence_offset,
            }
        )
    )
    # Safe to broadcast: there is one row of fences per calendar year, regardless of data volume.
    return (
        values_df.join(broadcast(fences_df), "scope")
        .groupBy(*fences_df.columns)
        .agg(
            count("*").alias("value_count"),
            F.expr("count_if(value < lower_fence OR value > upper_fence) AS outliers"),
        )
    )
