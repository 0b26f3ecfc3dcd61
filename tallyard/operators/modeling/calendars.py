"""Calendar tables and gap detection for daily series.

Both calendars pair the calendar year with the ISO week, so 2021-01-03 is in year 2021 and week 53.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    dayofyear,
    expr,
    isnotnull,
    lag,
    lit,
    lower,
    quarter,
    weekofyear,
    year,
)
from pyspark.sql.types import StructType

from tallyard.functions import dates
from tallyard.functions.columns import literals
from tallyard.operators.ingest.incremental import insert_missing
from tallyard.operators.quality import checks
from tallyard.sources.stored_table import StoredTable


class Period(NamedTuple):
    """An inclusive date range."""

    first_day: date
    last_day: date


REPORTING_PERIOD = Period(date(2019, 1, 1), date(2027, 12, 31))
DASHBOARD_PERIOD = Period(date(2020, 1, 1), date(2027, 12, 31))

REPORTING_CALENDAR_SCHEMA = """
    date_key int, date date, year smallint, day_of_year smallint, day_of_month smallint, day_of_week smallint,
    day_name string, week_of_year smallint, month smallint, year_month int, month_year string, month_name string,
    quarter smallint, quarter_name string, semester smallint, is_weekend boolean"""


def _days(spark: SparkSession, period: Period) -> DataFrame:
    offsets = spark.range(
        (period.last_day - period.first_day).days + 1, numPartitions=1
    )
    weekday = dates.iso_weekday("date")
    month = F.month("date")
    return offsets.select(
        date_add(lit(period.first_day), col("id").cast("int")).alias("date")
    ).withColumns(
        {
            "date_key": dates.date_key("date"),
            "year": year("date"),
            "day_of_year": dayofyear("date"),
            "day_of_month": dayofmonth("date"),
            "day_of_week": weekday,
            "day_name": dates.day_name(weekday),
            "week_of_year": weekofyear("date"),
            "month": month,
            "month_name": dates.month_name(month),
            "quarter": quarter("date"),
            "quarter_name": expr("concat('Q', quarter(date))"),
            "semester": expr("IF(month(date) <= 6, 1, 2)"),
            "is_weekend": weekday >= 6,
        }
    )


def reporting_calendar(
    spark: SparkSession, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Build the SQL reporting calendar: capitalised day names, a numeric ``year_month`` and a ``month_year`` label."""
    labels = {
        "year_month": expr("year * 100 + month"),
        "month_year": expr("concat(month_name, '/', year)"),
    }
    return (
        _days(spark, period)
        .withColumns(labels)
        .to(StructType.fromDDL(REPORTING_CALENDAR_SCHEMA))
    )


def dim_date(spark: SparkSession, period: Period = DASHBOARD_PERIOD) -> DataFrame:
    """Build the dashboard's date dimension: lower-case day names, a string ``year_month`` and a ``trimestre`` label."""
    return _days(spark, period).select(
        "date",
        "date_key",
        "year",
        "day_of_year",
        "day_of_month",
        col("day_of_week").alias("iso_day_of_week"),
        lower("day_name").alias("day_name_pt"),
        "week_of_year",
        "month",
        dates.month_label("date").alias("year_month"),
        "month_name",
        "quarter",
        "quarter_name",
        "semester",
        expr("concat('T', quarter) AS trimestre"),
        "is_weekend",
    )


def extend_reporting_calendar(
    table: StoredTable, period: Period = REPORTING_PERIOD
) -> int:
    """Create the calendar table if needed, insert missing dates, validate it and return the number of rows added."""
    inserted_count = insert_missing(
        table, reporting_calendar(table.spark, period), ["date_key"]
    )
    calendar_df = table.read()
    checks.enforce(
        checks.check_key(calendar_df, "calendar", "date_key"),
        checks.check_key(calendar_df, "calendar", "date"),
        checks.check_rows(
            calendar_df,
            "calendar",
            map(checks.filled_rule, calendar_df.drop("month_year").columns),
        ),
    )
    return inserted_count


def calendar_gaps(
    df: DataFrame, group_cols: Sequence[str], date_col: str, period: Period
) -> DataFrame:
    """Return each daily series' first and last date, gap statistics and whether it exactly covers ``period``.

    Dates are deduplicated before the window is applied, so its size does not depend on the number of rows per day.
    """
    days_since_previous = datediff(
        date_col, lag(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
    )
    return (
        df.filter(isnotnull(date_col))
        .select(*group_cols, date_col)
        .distinct()
        .withColumn("step", days_since_previous)
        .groupBy(*group_cols)
        .agg(
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
            count("*").alias("day_count"),
            expr("count_if(step != 1) AS broken_steps"),
            F.max("step").alias("longest_step"),
        )
        .withColumn(
            "passed",
            expr(f"(first_day, last_day, broken_steps) = ({literals(period)}, 0L)"),
        )
    )
