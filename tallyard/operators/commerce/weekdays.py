"""Daily and weekday sales metrics for stores.

Averaging only over days with sales overstates weekdays that often have none, so these averages divide by all
calendar days. Days without sales are counted rather than generated, which avoids a store-by-day cross join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    sequence,
    to_date,
    zeroifnull,
)

from tallyard.functions import dates
from tallyard.functions.columns import sum_or_zero
from tallyard.functions.money import AMOUNT_SUM, rounded_mean
from tallyard.operators.core.grain import PAID, Statuses, distinct_orders
from tallyard.operators.modeling.calendars import (
    DASHBOARD_PERIOD,
    REPORTING_PERIOD,
    Period,
    dim_date,
)

STORE_CHANNEL = "pos"


def daily_sales(
    orders: DataFrame,
    *keys: str,
    channel: str = STORE_CHANNEL,
    statuses: Statuses = None
) -> DataFrame:
    """Aggregate a channel's order count and sales by date and ``keys``. Days without orders are omitted."""
    dated_orders = orders.filter((col("channel") == channel) & isnotnull("placed_at"))
    return (
        distinct_orders(
            dated_orders,
            *keys,
            to_date("placed_at").alias("sales_date"),
            "total",
            statuses=statuses,
        )
        .groupBy(*keys, "sales_date")
        .agg(count("*").alias("order_count"), sum_or_zero("total").alias("sales_total"))
    )


def sales_on_calendar(
    orders: DataFrame,
    channel: str = STORE_CHANNEL,
    statuses: Statuses = PAID,
    period: Period = DASHBOARD_PERIOD,
) -> DataFrame:
    """Join a channel's daily order count and sales to the date dimension, filling missing days with 0."""
    daily_totals = daily_sales(
        orders, channel=channel, statuses=statuses
    ).withColumnRenamed("sales_date", "date")
    return (
        dim_date(orders.sparkSession, period)
        .join(daily_totals, "date", "left")
        .fillna(0, ["order_count", "sales_total"])
    )


def _count_weekdays(orders: DataFrame, period: Period) -> DataFrame:
    """Count occurrences of each weekday within ``period``, from the first to the last order across all channels."""
    return (
        orders.agg(
            to_date(F.min("placed_at")).alias("first"),
            to_date(F.max("placed_at")).alias("last"),
        )
        .withColumn(
            "day", explode(sequence(lit(period.first_day), lit(period.last_day)))
        )
        .filter("day BETWEEN first AND last")
        .groupBy(dates.iso_weekday("day").alias("day_of_week"))
        .agg(count("*").alias("calendar_days"))
    )


def _weekday_averages(
    calendar_days: DataFrame, daily_totals: DataFrame, *keys: str
) -> DataFrame:
    sales = daily_totals.groupBy(
        *keys, dates.iso_weekday("sales_date").alias("day_of_week")
    ).agg(
        count("*").alias("days_with_sales"),
        F.sum("sales_total").cast(AMOUNT_SUM).alias("sales"),
    )
    return calendar_days.join(sales, [*keys, "day_of_week"], "left").select(
        *keys,
        "day_of_week",
        "calendar_days",
        expr("calendar_days - coalesce(days_with_sales, 0) AS days_without_sales"),
        rounded_mean(zeroifnull("sales"), "calendar_days", AMOUNT_SUM).alias(
            "average_sales"
        ),
    )


def _filter_to_period(daily_totals: DataFrame, period: Period) -> DataFrame:
    return daily_totals.filter(col("sales_date").between(*period))


def weekday_sales(
    orders: DataFrame,
    channel: str = STORE_CHANNEL,
    statuses: Statuses = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return a channel's average daily sales per weekday, sorted from lowest to highest."""
    daily_totals = _filter_to_period(
        daily_sales(orders, channel=channel, statuses=statuses), period
    )
    return (
        _weekday_averages(_count_weekdays(orders, period), daily_totals)
        .withColumn("day_name", dates.day_name(col("day_of_week")))
        .select(
            "day_of_week",
            "day_name",
            "calendar_days",
            "days_without_sales",
            "average_sales",
        )
        .orderBy("average_sales", "day_of_week")
    )


def weekday_sales_by_store(
    orders: DataFrame,
    locations: DataFrame,
    channel: str = STORE_CHANNEL,
    statuses: Statuses = PAID,
    period: Period = DASHBOARD_PERIOD,
) -> DataFrame:
    """Return average daily sales per store and weekday. ``weakest_rank`` is 1 for each store's lowest average."""
    store_weekdays = locations.filter("location_type = 'store'").selectExpr(
        "id AS location_id", "explode(sequence(1, 7)) AS day_of_week"
    )
    calendar_days = store_weekdays.join(_count_weekdays(orders, period), "day_of_week")
    daily_totals = _filter_to_period(
        daily_sales(orders, "location_id", channel=channel, statuses=statuses), period
    )
    rank_window = Window.partitionBy("location_id").orderBy(
        "average_sales", "day_of_week"
    )
    return _weekday_averages(calendar_days, daily_totals, "location_id").withColumn(
        "weakest_rank", row_number().over(rank_window)
    )
