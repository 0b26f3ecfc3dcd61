"""Date expressions that are independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    element_at,
    expr,
    lit,
    substring_index,
    to_date,
    trunc,
    year,
)

from tallyard.functions.columns import ColumnOrName, literals

# Portuguese display names for reports. Weekdays start at Monday and months at January.
DAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)


def start_of_day(day: date) -> Column:
    """Return midnight as a ``timestamp_ntz``. Comparisons with it can be pushed down to the Parquet scan."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    day = to_date(timestamp)
    return year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def calendar_year(timestamp: ColumnOrName) -> Column:
    """Extract the year from a date or local timestamp."""
    return year(to_date(timestamp))


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the month as yyyy-MM."""
    return substring_index(to_date(timestamp).cast("string"), "-", 2)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def day_name(weekday: Column) -> Column:
    """Return the display name for an ISO weekday number."""
    return element_at(expr(f"array({literals(DAY_NAMES)})"), weekday)


def month_name(month: Column) -> Column:
    """Return the display name for a month number."""
    return element_at(expr(f"array({literals(MONTH_NAMES)})"), month)
