"""Helpers for quoting identifiers and literals and for unpivoting metrics into report rows.

Throughout the library, expressions repeated for every column of a wide table are built as SQL strings.
Spark parses a string in one call, whereas each ``Column`` method needs its own JVM round trip.
"""

import re
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnOrName = Column | str
Constant = str | bool | int | float | Decimal | date | None

_NEEDS_ESCAPE = re.compile(r"[^ -~]|['\\$]")


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Format a constant as a Spark SQL literal. Strings are escaped, so untrusted input is safe."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\U{ord(match[0]):08x}", value)
            + "'"
        )
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return f"{value}BD" if isinstance(value, Decimal) else str(value)


def literals(values: Iterable[Constant]) -> str:
    """Format constants as a comma-separated list of Spark SQL literals."""
    return ", ".join(map(literal, values))


def as_column(column: ColumnOrName) -> Column:
    """Resolve a string to the top-level column with that exact name; return a ``Column`` unchanged."""
    return expr(quoted(column)) if isinstance(column, str) else column


def sum_or_zero(expression: str) -> Column:
    """Sum a column or SQL expression, returning 0 instead of null when there are no values."""
    return expr(f"coalesce(sum({expression}), 0)")


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` SQL expression that emits one row per mapping of column names to SQL expressions."""
    structs = (
        ", ".join(f"{expression} AS {name}" for name, expression in row.items())
        for row in rows
    )
    return "inline(array(" + ", ".join(f"struct({fields})" for fields in structs) + "))"
