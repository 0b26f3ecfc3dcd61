"""DuckDB reference queries that derive the export jobs' expected results from the source tables."""

from tallyard.plans.common_sql import ORDERS, SOURCE_COLUMNS, union_all
from tallyard.plans.exports import ROUND_TRIP_TABLES


def _format_csv_field(column: str, data_type: str) -> str:
    if data_type == "string":
        quoted = f"""'"' || replace({column}, '"', '""') || '"'"""
        return f"""if({column} = '' OR regexp_matches({column}, '[,"\\r\\n]'), {quoted}, {column})"""
    return (
        f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
        if data_type == "timestamp_ntz"
        else f"{column}::VARCHAR"
    )


_RECORD = " || ',' || ".join(
    f"coalesce({_format_csv_field(*column)}, '')"
    for column in SOURCE_COLUMNS["shop_orders"].items()
)

SORTED_ORDER_RECORDS = f"""
    WITH {ORDERS} SELECT id, row_number() OVER (ORDER BY id) AS position, {_RECORD} AS record FROM orders"""

ROUND_TRIP_FIGURES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               {f"coalesce(sum(length({column})), 0)" if data_type == "string" else "NULL"}::BIGINT AS char_count,
               0::BIGINT AS changed
        FROM (SELECT DISTINCT * FROM {table})"""
    for table in ROUND_TRIP_TABLES
    for ordinal, (column, data_type) in enumerate(
        SOURCE_COLUMNS[table].items(), start=1
    )
)
