"""DuckDB SQL equivalents of the profiling jobs."""

from tallyard.plans.common_sql import (
    SOURCE_COLUMNS,
    iqr_fences,
    rounded_mean,
    union_all,
)
from tallyard.plans.profiling import EXPECTED_ROWS


def _null_count_sql(table: str) -> str:
    return " + ".join(
        f'count(*) - count("{column}")' for column in SOURCE_COLUMNS[table]
    )


SOURCE_SUMMARY = union_all(f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               {EXPECTED_ROWS.get(table, "NULL")}::BIGINT AS expected_rows,
               coalesce(row_count = expected_rows, true) AS count_matches, {len(columns)} AS column_count,
               'id' AS key_column, count(*) - count(DISTINCT id) AS repeated_keys, {_null_count_sql(table)} AS null_cells
        FROM {table}""" for table, columns in SOURCE_COLUMNS.items())

_NULL_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
               count(*) AS row_count, count(*) - count("{column}") AS null_count FROM {table}"""
    for table, columns in SOURCE_COLUMNS.items()
    for column, data_type in columns.items()
)

NULL_PROFILE = f"""
    SELECT *, {rounded_mean("100 * null_count", "row_count", "DECIMAL(5,2)")} AS null_pct
    FROM ({_NULL_COUNTS}) WHERE null_count > 0"""

ORDERS_OVERVIEW = f"""
    SELECT count(*) AS row_count, 13 AS column_count, min(created_at)::DATE AS first_date,
           max(created_at)::DATE AS last_date, max(total) AS max_total, min(total) AS min_total,
           {rounded_mean("sum(total)", "count(total)")} AS mean_total
    FROM shop_orders"""

_OUTLIERS = f"""
    fences AS ({iqr_fences("shop_orders")}),
    outliers AS (
        SELECT id, order_number, subtotal, discount_amount, total FROM shop_orders
        WHERE total < (SELECT lower_fence FROM fences) OR total > (SELECT upper_fence FROM fences))"""

ORDER_TOTAL_OUTLIERS = f"""
    WITH {_OUTLIERS} SELECT *, if(total < (SELECT lower_fence FROM fences), 'low', 'high') AS side FROM outliers"""

EXTREME_ORDER_OUTLIERS = f"WITH {_OUTLIERS}" + union_all(
    f"""SELECT '{side}' AS side, row_number() OVER (ORDER BY total {direction}, id)::INT AS position, *
        FROM outliers QUALIFY position <= 5"""
    for side, direction in (("smallest", "ASC"), ("largest", "DESC"))
)

ORDERS_QUALITY_REPORT = f"""
    WITH {_OUTLIERS}
    SELECT count(*) AS row_count,
           (SELECT q1::DOUBLE FROM fences) AS q1,
           (SELECT q3::DOUBLE FROM fences) AS q3,
           (SELECT lower_fence::DOUBLE FROM fences) AS lower_fence,
           (SELECT upper_fence::DOUBLE FROM fences) AS upper_fence,
           (SELECT count(*) FROM outliers) AS outliers,
           (SELECT count(*) FROM outliers) * 100 / nullif(count(*), 0) AS outlier_pct,
           {_null_count_sql("shop_orders")} AS null_cells,
           count(*) - count(DISTINCT id) AS repeated_ids,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_number FROM shop_orders)) AS repeated_numbers,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows,
           count(*) FILTER (abs(subtotal - discount_amount - total) > 0.01) AS total_mismatches,
           count(*) FILTER (total > subtotal) AS total_above_subtotal,
           count(*) FILTER (discount_amount > subtotal) AS discount_above_subtotal,
           count(*) FILTER (subtotal < 0) + count(*) FILTER (discount_amount < 0) + count(*) FILTER (total < 0)
               AS negative_cells,
           3 * count(*) - count(placed_at) - count(created_at) - count(updated_at) AS missing_timestamps,
           count(*) FILTER (updated_at < created_at) AS updated_before_created
    FROM shop_orders"""

SALESPERSON_NULLS_BY_CHANNEL = """
    SELECT channel, count(salesperson_id) AS with_salesperson,
           count(*) - count(salesperson_id) AS without_salesperson
    FROM shop_orders WHERE channel IS NOT NULL GROUP BY channel"""

VALUE_DOMAINS = union_all(
    f"""SELECT '{column}' AS column_name, {column} AS value, row_number() OVER (ORDER BY {column})::INT AS position,
               count(*) AS row_count
        FROM shop_orders WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in ("channel", "status")
)
