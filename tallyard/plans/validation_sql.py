"""DuckDB SQL equivalents of the validation jobs."""

from tallyard.operators.commerce.back_office import PAYMENTS_SCHEMA
from tallyard.plans.common_sql import ORDERS, union_all
from tallyard.plans.ingestion_sql import typed_file_query
from tallyard.sources.retail import SCHEMAS

# Each entry is (child table, foreign key column, parent table).
_LOOKUP_FOREIGN_KEYS = [
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_variant_id", "product_variants"),
    ("shop_orders", "customer_id", "customers"),
    ("return_items", "return_id", "order_returns"),
    ("return_items", "order_item_id", "order_items"),
]
_REQUIRED_FOREIGN_KEYS = [
    *_LOOKUP_FOREIGN_KEYS,
    ("shop_orders", "location_id", "locations"),
    ("order_returns", "order_id", "shop_orders"),
    ("employees", "primary_location_id", "locations"),
]
_OPTIONAL_FOREIGN_KEYS = [
    ("shop_orders", "salesperson_id", "employees"),
    ("order_returns", "customer_id", "customers"),
]
_PRODUCT_FOREIGN_KEY = ("product_variants", "product_id", "products")
_CATALOG_FOREIGN_KEYS = [
    _PRODUCT_FOREIGN_KEY,
    ("products", "category_id", "categories"),
    ("products", "brand_id", "brands"),
]
_EXCHANGE_FOREIGN_KEY = ("return_items", "exchange_variant_id", "product_variants")

_VIOLATION_COUNTS = union_all(
    [
        *(
            f"SELECT '{table}', 'id', 'key', count(*) - count(DISTINCT id) FROM {table}"
            for table in SCHEMAS
        ),
        *(
            f"""SELECT '{table}', '{column}', 'reference', count(*) FROM {table}
                WHERE if({column} IS NULL, {required}, {column} NOT IN (SELECT id FROM {parent}))"""
            for required, foreign_keys in (
                (True, _REQUIRED_FOREIGN_KEYS + _CATALOG_FOREIGN_KEYS),
                (False, _OPTIONAL_FOREIGN_KEYS),
            )
            for table, column, parent in foreign_keys
        ),
        """SELECT 'shop_orders', 'placed_at', 'calendar', count(*) FROM shop_orders
           WHERE (year(placed_at) BETWEEN 2020 AND 2027) IS NOT TRUE""",
        """SELECT 'shop_orders', 'total', 'equation', count(*) FROM shop_orders
           WHERE (abs(subtotal - discount_amount - total) <= 0.01) IS NOT TRUE""",
    ]
)

SOURCE_CHECKS = f"""
    SELECT *, violations = 0 AS passed FROM ({_VIOLATION_COUNTS}) t(table_name, column_name, check_name, violations)"""

FOREIGN_KEY_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count,
               min(id) AS first_child_id
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}) GROUP BY {column}"""
    for table, column, parent in [
        *_REQUIRED_FOREIGN_KEYS,
        *_OPTIONAL_FOREIGN_KEYS,
        _EXCHANGE_FOREIGN_KEY,
    ]
)

JOIN_CARDINALITY = union_all(
    f"""SELECT *, repeated_parent_keys = 0 AS passed FROM (
            SELECT '{table}' AS child_table, '{parent}' AS parent_table, (SELECT count(*) FROM {table}) AS child_rows,
                   count(*) AS joined_rows, count(*) - count(p.id) AS unmatched_rows,
                   (SELECT count(*) FROM (SELECT id FROM {parent} GROUP BY id HAVING count(*) > 1))
                       AS repeated_parent_keys
            FROM {table} c LEFT JOIN {parent} p ON p.id = c.{column})"""
    for table, column, parent in [*_LOOKUP_FOREIGN_KEYS, _PRODUCT_FOREIGN_KEY]
)

PRODUCT_JOIN_COVERAGE = """
    SELECT v.id AS product_variant_id, v.product_id, if(p.id IS NULL, 'left_only', 'both') AS product_join,
           if(c.id IS NULL, 'left_only', 'both') AS category_join, if(b.id IS NULL, 'left_only', 'both') AS brand_join
    FROM product_variants v
    LEFT JOIN products p ON p.id = v.product_id
    LEFT JOIN categories c ON c.id = p.category_id
    LEFT JOIN brands b ON b.id = p.brand_id
    WHERE c.id IS NULL OR b.id IS NULL"""

VALUE_RULES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS checked,
               count(*) - count({column}) AS null_count, count(*) FILTER (NOT ({column} {rule})) AS violations,
               violations = 0 AS passed
        FROM {table}"""
    for table, column, rule in [
        ("shop_orders", "total", ">= 0"),
        ("shop_orders", "channel", "IN ('pos', 'ecommerce')"),
        (
            "shop_orders",
            "status",
            "IN ('paid', 'confirmed', 'completed', 'cancelled', 'draft')",
        ),
        ("order_items", "quantity", ">= 1"),
        ("order_items", "icms_rate", "BETWEEN 0 AND 100"),
        ("order_items", "ipi_rate", "BETWEEN 0 AND 100"),
        ("product_variants", "weight_kg", "% 0.01 = 0"),
        ("return_items", "quantity", "% 1 = 0"),
    ]
)

ORDER_LINE_RECONCILIATION = f"""
    WITH {ORDERS},
    lines AS (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL)
    SELECT coalesce(o.id, i.order_id) AS order_id,
           CASE WHEN count(o.id) = 0 THEN 'no_header'
                WHEN count(i.id) = 0 THEN 'no_lines'
                WHEN subtotal IS NULL OR count(line_total) < count(i.id) THEN 'null_amount'
                WHEN abs(subtotal - sum(line_total)) > 0.01 THEN 'mismatch' END AS problem,
           subtotal, count(i.id) AS line_count, sum(line_total)::DECIMAL(28,2) AS lines_total
    FROM orders o FULL JOIN lines i ON i.order_id = o.id
    GROUP BY coalesce(o.id, i.order_id), subtotal HAVING problem IS NOT NULL"""

PAYMENT_RECONCILIATION = f"""
    WITH {ORDERS},
    settled AS (
        SELECT order_id, IF(order_id IS NULL, id, NULL) AS payment_id, count(*) AS entries, count(amount) AS amounts,
               sum(amount) AS received
        FROM (SELECT DISTINCT * FROM ({typed_file_query("payments.csv", PAYMENTS_SCHEMA)}))
        WHERE status = 'settled' GROUP BY ALL)
    SELECT coalesce(settled.order_id, id) AS order_id,
           CASE WHEN id IS NULL THEN IF(settled.order_id IS NULL, 'no_order_id', 'unknown_order')
                WHEN entries IS NULL THEN IF(status = 'paid' AND total IS DISTINCT FROM 0, 'unpaid', NULL)
                WHEN status IN ('cancelled', 'draft') THEN 'order_not_due'
                WHEN amounts < entries THEN 'unreadable_amount' WHEN total IS NULL THEN 'no_total'
                WHEN received > total + 0.01 THEN 'overpaid' WHEN received < total - 0.01 THEN 'underpaid'
           END AS problem,
           status, total, coalesce(entries, 0) AS payments, coalesce(received, 0)::DECIMAL(28,2) AS settled_amount,
           payment_id
    FROM settled FULL JOIN orders ON id = settled.order_id WHERE problem IS NOT NULL"""
