"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable

from tallyard.sources.retail import SCHEMAS


def column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema string into a mapping of column name to Spark type."""
    return dict(column.split() for column in " ".join(schema.split()).split(", "))


SOURCE_COLUMNS = {table: column_types(schema) for table, schema in SCHEMAS.items()}

ORDERS = "orders AS (SELECT DISTINCT * FROM shop_orders)"

PAID = f"{ORDERS}, paid AS (SELECT * FROM orders WHERE status = 'paid')"

# Deduplicated line items that have a matching order, variant and product.
SOLD = f"""{PAID},
    sold AS (
        SELECT i.*, o.status, o.customer_id, o.placed_at, v.product_id, v.cost_price, p.name AS product_name,
               p.category_id, p.brand_id, v.is_active AND p.is_active AS is_active
        FROM (SELECT DISTINCT * FROM order_items) i
        JOIN orders o ON o.id = i.order_id
        JOIN product_variants v ON v.id = i.product_variant_id
        JOIN products p ON p.id = v.product_id),
    paid_lines AS (SELECT * FROM sold WHERE status = 'paid')"""

DEMAND = f"""{SOLD},
    demand AS (
        SELECT *, date_trunc('month', placed_at)::DATE AS month FROM sold
        WHERE status IN ('paid', 'confirmed') AND is_active AND placed_at IS NOT NULL)"""

PURCHASES = f"""{SOLD},
    purchases AS (SELECT DISTINCT customer_id, product_id FROM paid_lines WHERE customer_id IS NOT NULL)"""


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(queries)


def rounded_mean(amount: str, count: str, result_type: str = "DECIMAL(18,2)") -> str:
    """Build SQL for ``amount / count``, rounded half away from zero to 2 decimal places.

    Uses integer cents because DuckDB's ``/`` performs floating-point division.
    """
    cents = f"(({amount}) * 100)::HUGEINT"
    rounded_cents = (
        f"sign({cents}) * ((2 * abs({cents}) + {count}) // nullif(2 * {count}, 0))"
    )
    return f"(({rounded_cents})::DECIMAL(30,0) * 0.01)::{result_type}"


def iqr_fences(source: str) -> str:
    """Build a single-row query for the exact quartiles and IQR fences of ``total`` in ``source``."""
    quartiles = ", ".join(
        f"""sum(total * greatest(1 - abs(position - {quantile} * last), 0)::DECIMAL(3,2))::DECIMAL(24,4) AS {name}"""
        for name, quantile in (("q1", "0.25"), ("q3", "0.75"))
    )
    return f"""
        SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (SELECT {quartiles}
              FROM (SELECT total::DECIMAL(24,2) AS total, row_number() OVER (ORDER BY total) - 1 AS position,
                           count(*) OVER () - 1 AS last
                    FROM {source} WHERE total IS NOT NULL))"""


def cosine(shared: str, buyers: str, other_buyers: str) -> str:
    """Build SQL for the cosine similarity of two sets, given their sizes and the size of their intersection."""
    return f"sqrt({shared}::DOUBLE * {shared} / ({buyers}::DOUBLE * {other_buyers}))"


def similarity_ctes(product_name: str) -> str:
    """Build CTEs for the named ``target`` product and its similarity ``scores`` with every product in ``purchases``."""
    return f"""
    target AS (SELECT min(id) AS id FROM products WHERE name = '{product_name}'),
    audience AS (SELECT customer_id FROM purchases WHERE product_id = (SELECT id FROM target)),
    scores AS (
        SELECT *, {cosine("shared_buyers", "buyers", "(SELECT count(*) FROM audience)")} AS similarity
        FROM (SELECT product_id, count(*) AS buyers, count(a.customer_id) AS shared_buyers
              FROM purchases p LEFT JOIN audience a ON a.customer_id = p.customer_id GROUP BY product_id)
        WHERE EXISTS (FROM audience))"""
