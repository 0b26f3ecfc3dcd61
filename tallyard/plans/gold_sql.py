"""DuckDB SQL equivalents of the dashboard's gold tables."""

from tallyard.plans.common_sql import (
    ORDERS,
    PURCHASES,
    SOLD,
    rounded_mean,
    similarity_ctes,
    union_all,
)
from tallyard.plans.defaults import FEATURED_PRODUCT

DIM_CUSTOMER = (
    "SELECT id AS customer_id, * EXCLUDE (id, created_at, updated_at) FROM customers"
)

DIM_LOCATION = (
    "SELECT id AS location_id, * EXCLUDE (id, created_at, updated_at) FROM locations"
)

DIM_EMPLOYEE = """
    SELECT id AS employee_id, full_name, cpf, email, role, primary_location_id, hire_date::DATE AS hire_date,
           termination_date::DATE AS termination_date, is_active
    FROM employees"""

DIM_PRODUCT = """
    SELECT v.id AS product_variant_id, v.product_id, sku, barcode_ean, sale_price, cost_price, weight_kg, icms_rate,
           ipi_rate, v.is_active AS is_active_variant,
           p.name AS product_name, description, brand_id, category_id, ncm_code, unit_of_measure,
           p.is_active AS is_active_product,
           c.name AS category_name, slug, parent_category_id, c.is_active AS is_active_category,
           b.name AS brand_name, country, b.is_active AS is_active_brand
    FROM product_variants v
    LEFT JOIN products p ON p.id = v.product_id
    LEFT JOIN categories c ON c.id = p.category_id
    LEFT JOIN brands b ON b.id = p.brand_id"""

FACT_ORDERS = f"""
    WITH {ORDERS}
    SELECT id AS order_id, * EXCLUDE (id, created_at, updated_at), strftime(placed_at, '%Y%m%d')::INT AS date_key
    FROM orders"""

FACT_ORDER_ITEMS = (
    "SELECT DISTINCT id AS order_item_id, * EXCLUDE (id) FROM order_items"
)

FACT_RETURNS = "SELECT DISTINCT id AS return_id, * EXCLUDE (id) FROM order_returns"

FACT_RETURN_ITEMS = (
    "SELECT DISTINCT id AS return_item_id, * EXCLUDE (id) FROM return_items"
)

_LOYAL = f"""{SOLD},
    metrics AS (
        SELECT customer_id, count(*) AS paid_orders, coalesce(sum(total), 0)::DECIMAL(28,2) AS paid_revenue,
               (SELECT count(DISTINCT category_id) FROM paid_lines l WHERE l.customer_id = paid.customer_id)
                   AS category_diversity
        FROM paid WHERE customer_id IS NOT NULL GROUP BY customer_id),
    loyal AS (
        SELECT *, row_number() OVER (ORDER BY (paid_revenue * 100)::BIGINT / paid_orders DESC, customer_id)::INT
                      AS ranking_position
        FROM metrics WHERE category_diversity >= 13 QUALIFY ranking_position <= 10)"""

LOYAL_CUSTOMERS = f"""
    WITH {_LOYAL}
    SELECT customer_id, paid_orders, paid_revenue, {rounded_mean("paid_revenue", "paid_orders")} AS average_ticket,
           category_diversity, c.* EXCLUDE (id, created_at, updated_at), ranking_position
    FROM loyal LEFT JOIN customers c ON c.id = customer_id"""

LOYAL_CATEGORIES = f"""
    WITH {_LOYAL}
    SELECT category_id, coalesce(sum(quantity), 0)::BIGINT AS total_quantity, c.name AS category_name,
           row_number() OVER (ORDER BY total_quantity DESC, category_id)::INT AS ranking_position
    FROM paid_lines LEFT JOIN categories c ON c.id = category_id
    WHERE category_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM loyal)
    GROUP BY category_id, c.name"""

FEATURED_RECOMMENDATIONS = f"""
    WITH {PURCHASES}, {similarity_ctes(FEATURED_PRODUCT)}
    SELECT row_number() OVER (ORDER BY similarity DESC, product_id)::INT AS rank,
           (SELECT id FROM target) AS reference_product_id, '{FEATURED_PRODUCT}' AS reference_product_name,
           product_id AS recommended_product_id, name AS recommended_product_name, similarity
    FROM scores JOIN products ON id = product_id
    WHERE product_id != (SELECT id FROM target) QUALIFY rank <= 5"""

# Valid and rejected row counts for each validated table.
SCREENED_ROW_COUNTS = """
    WITH dim_employee AS (FROM employees WHERE primary_location_id IN (SELECT id FROM locations)),
    dim_product AS (
        FROM product_variants WHERE product_id IN (
            SELECT id FROM products
            WHERE category_id IN (SELECT id FROM categories) AND brand_id IN (SELECT id FROM brands))),
    fact_orders AS (
        FROM shop_orders
        WHERE customer_id IN (SELECT id FROM customers) AND location_id IN (SELECT id FROM locations)
          AND (salesperson_id IS NULL OR salesperson_id IN (SELECT id FROM dim_employee))
          AND year(placed_at) BETWEEN 2020 AND 2027 AND abs(subtotal - discount_amount - total) <= 0.01),
    fact_order_items AS (
        FROM order_items
        WHERE order_id IN (SELECT id FROM fact_orders) AND product_variant_id IN (SELECT id FROM dim_product)),
    fact_returns AS (
        FROM order_returns
        WHERE order_id IN (SELECT id FROM fact_orders)
          AND (customer_id IS NULL OR customer_id IN (SELECT id FROM customers))),
    fact_return_items AS (
        FROM return_items
        WHERE return_id IN (SELECT id FROM fact_returns) AND order_item_id IN (SELECT id FROM fact_order_items))
""" + union_all(
    f"""SELECT '{table}' AS table_name, count(DISTINCT id) AS row_count,
               (SELECT count(DISTINCT id) FROM {source}) - count(DISTINCT id) AS set_aside FROM {table}"""
    for table, source in {
        "dim_employee": "employees",
        "dim_product": "product_variants",
        "fact_orders": "shop_orders",
        "fact_order_items": "order_items",
        "fact_returns": "order_returns",
        "fact_return_items": "return_items",
    }.items()
)
