"""DuckDB SQL batch equivalents of the streaming jobs, computed over all input received so far."""

from tallyard.plans.common_sql import (
    DEMAND,
    ORDERS,
    PAID,
    PURCHASES,
    iqr_fences,
    rounded_mean,
    similarity_ctes,
    union_all,
)
from tallyard.plans.defaults import FEATURED_PRODUCT

DAILY_SALES_BY_CHANNEL = f"""
    WITH {ORDERS}
    SELECT placed_at::DATE AS sales_date, channel, count(*) AS order_count,
           coalesce(sum(total), 0)::DECIMAL(28,2) AS sales_total, count(*) FILTER (status = 'paid') AS paid_orders,
           coalesce(sum(total) FILTER (status = 'paid'), 0)::DECIMAL(28,2) AS paid_revenue
    FROM orders WHERE placed_at IS NOT NULL AND channel IS NOT NULL GROUP BY ALL"""

CUSTOMER_TICKET = f"""
    WITH {PAID}
    SELECT customer_id, count(*) AS paid_orders, coalesce(sum(total), 0)::DECIMAL(28,2) AS paid_revenue,
           {rounded_mean("paid_revenue", "paid_orders")} AS average_ticket, max(placed_at) AS last_placed_at
    FROM paid WHERE customer_id IS NOT NULL GROUP BY customer_id"""

ORDER_ALERTS = f"""
    WITH {ORDERS},
    past AS (FROM orders WHERE placed_at < '2026-01-01'),
    fences AS ({iqr_fences("past")})
""" + union_all(
    f"SELECT id AS order_id, '{rule}' AS rule, total FROM orders WHERE {violation_condition}"
    for rule, violation_condition in {
        "outlier": "total < (SELECT lower_fence FROM fences) OR total > (SELECT upper_fence FROM fences)",
        "total_mismatch": "abs(subtotal - discount_amount - total) > 0.01",
        "negative_amount": "subtotal < 0 OR discount_amount < 0 OR total < 0",
        "discount_above_subtotal": "discount_amount > subtotal",
        "updated_before_created": "updated_at < created_at",
        "unknown_customer": "NOT EXISTS (FROM customers WHERE customers.id = customer_id)",
    }.items()
)

MONTHLY_LINES_AND_UNITS = f"""
    WITH {DEMAND}
    SELECT product_id, month, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM demand GROUP BY product_id, month"""

PRODUCTS_SHARING_A_BUYER = f"""
    WITH {PURCHASES}, {similarity_ctes(FEATURED_PRODUCT)}
    SELECT * FROM scores WHERE shared_buyers > 0 AND product_id != (SELECT id FROM target)"""
