"""DuckDB reference queries for the customer jobs."""

from tallyard.plans.common_sql import PAID, SOLD, rounded_mean

_METRICS = f"""{SOLD},
    listed_lines AS (SELECT l.*, c.name AS category_name FROM paid_lines l JOIN categories c ON c.id = category_id),
    metrics AS (
        SELECT *, paid_revenue::DOUBLE / paid_orders AS average_ticket,
               (paid_revenue * 100)::BIGINT / paid_orders AS ticket_in_cents
        FROM (SELECT customer_id, count(*) AS paid_orders, sum(total)::DECIMAL(28,2) AS paid_revenue
              FROM paid GROUP BY customer_id)
        JOIN (SELECT customer_id, count(DISTINCT category_id) AS category_diversity,
                     count(DISTINCT category_name) AS name_diversity
              FROM listed_lines GROUP BY customer_id) USING (customer_id))"""

CUSTOMER_METRICS = f"""
    WITH {_METRICS}
    SELECT customer_id, paid_orders, paid_revenue, average_ticket, category_diversity FROM metrics"""

ELITE_CUSTOMERS = f"""
    WITH {_METRICS},
    elite AS (
        FROM metrics WHERE category_diversity >= 13 ORDER BY ticket_in_cents DESC NULLS LAST, customer_id LIMIT 10)
    SELECT customer_id, legal_name, average_ticket FROM elite JOIN customers ON id = customer_id"""

ELITE_TOP_CATEGORY = f"""
    WITH {_METRICS},
    elite AS (FROM metrics WHERE name_diversity >= 13 ORDER BY ticket_in_cents DESC NULLS LAST, customer_id LIMIT 10)
    SELECT category_name, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM listed_lines JOIN elite USING (customer_id)
    GROUP BY category_name ORDER BY total_quantity DESC, category_name NULLS LAST LIMIT 1"""

LOYAL_CUSTOMERS_HISTORY = f"""
    WITH {SOLD},
    years AS (SELECT range::INT AS year FROM range(2020, 2027)),
    lists AS (
        SELECT *, (revenue * 100)::BIGINT / paid_orders AS ticket_in_cents,
                  row_number() OVER (PARTITION BY year ORDER BY ticket_in_cents DESC, customer_id)::INT
                      AS ranking_position
        FROM (SELECT year, customer_id, count(*) AS paid_orders, coalesce(sum(total), 0) AS revenue
              FROM paid JOIN years ON year(placed_at) <= year GROUP BY ALL)
        JOIN (SELECT year, customer_id, count(DISTINCT category_id) AS category_diversity
              FROM paid_lines JOIN years ON year(placed_at) <= year GROUP BY ALL) USING (year, customer_id)
        WHERE category_diversity >= 13 QUALIFY ranking_position <= 10)
    SELECT year, ranking_position, customer_id, paid_orders, {rounded_mean("revenue", "paid_orders")} AS average_ticket,
           category_diversity,
           (SELECT ranking_position FROM lists earlier
            WHERE earlier.customer_id = lists.customer_id AND earlier.year = lists.year - 1) AS previous_position
    FROM lists"""

CUSTOMER_NET_REVENUE = f"""
    WITH {PAID},
    bought AS (SELECT customer_id, count(*) AS orders, sum(total) AS revenue FROM paid GROUP BY ALL),
    refunded AS (
        SELECT o.customer_id, count(*) AS returns, sum(total_refund_amount) AS refund
        FROM (SELECT DISTINCT * FROM order_returns) r JOIN paid o ON o.id = r.order_id
        WHERE r.status = 'completed' GROUP BY ALL)
    SELECT id AS customer_id, coalesce(orders, 0) AS paid_orders, coalesce(revenue, 0)::DECIMAL(28,2) AS paid_revenue,
           coalesce(returns, 0) AS completed_returns, coalesce(refund, 0)::DECIMAL(28,2) AS refunds,
           (paid_revenue - refunds)::DECIMAL(28,2) AS net_revenue
    FROM customers LEFT JOIN bought b ON b.customer_id = id LEFT JOIN refunded r ON r.customer_id = id"""

# Input features for customer segmentation.
SEGMENT_METRICS = f"""
    WITH {SOLD}
    SELECT customer_id, count(*) AS paid_orders, coalesce(sum(total), 0)::DOUBLE / count(*) AS average_ticket,
           (SELECT count(DISTINCT category_id) FROM paid_lines l WHERE l.customer_id = paid.customer_id)
               AS category_diversity
    FROM paid WHERE customer_id IS NOT NULL GROUP BY customer_id"""

COHORT_RETENTION = f"""
    WITH {PAID},
    dated AS (
        SELECT *, date_trunc('month', min(placed_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
        FROM paid WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM dated GROUP BY ALL),
    months AS (
        SELECT cohort_month, datediff('month', cohort_month, placed_at)::INT AS months_since,
               count(DISTINCT customer_id) AS active_customers, count(*) AS paid_orders,
               coalesce(sum(total), 0)::DECIMAL(28,2) AS paid_revenue
        FROM dated GROUP BY ALL)
    SELECT cohort_month, months_since, cohort_customers, active_customers,
           active_customers / cohort_customers AS retention, paid_orders, paid_revenue,
           sum(paid_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
    FROM months JOIN cohorts USING (cohort_month)"""
