"""The results of the sales jobs as DuckDB SQL."""

from tallyard.functions.dates import DAY_NAMES, MONTH_NAMES
from tallyard.plans.common_sql import ORDERS, PAID, SOLD, rounded_mean

_REVENUE = "coalesce(sum(total), 0)::DECIMAL(28,2)"
_DISCOUNT = "coalesce(sum(discount_amount), 0)::DECIMAL(28,2)"
_AVERAGE_TICKET = rounded_mean(_REVENUE, "count(*)")

PAID_KPIS = f"""
    WITH {PAID}
    SELECT count(*) AS paid_orders, {_REVENUE} AS paid_revenue, {_AVERAGE_TICKET} AS average_ticket,
           {_DISCOUNT} AS paid_discount
    FROM paid"""

DAILY_SALES = f"""
    WITH {ORDERS}
    SELECT placed_at::DATE AS sales_date, count(*) AS order_count, {_REVENUE} AS sales_total
    FROM orders WHERE channel = 'pos' AND placed_at IS NOT NULL GROUP BY ALL"""

CALENDAR_DAILY_SALES = f"""
    WITH {PAID}
    SELECT d AS date, strftime(d, '%Y%m%d')::INT AS date_key, year(d)::INT AS year, dayofyear(d)::INT AS day_of_year,
           day(d)::INT AS day_of_month, isodow(d)::INT AS iso_day_of_week,
           lower({list(DAY_NAMES)}[isodow(d)]) AS day_name_pt, week(d)::INT AS week_of_year, month(d)::INT AS month,
           strftime(d, '%Y-%m') AS year_month, {list(MONTH_NAMES)}[month(d)] AS month_name, quarter(d)::INT AS quarter,
           'Q' || quarter(d) AS quarter_name, ((quarter(d) + 1) // 2)::INT AS semester, 'T' || quarter(d) AS trimestre,
           isodow(d) > 5 AS is_weekend, count(id) AS order_count, {_REVENUE} AS sales_total
    FROM (SELECT range::DATE AS d FROM range(DATE '2020-01-01', DATE '2028-01-01', INTERVAL 1 DAY))
    LEFT JOIN (FROM paid WHERE channel = 'pos') ON placed_at::DATE = d GROUP BY d"""


def _days_cte(first_day: str) -> str:
    return f"""days AS (
        SELECT range::DATE AS day FROM range(DATE '{first_day}', DATE '2028-01-01', INTERVAL 1 DAY)
        WHERE day BETWEEN (SELECT min(placed_at)::DATE FROM orders) AND (SELECT max(placed_at)::DATE FROM orders))"""


_WEEKDAY_AGGREGATES = f"""
    count(DISTINCT day) AS calendar_days, count(*) FILTER (o.id IS NULL) AS days_without_sales,
    {rounded_mean(_REVENUE, "count(DISTINCT day)", "DECIMAL(28,2)")} AS average_sales"""

WEEKDAY_SALES = f"""
    WITH {ORDERS}, {_days_cte("2019-01-01")}
    SELECT isodow(day)::INT AS day_of_week, {list(DAY_NAMES)}[isodow(day)] AS day_name, {_WEEKDAY_AGGREGATES}
    FROM days LEFT JOIN (FROM orders WHERE channel = 'pos') o ON placed_at::DATE = day
    GROUP BY isodow(day)"""

WEEKDAY_SALES_BY_STORE = f"""
    WITH {PAID}, {_days_cte("2020-01-01")},
    store_days AS (
        SELECT id AS store, unnest((SELECT list(day) FROM days)) AS day FROM locations WHERE location_type = 'store')
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY average_sales, day_of_week)::INT AS weakest_rank
    FROM (SELECT store AS location_id, isodow(day)::INT AS day_of_week, {_WEEKDAY_AGGREGATES}
          FROM store_days
          LEFT JOIN (FROM paid WHERE channel = 'pos') o ON placed_at::DATE = day AND o.location_id = store
          GROUP BY store, isodow(day))"""

SALES_DASHBOARD_ROLLUP = f"""
    WITH {PAID},
    figures AS (
        SELECT grouping(year_month, channel, location_id)::INT AS level, year_month, channel, location_id,
               count(*) AS paid_orders, count(DISTINCT customer_id) AS buyers, {_REVENUE} AS revenue,
               {_DISCOUNT} AS discount, {_AVERAGE_TICKET} AS average_ticket
        FROM (SELECT *, strftime(placed_at, '%Y-%m') AS year_month FROM paid WHERE placed_at IS NOT NULL)
        GROUP BY CUBE (year_month, channel, location_id) HAVING count(*) > 0)
    SELECT level, year_month, channel, location_id, name AS location_name, paid_orders, buyers, revenue, discount,
           average_ticket
    FROM figures LEFT JOIN locations ON id = location_id"""

SALESPERSON_RANKING = f"""
    WITH {PAID},
    yearly AS (
        SELECT year(placed_at)::INT AS year, e.id AS employee_id, full_name, count(*) AS paid_orders,
               {_REVENUE} AS revenue, {_AVERAGE_TICKET} AS average_ticket
        FROM paid JOIN employees e ON e.id = salesperson_id WHERE placed_at IS NOT NULL GROUP BY ALL)
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, employee_id)::INT AS ranking_position,
           (SELECT revenue FROM yearly earlier
            WHERE earlier.employee_id = yearly.employee_id AND earlier.year = yearly.year - 1) AS previous_revenue
    FROM yearly"""

CATEGORY_BRAND_SALES = f"""
    WITH {SOLD}
    SELECT strftime(placed_at, '%Y-%m') AS year_month, category_id, brand_id, c.name AS category_name,
           b.name AS brand_name, count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(line_total), 0)::DECIMAL(28,2) AS line_revenue,
           coalesce(sum(line_total - quantity * cost_price::DECIMAL(28,2)), 0)::DECIMAL(38,2) AS margin
    FROM paid_lines LEFT JOIN categories c ON c.id = category_id LEFT JOIN brands b ON b.id = brand_id
    WHERE placed_at IS NOT NULL GROUP BY ALL"""

CATEGORY_TREE_ROLLUP = f"""
    WITH RECURSIVE {SOLD},
    tree(node, ancestor) AS (
        SELECT id, id FROM categories
        UNION
        SELECT node, parent.id
        FROM tree JOIN categories c ON c.id = ancestor JOIN categories parent ON parent.id = c.parent_category_id)
    SELECT ancestor AS category_id, (SELECT count(*) - 1 FROM tree up WHERE up.node = tree.ancestor)::INT AS depth,
           count(DISTINCT node)::INT AS subtree_size,
           coalesce(sum(quantity) FILTER (node = ancestor), 0)::BIGINT AS own_units,
           coalesce(sum(quantity), 0)::BIGINT AS subtree_units,
           coalesce(sum(line_total), 0)::DECIMAL(28,2) AS subtree_revenue, count(DISTINCT customer_id) AS subtree_buyers
    FROM tree LEFT JOIN paid_lines l ON l.category_id = node GROUP BY ancestor"""

# The exact counts that the sketches estimate.
CATEGORY_BUYERS = f"""
    WITH {SOLD}
    SELECT category_id, period, count(DISTINCT customer_id) AS buyers
    FROM (SELECT *, unnest([strftime(placed_at, '%Y-%m'), strftime(placed_at, '%Y'), 'all']) AS period FROM paid_lines)
    WHERE placed_at IS NOT NULL AND customer_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL"""

PRODUCT_RETURN_RATES = f"""
    WITH {SOLD},
    returned AS (
        SELECT product_id, sum(r.quantity) AS returned, sum(r.quantity) FILTER (action = 'exchange') AS exchanged
        FROM (SELECT DISTINCT * FROM return_items) r JOIN paid_lines l ON l.id = order_item_id
        WHERE return_id IN (SELECT id FROM order_returns WHERE status = 'completed') GROUP BY ALL)
    SELECT product_id, sold_units, coalesce(returned, 0)::DECIMAL(22,3) AS returned_units,
           coalesce(exchanged, 0)::DECIMAL(22,3) AS exchanged_units,
           CASE WHEN sold_units > 0 THEN returned_units::DOUBLE / sold_units END AS return_rate
    FROM (SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS sold_units FROM paid_lines GROUP BY ALL)
    LEFT JOIN returned USING (product_id)"""

UNIFIED_ORDER_LINES = """
    SELECT o.* RENAME (id AS id_order, created_at AS created_at_order, updated_at AS updated_at_order),
           i.* RENAME (id AS id_order_item, icms_rate AS icms_rate_order, ipi_rate AS ipi_rate_order),
           v.* RENAME (id AS id_variant, icms_rate AS icms_rate_variant, ipi_rate AS ipi_rate_variant,
                       is_active AS is_active_variant, created_at AS created_at_variant,
                       updated_at AS updated_at_variant),
           p.* RENAME (id AS id_product, is_active AS is_active_product)
    FROM (SELECT DISTINCT * FROM shop_orders) o
    LEFT JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.id
    LEFT JOIN product_variants v ON v.id = i.product_variant_id
    LEFT JOIN products p ON p.id = v.product_id"""
