"""DuckDB SQL equivalents of the exact recommendation jobs. These compare all pairs, so use them on small data only."""

from tallyard.plans.common_sql import ORDERS, PURCHASES, SOLD, cosine, similarity_ctes
from tallyard.plans.defaults import FEATURED_PRODUCT

PRODUCT_NAMES = """
    SELECT name AS product_name, count(*) AS matches, matches > 1 AS ambiguous, min(id) AS first_product_id,
           CASE WHEN matches = 1 THEN min(id) END AS product_id
    FROM products WHERE name IS NOT NULL GROUP BY name"""

PURCHASE_INTERACTIONS = f"WITH {PURCHASES} SELECT *, 1 AS interaction FROM purchases"

INTERACTION_MATRIX = f"""
    WITH {PURCHASES},
    places AS (
        SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
        FROM purchases GROUP BY product_id)
    SELECT customer_id, {", ".join(f"max((place = {rank})::INT) AS p{rank}" for rank in range(1, 11))}
    FROM purchases JOIN places USING (product_id) GROUP BY customer_id"""

# CTEs over ``purchases``: buyer counts (``sizes``), the similarity ``matrix`` and top five ``neighbours`` per product.
_SIMILARITY_MATRIX = f"""
    sizes AS (SELECT product_id, count(*) AS buyers FROM purchases GROUP BY product_id),
    matrix AS (
        SELECT pairs.*, {cosine("shared_buyers", "one.buyers", "other.buyers")} AS similarity
        FROM (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers
              FROM purchases a JOIN purchases b USING (customer_id) GROUP BY ALL) pairs
        JOIN sizes one ON one.product_id = pairs.product_id
        JOIN sizes other ON other.product_id = other_product_id),
    neighbours AS (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS place
        FROM matrix WHERE product_id != other_product_id QUALIFY place <= 5)"""

ITEM_SIMILARITY = f"WITH {PURCHASES}, {_SIMILARITY_MATRIX} SELECT * FROM matrix"

TIME_WINDOW_SIMILARITY = f"""
    WITH {SOLD},
    days AS (
        SELECT DISTINCT customer_id, product_id, placed_at::DATE AS day FROM paid_lines
        WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL),
    sizes AS (SELECT product_id, count(DISTINCT customer_id) AS buyers FROM days GROUP BY product_id)
    SELECT pairs.*, {cosine("close_buyers", "one.buyers", "other.buyers")} AS similarity
    FROM (SELECT a.product_id, b.product_id AS other_product_id, count(DISTINCT customer_id) AS close_buyers
          FROM days a JOIN days b USING (customer_id)
          WHERE a.product_id < b.product_id AND abs(a.day - b.day) <= 30 GROUP BY ALL) pairs
    JOIN sizes one ON one.product_id = pairs.product_id
    JOIN sizes other ON other.product_id = other_product_id"""

SIMILARITY_TO_PRODUCT = (
    f"WITH {PURCHASES}, {similarity_ctes(FEATURED_PRODUCT)} SELECT * FROM scores"
)

SIMILAR_PRODUCTS = f"""
    WITH {ORDERS},
    purchases AS (
        SELECT DISTINCT customer_id, product_id
        FROM orders o JOIN order_items i ON i.order_id = o.id JOIN product_variants v ON v.id = i.product_variant_id
        WHERE status IN ('paid', 'completed') AND customer_id IS NOT NULL AND product_id IS NOT NULL),
    {similarity_ctes(FEATURED_PRODUCT)}
    SELECT row_number() OVER (ORDER BY similarity DESC, product_id)::INT AS rank, product_id, name, similarity
    FROM scores LEFT JOIN products ON id = product_id
    WHERE product_id != (SELECT id FROM target) QUALIFY rank <= 5"""

CATALOG_RECOMMENDATIONS = f"""
    WITH {PURCHASES}, {_SIMILARITY_MATRIX},
    lists AS (
        SELECT a.product_id, b.product_id AS other, coalesce(m.similarity, 0) AS score,
               row_number() OVER (PARTITION BY a.product_id ORDER BY score DESC, other)::INT AS rank
        FROM sizes a JOIN sizes b ON a.product_id != b.product_id
        LEFT JOIN matrix m ON m.product_id = a.product_id AND m.other_product_id = b.product_id
        QUALIFY rank <= 5)
    SELECT product_id, rank, other AS recommended_product_id, name AS recommended_product_name, score AS similarity
    FROM lists JOIN products ON id = other"""

CUSTOMER_RECOMMENDATIONS = f"""
    WITH {PURCHASES}, {_SIMILARITY_MATRIX},
    candidates AS (
        SELECT customer_id, other_product_id AS product_id, count(*) AS support,
               sum(round(similarity::DECIMAL(18,14), 6))::DECIMAL(18,6) AS score
        FROM purchases JOIN neighbours USING (product_id) GROUP BY customer_id, other_product_id)
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INT AS rank,
           product_id, score, support
    FROM candidates ANTI JOIN purchases USING (customer_id, product_id) QUALIFY rank <= 5"""

RECOMMENDATION_BACKTEST = f"""
    WITH {SOLD},
    purchases AS (
        SELECT DISTINCT customer_id, product_id FROM paid_lines
        WHERE customer_id IS NOT NULL AND placed_at < '2026-01-01'),
    later AS (SELECT DISTINCT customer_id, product_id, true AS hit FROM paid_lines WHERE placed_at >= '2026-01-01'),
    {_SIMILARITY_MATRIX},
    lengths AS (SELECT range::INT AS k FROM range(1, 6)),
    offered AS (
        FROM (SELECT DISTINCT k, customer_id, other_product_id AS product_id
              FROM purchases JOIN neighbours USING (product_id) JOIN lengths ON place <= k)
        ANTI JOIN purchases USING (customer_id, product_id))
    SELECT k, count(product_id) AS offers, count(hit) AS hits, count(DISTINCT customer_id) AS customers_offered,
           count(DISTINCT customer_id) FILTER (hit) AS customers_hit, hits / nullif(offers, 0) AS hit_rate
    FROM lengths LEFT JOIN (FROM offered LEFT JOIN later USING (customer_id, product_id)) USING (k) GROUP BY k"""

PRODUCT_FAMILIES = f"""
    WITH RECURSIVE {PURCHASES}, {_SIMILARITY_MATRIX},
    mutual AS (
        SELECT product_id AS one, other_product_id AS other FROM neighbours
        INTERSECT SELECT other_product_id, product_id FROM neighbours),
    reach(product_id, member) AS (
        SELECT product_id, product_id FROM sizes
        UNION SELECT product_id, other FROM reach JOIN mutual ON one = member)
    SELECT product_id, min(member) AS family_id, count(*) AS family_size,
           (SELECT count(*) FROM mutual WHERE one = product_id)::INT AS links
    FROM reach GROUP BY product_id"""
