"""Test the tiled, hub-aware and hash-based similarity searches and the graph algorithms against brute force."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from tallyard.errors import ProductLookupError
from tallyard.operators.affinity import (
    close_purchases,
    cooccurrence,
    recommendations,
    similarity,
)
from tallyard.operators.affinity.similar_pairs import similar_pairs
from tallyard.operators.core import graphs
from tallyard.plans import recommending, recommending_sql
from tallyard.plans.defaults import FEATURED_PRODUCT
from tallyard.session import settings_applied
from tests.support import assert_same_rows, collect_rows, run_sql, table

Buyers = dict[int, set[int]]


def create_purchases_df(spark, buyers: Buyers):
    pairs = [
        (customer, product)
        for product, customers in buyers.items()
        for customer in customers
    ]
    return table(spark, "customer_id bigint, product_id bigint", pairs)


def generate_buyers(seed: int, resellers: int) -> Buyers:
    """Generate buyers per product: few regular customers, so scores often tie, plus resellers who buy half the catalog."""
    rng = random.Random(seed)
    buyers = {
        product: set(rng.sample(range(100, 160), rng.choice([0, 0, 1, 1, 2, 5])))
        | {reseller for reseller in range(resellers) if rng.random() < 0.5}
        for product in rng.sample(range(-50, 1000), 70)
    }
    return {product: customers for product, customers in buyers.items() if customers}


def cosine(buyers: Buyers, product: int, other: int) -> float:
    return len(buyers[product] & buyers[other]) / math.sqrt(
        len(buyers[product]) * len(buyers[other])
    )


def brute_force_neighbours(buyers: Buyers, k: int) -> list[tuple]:
    rows = []
    for product, customers in buyers.items():
        overlap = {
            other: len(customers & other_customers)
            for other, other_customers in buyers.items()
            if other != product and customers & other_customers
        }
        top_k = sorted(
            overlap,
            key=lambda other: (
                -Fraction(overlap[other] ** 2, len(buyers[other])),
                other,
            ),
        )[:k]
        for rank, other in enumerate(top_k, start=1):
            rows.append(
                (product, rank, other, overlap[other], cosine(buyers, product, other))
            )
    return rows


@pytest.fixture
def tiny_bounds(spark, monkeypatch):
    """Lower the size limits so that small inputs exercise the code paths for large datasets."""
    monkeypatch.setattr(cooccurrence, "TILE_SIZE", 4)
    monkeypatch.setattr(cooccurrence, "TILES_PER_LANE", 4)
    monkeypatch.setattr(graphs, "EDGES_AT_HAND", 14)
    monkeypatch.setattr(graphs, "EDGES_PER_ROW", 5)
    with settings_applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.mark.parametrize(("resellers", "k"), [(0, 1), (1, 5), (2, 1), (4, 3), (70, 5)])
def test_nearest_neighbours_are_exact_with_any_number_of_hubs(
    spark, tiny_bounds, resellers, k
):
    buyers = generate_buyers(resellers + k, resellers)
    neighbours = similarity.nearest_neighbours(create_purchases_df(spark, buyers), k)
    columns = ("product_id", "rank", "other_product_id", "shared_buyers", "similarity")
    assert_same_rows(
        collect_rows(neighbours, *columns), brute_force_neighbours(buyers, k)
    )


def test_full_catalog_basket_avoids_pair_explosion(spark):
    purchases = spark.range(100_000).selectExpr("0L AS customer_id", "id AS product_id")
    neighbours = similarity.nearest_neighbours(purchases, 2)
    counts = dict(
        collect_rows(
            neighbours.filter("similarity = 1").groupBy("other_product_id").count()
        )
    )
    assert counts == {0: 99_999, 1: 99_999, 2: 2}


def test_many_large_baskets_avoid_pair_explosion(spark, monkeypatch):
    basket_sizes = []

    def shared_buyers_spy(entries, *args, **kwargs):
        basket_sizes.extend(
            row["count"]
            for row in entries.dropna(subset="basket")
            .groupBy("basket")
            .count()
            .collect()
        )
        return cooccurrence.shared_buyers(entries, *args, **kwargs)

    monkeypatch.setattr(similarity, "shared_buyers", shared_buyers_spy)
    resellers = spark.range(200 * 2100).selectExpr(
        "id % 200", "id DIV 200 + id % 2 * 1000"
    )
    neighbours = similarity.nearest_neighbours(
        resellers.toDF("customer_id", "product_id"), 1
    )
    pairs = collect_rows(
        neighbours.filter("product_id IN (5, 1000, 3000)"),
        "product_id",
        "other_product_id",
        "shared_buyers",
    )
    assert sorted(pairs) == [(5, 0, 100), (1000, 1001, 200), (3000, 2100, 100)]
    assert len(basket_sizes) == 200 and max(basket_sizes) == 4


def test_tiles_cover_every_pair_exactly_once(spark, tiny_bounds):
    buyers = generate_buyers(5, resellers=3)
    expected = [
        (
            product,
            other,
            len(buyers[product] & buyers[other]),
            cosine(buyers, product, other),
        )
        for product in buyers
        for other in buyers
        if buyers[product] & buyers[other]
    ]
    assert_same_rows(
        similarity.item_similarity(create_purchases_df(spark, buyers)).collect(),
        expected,
    )


@pytest.mark.parametrize("max_days", [0, 2, 30])
def test_time_window_similarity_only_pairs_purchases_within_max_days(
    spark, tiny_bounds, max_days
):
    rng = random.Random(max_days)
    days = [date(1969, 10, 1) + timedelta(offset) for offset in range(0, 400)]
    lines = [
        (rng.choice([0, 0, *range(8)]), rng.randrange(25), rng.choice(days))
        for _ in range(200)
    ]
    buyers = defaultdict(set)
    buyers_by_pair = defaultdict(set)
    for (customer, product, day), (other_customer, other, other_day) in permutations(
        lines, 2
    ):
        buyers[product].add(customer)
        if (
            customer == other_customer
            and product < other
            and abs((day - other_day).days) <= max_days
        ):
            buyers_by_pair[product, other].add(customer)
    expected = [
        (
            product,
            other,
            len(shared_buyers),
            len(shared_buyers) / math.sqrt(len(buyers[product]) * len(buyers[other])),
        )
        for (product, other), shared_buyers in buyers_by_pair.items()
    ]
    purchase_days = table(
        spark, "customer_id bigint, product_id bigint, day date", lines
    )
    assert_same_rows(
        close_purchases.time_window_similarity(purchase_days, max_days).collect(),
        expected,
    )


def test_lsh_has_high_recall_and_no_false_positives(spark, medium_dir):
    _, matrix = run_sql(medium_dir, recommending_sql.ITEM_SIMILARITY)
    expected = {
        (product, other): score
        for product, other, _, score in matrix
        if product < other and round(score, 12) >= 0.4
    }
    actual = {
        row[:2]: row.similarity
        for row in recommending.approx_similar_pairs(spark, medium_dir).collect()
    }
    assert len(actual) >= 0.95 * len(expected)
    assert actual == pytest.approx({pair: expected.get(pair) for pair in actual})


def test_lsh_handles_best_sellers_and_imbalanced_buyer_counts(spark):
    buyers = {
        1: set(range(12_000)),
        2: set(range(5_000, 17_000)),
        3: set(range(11_500, 40_000)),
    }
    for index in range(100):
        first_customer = 100_000 + 10 * index
        buyers |= {
            1000 + index: {first_customer},
            2000 + index: set(range(first_customer, first_customer + 6)),
        }
    actual = {
        (product, other): score
        for product, other, score in similar_pairs(
            create_purchases_df(spark, buyers)
        ).collect()
    }
    expected = {
        pair for pair in combinations(sorted(buyers), 2) if cosine(buyers, *pair) >= 0.4
    }
    assert (
        (1, 2) in actual
        and set(actual) <= expected
        and len(actual) >= 0.9 * len(expected)
    )
    assert actual == pytest.approx({pair: cosine(buyers, *pair) for pair in actual})


def test_lsh_matches_buyer_set_with_much_larger_superset(spark):
    purchases = spark.range(100 * 12_000).selectExpr(
        "id AS customer_id", "id DIV 12000 * 2 AS product_id"
    )
    subset_purchases = purchases.filter("customer_id % 12000 < 2220").selectExpr(
        "customer_id", "product_id + 1"
    )
    pairs = similar_pairs(purchases.union(subset_purchases)).collect()
    assert len(pairs) >= 90
    assert {(other - product, round(score, 9)) for product, other, score in pairs} == {
        (1, round(math.sqrt(2220 / 12_000), 9))
    }


def test_recommendations_pad_with_zero_scores_and_exclude_unsold_products(spark):
    purchases = create_purchases_df(
        spark, {1: set(range(200)), 2: set(range(200)), 3: {0, 500}, 4: {600}}
    )
    products = table(
        spark,
        "id bigint, name string",
        [(1, "a"), (2, "twin"), (3, "twin"), (4, None), (5, "unsold")],
    )
    recommended = recommendations.product_recommendations(purchases, products, "a")
    scores = collect_rows(recommended, "rank", "recommended_product_id", "similarity")
    assert_same_rows(scores, [(1, 2, 1.0), (2, 3, 0.05), (3, 4, 0.0)])
    catalog = recommendations.catalog_recommendations(purchases, products, k=2).filter(
        "product_id = 4"
    )
    assert sorted(collect_rows(catalog)) == [
        (4, 1, 1, "a", 0.0),
        (4, 2, 2, "twin", 0.0),
    ]
    for name in ("twin", "unsold", "A"):
        with pytest.raises(ProductLookupError):
            recommendations.product_recommendations(purchases, products, name)
    for target in (None, 5):
        assert recommendations.similar_products(purchases, products, target).isEmpty()
        assert graphs.random_walk_with_restart(
            purchases, "product_id", "customer_id", target, 1, 0.15
        ).isEmpty()


def test_connected_components_handle_long_chains(spark, tiny_bounds):
    nodes = random.Random(2).sample(range(-1000, 1000), 406)
    chain = nodes[:400]
    cycle = nodes[400:404]
    pair = nodes[404:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    members = defaultdict(list)
    for node, component in graphs.connected_components(
        table(spark, "source bigint, target bigint", edges)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, cycle, pair])
    )


def test_ancestors_stop_at_cycles_and_unknown_parents(spark):
    edges = table(
        spark,
        "node bigint, parent bigint",
        [(1, 2), (2, 3), (3, 2), (4, 4), (5, 99), (6, None), (7, 1)],
    )
    ancestors_by_node = defaultdict(list)
    for node, ancestor in sorted(collect_rows(graphs.ancestors(edges))):
        ancestors_by_node[node].append(ancestor)
    assert ancestors_by_node == {
        1: [1, 2, 3],
        2: [2, 3],
        3: [2, 3],
        4: [4],
        5: [5],
        6: [6],
        7: [1, 2, 3, 7],
    }


def test_ancestors_handle_deep_hierarchies(spark):
    chain = spark.range(300).selectExpr("id AS node", "id - 1 AS parent")
    assert dict(collect_rows(graphs.ancestors(chain).groupBy("node").count())) == {
        node: node + 1 for node in range(300)
    }


def test_random_walk_matches_power_iteration(spark, messy_dir, tiny_bounds):
    _, edges = run_sql(messy_dir, recommending_sql.PURCHASE_INTERACTIONS)
    _, [(start,)] = run_sql(
        messy_dir, f"SELECT min(id) FROM products WHERE name = '{FEATURED_PRODUCT}'"
    )
    customer_degree = Counter(edge[0] for edge in edges)
    product_degree = Counter(edge[1] for edge in edges)
    product_weights = Counter({start: 1.0})
    for _ in range(10):
        customer_weights = Counter()
        for customer, product, _ in edges:
            customer_weights[customer] += (
                product_weights[product] / product_degree[product]
            )
        product_weights = Counter({start: 0.15})
        for customer, product, _ in edges:
            product_weights[product] += (
                0.85 * customer_weights[customer] / customer_degree[customer]
            )
    scores = dict(recommending.random_walk_recommendations(spark, messy_dir).collect())
    assert scores == pytest.approx(dict(+product_weights), rel=1e-9)
    assert sum(scores.values()) == pytest.approx(1)
