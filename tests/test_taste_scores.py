"""Test that the taste model returns exact recommendations while keeping neighbours packed during shuffles."""

import random
import re
from collections import Counter
from decimal import Decimal

import pytest

from tallyard.operators.affinity import cooccurrence, taste_model
from tallyard.operators.affinity.purchases import buyer_counts
from tallyard.sources.scratch import materialize
from tests.support import physical_plan, collect_rows, table


@pytest.mark.parametrize("tile_size", [3, 512])
def test_recommendations_are_exact_without_shuffling_individual_candidates(
    spark, monkeypatch, tile_size
):
    rng, plans = random.Random(4), []
    baskets = {
        customer: rng.sample(range(40), rng.choice([1, 2, 12]))
        for customer in range(20)
    }
    weights = [
        (product, other, other % 3, Decimal(rng.choice([1, 2])) / 4)
        for product in range(40)
        for other in rng.sample([n for n in range(40) if n != product], 8)
    ]
    expected = []
    for customer, basket in baskets.items():
        scores = Counter()
        for product, other, _, weight in weights:
            if product in basket and other not in basket:
                scores[other] += weight
        top_k = sorted(scores, key=lambda other: (-scores[other], -(other % 3), other))[
            :3
        ]
        expected += [
            (customer, rank, other, float(scores[other]))
            for rank, other in enumerate(top_k, start=1)
        ]

    def materialize_spy(df, label):
        plans.append(physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(cooccurrence, "TILE_SIZE", tile_size)
    monkeypatch.setattr(taste_model, "materialize", materialize_spy)
    purchases = table(
        spark,
        "customer_id long, product_id long",
        [(c, p) for c in baskets for p in baskets[c]],
    )
    weights_df = table(
        spark,
        "product_id long, other_product_id long, buyers long, weight decimal(8,7)",
        weights,
    )
    assert (
        sorted(
            collect_rows(
                taste_model.TasteModel(weights_df, buyer_counts(purchases)).recommend(
                    purchases, 3
                )
            )
        )
        == expected
    )
    assert not re.search(
        r"hashpartitioning\(customer_id#\d+L, product_id#", "".join(plans)
    )
