"""Tests for deduplication and foreign key filtering that avoid shuffling full rows."""

from collections import Counter

from tallyard.operators.affinity.purchases import purchase_pairs
from tallyard.operators.commerce.loyalty import lenient_customer_metrics
from tallyard.operators.core import key_sets
from tallyard.operators.modeling import star_schema
from tallyard.sources.retail import RetailTables
from tests.support import assert_same_rows, physical_plan, collect_rows, table


def test_deduplicate_rows_matches_distinct_with_null_and_duplicate_keys(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("b", 1),
        ("c", 2),
        ("d", None),
        ("d", None),
        (None, None),
        (None, 3),
    ]
    deduplicated_df = key_sets.deduplicate_rows(
        table(spark, "note string, id long", rows), "id"
    )
    assert Counter(collect_rows(deduplicated_df)) == Counter(set(rows))


def test_unique_order_items_are_not_shuffled(spark, small_dir):
    plan = physical_plan(star_schema.fact_order_items(RetailTables(spark, small_dir)))
    assert "Exchange" not in plan.partition("LeftAnti")[0]


def test_bitmap_key_membership_is_exact(spark, monkeypatch):
    monkeypatch.setattr(key_sets, "fits_broadcast", lambda df: False)
    present = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    absent = [None, -2, 1, 127, 128, 2**40]
    keys_df = table(spark, "id long", [(n,) for n in [*present, None]])
    df = table(spark, "parent long", [(n,) for n in present + absent])
    flagged_df = key_sets.with_membership(df, "parent", keys_df, "found")
    assert_same_rows(
        collect_rows(flagged_df), [(n, n in present) for n in present + absent]
    )
    assert sorted(
        collect_rows(key_sets.semi_join_keys(df, "parent", keys_df.union(keys_df)))
    ) == [(n,) for n in present]


def test_metrics_from_purchase_pairs_match_metrics_from_order_items(spark, messy_dir):
    tables = RetailTables(spark, messy_dir)
    pair_metrics_df = lenient_customer_metrics(tables, purchase_pairs(tables))
    assert_same_rows(
        pair_metrics_df.collect(), lenient_customer_metrics(tables).collect()
    )
