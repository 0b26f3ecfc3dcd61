"""Test that the shuffle partition count for category sales scales with the number of order lines."""

import re

import pytest

from tallyard import session
from tallyard.plans import sales
from tallyard.sources.retail import RetailTables
from tests.support import physical_plan


@pytest.mark.parametrize(
    "job", [sales.category_brand_sales, sales.category_tree_rollup]
)
def test_order_aggregations_use_bounded_partition_sizes(
    spark, small_dir, monkeypatch, job
):
    monkeypatch.setattr(session, "_ROWS_HELD_PER_TASK", 1)
    line_count = RetailTables(spark, small_dir)["order_items"].count()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*order_id.*, \d+)\)",
        physical_plan(job(spark, small_dir)),
    )
    assert [re.sub(r"#\d+L?", "", keys) for keys in shuffles] == [
        f"order_id, {line_count}"
    ] * 2
