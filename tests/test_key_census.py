"""Tests that primary and foreign key violations are counted exactly without grouping by each key value."""

from tallyard.operators.quality.integrity import ForeignKey, KeyFrequencies
from tests.support import collect_rows, table
from tests.test_plans import shuffle_keys


def test_counts_all_orphan_rows_without_shuffling_by_value(spark):
    parent_ids = [-65, -64, -64, 0, 1, 1, 1, 63, 640, 640, None, None]
    child_rows = [
        (child_id, parent_id, parent_id)
        for child_id, parent_id in enumerate(parent_ids)
    ]
    tables = {
        "parents": table(spark, "id long", [(-65,), (0,), (0,), (63,), (None,)]),
        "children": table(spark, "id long, required long, optional long", child_rows),
    }
    foreign_keys = [
        ForeignKey("children", name, "parents", name == "optional")
        for name in ("required", "optional")
    ]
    frequencies = KeyFrequencies(tables, dict.fromkeys(tables, "id"), foreign_keys)
    report_df = frequencies.checks()
    assert not any("value" in keys for keys in shuffle_keys(report_df))
    assert collect_rows(report_df, "violations") == [(2,), (0,), (9,), (7,)]
    orphan_counts = collect_rows(
        frequencies.missing_ids().filter("column_name = 'required'"),
        "missing_id",
        "row_count",
    )
    assert sorted(orphan_counts) == [(-64, 2), (1, 3), (640, 2)]
