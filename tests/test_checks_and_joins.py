"""Tests for data quality checks on valid and invalid input, and for the join helpers."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, desc

from tallyard.errors import DataQualityError
from tallyard.functions.cells import DATE_PATTERN
from tallyard.operators.core import joins
from tallyard.operators.core.ordering import top_k_per_group, with_row_number
from tallyard.operators.modeling.calendars import Period, calendar_gaps
from tallyard.operators.quality import checks
from tallyard.operators.quality.integrity import ForeignKey, KeyFrequencies
from tallyard.session import settings_applied
from tests.support import physical_plan, collect_rows, table

DAYS = [date(2024, 2, day) for day in (1, 2, 3, 4)]


def violations(report) -> list[int]:
    rows = report.collect()
    assert all(row.passed == (row.violations == 0) for row in rows)
    return [row.violations for row in rows]


@pytest.mark.parametrize(
    ("rule", "kind", "good", "bad"),
    [
        (checks.value_rule("x", low=0, high=1), "double", [0, 1, None], [-0.1, 1.1]),
        (
            checks.value_rule("x", allowed=["pos"]),
            "string",
            ["pos", None],
            ["POS", "pos "],
        ),
        (checks.value_rule("x", decimals=2), "decimal(9,3)", ["1.250"], ["1.255"]),
        (checks.filled_rule("x"), "string", [""], [None]),
        (
            checks.equation_rule("x", "7 - 2"),
            "decimal(9,2)",
            ["5.01", "4.99"],
            ["5.02", None],
        ),
        (
            checks.calendar_rule("x", *DAYS[:2]),
            "timestamp_ntz",
            ["2024-02-02T23:59:59"],
            ["2024-02-03T00:00", None],
        ),
        (
            checks.format_rule("x", DATE_PATTERN),
            "string",
            ["2024-13-45", None],
            ["2024-01-01\n", "1/1/24"],
        ),
        (
            checks.format_rule("x", DATE_PATTERN, nullable=False),
            "string",
            ["2024-01-01"],
            [None],
        ),
    ],
)
def test_row_rules_count_only_invalid_values(spark, rule, kind, good, bad):
    assert violations(
        checks.check_rows(table(spark, f"x {kind}", zip(good)), "t", [rule])
    ) == [0]
    assert violations(
        checks.check_rows(table(spark, f"x {kind}", zip(good + bad)), "t", [rule])
    ) == [len(bad)]


def test_enforce_reports_every_failed_check(spark):
    df = table(spark, "id int", zip([1, 1, 1, None, 2]))
    checks.enforce(
        checks.check_key(df.dropna().distinct(), "t", "id"),
        checks.check_row_count(df, "t", 5),
    )
    with pytest.raises(DataQualityError) as exc_info:
        checks.enforce(
            checks.check_key(df, "t", "id"),
            checks.check_row_count(df, "t", df.distinct()),
        )
    assert exc_info.value.failures == ("t.* row_count (2)", "t.id key (3)")


def test_key_frequencies_detect_orphans_nulls_and_fan_out(spark):
    tables = {
        "parent": table(spark, "id int", zip([1, 1, 2])),
        "child": table(
            spark,
            "id int, strict int, loose int",
            [(10, 1, 1), (12, 9, None), (11, 9, 8), (13, None, 2)],
        ),
    }
    foreign_keys = [
        ForeignKey("child", "strict", "parent"),
        ForeignKey("child", "loose", "parent", nullable=True),
    ]
    frequencies = KeyFrequencies(tables, {"parent": "id", "child": "id"}, foreign_keys)
    assert violations(frequencies.checks()) == [1, 0, 3, 1]
    assert sorted(collect_rows(frequencies.missing_ids())) == [
        ("child", "loose", 8, 1, 11),
        ("child", "strict", 9, 2, 11),
    ]
    fan_out = collect_rows(
        frequencies.fan_out(), "child_rows", "joined_rows", "unmatched_rows", "passed"
    )
    assert fan_out == [(4, 5, 3, False), (4, 5, 2, False)]


def test_reconciliation_detects_changed_totals_and_column_values(spark):
    source = table(
        spark,
        "id int, day date, total decimal(9,2)",
        [(1, DAYS[0], 10), (2, None, 5), (3, DAYS[1], None)],
    )
    shifted = source.withColumn("day", date_add("day", 1))
    duplicated = source.union(source.filter("id = 2"))
    reports = [
        checks.check_unchanged(df, "t", source, ["id", "day"], "total")
        for df in (source, shifted, duplicated)
    ]
    assert list(map(violations, reports)) == [[0, 0, 0], [0, 0, 4], [1, 1, 1]]
    assert violations(
        checks.check_totals(
            source.agg(F.sum("total").alias("total")), "t", source, ["total"]
        )
    ) == [0]
    assert violations(checks.check_totals(duplicated, "t", source, ["total"])) == [1]


def test_calendar_must_contain_each_day_exactly_once(spark):
    def count_violations(days):
        return violations(
            checks.check_calendar(
                table(spark, "day date", zip(days)), "t", "day", DAYS[0], DAYS[2]
            )
        )

    assert [
        count_violations(DAYS[:3]),
        count_violations(DAYS),
        count_violations([DAYS[0], DAYS[0], DAYS[2]]),
    ] == [[0], [1], [2]]
    series = [("full", day) for day in DAYS * 2] + [
        ("gap", DAYS[0]),
        ("gap", DAYS[3]),
        ("single", DAYS[0]),
    ]
    gaps = calendar_gaps(
        table(spark, "name string, day date", series),
        ["name"],
        "day",
        Period(DAYS[0], DAYS[3]),
    )
    expected = [("full", 0, 1, True), ("gap", 1, 3, False), ("single", 0, None, False)]
    assert (
        sorted(collect_rows(gaps, "name", "broken_steps", "longest_step", "passed"))
        == expected
    )


def test_schema_check_validates_column_names_and_types(spark):
    df = table(spark, "id int, total double, `Unnamed: 0` int, unnamed_1 int", [])
    assert violations(
        checks.check_columns(df.select("id"), "t", ["id"], ["total"], {"id": "int"})
    ) == [0, 0, 0, 0]
    assert violations(
        checks.check_columns(df, "t", ["day"], ["total"], {"id": "bigint"})
    ) == [1, 1, 2, 1]


def test_rankings_require_consecutive_ranks_descending_scores_and_no_self_reference(
    spark,
):
    entries = [
        (1, 1, 7, 0.9),
        (1, 2, 8, 0.9),
        (2, 1, 7, 0.1),
        (2, 3, 8, 0.2),
        (3, 1, 3, 0.9),
        (3, 2, 8, 0.1),
    ]
    rankings = table(spark, "list_id int, rank int, item int, score double", entries)
    expected = [
        (1, 2, True, 0, 0, True),
        (2, 2, False, 1, 0, False),
        (3, 2, True, 0, 1, False),
    ]
    assert sorted(collect_rows(checks.audit_rankings(rankings, 2))) == expected
    assert violations(
        checks.check_ranking(rankings.filter("list_id = 1"), "t", "rank", "score", 2)
    ) == [0, 0]
    assert violations(
        checks.check_ranking(rankings.filter("list_id = 2"), "t", "rank", "score", 3)
    ) == [2, 1]


def test_join_helpers_validate_cardinality_and_add_indicator_and_suffixes(spark):
    lines = table(spark, "id int, order_id int", [(1, 7), (2, 7), (3, None)])
    orders = table(
        spark,
        "order_id int, status string",
        [(7, "paid"), (None, "lost"), (None, "lost")],
    )
    assert joins.checked_join(lines, orders, "order_id").count() == 3
    for cardinality in ("1:1", "1:m"):
        with pytest.raises(DataQualityError, match="left side"):
            joins.checked_join(lines, orders, "order_id", cardinality=cardinality)
    indicator_df = joins.join_with_indicator(lines, orders, "order_id", "found")
    assert sorted(collect_rows(indicator_df, "id", "found")) == [
        (1, "both"),
        (2, "both"),
        (3, "left_only"),
    ]
    suffixed_df = joins.join_suffixed(
        lines, orders.toDF("id", "status"), "order_id", "id", ("_line", "_order")
    )
    assert suffixed_df.columns == ["id_line", "order_id", "id_order", "status"]
    assert sorted(collect_rows(suffixed_df, "id_line", "status")) == [
        (1, "paid"),
        (2, "paid"),
        (3, None),
    ]


def test_skew_join_aggregate_splits_skewed_partition(spark):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, -1, id % 999) AS key", "xxhash64(id) AS load"
    )
    with settings_applied(spark, skew_join_settings):
        joined = joins.skew_join_aggregate(df, df.groupBy("key").count(), "key")
        joined = joined.agg(count("*"), F.max("load"), F.max("count"))
        assert joined.collect()[0][::2] == (60_000, 20_000)
        assert "skew=true" in physical_plan(joined)


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_k = top_k_per_group(
        spark.range(900).selectExpr("id % 2 AS g", "id"), ["g"], [desc("id")], 2, "rank"
    )
    assert sorted(collect_rows(top_k)) == [
        (0, 896, 2),
        (0, 898, 1),
        (1, 897, 2),
        (1, 899, 1),
    ]
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in physical_plan(top_k).splitlines()
    )


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark):
    df = spark.range(1000).selectExpr(
        "IF(id % 10 = 0, NULL, 'hot') AS g", "id * 7919 % 1000 AS x"
    )
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = with_row_number(df, ["g"], ["x"], "position")
    expected = df.selectExpr("*", "row_number() OVER (PARTITION BY g ORDER BY x)")
    assert set(collect_rows(numbered)) == set(collect_rows(expected))
