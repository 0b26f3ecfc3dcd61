"""Data quality checks.

Checks do not raise. They return report rows ``(table_name, column_name, check_name, violations, passed)``,
so a single run reports every failure. ``enforce`` raises an error if a report contains failures.
"""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, row_number

from tallyard.errors import DataQualityError
from tallyard.functions.cells import full_match
from tallyard.functions.columns import Constant, inline_rows, literal, literals, quoted
from tallyard.functions.money import ONE_CENT
from tallyard.operators.core.multisets import reconcile
from tallyard.session import map_concurrently, create_literal_df

REPORT_SCHEMA = "table_name string, column_name string, check_name string, violations bigint, passed boolean"
WHOLE_TABLE = "*"

_PLAIN_NAME = re.compile(r"(?!unnamed)[a-z0-9_]+")


class AggregateCheck(NamedTuple):
    """A named check and the SQL aggregate that counts its violations."""

    table_name: str
    column_name: str
    check_name: str
    violations: str


class RowRule(NamedTuple):
    """A named row-level rule. ``broken`` is a SQL predicate that is true for invalid rows."""

    column_name: str
    check_name: str
    broken: str


def build_report(df: DataFrame, checks: Iterable[AggregateCheck]) -> DataFrame:
    """Evaluate the checks in a single aggregation over ``df`` and return one report row per check."""
    row_exprs = (
        {
            "table_name": literal(check.table_name),
            "column_name": literal(check.column_name),
            "check_name": literal(check.check_name),
            "violations": f"bigint(coalesce({check.violations}, 0))",
        }
        for check in checks
    )
    return df.selectExpr(inline_rows(row_exprs)).selectExpr(
        "*", "violations = 0 AS passed"
    )


def enforce(*reports: DataFrame) -> None:
    """Raise ``DataQualityError`` listing every failed check, unless all reports pass."""
    results = map_concurrently(
        reports[0].sparkSession, lambda df: df.collect(), reports
    )
    failed = sorted(row for rows in results for row in rows if not row.passed)
    if failed:
        raise DataQualityError(
            [
                f"{table}.{column} {check} ({count})"
                for table, column, check, count, _ in failed
            ]
        )


def value_rule(
    column: str,
    low: Constant = None,
    high: Constant = None,
    allowed: Collection[Constant] | None = None,
    decimals: int | None = None,
) -> RowRule:
    """Build a rule that checks inclusive bounds, allowed values and the maximum number of decimal places.

    Nulls are not violations.
    """
    column_expr = quoted(column)
    conditions = ["false"]
    if low is not None:
        conditions.append(f"{column_expr} < {literal(low)}")
    if high is not None:
        conditions.append(f"{column_expr} > {literal(high)}")
    if allowed is not None:
        conditions.append(f"{column_expr} NOT IN ({literals(allowed)})")
    if decimals is not None:
        conditions.append(f"{column_expr} != round({column_expr}, {decimals})")
    return RowRule(column, "values", " OR ".join(conditions))


def filled_rule(column: str) -> RowRule:
    """Build a not-null rule for the column."""
    return RowRule(column, "filled", f"{quoted(column)} IS NULL")


def equation_rule(column: str, expected: str, tolerance: Decimal = ONE_CENT) -> RowRule:
    """Require the column to equal a SQL expression within the tolerance. A null on either side is a violation."""
    return RowRule(
        column,
        "equation",
        f"(abs({quoted(column)} - ({expected})) <= {tolerance}) IS NOT TRUE",
    )


def calendar_rule(column: str, start_date: date, end_date: date) -> RowRule:
    """Require the column to be non-null and within the inclusive date range."""
    in_range = f"to_date({quoted(column)}) BETWEEN {literal(start_date)} AND {literal(end_date)}"
    return RowRule(column, "calendar", f"({in_range}) IS NOT TRUE")


def format_rule(column: str, pattern: str, nullable: bool = True) -> RowRule:
    """Require the entire string to match the regex pattern."""
    return RowRule(
        column,
        "format",
        f"NOT coalesce({full_match(quoted(column), pattern)}, {nullable})",
    )


def check_rows(df: DataFrame, table: str, rules: Iterable[RowRule]) -> DataFrame:
    """Count the rows that violate each rule in a single scan."""
    return build_report(
        df,
        (
            AggregateCheck(table, column, name, f"count_if({condition})")
            for column, name, condition in rules
        ),
    )


def rule_statistics(df: DataFrame, table: str, rules: Iterable[RowRule]) -> DataFrame:
    """Like ``check_rows``, but also report the non-null (``checked``) and null counts."""
    row_exprs = (
        {
            "table_name": literal(table),
            "column_name": literal(rule.column_name),
            "checked": f"count({quoted(rule.column_name)})",
            "null_count": f"count_if({quoted(rule.column_name)} IS NULL)",
            "violations": f"count_if({rule.broken})",
        }
        for rule in rules
    )
    return df.selectExpr(inline_rows(row_exprs)).selectExpr(
        "*", "violations = 0 AS passed"
    )


def check_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Check that the key is non-null and unique. Each null and each extra occurrence of a value is a violation."""
    return build_report(
        df,
        [
            AggregateCheck(
                table, key, "key", f"count(*) - count(DISTINCT {quoted(key)})"
            )
        ],
    )


def check_row_count(df: DataFrame, table: str, expected: int | DataFrame) -> DataFrame:
    """Check the row count against a fixed number or another table's row count. This catches join fan-out."""
    if isinstance(expected, DataFrame):
        signed_df = df.selectExpr("1 AS sign").union(expected.selectExpr("-1"))
        return build_report(
            signed_df,
            [AggregateCheck(table, WHOLE_TABLE, "row_count", "abs(sum(sign))")],
        )
    return build_report(
        df,
        [
            AggregateCheck(
                table, WHOLE_TABLE, "row_count", f"abs(count(*) - {expected})"
            )
        ],
    )


def check_totals(
    df: DataFrame,
    table: str,
    source_df: DataFrame,
    measures: Sequence[str],
    tolerance: Decimal = ONE_CENT,
) -> DataFrame:
    """Check that each measure's total matches the source table within the tolerance."""
    signed_df = df.select(*measures).union(
        source_df.selectExpr(*(f"-{quoted(name)}" for name in measures))
    )
    checks = (
        AggregateCheck(
            table, name, "total", f"int(abs(sum({quoted(name)})) > {tolerance})"
        )
        for name in measures
    )
    return build_report(signed_df, checks)


def check_unchanged(
    df: DataFrame,
    table: str,
    source_df: DataFrame,
    columns: Sequence[str],
    amount_column: str,
) -> DataFrame:
    """Reconcile the row count, the sum of ``amount_column`` and the values of ``columns`` with the source."""
    checks = [
        AggregateCheck(table, WHOLE_TABLE, "row_count", "sum(abs(row_difference))"),
        AggregateCheck(
            table,
            amount_column,
            "total",
            f"count_if(abs(total_difference) > {ONE_CENT})",
        ),
        AggregateCheck(
            table,
            ",".join(columns),
            "unchanged",
            "sum(only_in_source + only_in_candidate)",
        ),
    ]
    return build_report(reconcile(source_df, df, columns, amount_column), checks)


def check_calendar(
    df: DataFrame, table: str, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Check that each date in the range appears exactly once. Missing dates and extra rows are violations."""
    out_of_range = calendar_rule(column, start_date, end_date).broken
    distinct_days = f"count(DISTINCT IF({out_of_range}, NULL, {quoted(column)}))"
    expected_days = (end_date - start_date).days + 1
    return build_report(
        df,
        [
            AggregateCheck(
                table,
                column,
                "calendar",
                f"({expected_days} - {distinct_days}) + (count(*) - {distinct_days})",
            )
        ],
    )


def check_columns(
    df: DataFrame,
    table: str,
    required: Collection[str] = (),
    forbidden: Collection[str] = (),
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Check that the schema has the required columns and types, no forbidden columns, and only snake_case names."""
    actual_types = dict(df.dtypes)
    violation_counts = {
        "required_columns": sum(name not in actual_types for name in required),
        "forbidden_columns": sum(name in actual_types for name in forbidden),
        "column_names": sum(not _PLAIN_NAME.fullmatch(name) for name in actual_types),
        "column_types": sum(
            actual_types.get(name) != expected_type
            for name, expected_type in (types or {}).items()
        ),
    }
    report_rows = [
        {
            "table_name": table,
            "column_name": WHOLE_TABLE,
            "check_name": name,
            "violations": count,
            "passed": not count,
        }
        for name, count in violation_counts.items()
    ]
    return create_literal_df(df.sparkSession, report_rows, REPORT_SCHEMA)


def audit_rankings(df: DataFrame, k: int) -> DataFrame:
    """Return one row per top-k list in ``df``, which has the columns ``list_id``, ``rank``, ``item`` and ``score``.

    A list passes if its ranks are exactly 1 to k, its scores are non-increasing, and no item equals its ``list_id``.
    """
    rank_window = Window.partitionBy("list_id").orderBy("rank", "item")
    return (
        df.withColumns(
            {
                "position": row_number().over(rank_window),
                "score_before": lag("score").over(rank_window),
            }
        )
        .groupBy("list_id")
        .agg(
            expr("int(count(*)) AS entries"),
            expr(f"count(*) = {k} AND bool_and(rank <=> position) AS ranks_ok"),
            expr("int(count_if(score > score_before)) AS rising_steps"),
            expr("int(count_if(item = list_id)) AS self_entries"),
        )
        .withColumn(
            "passed", expr("ranks_ok AND rising_steps = 0 AND self_entries = 0")
        )
    )


def check_ranking(
    df: DataFrame, table: str, rank_column: str, score_column: str, k: int | None = None
) -> DataFrame:
    """Check that a single small ranking has consecutive ranks from 1, non-increasing scores and ``k`` rows if given."""
    flags_df = df.selectExpr(
        f"NOT {rank_column} <=> row_number() OVER (ORDER BY {rank_column}) AS misplaced",
        f"{score_column} > lag({score_column}) OVER (ORDER BY {rank_column}) AS rising",
    )
    row_count_diff = 0 if k is None else f"abs(count(*) - {k})"
    checks = [
        AggregateCheck(
            table, rank_column, "ranks", f"count_if(misplaced) + {row_count_diff}"
        ),
        AggregateCheck(table, score_column, "never_rising", "count_if(rising)"),
    ]
    return build_report(flags_df, checks)
