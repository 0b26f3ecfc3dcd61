"""Data profiling for raw tables: sizes, nulls, duplicates, distinct values and timestamp quality.

The ``*_aggregates`` functions return named aggregate expressions rather than DataFrames, so ``summarize`` can
compute any number of them in a single scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, to_date
from pyspark.sql.types import TimestampNTZType

from tallyard.functions.cells import full_match, parse, strip
from tallyard.functions.columns import inline_rows, literal, quoted
from tallyard.functions.money import rounded_mean
from tallyard.operators.core.joins import union_all
from tallyard.operators.core.ordering import with_row_number
from tallyard.sources.retail import Tables

Aggregates = dict[str, Column]


def summarize(df: DataFrame, *aggregates: Aggregates) -> DataFrame:
    """Compute all the given aggregates and return them as a single row."""
    return df.agg(
        *(expr.alias(name) for group in aggregates for name, expr in group.items())
    )


def _null_count_sql(columns: Sequence[str]) -> str:
    nulls_per_row = " + ".join(f"int({quoted(name)} IS NULL)" for name in columns)
    return f"coalesce(sum({nulls_per_row}), 0)"


def _duplicate_count_sql(columns: Sequence[str]) -> str:
    return f"count(*) - count(DISTINCT struct({', '.join(map(quoted, columns))}))"


def size_aggregates(
    df: DataFrame, date_column: str, keep_time: bool = False
) -> Aggregates:
    """Return aggregates for the row count, column count and date range (timestamp range if ``keep_time``)."""
    date_expr = col(date_column) if keep_time else to_date(date_column)
    return {
        "row_count": count("*"),
        "column_count": lit(len(df.columns)),
        "first_date": F.min(date_expr),
        "last_date": F.max(date_expr),
    }


def amount_aggregates(column: str) -> Aggregates:
    """Return aggregates for the maximum, minimum and mean amount, with the mean rounded to 2 decimal places."""
    return {
        f"max_{column}": F.max(column),
        f"min_{column}": F.min(column),
        f"mean_{column}": rounded_mean(F.sum(column), count(column)),
    }


def with_duplicate_counts(
    summary_df: DataFrame, df: DataFrame, key_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a duplicate count for each named key set to a single-row summary.

    First occurrences are not counted, and nulls compare equal. Each key set is aggregated separately, so it reads
    and shuffles only its own columns. A single aggregation would replicate every row once per key set.
    """
    for name, columns in key_sets.items():
        key_counts_df = df.groupBy(*map(quoted, columns)).agg(
            count("*").alias("_copies")
        )
        duplicate_count_df = key_counts_df.selectExpr(
            f"coalesce(sum(_copies - 1), 0) AS {name}"
        )
        summary_df = summary_df.unionByName(
            duplicate_count_df, allowMissingColumns=True
        )
    return summary_df.selectExpr(
        *(f"first({name}, true) AS {name}" for name in summary_df.columns)
    )


def null_aggregates(column_sets: Mapping[str, Sequence[str]]) -> Aggregates:
    """Return aggregates for the total null count across each named set of columns."""
    return {
        name: F.expr(_null_count_sql(columns)) for name, columns in column_sets.items()
    }


def column_null_aggregates(df: DataFrame) -> Aggregates:
    """Return aggregates for ``row_count`` and ``nulls_by_column``, an array of (name, type, null count) structs."""
    column_structs = (
        f"struct({literal(name)} AS column_name, {literal(data_type)} AS data_type, "
        f"count_if({quoted(name)} IS NULL) AS null_count)"
        for name, data_type in df.dtypes
    )
    return {
        "row_count": count("*"),
        "nulls_by_column": F.expr(f"array({', '.join(column_structs)})"),
    }


def null_profile(df: DataFrame, only_with_nulls: bool = True) -> DataFrame:
    """Return each column's type, null count and null percentage. Empty strings and placeholders count as non-null."""
    return null_profile_from_summary(
        summarize(df, column_null_aggregates(df)), only_with_nulls
    )


def null_profile_from_summary(
    summary_df: DataFrame, only_with_nulls: bool = True
) -> DataFrame:
    """Build the null profile from a summary that includes ``column_null_aggregates``."""
    profile_df = summary_df.selectExpr(
        "row_count", "inline(nulls_by_column)"
    ).selectExpr(
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        "CAST(round(try_divide(null_count * 100BD, row_count), 2) AS decimal(5,2)) AS null_pct",
    )
    return profile_df.filter("null_count > 0") if only_with_nulls else profile_df


def null_crosstab(df: DataFrame, group_by: str, column: str) -> DataFrame:
    """Count non-null (``filled``) and null (``missing``) values of ``column`` per non-null value of ``group_by``."""
    return (
        df.filter(isnotnull(group_by))
        .groupBy(group_by)
        .agg(count(column).alias("filled"), count_if(isnull(column)).alias("missing"))
    )


def value_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values with their sort ``position`` and ``row_count``."""
    counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    return with_row_number(
        counts_df, ["column_name"], ["value"], "position"
    ).selectExpr("column_name", "value", "int(position) AS position", "row_count")


def timestamp_text_quality(
    df: DataFrame, patterns: Mapping[str, str], lower_bound_column: str
) -> DataFrame:
    """Profile timestamp strings, one row per column. ``patterns`` maps each column to its expected regex.

    Counts values that are ``blank``, ``invalid`` (unparseable, including blanks), ``off_format`` (not matching
    the regex) and ``too_early`` (earlier than ``lower_bound_column`` in the same row).
    """
    aliases = {
        name: f"_moment_{index}"
        for index, name in enumerate(dict.fromkeys([*patterns, lower_bound_column]))
    }
    parse_exprs = (
        f"{parse(quoted(name), TimestampNTZType())} AS {alias}"
        for name, alias in aliases.items()
    )
    parsed_df = df.selectExpr("*", *parse_exprs)

    def build_metrics(name: str, pattern: str) -> dict[str, str]:
        is_not_blank = f"{strip(quoted(name))} != ''"
        return {
            "column_name": literal(name),
            "records": "count(*)",
            "blank": f"count(*) - count_if({is_not_blank})",
            "invalid": f"count(*) - count({aliases[name]})",
            "off_format": f"count_if(NOT {full_match(quoted(name), pattern)} AND {is_not_blank})",
            "too_early": f"count_if({aliases[name]} < {aliases[lower_bound_column]})",
        }

    return parsed_df.selectExpr(
        inline_rows(build_metrics(name, pattern) for name, pattern in patterns.items())
    )


def source_summary(
    tables: Tables, expected_row_counts: Mapping[str, int], key: str = "id"
) -> DataFrame:
    """Return one row per table with its actual and expected (if any) row counts, duplicate key count and null count."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        expected_count = f"bigint({literal(expected_row_counts.get(name))})"
        return df.selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS row_count",
            f"{expected_count} AS expected_rows",
            f"coalesce(count(*) = {expected_count}, true) AS count_matches",
            f"{len(df.columns)} AS column_count",
            f"{literal(key)} AS key_column",
            f"{_duplicate_count_sql([key])} AS repeated_keys",
            f"{_null_count_sql(df.columns)} AS null_cells",
        )

    return union_all(summarize_table(name, df) for name, df in tables.items())
