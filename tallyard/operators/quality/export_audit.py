"""Round-trip validation of CSV exports."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit
from pyspark.sql.types import StructType

from tallyard.errors import DataQualityError, SourceError
from tallyard.functions.cells import DATE_PATTERN, FRACTION_PATTERN, TIMESTAMP_PATTERN
from tallyard.functions.columns import literal, literals, quoted
from tallyard.operators.core.joins import union_all
from tallyard.operators.core.multisets import fingerprints, row_hashes, summed_hashes
from tallyard.operators.quality import checks
from tallyard.session import map_concurrently, run_concurrently, create_literal_df
from tallyard.sources import files
from tallyard.sources.csv_export import export_csv, export_size, read_export
from tallyard.sources.csv_folder import CSV_SUFFIX, list_csv_paths
from tallyard.sources.csv_scan import csv_reader
from tallyard.sources.retail import Tables
from tallyard.sources.scratch import materialize, temporary_table

_FORMAT_PATTERNS = {
    "boolean": "true|false",
    "date": DATE_PATTERN,
    "timestamp": TIMESTAMP_PATTERN + FRACTION_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN + FRACTION_PATTERN,
}


def export_path(folder: str, table: str) -> str:
    """Return the path of a table's CSV export in ``folder``."""
    return f"{folder}/{table}{CSV_SUFFIX}"


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast an export's string columns back to the source table's schema."""
    types = {field.name: field.dataType for field in schema}
    return raw_df.selectExpr(
        *(
            f"try_cast({quoted(name)} AS {dtype.simpleString()}) AS {quoted(name)}"
            for name, dtype in types.items()
        )
    )


def text_rules(schema: StructType) -> list[checks.RowRule]:
    """Build rules for an export read as strings: 'type' checks for casts, 'format' checks for dates and booleans."""
    rules = []
    for field in schema:
        column = quoted(field.name)
        type_name = field.dataType.simpleString()
        if type_name != "string":
            cast_failed = (
                f"{column} IS NOT NULL AND try_cast({column} AS {type_name}) IS NULL"
            )
            rules.append(checks.RowRule(field.name, "type", cast_failed))
        if type_name in _FORMAT_PATTERNS:
            rules.append(checks.format_rule(field.name, _FORMAT_PATTERNS[type_name]))
    return rules


class ParsedExports(NamedTuple):
    """Selected typed columns of each export, a report of ``text_rules`` violations, and row counts per table."""

    tables: Tables
    text_faults: DataFrame
    row_counts: DataFrame


@contextmanager
def parsed_exports(
    texts: Tables, originals: Tables, columns: Collection[str]
) -> Iterator[ParsedExports]:
    """Parse the raw exports once, materializing only each row's violations and ``columns`` until the context exits."""
    column_types = {
        column: dtype
        for df in originals.values()
        for column, dtype in df.dtypes
        if column in columns
    }

    def parse_table(name: str) -> DataFrame:
        schema = originals[name].schema
        violation_exprs = (
            f"IF({condition}, {literal(f'{column} {check}')}, NULL)"
            for column, check, condition in text_rules(schema)
        )
        column_exprs = {
            column: quoted(column) if column in schema.names else "NULL"
            for column in column_types
        }
        return texts[name].selectExpr(
            f"{literal(name)} AS name",
            f"concat_ws(', ', {', '.join(violation_exprs) or 'NULL'}) AS faults",
            *(
                f"try_cast({column_exprs[column]} AS {dtype}) AS {quoted(column)}"
                for column, dtype in column_types.items()
            ),
        )

    with temporary_table(
        union_all(map(parse_table, texts)), "parsed-exports", compact=True
    ) as parsed_df:
        violation_counts = (
            parsed_df.filter("faults != ''").groupBy("name", "faults").count()
        )
        yield ParsedExports(
            {name: parsed_df.filter(col("name") == name) for name in texts},
            violation_counts.selectExpr(
                "name", "faults", "'text'", "count", "false"
            ).toDF(*checks.AggregateCheck._fields, "passed"),
            parsed_df.groupBy("name").count(),
        )


def differing_exports(
    spark: SparkSession, folder: str, other_folder: str, tables: Tables
) -> list[str]:
    """Return the tables whose exports differ between two folders, ignoring line order and file partitioning.

    Duplicate lines count. Lines are hashed as bytes without parsing, so large part files can be split across tasks.
    """

    def read_data_lines(export_dir: str, name: str) -> DataFrame:
        lines_df = spark.read.text(
            files.literal_pattern(export_path(export_dir, name)), lineSep="\n"
        )
        return lines_df.filter(col("value") != ",".join(tables[name].columns))

    def compute_fingerprints(export_dir: str) -> dict[str, str]:
        return {
            row.name: row.fingerprint
            for row in fingerprints(
                {name: read_data_lines(export_dir, name) for name in tables}
            ).collect()
        }

    left_fingerprints, right_fingerprints = map_concurrently(
        spark, compute_fingerprints, [folder, other_folder]
    )
    return [
        name for name in tables if left_fingerprints[name] != right_fingerprints[name]
    ]


def describe_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and content fingerprint of each CSV export in a folder, computed from the files."""
    if not (paths := list_csv_paths(spark, folder)):
        raise SourceError(f"no CSV export in {folder}")
    raw_tables = {
        name: read_export(spark, path, csv_reader(spark).csv(path).columns)
        for name, path in paths.items()
    }
    sizes = [
        {
            "name": name,
            "column_count": len(raw_tables[name].columns),
            "size_bytes": export_size(spark, path),
        }
        for name, path in paths.items()
    ]
    sizes_df = create_literal_df(
        spark, sizes, "name string, column_count int, size_bytes bigint"
    )
    return sizes_df.join(fingerprints(raw_tables), "name")


def require_exports(
    spark: SparkSession, folder: str, tables: Collection[str], complete: bool = True
) -> None:
    """Raise if the folder has a CSV export not listed in ``tables`` or, when ``complete`` is set, is missing one."""
    actual = set(list_csv_paths(spark, folder))
    expected = {table + CSV_SUFFIX for table in tables}
    errors = [
        f"missing export {name}" for name in sorted(expected - actual) if complete
    ]
    errors += [f"extra export {name}" for name in sorted(actual - expected)]
    if errors:
        raise DataQualityError(errors)


def compare_columns(source_df: DataFrame, raw_df: DataFrame, key: str) -> DataFrame:
    """Return counts for each export column, including how many keys have a value ``changed`` from the source."""
    typed_df = cast_to_schema(raw_df, source_df.schema)
    stats_exprs = []
    for ordinal, (name, type_name) in enumerate(typed_df.dtypes, start=1):
        source_col = f"source.{quoted(name)}"
        export_col = f"copy.{quoted(name)}"
        char_count_expr = (
            f"coalesce(sum(length({export_col})), 0)"
            if type_name == "string"
            else "bigint(NULL)"
        )
        stats_exprs.append(
            f"""struct({ordinal} AS ordinal, count(_copied) AS row_count, count(_copied) - count({export_col}) AS null_count,
                {char_count_expr} AS char_count, count_if(NOT {source_col} <=> {export_col}) AS changed)"""
        )
    flagged_df = typed_df.withColumn("_copied", lit(True)).alias("copy")
    counts = (
        source_df.alias("source")
        .join(flagged_df, expr(f"source.{quoted(key)} = copy.{quoted(key)}"), "full")
        .selectExpr(f"inline(array({', '.join(stats_exprs)}))")
    )
    stack_args = ", ".join(
        f"{ordinal}, {quoted(name)}"
        for ordinal, name in enumerate(typed_df.columns, start=1)
    )
    distinct_counts = (
        raw_df.selectExpr(
            f"stack({len(typed_df.columns)}, {stack_args}) AS (ordinal, value)"
        )
        .groupBy("ordinal")
        .agg(count_distinct("value").alias("distinct_count"))
    )
    return counts.join(distinct_counts, "ordinal", "left").selectExpr(
        f"elt(ordinal, {literals(typed_df.columns)}) AS column_name",
        "ordinal",
        "row_count",
        "null_count",
        "coalesce(distinct_count, 0) AS distinct_count",
        "char_count",
        "changed",
    )


def verify_round_trip(df: DataFrame, table: str, folder: str, key: str) -> DataFrame:
    """Export a table, read it back, check header, key, types and formats, and compare it column by column."""
    spark = df.sparkSession
    path = export_path(folder, table)
    export_csv(df, path)
    raw_df = materialize(read_export(spark, path, df.columns), table)
    reports = [
        checks.check_rows(raw_df, table, text_rules(df.schema)),
        checks.check_key(raw_df, table, key),
    ]
    _, comparison = run_concurrently(
        spark,
        lambda: checks.enforce(*reports),
        lambda: materialize(compare_columns(df, raw_df, key), "comparison"),
    )
    return comparison.select(lit(table).alias("table_name"), "*")
