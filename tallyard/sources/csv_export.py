"""CSV export for tools that do not support other formats."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyard.errors import WriteRefused
from tallyard.functions.columns import quoted
from tallyard.sources import files
from tallyard.sources.csv_scan import csv_reader

# Matches every entry Spark writes to an export folder, including those left by an incomplete export.
_EXPORT_ENTRY_PATTERN = re.compile(
    r"part-\d+-.*\.csv(\.gz)?|_SUCCESS|_temporary|\..*\.crc"
)

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def format_as_strings(rows: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Cast all columns to strings for export. Timestamps use ISO format, with fractional seconds only if nonzero."""

    def to_string_expr(field: StructField) -> str:
        expr = f"CAST({quoted(field.name)} AS string)"
        if whole_seconds and isinstance(
            field.dataType, TimestampNTZType | TimestampType
        ):
            expr = f"substring_index({expr}, '.', 1)"
        return f"{expr} AS {quoted(field.name)}"

    return rows.selectExpr(*map(to_string_expr, rows.schema))


def export_csv(
    rows: DataFrame, path: str, sort_by: Sequence[str] = (), whole_seconds: bool = False
) -> None:
    """Write UTF-8 CSV part files, each with a header. Rows are sorted by ``sort_by`` when read in file name order.

    Whitespace is preserved, and empty strings are quoted to distinguish them from null. An existing export at
    ``path`` is replaced only after the new one completes, and is backed up alongside it under ``_earlier``. If
    ``path`` contains anything else, it is left unchanged and ``WriteRefused`` is raised.
    """
    _stage_and_publish(
        format_as_strings(rows.orderBy(*sort_by) if sort_by else rows, whole_seconds),
        path,
    )


def export_compressed_csv(rows: DataFrame, path: str) -> None:
    """Write the same output as an unsorted ``export_csv`` as gzip part files, which Spark decompresses on read."""
    _stage_and_publish(format_as_strings(rows), path, **_FAST_GZIP_OPTIONS)


def _stage_and_publish(text: DataFrame, path: str, **options: str) -> None:
    spark = text.sparkSession
    existing_entries = files.list_folder(spark, path, hidden_too=True)
    if unexpected_names := [
        entry.name
        for entry in existing_entries
        if not _EXPORT_ENTRY_PATTERN.fullmatch(entry.name)
    ]:
        raise WriteRefused(
            f"{path} holds {unexpected_names[0]}, which is not part of an earlier export"
        )
    if not existing_entries:
        _write_parts(text, path, **options)
        return
    parent_dir, name = files.split_path(spark, path)
    with files.new_draft(spark, parent_dir) as staging_dir:
        _write_parts(text, f"{staging_dir}/{name}", **options)
        files.publish_staged_files(spark, staging_dir, parent_dir)


def _write_parts(text: DataFrame, empty_dir: str, **options: str) -> None:
    text.write.options(**options).csv(
        empty_dir,
        mode="append",
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an export as strings, one task per part file. Fails if a header does not match ``columns`` in order."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return csv_reader(spark, multiline=True).schema(schema).csv(path, lineSep="\n")


def export_size(spark: SparkSession, path: str) -> int:
    """Return the total size of an export's part files in bytes."""
    return sum(entry.size_bytes for entry in files.list_folder(spark, path))
