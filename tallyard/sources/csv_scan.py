"""Read a CSV file, or a directory of part files that each have a header, with an explicit schema."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyard.errors import SourceError
from tallyard.functions.cells import parse, strip
from tallyard.functions.columns import literal, literals, quoted
from tallyard.functions.csv_text import BYTE_ORDER_MARK, unquote_field, split_raw_fields
from tallyard.sources.csv_folder import CSV_SUFFIX, CsvFolder, read_lines


def csv_reader(spark: SparkSession, multiline: bool = False) -> DataFrameReader:
    """Return a reader for CSV files with a header. Empty fields are null if unquoted and empty strings if quoted.

    ``multiline`` allows line breaks in quoted fields, but makes files unsplittable: each is read by a single task.
    """
    return spark.read.options(
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multiline,
        recursiveFileLookup=True,
        # Spark reads a quoted empty field as null unless nullValue is a sentinel that never occurs in the data.
        nullValue=uuid4().hex,
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    null_tokens: Sequence[str] = (),
    multiline: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read the columns in ``schema``, matching them by header name and parsing them to the declared types.

    Strings keep their whitespace, and placeholders such as 'N/A' are preserved unless listed in ``null_tokens``.
    Unparseable values become null, or fail the job if ``strict`` is set. Missing fields are null; extra
    fields and blank lines are ignored. ``multiline`` allows line breaks in quoted fields; the file is then
    staged in scratch storage so that it can still be split across tasks.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    raw_df = (
        _read_multiline_cells(spark, path) if multiline else csv_reader(spark).csv(path)
    )
    source_columns = {
        name.removeprefix(BYTE_ORDER_MARK): name for name in raw_df.columns
    }
    if missing_columns := [
        field.name for field in fields if field.name not in source_columns
    ]:
        raise SourceError(f"the header of {path} lacks {', '.join(missing_columns)}")
    return raw_df.selectExpr(
        *(
            _parse_cell_expr(
                quoted(source_columns[field.name]), field, null_tokens, strict
            )
            for field in fields
        )
    )


def _read_multiline_cells(spark: SparkSession, path: str) -> DataFrame:
    folder = CsvFolder(
        read_lines(spark, {path.removesuffix(CSV_SUFFIX) + CSV_SUFFIX: path})
    )
    [file] = folder.files
    record_expr = f"coalesce(line_text, raise_error({literal(f'a quoted field in {path} is never closed')}))"
    records_df = (
        folder.records()
        .filter("line_text IS DISTINCT FROM ''")
        .selectExpr(f"{record_expr} AS record")
    )
    # Wrap the split in a generator so it is not re-evaluated for each column referenced by a downstream filter.
    fields_df = records_df.selectExpr(
        f"explode(array({split_raw_fields('record')})) AS fields"
    )
    cell_exprs = (
        unquote_field(f"get(fields, {position})")
        for position in range(len(file.header))
    )
    return fields_df.selectExpr(*cell_exprs).toDF(*file.header)


def _parse_cell_expr(
    raw_expr: str, field: StructField, null_tokens: Sequence[str], strict: bool
) -> str:
    if null_tokens:
        raw_expr = f"IF({raw_expr} IN ({literals(null_tokens)}), NULL, {raw_expr})"
    parsed_expr = parse(raw_expr, field.dataType)
    if strict and not isinstance(field.dataType, StringType):
        error_prefix = literal(
            f"{field.name} is not a valid {field.dataType.simpleString()}: "
        )
        parsed_expr = f"coalesce({parsed_expr}, IF({strip(raw_expr)} != '', raise_error({error_prefix} || {raw_expr}), NULL))"
    return f"{parsed_expr} AS {quoted(field.name)}"
