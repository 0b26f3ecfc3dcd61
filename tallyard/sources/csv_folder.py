"""Read a folder of CSV files as a single lines table, ``(file_name, line_id, line_text)``.

``line_id`` increases within each file, so the minimum identifies the header. Schema inference and loading use this
table: one job covers all files, and a disproportionately large file is still split across many tasks.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyard.errors import SourceError
from tallyard.functions.columns import literal, literals
from tallyard.functions.csv_text import parse_header
from tallyard.operators.core.joins import union_all
from tallyard.operators.core.ordering import number_presorted_rows, with_row_number
from tallyard.sources import files
from tallyard.sources.csv_quoting import join_quoted_lines

CSV_SUFFIX = ".csv"
LINES_SCHEMA = "line_id bigint, file_name string, line_text string"


@dataclass(frozen=True)
class CsvFile:
    """Metadata for one CSV file: its header, record count and line ID range."""

    name: str
    header: tuple[str, ...]
    record_count: int
    header_line_id: int
    last_line_id: int

    @property
    def table_name(self) -> str:
        """The file name without its extension."""
        return self.name[: -len(CSV_SUFFIX)]


class CsvFolder:
    """The files in a lines table that have a .csv extension (case-insensitive)."""

    def __init__(self, lines: DataFrame):
        self.lines = lines.filter(f"endswith(lower(file_name), '{CSV_SUFFIX}')")

    @classmethod
    def from_lines_table(cls, spark: SparkSession, path: str) -> "CsvFolder":
        """Open files that were already landed as a Parquet table with one row per line."""
        return cls(spark.read.schema(LINES_SCHEMA).parquet(path))

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, multiline: bool = True
    ) -> "CsvFolder":
        """Read a folder's top-level CSV files. Raises ``SourceError`` if there are none or any is empty."""
        if not (paths := list_csv_paths(spark, path)):
            raise SourceError(f"no CSV file in {path}")
        folder = cls(read_lines(spark, paths, multiline))
        if empty_files := sorted(set(paths) - {file.name for file in folder.files}):
            raise SourceError(f"no header in {', '.join(empty_files)}")
        return folder

    @cached_property
    def files(self) -> list[CsvFile]:
        """File metadata sorted by name in code-point order. Raises ``SourceError`` on no files or a missing header."""
        file_stats = (
            self.lines.groupBy("file_name")
            .agg(
                F.min("line_id").alias("first"),
                F.max("line_id").alias("last"),
                count("*").alias("lines"),
            )
            .collect()
        )
        if not file_stats:
            raise SourceError("no CSV file with a header was found")
        header_ids = {stats.file_name: stats.first for stats in file_stats}
        headers = {}
        for row in (
            self._header_lines(header_ids)
            .groupBy("file_name", "header")
            .count()
            .collect()
        ):
            if row.header == [""]:
                raise SourceError(f"no header in {row.file_name}")
            if headers.setdefault(row.file_name, row) is not row:
                raise SourceError(
                    f"the parts of {row.file_name} have different headers"
                )
        return [
            CsvFile(
                name,
                tuple(headers[name].header),
                line_count - headers[name]["count"],
                first_id,
                last_id,
            )
            for name, first_id, last_id, line_count in sorted(file_stats)
        ]

    def file(self, name: str) -> CsvFile:
        """Look up a file's metadata by exact name."""
        for file in self.files:
            if file.name == name:
                return file
        raise SourceError(f"no CSV file named {name}")

    def headers(self) -> DataFrame:
        """Return one row per file with ``file_name`` and ``header``, an array of column names."""
        return self._header_lines(
            {file.name: file.header_line_id for file in self.files}
        ).distinct()

    def records(self, *selected_files: CsvFile) -> DataFrame:
        """Return the non-header lines of the selected files, or of all files by default."""
        header_ids = {
            file.name: file.header_line_id for file in selected_files or self.files
        }
        return self.lines.filter(
            f"file_name IN ({literals(header_ids)}) AND line_id > {_file_lookup_expr(header_ids)}"
        )

    def staged(self, *selected_files: CsvFile) -> DataFrame:
        """Return records with a consecutive, 1-based ``ordinal`` per file, independent of input splits."""
        selected_files = selected_files or self.files
        records = self.records(*selected_files)
        if all(
            file.last_line_id - file.header_line_id == file.record_count
            for file in selected_files
        ):
            header_id_expr = _file_lookup_expr(
                {file.name: file.header_line_id for file in selected_files}
            )
            numbered = records.withColumn(
                "ordinal", expr(f"line_id - {header_id_expr}")
            )
        else:
            numbered = with_row_number(records, ["file_name"], ["line_id"], "ordinal")
        return numbered.select("file_name", "ordinal", "line_text")

    def _header_lines(self, header_ids: Mapping[str, int]) -> DataFrame:
        # The IN predicate is pushed down to the scan, which skips row groups that contain no header.
        is_header = f"line_id IN ({literals(header_ids.values())}) AND line_id = {_file_lookup_expr(header_ids)}"
        return self.lines.filter(is_header).selectExpr(
            "file_name", f"{parse_header('line_text')} AS header"
        )


def _file_lookup_expr(values_by_file: Mapping[str, int]) -> str:
    return f"try_element_at(map({literals(chain.from_iterable(values_by_file.items()))}), file_name)"


def list_csv_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map a folder's top-level CSV file names to paths. Raises ``SourceError`` if Spark would treat any as hidden."""
    entries = files.list_folder(spark, folder, hidden_too=True)
    paths = {
        entry.name: entry.path
        for entry in entries
        if entry.name.lower().endswith(CSV_SUFFIX)
    }
    if hidden_files := list(filter(files.is_hidden, paths)):
        raise SourceError(
            f"rename {', '.join(hidden_files)}: Spark cannot read a file whose name starts with '_' or '.'"
        )
    return paths


def read_lines(
    spark: SparkSession, paths: Mapping[str, str], multiline: bool = True
) -> DataFrame:
    """Read files, given as a name-to-path mapping, into a lines table with one row per record.

    A path may also be a folder of part files, which are read in name order and must each start with the header.
    Headers get ``line_id`` 0. With ``multiline``, lines spanned by a quoted field are merged into one record; disable
    it to save a pass when no field contains a line break. Files are split across tasks in both modes.
    """
    lines = union_all(
        _scan_text_lines(spark, name_expr, scan_paths)
        for name_expr, scan_paths in _group_paths_by_scan(spark, paths).items()
    )
    is_first_split = (col("split_start") == 0).cast("int")
    lines = number_presorted_rows(
        lines, ["file_name"], ["part", "split_start"], "line_id", leading=is_first_split
    )
    lines = lines.select("file_name", "line_id", "line_text")
    if multiline:
        lines = join_quoted_lines(lines)
    # Trim the carriage return by bytes: trimming by characters would also drop malformed UTF-8 just before it.
    strip_cr_expr = (
        "string(substring(binary(line_text), 1, octet_length(line_text) - 1))"
    )
    return lines.withColumn(
        "line_text", expr(rf"IF(endswith(line_text, '\r'), {strip_cr_expr}, line_text)")
    )


def _group_paths_by_scan(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, list[str]]:
    """Group paths by their ``file_name`` SQL expression. Regular files use ``_metadata``, so they share one scan."""
    paths_by_name_expr = defaultdict(list)
    for name, path in paths.items():
        is_regular_file = path.endswith(f"/{name}") and not files.is_folder(spark, path)
        paths_by_name_expr[
            (
                "url_decode(replace(_metadata.file_name, '+', '%2B'))"
                if is_regular_file
                else literal(name)
            )
        ].append(path)
    return paths_by_name_expr


def _scan_text_lines(
    spark: SparkSession, name_expr: str, paths: list[str]
) -> DataFrame:
    return spark.read.text(
        list(map(files.literal_pattern, paths)), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        f"{name_expr} AS file_name",
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )
