"""Tests for CSV reading and type inference. The malformed records are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tallyard.errors import SourceError
from tallyard.functions.columns import literal
from tallyard.functions.csv_text import unquote_field, split_raw_fields
from tallyard.session import settings_applied
from tallyard.sources import csv_quoting
from tallyard.sources.csv_folder import CsvFolder
from tallyard.sources.csv_scan import scan_csv
from tests.support import collect_rows, table

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "900",
    "spark.sql.files.openCostInBytes": "0",
}

# Each case is (raw column values, inferred type, Spark storage type).
COLUMNS = [
    (["TRUE", "false", ""], "BOOLEAN", "boolean"),
    (
        ["0", "-1234", "-007", "+5", "20240101", "2147483647", "-2147483648"],
        "INTEGER",
        "integer",
    ),
    (["\t1", "\N{NO-BREAK SPACE}2 ", '" 3"'], "INTEGER", "integer"),
    (["1", "2147483648"], "BIGINT", "bigint"),
    (["1", "0.5", "-12.125"], "NUMERIC", "decimal(18,3)"),
    (["9223372036854775808"], "NUMERIC", "decimal(19,0)"),
    (["1", "1e3", "-Infinity", "nan"], "NUMERIC", "double"),
    (["12345678901234567891", "1e3", "2.5E-3"], "NUMERIC", "decimal(24,4)"),
    (["1e300", "0.25"], "NUMERIC", "double"),
    (["12345678901234567891", "nan"], "NUMERIC", "string"),
    (["1e999"], "NUMERIC", "string"),
    (["9" * 44], "NUMERIC", "string"),
    (
        ["2024-01-01", "2024-01-01 10:00:00", "2024-01-01T10:00:00.1234567"],
        "TIMESTAMP",
        "timestamp_ntz",
    ),
    *(
        ([value], "TEXT", "string")
        for value in [
            "007",
            "2024-01",
            "2024-1-1",
            "2024-02-30",
            "0000-01-01",
            "1d",
            "١٢",
        ]
    ),
    (["1", "true"], "TEXT", "string"),
    (["1", "2024-01-01"], "TEXT", "string"),
    (["", " "], "TEXT", "string"),
]


@pytest.mark.parametrize(
    "files",
    [
        {},
        {"a.txt": "x\n"},
        {"a.csv": ""},
        {"a.csv": "x\n", "b.csv": ""},
        {"a.csv": "\n1\n"},
    ],
)
def test_read_raises_on_missing_csv_files_or_header(spark, tmp_path, files):
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(SourceError):
        CsvFolder.read(spark, str(tmp_path))


def test_field_parsing_round_trips_stdlib_csv_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['x",' * 50_000, "", "end"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    split_expr = f"transform({split_raw_fields('line')}, field -> coalesce({unquote_field('field')}, ''))"
    result_df = table(
        spark, "line string", zip(buffer.getvalue().splitlines())
    ).selectExpr(split_expr)
    assert [fields for (fields,) in collect_rows(result_df)] == records


def test_sql_literal_escapes_special_characters(spark):
    text = "it's \\ ${spark.master} \\u0041 %_ \n é 🦀"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_ordinals_preserve_file_order_across_input_splits(spark, tmp_path):
    records = [
        f'{n},"first\r\n\nthird, ""{n}"""' if n % 7 == 0 else f"{n},{'x' * (n % 40)}"
        for n in range(1, 400)
    ]
    (tmp_path / "long [v1].csv").write_bytes(
        "\r\n".join(["\ufeffid,note", *records, ""]).encode()
    )
    (tmp_path / "short.csv").write_text("id\n1\n1\n")
    with settings_applied(spark, SMALL_SPLITS):
        folder = CsvFolder.read(spark, str(tmp_path))
        staged_rows = sorted(collect_rows(folder.staged()))
    expected = [
        ("long [v1].csv", ordinal, record)
        for ordinal, record in enumerate(records, start=1)
    ]
    assert staged_rows == [*expected, ("short.csv", 1, "1"), ("short.csv", 2, "1")]
    assert [(file.header, file.record_count) for file in folder.files] == [
        (("id", "note"), 399),
        (("id",), 2),
    ]


@pytest.mark.parametrize("lines_per_block", [3, 1000])
def test_opening_quote_is_recognized_only_at_field_start(
    spark, tmp_path, monkeypatch, lines_per_block
):
    monkeypatch.setattr(csv_quoting, "LINES_PER_BLOCK", lines_per_block)
    fields = [
        'pipe 12"',
        "x",
        "",
        '""',
        '"a,b"',
        '"\n"',
        '"a""\n\n,\n""\nb"',
        '"a,\n"',
        '"a"b"',
        '"\n5"",""\n"',
    ]
    rng = random.Random(2)
    records = [",".join(rng.choices(fields, k=2)) for _ in range(200)]
    text = "\n".join(["a,b", *records])
    assert len(list(csv.reader(io.StringIO(text)))) == 201
    (tmp_path / "sizes.csv").write_text(text)
    with settings_applied(spark, SMALL_SPLITS):
        staged_rows = collect_rows(
            CsvFolder.read(spark, str(tmp_path)).staged(), "ordinal", "line_text"
        )
        assert (
            scan_csv(
                spark, str(tmp_path / "sizes.csv"), "b string", multiline=True
            ).rdd.getNumPartitions()
            > 1
        )
    assert sorted(staged_rows) == list(enumerate(records, start=1))


@pytest.mark.parametrize("name", ["_x.csv", ".x.CSV"])
def test_read_rejects_file_names_ignored_by_spark(spark, tmp_path, name):
    for file_name in ("t.csv", name):
        (tmp_path / file_name).write_text("n\n1\n")
    with pytest.raises(SourceError, match=f"rename {name}"):
        CsvFolder.read(spark, str(tmp_path))


def test_part_files_are_read_as_one_file_in_name_order(spark, tmp_path):
    parts_dir = tmp_path / "stock.csv"
    parts_dir.mkdir()
    for name, text in {
        "part-2": "id\n3\nid\n",
        "part-0": "id\n1\n2\n",
        "part-1": "id\n",
    }.items():
        (parts_dir / name).write_text(text)
    staged_df = CsvFolder.read(spark, str(tmp_path)).staged()
    assert sorted(collect_rows(staged_df, "ordinal", "line_text")) == [
        (1, "1"),
        (2, "2"),
        (3, "3"),
        (4, "id"),
    ]
    (parts_dir / "part-3").write_text("other\n4\n")
    with pytest.raises(SourceError, match="different headers"):
        CsvFolder.read(spark, str(tmp_path))


@pytest.mark.parametrize("multiline", [False, True])
def test_scan_selects_columns_by_name_and_preserves_text(spark, tmp_path, multiline):
    path = tmp_path / "receipts.csv"
    header = "\ufeffid,skipped,at,note"
    lines = [
        header,
        ' 1 ,x,2018-11-04 00:30," a,""b""\\"',
        '2.0,x,2024-02-30,""',
        "3,x,2024-01-02,",
        "4",
    ]
    path.write_text("\n".join([*lines, "5,x,,N/A,surplus"]))
    assert collect_rows(
        scan_csv(
            spark,
            str(path),
            "note string, id bigint, at timestamp_ntz",
            multiline=multiline,
        )
    ) == [
        (' a,"b"\\', 1, datetime(2018, 11, 4, 0, 30)),
        ("", None, None),
        (None, 3, datetime(2024, 1, 2)),
        (None, 4, None),
        ("N/A", 5, None),
    ]


def test_scan_applies_null_tokens_and_rejects_invalid_values_or_missing_columns(
    spark, tmp_path
):
    path = tmp_path / "counts.csv"
    path.write_text("n\n1\nN/A\n")
    assert collect_rows(
        scan_csv(spark, str(path), "n int", null_tokens=["N/A"], strict=True)
    ) == [(1,), (None,)]
    with pytest.raises(SparkRuntimeException, match="n is not a valid int: N/A"):
        scan_csv(spark, str(path), "n int", strict=True).collect()
    with pytest.raises(SourceError, match="lacks m"):
        scan_csv(spark, str(path), "m int")
