"""Tests for resumable loads into Parquet and database tables. The malformed files are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.types import StructType

from tallyard.errors import DataQualityError, WriteRefused
from tallyard.operators.ingest.incremental import insert_missing
from tallyard.operators.modeling.calendars import (
    Period,
    extend_reporting_calendar,
    reporting_calendar,
)
from tallyard.sources.csv_folder import LINES_SCHEMA, CsvFolder
from tallyard.sources.database import open_database
from tallyard.sources.stored_table import StoredTable
from tests.support import collect_rows, table

SCHEMA = "name string, amount decimal(18,3)"
A = ("a", Decimal("5.000"))
B = ("b", None)
C = (None, Decimal("-1.500"))
CSV_LINES = ["name,amount", "a,5", "b,", "b, ", ",-1.5"]


def make_csv_folder(spark, **files: list[str]) -> CsvFolder:
    rows = [
        (3 * index, f"{name}.csv", line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return CsvFolder(table(spark, LINES_SCHEMA, reversed(rows)))


@pytest.fixture
def database(spark):
    with open_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture(params=["parquet", "database"])
def open_table(request, spark, tmp_path):
    if request.param == "database":
        return request.getfixturevalue("database").table
    return partial(StoredTable.in_warehouse, spark, str(tmp_path / "warehouse"))


def seed_target(spark, target, rows):
    target.create(StructType.fromDDL(SCHEMA))
    if rows:
        with target.stage(table(spark, SCHEMA, rows), rows_before=0) as staged:
            staged.commit()
    return target


def test_append_with_stale_row_count_is_rejected(spark, open_table):
    target = seed_target(spark, open_table("stock"), [A])
    with pytest.raises(WriteRefused), target.stage(
        table(spark, SCHEMA, [A]), rows_before=0
    ) as staged:
        staged.commit()
    assert target.count() == 1


def test_insert_missing_preserves_existing_rows(spark, tmp_path):
    target = StoredTable(spark, str(tmp_path))
    make_batch = partial(table, spark, "id bigint, load int")
    assert insert_missing(target, make_batch([(5, 1), (9, 1), (9, 1)]), ["id"]) == 2
    assert (
        insert_missing(target, make_batch([(9, 2), (1, 2), (1, 2), (12, 2)]), ["id"])
        == 2
    )
    assert insert_missing(target, make_batch([(12, 3), (5, 3)]), ["id"]) == 0
    assert insert_missing(target, make_batch([]), ["id"]) == 0
    assert sorted(collect_rows(target.read())) == [(1, 2), (5, 1), (9, 1), (12, 2)]


def test_extend_reporting_calendar_inserts_only_missing_dates(spark, tmp_path):
    target = StoredTable(spark, str(tmp_path))
    january = Period(date(2021, 1, 1), date(2021, 1, 31))
    winter = Period(date(2020, 12, 1), date(2021, 2, 28))
    assert [
        extend_reporting_calendar(target, period)
        for period in (january, winter, winter)
    ] == [31, 59, 0]
    day = target.read().filter("date_key = 20210103").first()
    assert (day.year, day.week_of_year, day.day_of_week, day.is_weekend) == (
        2021,
        53,
        7,
        True,
    )
    assert (day.day_name, day.month_year, day.year_month) == (
        "Domingo",
        "Janeiro/2021",
        202101,
    )

    target.append(reporting_calendar(spark, january), rows_before=90)
    with pytest.raises(DataQualityError, match="calendar.date_key key"):
        extend_reporting_calendar(target, winter)
