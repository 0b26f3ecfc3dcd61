"""Tests for resuming interrupted runs."""

import pytest

from tallyard.errors import WriteRefused
from tallyard.llm.resuming import INPUTS_FILE, ResumableRun
from tests.support import collect_rows


@pytest.fixture
def start_run(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    return lambda: ResumableRun(
        spark, f"{tmp_path}/run", [spark.read.parquet(f"{tmp_path}/input")]
    )


def test_resume_reruns_only_incomplete_steps(spark, start_run, tmp_path):
    initial_run = start_run()
    initial_run.table("one", lambda: spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        initial_run.table(
            "two",
            lambda: spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('stopped')) AS id"
            ),
        )
    assert {entry.name for entry in (tmp_path / "run").glob("[!._]*")} == {
        INPUTS_FILE,
        "one.parquet",
    }

    resumed_run = start_run()
    assert collect_rows(resumed_run.table("one", pytest.fail)) == [(0,)]
    assert collect_rows(resumed_run.table("two", lambda: spark.range(0))) == []


def test_resume_rejects_changed_input(spark, start_run, tmp_path):
    start_run()
    spark.range(1).write.parquet(f"{tmp_path}/input", mode="append")
    with pytest.raises(WriteRefused, match="input files"):
        start_run()


def test_rejects_run_directory_with_unrelated_content(start_run, tmp_path):
    (tmp_path / "run" / "one.parquet").mkdir(parents=True)
    with pytest.raises(WriteRefused):
        start_run()
