"""Helpers for comparing results with DuckDB and for building small inputs."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from threading import Event

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.session import SHUFFLE_PARTITIONS, settings_applied, create_literal_df
from tallyard.sources.retail import SCHEMAS

_COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in [*SCHEMAS, "csv_lines"]:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(
        (value is None, value) for value in row if not isinstance(value, float)
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in values and Python types, ignoring order. Floats use a relative tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: repr(_sort_key(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in the order Spark returns them, optionally selecting ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def create_source_tables(
    spark: SparkSession, **tables: Sequence[Mapping[str, object]]
) -> dict[str, DataFrame]:
    """Create source DataFrames from rows that specify only the relevant columns. Omitted tables are empty."""
    return {
        name: create_literal_df(spark, tables.get(name, []), schema)
        for name, schema in SCHEMAS.items()
    }


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct_type = StructType.fromDDL(schema)
    return create_literal_df(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    )


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering all shuffle output once in the middle of each job.

    Yields the set of retried stage ids, which is complete only after the block exits.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    affected_jobs = set()
    retried_stages = set()
    stop_event = Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.01):
            for job in filter(
                None, map(status_tracker.getJobInfo, status_tracker.getActiveJobsIds())
            ):
                stages = list(
                    filter(None, map(status_tracker.getStageInfo, job.stageIds))
                )
                retried_stages.update(
                    stage.stageId for stage in stages if stage.currentAttemptId
                )
                if job.jobId not in affected_jobs and any(
                    0 < stage.numCompletedTasks < stage.numTasks for stage in stages
                ):
                    affected_jobs.add(job.jobId)
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stages
        finally:
            stop_event.set()
    future.result()


def assert_survives_lost_shuffles(
    spark: SparkSession, job: Callable[..., DataFrame], data_dir: str
) -> None:
    """Assert that shuffle loss does not change a job's rows, adding shuffle partitions until a stage is retried."""
    for num_partitions in ("9", "40", "200", "1000"):
        with settings_applied(
            spark,
            {SHUFFLE_PARTITIONS: num_partitions, _COALESCE_PARTITIONS_SETTING: "false"},
        ):
            baseline_rows = job(spark, data_dir).collect()
            with losing_shuffles(spark) as retried_stages:
                assert_same_rows(job(spark, data_dir).collect(), baseline_rows)
        if retried_stages:
            break
    assert baseline_rows and retried_stages
