"""SparkSession setup and helpers for running Spark actions."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_MIN_ROWS_PER_TASK = 10_000
_ROWS_PER_SPLIT = 1_000_000
_ROWS_HELD_PER_TASK = 500_000

STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which parsing wide CSV records would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If omitted, ``master`` comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyard").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in get_unset_settings(spark, SQL_DEFAULTS).items():
        spark.conf.set(name, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` not already configured by the user or the cluster."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, as with a ``local[n]`` master."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles AQE does not coalesce: the configured value, or one based on core count."""
    if configured := spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(2 * cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def estimate_aggregation_partitions(spark: SparkSession, row_count: int) -> int:
    """Return ``shuffle_partitions``, increased as needed for each task to aggregate its rows in memory."""
    return max(shuffle_partitions(spark), math.ceil(row_count / _ROWS_HELD_PER_TASK))


def repartition_for_parallelism(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition a medium-sized table across the cores before expensive per-row work, such as parsing.

    Large tables already have enough input splits, and small ones are not worth a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, row_count // _MIN_ROWS_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and row_count < cores * _ROWS_PER_SPLIT
        else rows
    )


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def concurrent_actions(
    spark: SparkSession, at_once: int = MAX_CONCURRENT_ACTIONS
) -> Iterator[Callable[..., Future]]:
    """Yield a function that runs ``action(*args)`` in a thread inheriting the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(at_once) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def estimate_scan_concurrency(rows: DataFrame) -> int:
    """Estimate how many concurrent scans of a table keep all cores busy, even while one finishes its last tasks."""
    return 1 + math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism
        / max(1, rows.rdd.getNumPartitions())
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run one independent Spark action per item, up to ``at_once`` concurrently, so small jobs share the cluster."""
    with concurrent_actions(spark, at_once) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows of Python values, such as one report row per file.

    The rows are embedded in the query plan as a literal, so unlike ``createDataFrame`` this starts no Python workers.
    """
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = from_json(
        lit(json.dumps(list(rows), default=str)),
        ArrayType(row_type),
        {"mode": "FAILFAST"},
    )
    df = spark.range(1, numPartitions=1).select(inline(parsed))
    return df if rows else df.limit(0)
