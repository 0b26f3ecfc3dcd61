"""Utilities for passing Arrow batches and models to Python tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm.arrays import is_run_start
from tallyard.session import get_unset_settings, settings_applied, shuffle_partitions
from tallyard.sources.scratch import materialize, materialize_at, temporary_folder

Batches = Iterable[pa.RecordBatch]
Materializer = Callable[[DataFrame, str], DataFrame]

# Text processing needs tens of bytes of memory per input byte, so Spark's default batch size is too large.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def utf8(column: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def sanitize_utf8(column: str) -> Column:
    """Like ``utf8``, but replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(utf8(column).cast("string")).cast("binary")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"work_{uuid4().hex}"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as the action completes."""
    return settings_applied(spark, get_unset_settings(spark, SHUFFLE_CLEANUP_SETTINGS))


def materialize_durably(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and clean up its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize_durably`` for temporary tables that are deleted when the block exits."""
    with temporary_folder(spark, "working") as folder:

        def materialize_temp(df: DataFrame, name: str) -> DataFrame:
            with eager_shuffle_cleanup(spark):
                return materialize_at(df, f"{folder}/{name}")

        yield materialize_temp


def _limit_batch_size(spark: SparkSession) -> None:
    for name, value in get_unset_settings(spark, BATCH_SETTINGS).items():
        spark.conf.set(name, value)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_arrow_columns(
    df: DataFrame, schema_ddl: str, compute: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Append the columns in ``schema_ddl`` by applying ``compute`` to ``inputs`` as Arrow arrays.

    Existing columns with the same names are replaced. Only ``inputs`` leave the JVM, and ``compute`` is evaluated once
    no matter how often its results are referenced.
    """
    _limit_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def batch_step(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(compute(*arrays), arrow_schema).to_struct_array()

    rename_map = {temp_column_name(): name for name in spark_schema.names}
    appended = df.select("*", inline(array(batch_step(*inputs))).alias(*rename_map))
    return appended.drop(*spark_schema.names).withColumnsRenamed(rename_map)


def map_batches(
    df: DataFrame, schema_ddl: str, compute: Callable[[Batches], Iterable[Sequence]]
) -> DataFrame:
    """Map each partition's Arrow batches to any number of rows. ``compute`` yields columns in ``schema_ddl`` order."""
    _limit_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        ),
        spark_schema,
    )


def repartition_and_sort(
    df: DataFrame, keys: Sequence[str], *secondary_keys: str
) -> DataFrame:
    """Repartition by ``keys`` and sort each partition by ``keys``, then ``secondary_keys``.

    The explicit partition count prevents small partitions from being coalesced, since downstream work is expensive.
    """
    return df.repartition(
        shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, *secondary_keys)


def iter_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple[int, ...], Iterator[pa.RecordBatch]]]:
    """Yield ``(key, batches)`` for input sorted by integer key columns. Groups are streamed, not held in memory."""

    def iter_slices() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(*columns)).tolist(), len(batch)]
            ):
                yield tuple(int(column[start]) for column in columns), batch[start:end]

    for key, keyed_slices in groupby(iter_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), keyed_slices)


def coalesce_batches(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of roughly ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped object, even where this package is not installed."""

    def __init__(self, model: object):
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors, where each Python worker loads it once."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))
