"""A log of a stream's history, sorted by key so that a small micro-batch reads only the relevant key ranges."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, shiftright
from pyspark.sql.types import LongType, StructType

from tallyard.sources.scratch import temporary_table
from tallyard.sources.stored_table import StoredTable
from tallyard.streaming.job import write_batch_idempotently

# Part of the storage format: readers use this compaction interval to determine which batches to read.
MERGE_EVERY = 8
MAX_KEY_RANGES = 64

_ARRIVAL_BATCH_COLUMN = "arrived_in_batch"


def filter_by_key_ranges(
    stored_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``stored_df`` to at most ``MAX_KEY_RANGES`` tight ranges covering the integer keys in ``keys_df``.

    This enables data skipping via Parquet statistics. A late row adds its own narrow range instead of widening others.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return stored_df.limit(0)
    bucket = shiftright(key, ((max_key - min_key) // (MAX_KEY_RANGES - 1)).bit_length())
    key_ranges = (
        keys_df.filter(isnotnull(key))
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return stored_df.filter(
        reduce(or_, (col(key).between(lower, upper) for _, lower, upper in key_ranges))
    )


class KeyedLog:
    """An append-only log of rows, partitioned by micro-batch and sorted by key.

    Every 8th batch compacts the previous 7 into itself, every 64th the previous 63, and so on. The number of
    directories a reader opens therefore grows logarithmically with the number of micro-batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self._table = StoredTable(spark, path)
        self._columns = schema.names
        self._key = key
        self._table.create(
            StructType(list(schema)).add(_ARRIVAL_BATCH_COLUMN, LongType())
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch exactly once and return its rows, read back from storage."""
        tagged_df = batch_df.select(
            *self._columns, lit(batch_id).cast("long").alias(_ARRIVAL_BATCH_COLUMN)
        )
        if batches_to_compact := sorted(
            set(_get_covering_batch_ids(batch_id))
            - set(_get_covering_batch_ids(batch_id + 1))
        ):
            with temporary_table(tagged_df, "batch") as materialized_df:
                compacted_df = materialized_df.unionByName(
                    self._table.read_batches(batches_to_compact).select(
                        *materialized_df.columns
                    )
                )
                write_batch_idempotently(
                    self._table, compacted_df.orderBy(self._key), batch_id
                )
        else:
            write_batch_idempotently(
                self._table, tagged_df.sortWithinPartitions(self._key), batch_id
            )
        return (
            self._table.read_batches([batch_id])
            .filter(col(_ARRIVAL_BATCH_COLUMN) == batch_id)
            .select(*self._columns)
        )

    def earlier(self, batch_id: int, around: DataFrame) -> DataFrame:
        """Return all rows logged before ``batch_id`` whose key is in ``around``, and possibly some with nearby keys."""
        history_df = self._table.read_batches(_get_covering_batch_ids(batch_id)).select(
            *self._columns
        )
        return (
            filter_by_key_ranges(history_df, around, self._key)
            if batch_id
            else history_df
        )


def _get_covering_batch_ids(count: int) -> list[int]:
    """Return the IDs of the stored batches that together cover the first ``count`` micro-batches exactly once."""
    batch_ids, span = [], 1
    while count:
        while count % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        batch_ids.append(count - 1)
        count -= span
    return batch_ids
