"""A stored table of running aggregates per key, updated exactly once per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.sources.stored_table import StoredTable
from tallyard.streaming.job import write_batch_idempotently

# Part of the storage format: readers use this interval to locate the latest full snapshot.
FULL_BATCH_EVERY = 32


class RunningTotals:
    """Running aggregates per key. Columns in ``latest`` keep their maximum value; all other metrics are summed.

    Each micro-batch writes only a delta for the keys it affects, under its batch ID. Every 32nd batch
    writes a full snapshot instead, so a reader never has to merge more than 32 batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        latest: Sequence[str] = (),
    ):
        self._table = StoredTable(spark, path)
        self._table.create(schema)
        self._keys = keys
        self._combined = [
            (F.max if field.name in latest else F.sum)(field.name)
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
            if field.name not in keys
        ]

    def add(self, aggregates_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's partial aggregates to the running totals."""
        if batch_id > 0 and batch_id % FULL_BATCH_EVERY == 0:
            aggregates_df = self._combine(aggregates_df.unionByName(self.read()))
        write_batch_idempotently(self._table, aggregates_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current aggregates, one row per key."""
        batch_ids = self._table.batches()
        snapshot_id = max(batch_ids, default=0) // FULL_BATCH_EVERY * FULL_BATCH_EVERY
        return self._combine(
            self._table.read_batches(
                batch_id for batch_id in batch_ids if batch_id >= snapshot_id
            )
        )

    def _combine(self, aggregates_df: DataFrame) -> DataFrame:
        return aggregates_df.groupBy(*self._keys).agg(*self._combined)
