"""Read source tables as streams and run streaming queries, either continuously or until caught up."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyard.errors import SourceError
from tallyard.functions.arrow_steps import without_copies
from tallyard.session import (
    SHUFFLE_PARTITIONS,
    get_unset_settings,
    settings_applied,
    shuffle_partitions,
)
from tallyard.sources import files
from tallyard.sources.retail import SCHEMAS, parquet_path
from tallyard.sources.stored_table import StoredTable

# A backlog is processed in micro-batches of this size, which limits reprocessing after a failure.
MAX_BYTES_PER_BATCH = 16 * 2**30

# Duplicates can arrive arbitrarily late, so IDs are kept in state without a watermark. That state outgrows the
# heap, so RocksDB stores it on disk. Existing session settings are not overridden.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session's settings on startup, so queries must not start concurrently.
_start_lock = Lock()


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a source table as a stream with its declared schema. Each Parquet file is processed once."""
    path = parquet_path(data_dir, table_name)
    if not files.exists(spark, path):
        raise SourceError(f"nothing to stream at {path}")
    if not files.is_folder(spark, path):
        # The streaming file source rejects a single file path, but accepts a glob that matches one file.
        path = parquet_path(data_dir, "{" + table_name + "}")
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def deduplicate_map_side(df: DataFrame, key: str) -> DataFrame:
    """Drop nearby duplicates within each partition, since streaming deduplication has no map-side step.

    Without this, a row repeated millions of times would have every duplicate shuffled to the same task.
    """
    return df.mapInArrow(partial(without_copies, key=key), df.schema)


def write_batch_idempotently(
    table: StoredTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch under its batch ID, unless Spark is replaying a batch that is already committed."""
    if table.has_batch(batch_id):
        # The batch must still be evaluated, otherwise the streaming state does not advance.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.write_batch(batch_id, batch_df)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains a stored table. It checkpoints under ``folder`` and resumes on restart."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every`` (e.g. '1 minute'), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        default_settings = {
            **STATE_SETTINGS,
            SHUFFLE_PARTITIONS: str(shuffle_partitions(self.spark)),
        }
        with _start_lock, settings_applied(
            self.spark, get_unset_settings(self.spark, default_settings)
        ):
            return (
                self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the updated table."""
        self.start().awaitTermination()
        return self.result()
