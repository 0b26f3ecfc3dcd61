"""Append-only Parquet tables with atomic batch commits.

Each batch is written to a hidden staging directory and then renamed to ``_batch=<number>``, so readers never
see partial output from a failed job and a batch ID cannot be written twice. This requires a file system with
atomic directory renames, such as HDFS or an object store with a hierarchical namespace.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from tallyard.errors import SourceError
from tallyard.session import create_literal_df
from tallyard.sources import files

BATCH_COLUMN = "_batch"


class StagedRows(NamedTuple):
    """Rows that are staged but not yet committed to their table. They are discarded unless ``commit`` is called."""

    row_count: int
    commit: Callable[[], None]


class StoredTable:
    """A table directory with a saved schema and one partition per batch, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema_path = f"{path}/_schema.json"

    @classmethod
    def in_warehouse(
        cls, spark: SparkSession, warehouse_dir: str, name: str
    ) -> "StoredTable":
        """Return the named table in a warehouse directory."""
        return cls(spark, f"{warehouse_dir}/{quote(name, safe='')}.parquet")

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist. An existing table keeps its schema and data."""
        if not files.exists(self.spark, self._schema_path):
            files.create_text(self.spark, self._schema_path, schema.json())

    def schema(self) -> StructType | None:
        """Return the table's schema, or ``None`` if the table does not exist."""
        if not files.exists(self.spark, self._schema_path):
            return None
        return StructType.fromJson(
            json.loads(files.read_text(self.spark, self._schema_path))
        )

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        partition_specs = (
            entry.name.partition("=")
            for entry in files.list_folder(self.spark, self.path)
        )
        return sorted(
            int(batch_id)
            for column, _, batch_id in partition_specs
            if column == BATCH_COLUMN
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Unlike ``batches``, this avoids a directory listing."""
        return files.exists(self.spark, self._batch_path(batch_id))

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the batch ID column."""
        schema = self.schema()
        if schema is None:
            raise SourceError(f"no table at {self.path}")
        schema.add(BATCH_COLUMN, LongType())
        if paths := [self._batch_path(batch_id) for batch_id in batch_ids]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return create_literal_df(self.spark, [], schema)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Batches committed later do not appear in this DataFrame."""
        return self.read_batches(self.batches()).drop(BATCH_COLUMN)

    def count(self) -> int:
        """Return the row count."""
        return self.read().count() if self.batches() else 0

    def write_batch(self, batch_id: int, df: DataFrame) -> None:
        """Atomically write ``df`` as the batch with the given ID."""
        with files.new_draft(self.spark, self.path) as staging_dir:
            df.write.parquet(staging_dir)
            files.publish(self.spark, staging_dir, self._batch_path(batch_id))

    @contextmanager
    def stage(self, df: DataFrame, rows_before: int) -> Iterator[StagedRows]:
        """Write ``df`` to a hidden staging directory. ``rows_before`` is the table's last observed row count.

        That count is used as the batch ID, so if two jobs saw the same table state, only one can commit.
        """
        with files.new_draft(self.spark, self.path) as staging_dir:
            path = f"{staging_dir}/rows"
            df.write.parquet(path)
            row_count = self.spark.read.schema(df.schema).parquet(path).count()
            yield StagedRows(
                row_count,
                partial(files.publish, self.spark, path, self._batch_path(rows_before)),
            )

    def append(self, df: DataFrame, rows_before: int) -> int:
        """Stage and commit ``df``, and return the number of rows appended."""
        with self.stage(df, rows_before) as staged:
            if staged.row_count:
                staged.commit()
            return staged.row_count

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"
