"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyard.errors import ConfigurationError
from tallyard.session import is_local_mode
from tallyard.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = Lock()


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    shared_dir = _get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_dir)
    with _run_folders_lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = files.make_run_folder(spark, shared_dir)
    return f"{_run_folders[run_key]}/{label}-{uuid4().hex}"


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory in shared storage, for large, short-lived files."""
    return files.new_draft(spark, scratch_path(spark, label))


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss. It also truncates the lineage, and gives the
    optimizer accurate size statistics and column pruning for all downstream queries.
    """
    return materialize_at(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def temporary_table(
    rows: DataFrame, label: str = "table", compact: bool = False
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession, label) as path:
        yield materialize_at(rows, f"{path}/rows", compact)


def materialize_at(rows: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Like ``materialize``, but write to a new path given by the caller, such as one in a ``temporary_folder``.

    ``compact`` uses stronger (zstd) compression, which is worthwhile for the largest tables.
    """
    rows.write.parquet(path, compression="zstd" if compact else None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
