"""Checkpoint pipeline steps to durable storage so that a long run can resume after the application stops."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyard.errors import WriteRefused
from tallyard.llm.corpus import read_table
from tallyard.llm.tasks import eager_shuffle_cleanup
from tallyard.operators.core.joins import union_all
from tallyard.operators.core.multisets import fingerprints
from tallyard.sources import files

log = logging.getLogger(__name__)

INPUTS_FILE = "inputs.sha256"


class ResumableRun:
    """Checkpointed tables for one run over file-based ``inputs``. Each table is written atomically.

    The folder must be empty or belong to a run whose input files had the same paths, sizes and modification times.
    Checkpoints are never overwritten, so use a new folder after changing the code or settings.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: Sequence[DataFrame]):
        self._spark, self._folder = spark, folder
        marker_path = f"{folder}/{INPUTS_FILE}"
        fingerprint = _fingerprint_inputs(inputs)
        if not files.list_folder(spark, folder):
            files.create_text(spark, marker_path, fingerprint)
        elif (
            not files.exists(spark, marker_path)
            or files.read_text(spark, marker_path) != fingerprint
        ):
            raise WriteRefused(
                f"{folder} holds something other than a run over these input files"
            )

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the checkpointed table ``name``, calling ``compute`` only if no earlier attempt completed it."""
        path = f"{self._folder}/{name}.parquet"
        if files.exists(self._spark, path):
            log.info("%s is already finished", name)
        else:
            with eager_shuffle_cleanup(self._spark), files.new_draft(
                self._spark, self._folder
            ) as staging_path:
                compute().write.parquet(staging_path)
                files.publish(self._spark, staging_path, path)
        return read_table(self._spark, self._folder, name)


def _fingerprint_inputs(inputs: Sequence[DataFrame]) -> str:
    """Hash the metadata of the files that contain the input rows, without reading any data columns."""
    metadata_columns = [
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    ]
    file_metadata = union_all(df.select(*metadata_columns) for df in inputs).distinct()
    return fingerprints({"inputs": file_metadata}).first().fingerprint
