"""Corpus table loading and the train/evaluation split.

A corpus directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
