"""Deduplication and key lookups that shuffle only the keys, to avoid shuffling wide rows.

The keys are aggregated and materialized first. Spark broadcasts them if they fit, and otherwise uses a shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull
from pyspark.sql.types import IntegralType

from tallyard.functions.columns import quoted
from tallyard.operators.core.salting import fits_broadcast
from tallyard.sources.scratch import materialize


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``df.distinct()``, but compare only the rows whose ``key`` is duplicated or null."""
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key), "repeated-keys"
    )
    unique_df = df.filter(isnotnull(key)).join(duplicate_keys, key, "left_anti")
    candidates_df = df.join(duplicate_keys, key, "left_semi").unionByName(
        df.filter(isnull(key))
    )
    return unique_df.unionByName(candidates_df.distinct()).select(
        *map(quoted, df.columns)
    )


def with_membership(
    df: DataFrame, column: str, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``column`` is in ``keys``, a single column of unique values.

    Integer key sets too large to broadcast are packed into bitmaps, with each row covering 64 consecutive values.
    """
    if not _should_use_bitmap(df, column, keys):
        return df.join(
            keys.toDF(flag_col), col(column) == col(flag_col), "left"
        ).withColumn(flag_col, isnotnull(flag_col))
    bitmaps = (
        keys.toDF("value")
        .groupBy(expr("shiftright(bigint(value), 6) AS _block"))
        .agg(expr("bit_or(shiftleft(1L, int(value & 63))) AS _bits"))
    )
    key_sql = f"bigint({quoted(column)})"
    return (
        df.join(
            materialize(bitmaps, "key-bitmaps"),
            expr(f"shiftright({key_sql}, 6) = _block"),
            "left",
        )
        .withColumn(flag_col, expr(f"getbit(_bits, int({key_sql} & 63)) <=> 1"))
        .drop("_block", "_bits")
    )


def semi_join_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is in ``keys``, a single column that may contain duplicates."""
    if not _should_use_bitmap(df, column, keys):
        return df.join(keys.toDF("_key"), col(column) == col("_key"), "left_semi")
    return with_membership(df, column, keys, "_found").filter("_found").drop("_found")


def _should_use_bitmap(df: DataFrame, column: str, keys: DataFrame) -> bool:
    is_integral = all(
        isinstance(field.dataType, IntegralType)
        for field in (df.schema[column], *keys.schema)
    )
    return is_integral and not fits_broadcast(keys)
