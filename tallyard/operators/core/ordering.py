"""Top-k selection and row numbering without moving a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tallyard.functions.columns import ColumnOrName
from tallyard.sources.scratch import materialize


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Only each partition's local top k rows are merged."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so each task shuffles at most k rows even for a huge group.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. Large groups are sorted and numbered in parallel."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    return number_presorted_rows(
        sorted_df.withColumn("_run", spark_partition_id()),
        group_cols,
        ["_run"],
        output_col,
    ).drop("_run")


def number_presorted_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    run_cols: Sequence[str],
    output_col: str,
    leading: Column | int = 0,
) -> DataFrame:
    """Number rows that are already in sorted runs, such as file splits, without sorting them again.

    The rows of a run must be contiguous and ordered within one partition; ``run_cols`` orders the runs within
    a group. The first ``leading`` rows of each run are not counted and get row number 0. The window that
    computes cumulative run lengths processes only one row per run.
    """
    keys = [*group_cols, *run_cols]
    indexed_df = materialize(
        df.withColumn("_serial", monotonically_increasing_id()), "numbered"
    )
    cumulative_count = F.sum(expr("_last - _first + 1")).over(
        Window.partitionBy(*group_cols).orderBy(*run_cols)
    )
    run_offsets = (
        indexed_df.groupBy(*keys)
        .agg(
            (F.min("_serial") + leading).alias("_first"),
            F.max("_serial").alias("_last"),
        )
        .select(
            struct(*keys).alias("_key"),
            "_first",
            (cumulative_count - col("_last")).alias("_shift"),
        )
    )
    return (
        indexed_df.join(materialize(run_offsets, "runs"), struct(*keys) == col("_key"))
        .withColumn(output_col, expr("IF(_serial < _first, 0, _serial + _shift)"))
        .drop("_serial", "_key", "_first", "_shift")
    )
