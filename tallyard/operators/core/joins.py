"""Join and union helpers that add guarantees to the built-in operations.

None of them forces a broadcast. Spark broadcasts a side that is under its size threshold; otherwise it
shuffles both sides and splits skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from tallyard.errors import DataQualityError

MATCHED = "both"
UNMATCHED = "left_only"

Cardinality = Literal["1:1", "1:m", "m:1"]
_UNIQUE_SIDES = {"1:1": ("left", "right"), "1:m": ("left",), "m:1": ("right",)}


def _key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping key, keeping the join eligible for skew optimisation.

    Spark splits a skewed join only if both sides come straight from a shuffle, and it skips the shuffle of
    a side that was just grouped by the join key. Wrapping that key in ``greatest(key, key)`` hides the
    existing partitioning, so the smaller side is reshuffled and skewed partitions can be split.
    """
    keys = _key_list(on)
    return df.join(
        agg_df.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def checked_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    cardinality: Cardinality = "m:1",
) -> DataFrame:
    """Join after validating that each "1" side has unique join keys, as duplicates would silently multiply rows."""
    keys = _key_list(on)
    sides = {"left": left, "right": right}
    for side in _UNIQUE_SIDES[cardinality]:
        if (
            not sides[side]
            .dropna(subset=keys)
            .groupBy(*keys)
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise DataQualityError(
                [f"the {side} side of a {cardinality} join repeats {', '.join(keys)}"]
            )
    return left.join(right, keys, how)


def join_with_indicator(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], indicator_col: str
) -> DataFrame:
    """Left join and record each row's match status in ``indicator_col``: 'both' or 'left_only'."""
    joined = left.join(
        right.withColumn(indicator_col, lit(True)), _key_list(on), "left"
    )
    return joined.withColumn(
        indicator_col, when(col(indicator_col), MATCHED).otherwise(UNMATCHED)
    )


def join_suffixed(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    suffixes: tuple[str, str] = ("_left", "_right"),
    how: str = "left",
) -> DataFrame:
    """Join on differently named keys, adding suffixes only to column names present on both sides."""
    common_cols = set(left.columns) & set(right.columns)
    left_renames, right_renames = (
        {name: name + suffix for name in common_cols} for suffix in suffixes
    )
    condition = col(left_renames.get(left_on, left_on)) == col(
        right_renames.get(right_on, right_on)
    )
    return left.withColumnsRenamed(left_renames).join(
        right.withColumnsRenamed(right_renames), condition, how
    )
