"""Salted joins between skewed data and a lookup table that is too large to broadcast.

The rows of a hot key are spread across several salt buckets, and its lookup row is replicated once per bucket. The
choice of hot keys only affects how work is distributed: the result is the same as a plain join.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from tallyard.session import shuffle_partitions

MAX_SALTED_KEYS = 1024

# Salt buckets are hash-partitioned, so they are kept small enough for several to share a partition.
_SALT_BUCKETS_PER_PARTITION = 8
_SALT_COLUMN = "_lane"


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the session's broadcast threshold, without running a job."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def crowded_keys(
    rows: DataFrame, key: str, sample_fraction: float = 0.01
) -> dict[int, int]:
    """Return the salt bucket count for each key larger than an average shuffle partition, largest key first.

    Keys beyond the top ``MAX_SALTED_KEYS`` each hold under 0.1% of the rows and are left to adaptive query execution.
    """
    sample = (
        rows.select(key).filter(isnotnull(key)).sample(fraction=sample_fraction, seed=0)
    )
    counts = dict(
        sample.rollup(key).count().orderBy(desc("count"), key).take(MAX_SALTED_KEYS + 1)
    )
    avg_rows = counts.pop(None, 0) / shuffle_partitions(rows.sparkSession)
    return {
        hot_key: math.ceil(_SALT_BUCKETS_PER_PARTITION * count / avg_rows)
        for hot_key, count in counts.items()
        if count > avg_rows
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_counts: Mapping[int, int],
    spread_by: str,
) -> DataFrame:
    """Inner join with hot keys salted by a hash of ``spread_by``, so salts are deterministic across task retries."""
    if not salt_counts:
        return rows.join(lookup, key)
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)).cast("array<bigint>"), lit(list(salt_counts.values()))
    )
    num_salts = when(col(key).isin(*salt_counts), salt_count_map[col(key)]).otherwise(1)
    return (
        rows.withColumn(_SALT_COLUMN, pmod(F.hash(spread_by, key), num_salts))
        .join(
            lookup.withColumn(_SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))),
            [key, _SALT_COLUMN],
        )
        .drop(_SALT_COLUMN)
    )
