"""Exact quantiles without sorting the table or collecting its values.

Spark's ``percentile`` merges every distinct value into one buffer. Here each pass instead builds a fixed-size
histogram and keeps only the buckets that contain a target position. A pass scans one column and shuffles only
the bucket aggregates; amounts of up to a few million currency units take two passes.
"""

from collections.abc import Iterable, Sequence
from decimal import Decimal
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from tallyard.functions.columns import literal

BUCKETS = 16_384

Number = Decimal | float


class _ValueRange(NamedTuple):
    """A range of ``size`` values from ``low`` to ``high``, starting at offset ``before`` in sorted order."""

    before: int
    size: int
    low: Number
    high: Number

    def holds(self, position: int) -> bool:
        return self.before <= position < self.before + self.size

    def known_value(self, position: int) -> Number | None:
        if position == self.before or self.low == self.high:
            return self.low
        return self.high if position == self.before + self.size - 1 else None


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[Decimal] | None:
    """Return quantiles linearly interpolated at zero-based position p * (n - 1), or ``None`` if there are no values.

    Nulls are ignored, as are NaN and infinite values in floating-point columns.
    """
    values = df.select(col(column).alias("value"))
    if isinstance(values.schema[0].dataType, DoubleType | FloatType):
        values = values.filter(F.abs("value") < float("inf")).selectExpr(
            "double(value) AS value"
        )
    elif isinstance(values.schema[0].dataType, IntegralType):
        values = values.selectExpr("CAST(value AS decimal(19,0)) AS value")
    full_range = _ValueRange(
        0, *values.agg(count("value"), F.min("value"), F.max("value")).first()
    )
    if full_range.size == 0:
        return None
    positions = [
        Decimal(str(probability)) * (full_range.size - 1)
        for probability in probabilities
    ]
    value_at = _find_values_at_positions(
        values,
        full_range,
        {round_fn(pos) for pos in positions for round_fn in (floor, ceil)},
    )
    return [
        value_at[floor(pos)] + (value_at[ceil(pos)] - value_at[floor(pos)]) * (pos % 1)
        for pos in positions
    ]


def _find_values_at_positions(
    values: DataFrame, full_range: _ValueRange, positions: Iterable[int]
) -> dict[int, Decimal]:
    ranges = dict.fromkeys(positions, full_range)
    while unresolved := [
        position
        for position, value_range in ranges.items()
        if value_range.known_value(position) is None
    ]:
        buckets = _split_ranges(
            values, {ranges[position] for position in unresolved}, unresolved
        )
        for position in unresolved:
            ranges[position] = next(
                bucket for bucket in buckets if bucket.holds(position)
            )
    return {
        position: Decimal(str(value_range.known_value(position)))
        for position, value_range in ranges.items()
    }


def _split_ranges(
    values: DataFrame, ranges: Iterable[_ValueRange], positions: Iterable[int]
) -> list[_ValueRange]:
    """Split disjoint ranges into equal-width buckets in one scan and return those containing a target position."""
    cases = " ".join(
        f"WHEN value BETWEEN {literal(low)} AND {literal(high)} THEN "
        f"struct({offset}L AS start, floor(double(value - {literal(low)}) / {float(high - low)}D * {BUCKETS}) AS slot)"
        for offset, _, low, high in ranges
    )
    position_filter = " OR ".join(
        f"{position} BETWEEN before AND before + size - 1" for position in positions
    )
    buckets = (
        values.selectExpr("value", f"CASE {cases} END AS bucket")
        .groupBy("bucket.start", "bucket.slot")
        .agg(
            expr("count(*) AS size"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        .withColumn(
            "before",
            expr("start + sum(size) OVER (PARTITION BY start ORDER BY slot) - size"),
        )
        .filter(position_filter)
    )
    return [
        _ValueRange(*bucket)
        for bucket in buckets.select(*_ValueRange._fields).collect()
    ]
