"""Quarantine invalid rows, cascading through foreign keys to all dependent rows."""

from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from tallyard.operators.core.key_sets import with_membership
from tallyard.operators.quality.checks import RowRule
from tallyard.operators.quality.integrity import ForeignKey
from tallyard.session import concurrent_actions
from tallyard.sources.retail import Tables
from tallyard.sources.scratch import scratch_path, materialize_at

QUARANTINE_REASON_COLUMN = "set_aside_reason"


def get_valid_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the valid rows of a flagged table, with its original schema."""
    return flagged_df.filter(isnull(QUARANTINE_REASON_COLUMN)).drop(
        QUARANTINE_REASON_COLUMN
    )


def set_aside(flagged_df: DataFrame) -> DataFrame:
    """Return the invalid rows of a flagged table, with their quarantine reason."""
    return flagged_df.filter(isnotnull(QUARANTINE_REASON_COLUMN))


def flag_invalid_rows(
    spark: SparkSession,
    tables: Tables,
    keys: Mapping[str, str],
    foreign_keys: Sequence[ForeignKey],
    rules: Mapping[str, Sequence[RowRule]],
    folder: str | None = None,
) -> dict[str, DataFrame]:
    """Add a ``set_aside_reason`` column to every table, null for valid rows. Primary keys must be unique.

    A row is invalid if it violates one of its table's rules, has a null in a non-nullable foreign key, or
    references a missing or invalid parent row. Each table is therefore validated after its parents. Results are
    materialized in ``folder``, which defaults to scratch space.
    """
    folder = folder or scratch_path(spark, "screened")
    futures: dict[str, Future[DataFrame]] = {}

    def validate_table(name: str) -> DataFrame:
        df, reasons = tables[name], []
        for fk in (fk for fk in foreign_keys if fk.table == name):
            match_column = f"_found_{fk.column}"
            parent_keys_df = get_valid_rows(futures[fk.parent].result()).select(
                keys[fk.parent]
            )
            df = with_membership(df, fk.column, parent_keys_df, match_column)
            null_reason = None if fk.nullable else f"{fk.column} is null"
            orphan_reason = f"{fk.column} is no valid row of {fk.parent}"
            reasons.append(
                when(isnull(fk.column), null_reason).when(
                    ~col(match_column), orphan_reason
                )
            )
        for rule in rules.get(name, ()):
            reasons.append(
                when(
                    expr(rule.broken),
                    f"{rule.column_name} fails the {rule.check_name} check",
                )
            )
        if not reasons:
            return df.withColumn(QUARANTINE_REASON_COLUMN, lit(None).cast("string"))
        reason = nullif(concat_ws("; ", *reasons), lit(""))
        return materialize_at(
            df.select(*tables[name].columns, reason.alias(QUARANTINE_REASON_COLUMN)),
            f"{folder}/{name}",
            compact=True,
        )

    sorter = TopologicalSorter(
        {
            name: {fk.parent for fk in foreign_keys if fk.table == name}
            for name in tables
        }
    )
    with concurrent_actions(spark) as submit:
        for name in sorter.static_order():
            futures[name] = submit(validate_table, name)
    return {name: future.result() for name, future in futures.items()}
