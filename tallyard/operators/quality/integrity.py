"""Primary key and referential integrity checks across a set of tables.

Instead of one join per foreign key, all primary and foreign key occurrences are unioned and aggregated together.
Partial aggregation before the shuffle handles skew, so a hot key that accounts for a third of a table costs no
more than any other. Key presence is stored in bitmaps, one bit per value in 64-bit blocks. When the orphan rows
themselves are needed, a second scan retrieves them.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from tallyard.functions.columns import inline_rows, literal, quoted
from tallyard.operators.core.joins import union_all
from tallyard.operators.quality.checks import AggregateCheck, build_report
from tallyard.sources.retail import Tables
from tallyard.sources.scratch import materialize


class ForeignKey(NamedTuple):
    """A foreign key from ``table.column`` to the primary key of ``parent``."""

    table: str
    column: str
    parent: str
    nullable: bool = False


class KeyFrequencies:
    """Occurrence counts of integer key values across primary keys and the foreign keys that reference them.

    ``keys`` maps table names to primary key columns. It must cover every parent table and every table whose
    primary key should be checked.
    """

    def __init__(
        self,
        tables: Tables,
        keys: Mapping[str, str],
        foreign_keys: Sequence[ForeignKey],
    ):
        self._keys = keys
        self._owner = {table: index for index, table in enumerate(keys)}
        # Slot 0 is a table's primary key; the foreign keys referencing that table are numbered from 1.
        self._slot = {
            fk: 1
            + sum(
                previous_fk.parent == fk.parent for previous_fk in foreign_keys[:index]
            )
            for index, fk in enumerate(foreign_keys)
        }
        table_names = dict.fromkeys([*keys, *(fk.table for fk in foreign_keys)])
        self._all_mentions = union_all(
            self._mentions(name, tables[name]) for name in table_names
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        agg_exprs = []
        for slot in sorted({0, *self._slot.values()}):
            agg_exprs.append(expr(f"count_if(slot = {slot}) AS rows_{slot}"))
            agg_exprs.append(
                expr(
                    f"bit_or(IF(slot = {slot}, shiftleft(1L, int(value & 63)), 0L)) AS bits_{slot}"
                )
            )
        return self._all_mentions.groupBy(
            "owner", shiftright("value", 6).alias("block")
        ).agg(*agg_exprs)

    def _orphans(self, blocks_df: DataFrame) -> DataFrame:
        """Return the non-null foreign key occurrences that have no matching parent key."""
        all_bits = " | ".join(
            f"bits_{slot}" for slot in sorted({0, *self._slot.values()})
        )
        orphan_blocks_df = materialize(
            blocks_df.filter(f"({all_bits}) != bits_0").select(
                "owner", "block", "bits_0"
            ),
            "key-gaps",
        )
        return (
            self._all_mentions.filter("slot > 0")
            .withColumn("block", shiftright("value", 6))
            .join(orphan_blocks_df, ["owner", "block"])
            .filter("getbit(bits_0, int(value & 63)) = 0")
        )

    def _counts(self, occurrences_df: DataFrame) -> DataFrame:
        agg_exprs = [expr("count_if(slot = 0) AS own_rows")]
        for slot in sorted(set(self._slot.values())):
            agg_exprs.append(expr(f"count_if(slot = {slot}) AS rows_{slot}"))
            agg_exprs.append(
                expr(f"min(IF(slot = {slot}, row_key, NULL)) AS first_{slot}")
            )
        return occurrences_df.groupBy("owner", "value").agg(*agg_exprs)

    def _mentions(self, table: str, df: DataFrame) -> DataFrame:
        columns = [
            (fk.parent, slot, fk.column)
            for fk, slot in self._slot.items()
            if fk.table == table
        ]
        row_key = "NULL"
        if table in self._keys:
            columns.append((table, 0, self._keys[table]))
            row_key = quoted(self._keys[table])
        args = ", ".join(
            f"{self._owner[owner]}, {slot}, bigint({quoted(column)})"
            for owner, slot, column in columns
        )
        stack_sql = f"stack({len(columns)}, {args}) AS (owner, slot, value)"
        return df.selectExpr(f"bigint({row_key}) AS row_key", stack_sql)

    def _total(self, table: str, value_sql: str) -> str:
        return (
            f"coalesce(sum({value_sql}) FILTER (WHERE owner = {self._owner[table]}), 0)"
        )

    def _key_findings(self) -> list[AggregateCheck]:
        violations = "rows_0 - IF(block IS NULL, 0, bit_count(bits_0))"
        return [
            AggregateCheck(table, key, "key", self._total(table, violations))
            for table, key in self._keys.items()
        ]

    def checks(self) -> DataFrame:
        """Report null or duplicate primary keys ('key') and foreign keys with no parent row ('reference')."""
        checks = self._key_findings()
        if not self._slot:
            return build_report(self._blocks, checks)
        blocks_df = materialize(self._blocks, "key-blocks")
        orphan_counts_df = self._orphans(blocks_df).groupBy("owner", "slot").count()
        for fk, slot in self._slot.items():
            nulls = 0 if fk.nullable else f"IF(block IS NULL, rows_{slot}, 0)"
            violations = self._total(fk.parent, f"IF(slot = {slot}, count, {nulls})")
            checks.append(AggregateCheck(fk.table, fk.column, "reference", violations))
        return build_report(
            blocks_df.unionByName(orphan_counts_df, allowMissingColumns=True), checks
        )

    def bitmap_checks(self) -> DataFrame:
        """Return the same pass/fail results as ``checks`` with a single scan of each table.

        A missing parent key counts as one violation, regardless of how many rows reference it.
        """
        checks = self._key_findings()
        for fk, slot in self._slot.items():
            nulls = 0 if fk.nullable else f"rows_{slot}"
            violations = self._total(
                fk.parent,
                f"IF(block IS NULL, {nulls}, bit_count(bits_{slot} & ~bits_0))",
            )
            checks.append(AggregateCheck(fk.table, fk.column, "reference", violations))
        return build_report(self._blocks, checks)

    def missing_ids(self) -> DataFrame:
        """Return each non-null orphaned foreign key value with its child row count and lowest child key."""
        fk_rows_sql = inline_rows(
            {
                "parent": literal(self._owner[fk.parent]),
                "table_name": literal(fk.table),
                "column_name": literal(fk.column),
                "missing_id": "value",
                "row_count": f"rows_{slot}",
                "first_child_id": f"first_{slot}",
            }
            for fk, slot in self._slot.items()
        )
        orphans_df = self._counts(self._orphans(self._blocks))
        return (
            orphans_df.selectExpr("owner", fk_rows_sql)
            .filter("parent = owner AND row_count > 0")
            .drop("owner", "parent")
        )

    def fan_out(self) -> DataFrame:
        """Compute the left join cardinality of each foreign key from key counts, without running the join."""
        match_count = "IF(value IS NULL, 0, own_rows)"
        fk_rows_sql = inline_rows(
            {
                "child_table": literal(fk.table),
                "parent_table": literal(fk.parent),
                "child_rows": self._total(fk.parent, f"rows_{slot}"),
                "joined_rows": self._total(
                    fk.parent, f"rows_{slot} * greatest({match_count}, 1)"
                ),
                "unmatched_rows": self._total(
                    fk.parent, f"IF({match_count} = 0, rows_{slot}, 0)"
                ),
                "repeated_parent_keys": self._total(
                    fk.parent, f"int({match_count} > 1)"
                ),
            }
            for fk, slot in self._slot.items()
        )
        counts_df = self._counts(self._all_mentions)
        return counts_df.selectExpr(fk_rows_sql).selectExpr(
            "*", "repeated_parent_keys = 0 AS passed"
        )
