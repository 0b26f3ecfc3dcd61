"""Adding rows to a stored table by key, so that overlapping batches and reruns do no harm."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyard.sources.stored_table import StoredTable


def within_key_range(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The stored rows whose key lies between the lowest and highest key of ``rows``.

    Keys tend to rise over time, so for a recent batch Parquet statistics skip most of a large table.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    return stored.filter(col(key).between(lit(low), lit(high)))


def insert_missing(table: StoredTable, rows: DataFrame, keys: Sequence[str]) -> int:
    """Insert one row for each key that the table lacks, and return how many. Existing rows always win.

    The keys must not be null. The table is created if it is missing.
    """
    table.create(rows.schema)
    stored = table.read()
    rows_before = stored.count()
    missing = rows.dropDuplicates(list(keys))
    if rows_before:
        missing = missing.join(
            within_key_range(stored, rows, keys[0]), list(keys), "left_anti"
        )
    return table.append(missing.to(stored.schema), rows_before)
