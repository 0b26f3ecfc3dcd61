"""Jobs that export tables to CSV and read the files back. The output directory defaults to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.core.joins import union_all
from tallyard.operators.quality.export_audit import (
    describe_exports,
    export_path,
    verify_round_trip,
)
from tallyard.session import map_concurrently
from tallyard.sources.csv_export import export_csv
from tallyard.sources.csv_folder import CsvFolder, read_lines
from tallyard.sources.retail import RetailTables
from tallyard.sources.scratch import scratch_path

# Tables with free text and timestamps, which are the most likely to lose data in a CSV round trip.
ROUND_TRIP_TABLES = ("shop_orders", "products", "customers", "order_returns")


def export_sorted_csv(
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_orders",
    output_dir: str | None = None,
) -> DataFrame:
    """Export a table sorted by id, overwriting any previous export, and return the raw CSV records."""
    path = export_path(output_dir or scratch_path(spark, "export"), table)
    export_csv(
        RetailTables(spark, data_dir)[table].distinct(),
        path,
        sort_by=["id"],
        whole_seconds=True,
    )
    records_df = CsvFolder(read_lines(spark, {f"{table}.csv": path})).staged()
    return records_df.selectExpr(
        "bigint(substring_index(line_text, ',', 1)) AS id",
        "ordinal AS position",
        "line_text AS record",
    )


def export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export tables, read them back, and verify for each column that no data was lost or altered."""
    tables = RetailTables(spark, data_dir)
    export_dir = output_dir or scratch_path(spark, "export")
    return union_all(
        map_concurrently(
            spark,
            lambda name: verify_round_trip(
                tables[name].distinct(), name, export_dir, "id"
            ),
            ROUND_TRIP_TABLES,
        )
    )


def export_manifest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the row count, columns, size and content fingerprint of each CSV export, for comparing runs."""
    return describe_exports(spark, export_dir)
