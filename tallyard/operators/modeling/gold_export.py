"""Publish the gold layer as CSV: write to staging, validate the layer and the written files, then publish them."""

import logging
from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyard.errors import DataQualityError
from tallyard.operators.core.grain import PAID, has_status
from tallyard.operators.core.joins import union_all
from tallyard.operators.modeling.gold_figures import (
    compare_release_metrics,
    compute_release_metrics,
)
from tallyard.operators.modeling.gold_layer import GoldLayer
from tallyard.operators.modeling.gold_rules import (
    GOLD_FOREIGN_KEYS,
    GOLD_KEYS,
    SCREENED_FOREIGN_KEYS,
)
from tallyard.operators.quality import checks
from tallyard.operators.quality.export_audit import (
    differing_exports,
    export_path,
    parsed_exports,
    require_exports,
)
from tallyard.operators.quality.integrity import KeyFrequencies
from tallyard.operators.quality.screening import QUARANTINE_REASON_COLUMN, set_aside
from tallyard.session import run_concurrently, create_literal_df
from tallyard.sources import files
from tallyard.sources.csv_export import (
    export_compressed_csv,
    export_csv,
    export_size,
    read_export,
)
from tallyard.sources.retail import Tables
from tallyard.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)

QUARANTINE_FOLDER = "set_aside"

SORT_KEYS = GOLD_KEYS | {
    "aux_loyal_customers": "ranking_position",
    "aux_loyal_categories": "ranking_position",
}

MANIFEST_SCHEMA = """
    table_name string, row_count bigint, column_count int, set_aside bigint, size_bytes bigint, status string"""

_PAID_AMOUNTS = ("total", "discount_amount")
_CHECKED_COLUMNS = {
    *GOLD_KEYS.values(),
    *(fk.column for fk in GOLD_FOREIGN_KEYS),
    "status",
    *_PAID_AMOUNTS,
}


def export_gold_layer(
    spark: SparkSession, layer: GoldLayer, output_dir: str
) -> DataFrame:
    """Replace the exports in ``output_dir`` and return one manifest row per table.

    Files are written to a hidden staging folder and published only if the layer and the files pass validation and the
    files match a second export. Any previous export is untouched until then, and is archived under ``_earlier`` on
    publish. Quarantined rows are written to the ``set_aside`` folder with their quarantine reason.
    """
    require_exports(spark, output_dir, layer.tables, complete=False)
    with files.new_draft(spark, output_dir) as staging_dir, temporary_folder(
        spark, "second-export"
    ) as second_dir:
        validate = partial(checks.enforce, *layer.reports)
        count_rows = partial(_row_counts, layer)
        (valid_counts, quarantined_counts), *_ = run_concurrently(
            spark,
            count_rows,
            validate,
            *_build_write_tasks(layer, staging_dir, second_dir),
        )
        _verify_files(spark, layer.tables, valid_counts, staging_dir, second_dir)
        files.publish_staged_files(spark, staging_dir, output_dir)
    manifest = [
        {
            "table_name": name,
            "row_count": valid_counts[name],
            "column_count": len(df.columns),
            "set_aside": quarantined_counts[name],
            "size_bytes": export_size(spark, export_path(output_dir, name)),
            "status": "valid",
        }
        for name, df in layer.tables.items()
    ]
    return create_literal_df(spark, manifest, MANIFEST_SCHEMA)


def release_gold_layer(
    spark: SparkSession, layer: GoldLayer, expected: DataFrame, output_dir: str
) -> DataFrame:
    """Export the layer only if all release metrics match ``expected``, and return the comparison either way."""
    comparison = materialize(
        compare_release_metrics(
            compute_release_metrics(layer.tables, layer.metrics), expected
        ),
        "figures",
    )
    if failed := comparison.filter("NOT passed").select("figure").distinct().collect():
        log.warning(
            "nothing is exported, since these figures differ: %s",
            ", ".join(sorted(name for name, in failed)),
        )
    else:
        export_gold_layer(spark, layer, output_dir)
    return comparison


def _build_write_tasks(
    layer: GoldLayer, folder: str, second_folder: str
) -> list[Callable[[], None]]:
    """Build the write tasks for the main export, the second export and the quarantined rows.

    The second export is only used for an order-independent fingerprint comparison, so it is unsorted and compressed.
    """
    tables = layer.tables.items()
    quarantine_dir = f"{folder}/{QUARANTINE_FOLDER}"
    screened = {fk.table for fk in SCREENED_FOREIGN_KEYS}
    return [
        *(
            partial(export_csv, df, export_path(folder, name), [SORT_KEYS[name]])
            for name, df in tables
        ),
        *(
            partial(export_compressed_csv, df, export_path(second_folder, name))
            for name, df in tables
        ),
        *(
            partial(
                export_csv,
                set_aside(layer.screened[name]),
                export_path(quarantine_dir, name),
            )
            for name in screened
        ),
    ]


def _row_counts(layer: GoldLayer) -> tuple[Counter[str], Counter[str]]:
    """Return the valid and quarantined row counts per table."""
    flags_df = union_all(
        df.selectExpr(
            f"'{name}' AS name",
            f"{QUARANTINE_REASON_COLUMN if name in layer.screened else 'NULL'} IS NULL AS valid",
        )
        for name, df in {**layer.tables, **layer.screened}.items()
    )
    valid_counts = Counter()
    quarantined_counts = Counter()
    for name, is_valid, count in flags_df.groupBy("name", "valid").count().collect():
        (valid_counts if is_valid else quarantined_counts)[name] = count
    return valid_counts, quarantined_counts


def _verify_files(
    spark: SparkSession,
    tables: Tables,
    row_counts: Counter[str],
    folder: str,
    second: str,
) -> None:
    """Validate the files in ``folder`` and compare them with the ``second`` export."""
    require_exports(spark, folder, tables)
    written_counts, mismatched_tables = run_concurrently(
        spark,
        partial(_validate_and_count_exports, spark, tables, folder),
        partial(differing_exports, spark, folder, second, tables),
    )
    errors = [f"two exports of {name} differ" for name in mismatched_tables]
    errors += [
        f"{name} lost or gained rows"
        for name in tables
        if written_counts[name] != row_counts[name]
    ]
    if errors:
        raise DataQualityError(errors)


def _validate_and_count_exports(
    spark: SparkSession, tables: Tables, folder: str
) -> Counter[str]:
    """Validate the exports' headers, types, date formats, keys, foreign keys and paid totals; return row counts."""
    raw_tables = {
        name: read_export(spark, export_path(folder, name), df.columns)
        for name, df in tables.items()
    }
    with parsed_exports(raw_tables, tables, _CHECKED_COLUMNS) as parsed:
        paid_df, exported_paid_df = (
            table_set["fact_orders"]
            .filter(has_status(PAID))
            .selectExpr("1 AS orders", *_PAID_AMOUNTS)
            for table_set in (tables, parsed.tables)
        )
        reports = [
            parsed.text_faults,
            KeyFrequencies(parsed.tables, GOLD_KEYS, GOLD_FOREIGN_KEYS).bitmap_checks(),
            checks.check_totals(
                exported_paid_df, "paid_orders", paid_df, paid_df.columns
            ),
        ]
        row_counts, _ = run_concurrently(
            spark, parsed.row_counts.collect, partial(checks.enforce, *reports)
        )
    return Counter(dict(row_counts))
