"""Tests for building, validating and exporting the gold layer, and for CSV export guarantees."""

import csv
import shutil
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit

from tallyard.errors import DataQualityError, WriteRefused
from tallyard.operators.modeling import gold_export
from tallyard.operators.modeling.gold_export import (
    export_gold_layer,
    release_gold_layer,
)
from tallyard.operators.modeling.gold_figures import (
    RELEASE_METRICS_SCHEMA,
    compute_release_metrics,
)
from tallyard.operators.modeling.gold_layer import gold_layer
from tallyard.operators.modeling.gold_rules import GOLD_KEYS, paid_line_checks
from tallyard.operators.quality import checks, export_audit, screening
from tallyard.operators.quality.integrity import ForeignKey, KeyFrequencies
from tallyard.plans import exports, gold, gold_sql, validation
from tallyard.plans.defaults import FEATURED_PRODUCT
from tallyard.session import settings_applied
from tallyard.sources import files
from tallyard.sources.csv_export import export_csv, read_export
from tallyard.sources.retail import RetailTables
from tests import messy_shop
from tests.support import (
    assert_matches_sql,
    collect_rows,
    run_sql,
    create_source_tables,
    table,
)

GOLD_SOURCES = {
    "dim_employee": "employees",
    "dim_product": "product_variants",
    "fact_orders": "shop_orders",
    "fact_order_items": "order_items",
    "fact_returns": "order_returns",
    "fact_return_items": "return_items",
}


def read_parts(export_dir: Path) -> list[dict[str, str]]:
    records = []
    for part in sorted(export_dir.glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.fixture(scope="module")
def built(spark, messy_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("gold")
    return output_dir, gold.gold_layer_build(spark, messy_dir, str(output_dir))


def test_manifest_describes_all_sorted_exports(built, messy_dir):
    output_dir, manifest_df = built
    counts_df = manifest_df.filter(manifest_df.table_name.isin(*GOLD_SOURCES)).select(
        "table_name", "row_count", "set_aside"
    )
    assert_matches_sql(counts_df, messy_dir, gold_sql.SCREENED_ROW_COUNTS)
    assert collect_rows(manifest_df, "table_name", "status") == [
        (name, "valid") for name in GOLD_KEYS
    ]
    for entry in manifest_df.collect():
        export_dir = output_dir / f"{entry.table_name}.csv"
        records = read_parts(export_dir)
        sort_keys = [
            int(record.get("ranking_position") or record[GOLD_KEYS[entry.table_name]])
            for record in records
        ]
        assert sort_keys == sorted(sort_keys)
        assert (len(records), len(records[0])) == (entry.row_count, entry.column_count)
        assert entry.size_bytes == sum(
            part.stat().st_size for part in export_dir.glob("part-*")
        )
        quarantined = read_parts(output_dir / "set_aside" / export_dir.name)
        assert len(quarantined) == entry.set_aside and all(
            record["set_aside_reason"] for record in quarantined
        )


def test_validation_gate_publishes_identical_content_from_clean_sources(
    spark, built, tmp_path
):
    output_dir, _ = built
    tables = messy_shop.generate_tables()
    for name, source in GOLD_SOURCES.items():
        valid_ids = {
            int(record[GOLD_KEYS[name]])
            for record in read_parts(output_dir / f"{name}.csv")
        }
        tables[source] = list(
            {
                row["id"]: row for row in tables[source] if row["id"] in valid_ids
            }.values()
        )
    referenced_product_ids = {
        variant["product_id"] for variant in tables["product_variants"]
    }
    tables["products"] = [
        product
        for product in tables["products"]
        if product["id"] in referenced_product_ids
    ]
    clean_dir = messy_shop.write(tmp_path / "clean", tables)
    rerun_dir = shutil.copytree(output_dir, tmp_path / "gold")

    assert all(
        check.passed
        for check in validation.gold_validation_gate(
            spark, clean_dir, str(rerun_dir)
        ).collect()
    )
    assert not read_parts(rerun_dir / "set_aside" / "fact_orders.csv")
    original_df, rerun_df = (
        exports.export_manifest(spark, str(folder)).drop("size_bytes")
        for folder in (output_dir, rerun_dir)
    )
    assert len(set(collect_rows(original_df)) & set(collect_rows(rerun_df))) == 12
    for name in GOLD_KEYS:
        assert read_parts(rerun_dir / f"{name}.csv") == read_parts(
            output_dir / f"{name}.csv"
        )
    for name, sql, column in [
        (
            "aux_loyal_customers",
            gold_sql.LOYAL_CUSTOMERS + " ORDER BY ranking_position",
            "customer_id",
        ),
        (
            "aux_loyal_categories",
            gold_sql.LOYAL_CATEGORIES + " ORDER BY ranking_position",
            "total_quantity",
        ),
        (
            "aux_recommendations",
            gold_sql.FEATURED_RECOMMENDATIONS + " ORDER BY rank",
            "recommended_product_id",
        ),
    ]:
        columns, rows = run_sql(clean_dir, sql)
        exported = [
            int(record[column]) for record in read_parts(output_dir / f"{name}.csv")
        ]
        assert exported == [row[columns.index(column)] for row in rows]


def test_validation_gate_logs_failures_and_publishes_nothing(
    spark, messy_dir, tmp_path, caplog
):
    validation.gold_validation_gate(spark, messy_dir, str(tmp_path))
    assert (
        "shop_orders.total equation" in caplog.text
        and "order_items.id key" in caplog.text
    )
    assert not list(tmp_path.iterdir())


def test_invalid_gold_layer_is_not_exported(spark, messy_dir, tmp_path):
    sources = dict(RetailTables(spark, messy_dir))
    sources["locations"] = sources["locations"].union(sources["locations"])
    with pytest.raises(
        DataQualityError, match=r"dim_location.location_id key.*fact_orders.total total"
    ):
        with gold_layer(spark, sources, FEATURED_PRODUCT) as layer:
            export_gold_layer(spark, layer, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.fixture(scope="module")
def layer(spark, messy_dir):
    with gold_layer(
        spark, RetailTables(spark, messy_dir), FEATURED_PRODUCT
    ) as built_layer:
        fact_files = [
            Path(urlparse(file).path)
            for file in built_layer.tables["fact_orders"].inputFiles()
        ]
        yield built_layer
    assert fact_files and not any(file.exists() for file in fact_files)


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {
        file.relative_to(folder): file.read_bytes()
        for file in folder.rglob("*")
        if file.is_file()
    }


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda df: df.filter("rank > 1"),
            "two exports of aux_recommendations differ; aux_recommendations lost",
        ),
        (
            lambda df: df.withColumn("similarity", lit("high")),
            r"aux_recommendations.similarity type text \(5\)",
        ),
    ],
    ids=["lost-row", "wrong-type"],
)
def test_corrupt_export_is_rejected_and_previous_export_is_preserved(
    spark, layer, built, tmp_path, monkeypatch, damage, complaint
):
    def export_with_corruption(df, path, sort_by=()):
        should_corrupt = path.startswith(str(tmp_path)) and path.endswith(
            "/aux_recommendations.csv"
        )
        export_csv(damage(df) if should_corrupt else df, path, sort_by)

    output_dir = shutil.copytree(built[0], tmp_path / "gold")
    monkeypatch.setattr(gold_export, "export_csv", export_with_corruption)
    with pytest.raises(DataQualityError, match=complaint):
        export_gold_layer(spark, layer, str(output_dir))
    assert read_folder_contents(output_dir) == read_folder_contents(built[0])


def test_release_requires_expected_metrics_and_archives_previous_export(
    spark, layer, built, tmp_path, caplog
):
    output_dir = shutil.copytree(built[0], tmp_path / "gold")
    metrics = {
        row[:2]: row.value
        for row in compute_release_metrics(layer.tables, layer.metrics).collect()
    }
    assert len(metrics) == 40
    assert all(
        metrics[entry.table_name, 0] == entry.row_count for entry in built[1].collect()
    )

    def run_release(deltas: dict) -> list[tuple]:
        rows = [
            (*key, value + deltas[key] if key in deltas else value)
            for key, value in metrics.items()
        ]
        comparison_df = release_gold_layer(
            spark, layer, table(spark, RELEASE_METRICS_SCHEMA, rows), str(output_dir)
        )
        return sorted(
            collect_rows(comparison_df.groupBy("passed", "published").count())
        )

    epsilon = Decimal("0.000001")
    assert run_release(
        {("paid_revenue", 0): epsilon, ("similarity", 1): 2 * epsilon}
    ) == [(False, False, 2), (True, False, 38)]
    assert "paid_revenue, similarity" in caplog.text and read_folder_contents(
        output_dir
    ) == read_folder_contents(built[0])
    assert run_release({("similarity", 1): epsilon}) == [(True, True, 40)]
    [archive_dir] = (output_dir / "_earlier").iterdir()
    assert read_folder_contents(archive_dir) == read_folder_contents(built[0])
    assert read_parts(output_dir / "fact_orders.csv") == read_parts(
        built[0] / "fact_orders.csv"
    )


def test_paid_line_checks_count_rows_dropped_or_duplicated_by_joins(spark):
    tables = create_source_tables(
        spark,
        shop_orders=[{"id": 1, "status": "paid"}, {"id": 2, "status": "draft"}],
        order_items=[
            {"order_id": 1 + (n > 3), "product_variant_id": n} for n in (1, 2, 2, 3, 4)
        ],
        product_variants=[{"id": n, "product_id": n} for n in (1, 2, 3)],
        products=[{"id": n, "category_id": n} for n in (1, 2, 3)],
        categories=[{"id": n} for n in (1, 2, 2)],
    )
    assert collect_rows(paid_line_checks(tables)[0], "violations") == [(3,)]


def test_quarantine_cascades_to_child_rows(spark):
    tables = {
        "orders": table(spark, "id int, total int", [(1, 5), (2, -5)]),
        "lines": table(spark, "id int, order_id int", [(10, 1), (11, 2), (12, None)]),
        "returns": table(
            spark, "id int, line_id int", [(20, 10), (21, 11), (22, None)]
        ),
    }
    foreign_keys = [
        ForeignKey("returns", "line_id", "lines", nullable=True),
        ForeignKey("lines", "order_id", "orders"),
    ]
    rules = {"orders": [checks.value_rule("total", low=0)]}
    flagged_tables = screening.flag_invalid_rows(
        spark, tables, dict.fromkeys(tables, "id"), foreign_keys, rules
    )
    quarantined = (screening.set_aside(df).collect() for df in flagged_tables.values())
    reasons = {row.id: row.set_aside_reason for rows in quarantined for row in rows}
    assert reasons == {
        2: "total fails the values check",
        11: "order_id is no valid row of orders",
        12: "order_id is null",
        21: "line_id is no valid row of lines",
    }


def test_missing_and_extra_exports_are_errors(spark, tmp_path):
    for name in ("a.csv", "stray.csv", "notes"):
        (tmp_path / name).mkdir()
    with pytest.raises(DataQualityError) as exc_info:
        export_audit.require_exports(spark, str(tmp_path), ["a", "b"])
    assert exc_info.value.failures == ("missing export b.csv", "extra export stray.csv")


def test_export_is_sorted_across_part_files_and_replaces_previous_export(
    spark, tmp_path
):
    export_dir = tmp_path / "numbers.csv"
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_csv(
            spark.range(500).selectExpr("id * 7919 % 500 AS n"), str(export_dir), ["n"]
        )
    assert len(list(export_dir.glob("part-*"))) > 1
    assert [int(record["n"]) for record in read_parts(export_dir)] == list(range(500))
    before = read_folder_contents(export_dir)
    export_csv(spark.range(1), f"{export_dir}/")
    assert read_parts(export_dir) == [{"id": "0"}]
    assert [
        read_folder_contents(archive_dir)
        for archive_dir in tmp_path.glob("_earlier/*/numbers.csv")
    ] == [before]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_dir = tmp_path / "numbers.csv"
    export_csv(spark.range(3), str(export_dir))
    before = read_folder_contents(export_dir)
    with pytest.raises(Exception, match="unreadable row"):
        export_csv(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('unreadable row')) AS id"
            ),
            str(export_dir),
        )
    assert (
        read_folder_contents(export_dir) == before
        and not (tmp_path / "_earlier").exists()
    )


def test_export_can_overwrite_its_own_source(spark, tmp_path):
    export_dir = tmp_path / "numbers.csv"
    export_csv(spark.range(3), str(export_dir))
    export_csv(
        read_export(spark, str(export_dir), ["id"]).filter("id != '1'"),
        str(export_dir),
        ["id"],
    )
    assert read_parts(export_dir) == [{"id": "0"}, {"id": "2"}]


def test_partial_publish_is_rolled_back(spark, tmp_path, monkeypatch):
    for folder, names in [("live", "ac"), ("draft", "abc")]:
        for name in names:
            files.write_text(spark, f"{tmp_path}/{folder}/{name}/rows", folder)
    before = read_folder_contents(tmp_path)
    original_publish = files.publish

    def fail_on_last_publish(spark, source, target):
        if source.endswith("/draft/c"):
            raise WriteRefused("no room")
        original_publish(spark, source, target)

    monkeypatch.setattr(files, "publish", fail_on_last_publish)
    with pytest.raises(WriteRefused, match="no room"):
        files.publish_staged_files(spark, f"{tmp_path}/draft", f"{tmp_path}/live")
    assert read_folder_contents(tmp_path) == before


@pytest.mark.parametrize("name", ["precious.txt", ".hidden"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(WriteRefused):
            export_csv(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "keep"


def test_read_export_validates_column_order(spark, tmp_path):
    export_csv(table(spark, "a int, b int", [(1, 2)]), str(tmp_path))
    assert collect_rows(read_export(spark, str(tmp_path), ["a", "b"])) == [("1", "2")]
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_export(spark, str(tmp_path), ["b", "a"]).collect()


def test_audit_detects_corrupt_export(spark):
    source_df = table(
        spark,
        "id int, note string, day date",
        [(1, "", "2024-01-01"), (2, " x", None), (3, "🦀", None)],
    )
    # Synthetic corruption: a missing row, an empty string replaced by null, and a date in a different format.
    exported_df = table(
        spark,
        "id string, note string, day string",
        [("1", None, "01/01/2024"), ("3", "🦀", None)],
    )
    comparison_df = export_audit.compare_columns(source_df, exported_df, "id")
    expected = [("day", 2, None, 1), ("id", 2, None, 1), ("note", 2, 1, 2)]
    assert (
        sorted(
            collect_rows(
                comparison_df, "column_name", "row_count", "char_count", "changed"
            )
        )
        == expected
    )
    with pytest.raises(DataQualityError, match=r"t.day format \(1\); t.day type \(1\)"):
        checks.enforce(
            checks.check_rows(
                exported_df, "t", export_audit.text_rules(source_df.schema)
            )
        )


def test_export_diff_detects_content_changes_and_ignores_order_and_partitioning(
    spark, tmp_path
):
    rows = [(1, "two\nlines"), (2, ""), (3, None), (3, None)]
    variants = {
        "reordered": rows[::-1],
        "one copy less": rows[:-1],
        "null_for_empty": [rows[0], (2, None), *rows[2:]],
        "edited_below": [(1, "two\nLines"), *rows[1:]],
        "emptied": [],
    }
    tables = {
        name: table(spark, "id int, note string", variant_rows)
        for name, variant_rows in variants.items()
    }
    baseline_dir = f"{tmp_path}/first"
    variant_dir = f"{tmp_path}/second"
    for name, variant_df in tables.items():
        export_csv(
            table(spark, "id int, note string", rows),
            export_audit.export_path(baseline_dir, name),
        )
        export_csv(
            variant_df.repartition(3), export_audit.export_path(variant_dir, name)
        )
    assert (
        export_audit.differing_exports(spark, baseline_dir, variant_dir, tables)
        == list(variants)[1:]
    )


def test_bitmap_and_count_checks_agree_on_primary_and_foreign_key_failures(spark):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    child_rows = [(n, n, n, n) for n in ids] + [
        (63, 1, None, None),
        (63, 1, 0, 0),
        (None, -2, 0, 0),
        (5, 127, 0, 0),
    ]
    tables = {
        "parents": table(spark, "id long", [(n,) for n in ids]),
        "children": table(
            spark, "id long, unknown long, required long, optional long", child_rows
        ),
    }
    foreign_keys = [
        ForeignKey("children", name, "parents", name == "optional")
        for name in tables["children"].columns[1:]
    ]
    frequencies = KeyFrequencies(tables, dict.fromkeys(tables, "id"), foreign_keys)
    assert collect_rows(frequencies.bitmap_checks().drop("violations")) == collect_rows(
        frequencies.checks().drop("violations")
    )
    assert collect_rows(frequencies.bitmap_checks(), "violations") == [
        (0,),
        (3,),
        (3,),
        (1,),
        (0,),
    ]
