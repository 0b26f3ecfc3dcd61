"""Tests that exports read back only by Spark are compressed and match the uncompressed content."""

from pathlib import Path
from urllib.parse import urlparse

from tallyard.operators.modeling import gold_export
from tallyard.operators.quality.export_audit import differing_exports, export_path
from tallyard.plans import gold
from tallyard.sources.csv_export import (
    export_compressed_csv,
    export_csv,
    export_size,
    read_export,
)
from tests.support import assert_same_rows, table


def test_compressed_export_matches_plain_export(spark, tmp_path):
    df = table(
        spark,
        "id int, note string",
        [(1, "two\nlines"), (2, ""), (3, None), (4, ' "🦀"')] * 50,
    )
    export_dirs = [f"{tmp_path}/plain", f"{tmp_path}/packed"]
    plain_path, compressed_path = (
        export_path(export_dir, "notes") for export_dir in export_dirs
    )
    export_csv(df, plain_path)
    export_compressed_csv(df.limit(199), compressed_path)
    assert differing_exports(spark, *export_dirs, {"notes": df}) == ["notes"]
    export_compressed_csv(df, compressed_path)
    assert differing_exports(spark, *export_dirs, {"notes": df}) == []
    assert_same_rows(
        *(
            read_export(spark, path, df.columns).collect()
            for path in (plain_path, compressed_path)
        )
    )
    assert export_size(spark, compressed_path) < export_size(spark, plain_path) / 2


def test_gold_layer_is_compared_with_compressed_second_export(
    spark, messy_dir, tmp_path, monkeypatch
):
    suffixes = []

    def differing_exports_spy(spark, first_dir, second_dir, tables):
        for export_dir in (first_dir, second_dir):
            suffixes.append(
                {
                    part.suffix
                    for part in Path(urlparse(export_dir).path).rglob("part-*")
                }
            )
        return differing_exports(spark, first_dir, second_dir, tables)

    monkeypatch.setattr(gold_export, "differing_exports", differing_exports_spy)
    gold.gold_layer_build(spark, messy_dir, str(tmp_path))
    assert suffixes == [{".csv"}, {".gz"}]
