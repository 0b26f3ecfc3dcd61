"""Tests for the command-line interface."""

from pathlib import Path

from tallyard import cli


def test_job_parameters_become_options(spark, small_dir, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "elite_customers",
                small_dir,
                "--k",
                "3",
                "--min-categories",
                "2",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3
    assert "average_ticket" in capsys.readouterr().out


def test_incremental_loads_run_from_cli(spark, messy_dir, tmp_path):
    calendar_path = str(tmp_path / "calendar")
    facts_path = str(tmp_path / "facts")
    assert cli.main(["extend_calendar", calendar_path, "--last-day", "2019-01-31"]) == 0
    assert spark.read.parquet(calendar_path).count() == 31
    assert [
        cli.main(["load_new_orders", messy_dir, facts_path, batch_id])
        for batch_id in ("1", "2")
    ] == [0, 0]
    assert spark.read.parquet(facts_path).groupBy("load_batch").count().collect() == [
        (1, 702)
    ]


def test_every_job_is_listed_in_the_readme():
    readme = (Path(cli.__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
    assert set(cli.FAILURE_CONDITIONS) <= set(cli.discover_jobs())
