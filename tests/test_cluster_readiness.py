"""Tests for the requirements of running jobs on a cluster rather than in local mode."""

import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tallyard.errors import ConfigurationError
from tallyard.functions import arrow_steps
from tallyard.plans import forecasting, profiling
from tallyard.session import map_concurrently
from tallyard.sources.database import open_database
from tallyard.sources.scratch import materialize, scratch_path
from tests.support import physical_plan

UNCONFIGURED_CLUSTER = SimpleNamespace(
    conf=SimpleNamespace(get=lambda name, default: default, getAll={}),
    sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert {
        f"{checkpoint_dir}/" in path
        for path in materialize(spark.range(10)).inputFiles()
    } == {True}


def test_cluster_never_falls_back_to_local_directory_or_database():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch_path(UNCONFIGURED_CLUSTER, "table")
    with pytest.raises(ConfigurationError, match="jdbc.url"), open_database(
        UNCONFIGURED_CLUSTER
    ):
        pass


def test_arrow_steps_unpickle_without_importing_package(tmp_path):
    payload = cloudpickle.dumps(
        [
            arrow_steps.add_up_tiles,
            arrow_steps.local_leaders,
            arrow_steps.without_copies,
        ]
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'tallyard' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_concurrent_actions_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert map_concurrently(
            spark, sc.getLocalProperty, ["spark.scheduler.pool"]
        ) == ["nightly"]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    demand_plan = physical_plan(
        forecasting.monthly_demand(spark, small_dir), "formatted"
    )
    assert (
        "In(status, [confirmed,paid])" in demand_plan
        and "LessThan(placed_at,2026-04-01T00:00)" in demand_plan
    )
    assert "description" not in demand_plan and "line_total" not in demand_plan
    outliers_plan = physical_plan(
        profiling.order_total_outliers(spark, small_dir), "formatted"
    )
    assert re.search(
        r"PushedFilters: \[Or\(LessThan\w*\(total,.*GreaterThan\w*\(total,",
        outliers_plan,
    )
