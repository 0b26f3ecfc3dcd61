"""Streams give the batch result whatever the arrival order, across restarts and after a crash."""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tallyard.plans import gold_sql, streams, streams_sql
from tallyard.streaming import keyed_log, orders, running_totals
from tallyard.streaming.job import read_table_stream
from tallyard.streaming.keyed_log import KeyedLog
from tests import messy_shop
from tests.support import (
    assert_matches_sql,
    physical_plan,
    collect_rows,
    create_source_tables,
    table,
)

NUM_DELIVERIES = 3

# Each job with the SQL of its final table and the tables that arrive bit by bit.
STREAMS = {
    streams.stream_fact_orders: (gold_sql.FACT_ORDERS, ["shop_orders"]),
    streams.stream_daily_sales: (streams_sql.DAILY_SALES_BY_CHANNEL, ["shop_orders"]),
    streams.stream_customer_ticket: (streams_sql.CUSTOMER_TICKET, ["shop_orders"]),
    streams.stream_order_alerts: (streams_sql.ORDER_ALERTS, ["shop_orders"]),
    streams.stream_monthly_demand: (
        streams_sql.MONTHLY_LINES_AND_UNITS,
        ["shop_orders", "order_items"],
    ),
    streams.stream_product_similarity: (
        streams_sql.PRODUCTS_SHARING_A_BUYER,
        ["order_items"],
    ),
}


def simulate_crash_before_last_commit(state_dir: Path) -> None:
    """Leave the state as if the job had died after writing its output, so that the batch is repeated."""
    commits = state_dir / "checkpoint" / "commits"
    last = max(int(commit.name) for commit in commits.glob("[0-9]*"))
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_deliveries_with_restarts_give_the_batch_result(
    spark, messy_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(keyed_log, "MERGE_EVERY", 2)
    sql, arriving = STREAMS[job]
    tables = messy_shop.generate_tables()
    data_dir = tmp_path / "data"
    state_dir = tmp_path / "state"
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        random.Random(4).shuffle(rows)

    def deliver(name: str, part: int, rows: messy_shop.Rows) -> None:
        pq.write_table(
            messy_shop.to_arrow(name, rows),
            data_dir / f"{name}.parquet" / f"{part}.parquet",
        )

    for name in tables.keys() - arriving:
        deliver(name, 0, tables[name])
    if job is streams.stream_order_alerts:
        history = spark.read.parquet(f"{messy_dir}/shop_orders.parquet").filter(
            "placed_at < '2026-01-01'"
        )
        orders.load_or_compute_fences(history, str(state_dir))

    for delivery in range(NUM_DELIVERIES):
        for name in arriving:
            deliver(name, delivery, tables[name][delivery::NUM_DELIVERIES])
        result = job(spark, str(data_dir), str(state_dir))
        if delivery == 1:
            simulate_crash_before_last_commit(state_dir)
    assert_matches_sql(result, messy_dir, sql)


def test_a_running_stream_works_off_a_backlog_in_bounded_batches(spark, tmp_path):
    source = tmp_path / "shop_orders.parquet"
    source.mkdir()
    for part, ids in enumerate([[1, 2], [2, 3], [1]]):
        rows = [
            {
                "id": order_id,
                "customer_id": 7,
                "status": "paid",
                "total": Decimal(order_id),
            }
            for order_id in ids
        ]
        pq.write_table(
            messy_shop.to_arrow("shop_orders", rows), source / f"{part}.parquet"
        )
    job = orders.customer_ticket(
        read_table_stream(spark, str(tmp_path), "shop_orders", max_bytes=1),
        str(tmp_path / "state"),
    )
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
        assert collect_rows(job.result()) == [(7, 3, 6, 2, None)]
    finally:
        query.stop()


def test_running_totals_survive_full_batches_and_repeats(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running_totals, "FULL_BATCH_EVERY", 2)
    schema = "key int, n bigint, newest int"
    totals = running_totals.RunningTotals(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"], latest=["newest"]
    )
    assert totals.read().isEmpty()
    for batch_id in (0, 1, 2, 2, 3, 3, 4, 5):
        totals.add(
            table(spark, schema, [(batch_id % 2, 10**batch_id, -batch_id)]), batch_id
        )
    assert sorted(collect_rows(totals.read())) == [(0, 10_101, 0), (1, 101_010, -1)]


def test_a_small_batch_with_a_late_row_reads_little_of_the_log(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_log, "MERGE_EVERY", 3)
    log = KeyedLog(spark, str(tmp_path), spark.range(0).schema, "id")
    for batch_id in (*range(9), 8, 9, 10, 11):
        assert (
            log.add(
                spark.range(batch_id * 1000, batch_id * 1000 + 1000), batch_id
            ).count()
            == 1000
        )
    assert log.earlier(12, around=spark.range(12_000)).count() == 12_000

    needed = log.earlier(
        12, around=table(spark, "id bigint", [(7,), (11_990,), (11_991,), (None,)])
    )
    assert sorted(collect_rows(needed)) == [(7,), (11_990,), (11_991,)]
    assert {Path(file).parent.name for file in needed.inputFiles()} == {
        "_batch=8",
        "_batch=11",
    }
    assert "And(GreaterThanOrEqual(id,7),LessThanOrEqual(id,7))" in physical_plan(
        needed, "formatted"
    )


def test_alert_fences_stay_fixed_across_restarts(spark, tmp_path):
    def fences(*totals: int):
        past = create_source_tables(
            spark,
            shop_orders=[
                {"id": index, "total": total} for index, total in enumerate(totals)
            ],
        )
        return orders.load_or_compute_fences(past["shop_orders"], str(tmp_path))

    first = fences(1, 2, 3, 10)
    assert first.upper_fence == 9.25
    assert fences(500, 600) == first
