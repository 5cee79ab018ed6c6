"""Tests for streaming loads across restarts, replayed batches and late-arriving data."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from lakeload import Source, load
from lakeload.jobs.upserts import read_current_customers, get_merge_target
from lakeload.schemas import CUSTOMER_CHANGE, FILE_LINE, RAW_ORDER
from lakeload.streaming import loads
from lakeload.streaming.runner import Schedule, read_stream
from lakeload.tables.catalog import read_table
from tests.support import to_multiset, list_data_files, make_df

# This hour falls in New York's DST gap, which must not affect timezone-naive timestamps.
HOUR = datetime(2026, 3, 8, 2)
MUCH_LATER = HOUR + timedelta(days=400)


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes one file per row and streams one file per micro-batch."""

    def write_and_stream(schema, rows, feed="feed"):
        feed_dir = str(tmp_path / feed)
        make_df(spark, schema, rows).write.option("maxRecordsPerFile", 1).parquet(
            feed_dir, "append"
        )
        return read_stream(
            spark, Source(feed, "parquet", feed_dir, schema), batch_bytes=1
        )

    return write_and_stream


def delete_last_commit(schedule):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(schedule.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def order(order_id, landed_at=HOUR, **overrides):
    return {
        "order_id": order_id,
        "updated_at": HOUR,
        "landed_at": landed_at,
        **overrides,
    }


def test_orders_are_appended_exactly_once(spark, database, schedule, deliver):
    table = database.table("orders", partition_by=["load_dt"])
    loads.append_orders(
        deliver(RAW_ORDER, [order(1), order(1)]), table, schedule, run=1
    )
    delete_last_commit(schedule)
    loads.append_orders(
        deliver(RAW_ORDER, [order(None, MUCH_LATER)]), table, schedule, run=2
    )
    loads.append_orders(deliver(RAW_ORDER, []), table, schedule, run=3)
    assert to_multiset(read_table(spark, table)["order_id", "loaded_in_run"]) == {
        (1, 1): 2,
        (None, 2): 1,
    }


def test_mixed_date_batch_writes_one_file_per_partition(
    spark, database, tmp_path, schedule
):
    rows = [
        order(order_id, HOUR + timedelta(days=order_id % 5)) for order_id in range(160)
    ]
    source = Source("feed", "parquet", str(tmp_path / "feed"), RAW_ORDER)
    make_df(spark, RAW_ORDER, rows).repartition(16).write.parquet(source.path)
    table = database.table("orders", partition_by=["load_dt"])
    loads.append_orders(read_stream(spark, source), table, schedule, run=1)
    assert len(list_data_files(table.location)) == 5


def test_large_partition_is_split_across_tasks(
    spark, configure, database, tmp_path, schedule
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    source = Source("feed", "parquet", str(tmp_path / "feed"), RAW_ORDER)
    spark.range(90_000, numPartitions=8).toDF("order_id").write.parquet(source.path)
    table = database.table("orders", partition_by=["load_dt"])
    loads.append_orders(read_stream(spark, source), table, schedule, run=1)
    assert len(list_data_files(table.location)) > 3


def test_ingests_file_with_old_modification_time(
    spark, database, tmp_path, schedule, deliver
):
    table = database.table("orders")
    loads.append_orders(deliver(RAW_ORDER, [order(1)]), table, schedule, run=1)
    existing_files = set((tmp_path / "feed").iterdir())
    stream_df = deliver(RAW_ORDER, [order(2)])
    for path in set((tmp_path / "feed").iterdir()) - existing_files:
        os.utime(path, (1e9, 1e9))
    loads.append_orders(stream_df, table, schedule, run=2)
    assert read_table(spark, table).count() == 2


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, database, schedule, deliver
):
    table = database.table("orders")
    interval_schedule = replace(schedule, every="0 seconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            loads.append_orders,
            deliver(RAW_ORDER, [order(1)]),
            table,
            interval_schedule,
            1,
        )
        while not (future.done() or Path(schedule.checkpoint, "commits", "0").exists()):
            time.sleep(0.05)
        for query in spark.streams.active:
            try:
                deliver(RAW_ORDER, [order(2)])
                query.processAllAvailable()
            finally:
                query.stop()
        future.result()
    assert read_table(spark, table).count() == 2


def test_rejects_batch_load_into_streaming_sink(spark, database, schedule, deliver):
    table = database.table("orders")
    loads.append_orders(deliver(RAW_ORDER, [order(1)]), table, schedule, run=1)
    with pytest.raises(ValueError, match="stream"):
        load(read_table(spark, table), table, "append")


def test_consolidates_csv_and_json_customer_feeds(spark, database, schedule, deliver):
    def make_lines(*texts):
        return [
            {"line_no": n, "line_text": text, "landed_at": HOUR}
            for n, text in enumerate(texts, 1)
        ]

    table = database.table("customers", partition_by=["load_dt"])
    csv_df = deliver(FILE_LINE, make_lines("customer_id", "007", " "), "csv")
    json_df = deliver(FILE_LINE, make_lines('{"customer_id": 8}', "{"), "json")
    loads.consolidate_customers(csv_df, json_df, table, schedule)
    assert to_multiset(
        read_table(spark, table)["customer_id", "source_system", "load_dt"]
    ) == to_multiset(
        (*row, HOUR.date()) for row in [(7, "csv"), (8, "json"), (None, "json")]
    )


def test_drops_late_duplicates_and_keeps_corrections(
    spark, database, schedule, deliver
):
    table = database.table("orders")
    undated_order = order(None, updated_at=None)
    loads.drop_redelivered(
        deliver(RAW_ORDER, [order(1), undated_order]), table, schedule
    )
    delete_last_commit(schedule)
    second_delivery = [order(1, MUCH_LATER), order(1, name=""), undated_order]
    loads.drop_redelivered(deliver(RAW_ORDER, second_delivery), table, schedule)
    assert to_multiset(read_table(spark, table)["order_id", "name"]) == to_multiset(
        [(1, None), (1, ""), (None, None)]
    )


def test_upsert_restores_deleted_customer_only_on_newer_change(
    spark, database, schedule, deliver
):
    def make_change(customer_id, change_type, offset_hours):
        return {
            "customer_id": customer_id,
            "change_type": change_type,
            "changed_at": HOUR + timedelta(hours=offset_hours),
        }

    table = get_merge_target(database, "customers")
    deletes = [make_change(1, "delete", 5), make_change(2, "delete", 5)]
    loads.upsert_customers(deliver(CUSTOMER_CHANGE, deletes), table, schedule)
    assert read_current_customers(spark, table).count() == 0
    delete_last_commit(schedule)
    updates = [make_change(1, "update", 4), make_change(2, "update", 6)]
    loads.upsert_customers(deliver(CUSTOMER_CHANGE, updates), table, schedule)
    assert to_multiset(
        read_current_customers(spark, table)[["customer_id"]]
    ) == to_multiset([(2,)])


def test_hourly_metrics_count_late_rows_once(
    spark, configure, database, schedule, deliver
):
    configure("spark.sql.session.timeZone", "America/New_York")
    table = database.table("metrics")
    late_cutoff = HOUR + timedelta(hours=1)
    initial_rows = [
        order(1, late_cutoff, amount="1.50"),
        order(2, MUCH_LATER, updated_at=MUCH_LATER),
    ]
    loads.track_hourly_metrics(deliver(RAW_ORDER, initial_rows), table, schedule)
    delete_last_commit(schedule)
    late_rows = [
        order(3, late_cutoff + timedelta(microseconds=1), amount=""),
        order(4, updated_at=None),
    ]
    loads.track_hourly_metrics(deliver(RAW_ORDER, late_rows), table, schedule)
    assert to_multiset(read_table(spark, table).drop("month")) == to_multiset(
        [(HOUR, 2, 1, 1, 1.5), (MUCH_LATER, 1, 0, 0, None)]
    )
