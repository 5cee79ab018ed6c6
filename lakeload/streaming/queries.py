"""Predefined queries that replay the feed archive in ``data_dir`` through the streaming loads.

Each replay writes the rows that landed before ``cutoff`` and runs its stream until they are
loaded, then writes the remaining rows and restarts the stream from its checkpoint.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeload.jobs.upserts import read_current_customers, get_merge_target
from lakeload.jobs.warehouse import CONSOLIDATED_TABLE, ORDER_TABLE
from lakeload.runtime.threads import run_concurrently
from lakeload.sources.archive import CUTOFF, FEEDS, Archive, split_at
from lakeload.sources.source import Source
from lakeload.streaming import loads
from lakeload.streaming.runner import Schedule, read_stream
from lakeload.tables.catalog import read_table
from lakeload.tables.merge import ROW_DIGEST
from lakeload.workspace import Workspace


class _ReplayWorkspace:
    """A workspace that replays archived feeds into landing directories in two phases."""

    def __init__(self, spark: SparkSession, data_dir: str, cutoff: date) -> None:
        self._archive = Archive(spark, data_dir)
        self._workspace = Workspace(spark, "stream")
        self._cutoff = cutoff
        self.database = self._workspace.database
        self.schedule = Schedule(self._workspace.folder("progress"))

    def waves(self, *feeds: str) -> Iterator[list[DataFrame]]:
        """For each phase, write its rows to the landing directories and yield one stream per feed."""
        spark = self._archive.spark
        sources = [
            Source(
                feed, "parquet", self._workspace.folder("landing", feed), FEEDS[feed]
            )
            for feed in feeds
        ]
        for phase_dfs in zip(
            *(split_at(self._archive.feed(feed), self._cutoff) for feed in feeds)
        ):
            write_tasks = (
                partial(df.write.parquet, source.path, mode="append")
                for df, source in zip(phase_dfs, sources)
            )
            run_concurrently(spark, *write_tasks)
            yield [
                read_stream(spark, source, self.schedule.batch_bytes)
                for source in sources
            ]


def stream_consolidate_sources(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Stream the CSV and JSON customer feeds into one table, loading each record exactly once."""
    replay = _ReplayWorkspace(spark, data_dir, cutoff)
    table = replay.database.table(CONSOLIDATED_TABLE, partition_by=["load_dt"])
    for csv_lines, json_lines in replay.waves("csv_feed", "json_feed"):
        loads.consolidate_customers(csv_lines, json_lines, table, replay.schedule)
    return read_table(spark, table)


def stream_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Stream the order feed into the fact table, recording the run that loaded each row."""
    replay = _ReplayWorkspace(spark, data_dir, cutoff)
    table = replay.database.table(ORDER_TABLE, partition_by=["load_dt"])
    for run, (orders,) in enumerate(replay.waves("order_feed"), 1):
        loads.append_orders(orders, table, replay.schedule, run)
    return read_table(spark, table)


def stream_drop_redelivered(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Stream the order feed into a table, dropping duplicate and redelivered rows."""
    replay = _ReplayWorkspace(spark, data_dir, cutoff)
    table = replay.database.table("order_deliveries")
    for (orders,) in replay.waves("order_feed"):
        loads.drop_redelivered(orders, table, replay.schedule)
    return read_table(spark, table).drop(ROW_DIGEST, "updated_on")


def stream_upsert_customers(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Upsert the streamed change log into an empty table and return the current customers."""
    replay = _ReplayWorkspace(spark, data_dir, cutoff)
    table = get_merge_target(replay.database, "customers")
    for (changes,) in replay.waves("customer_updates"):
        loads.upsert_customers(changes, table, replay.schedule)
    return read_current_customers(spark, table)


def stream_hourly_metrics(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Stream the order feed and return hourly counts of rows, late rows and invalid amounts."""
    replay = _ReplayWorkspace(spark, data_dir, cutoff)
    table = replay.database.table("hourly_metrics")
    for (orders,) in replay.waves("order_feed"):
        loads.track_hourly_metrics(orders, table, replay.schedule)
    return read_table(spark, table).drop("month")
