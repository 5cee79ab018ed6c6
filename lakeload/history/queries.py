"""Predefined history queries over the versioned customer table in the archive at ``data_dir``."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count, total_amount
from lakeload.history import inspection, snapshots
from lakeload.history.as_of import join_as_of
from lakeload.history.replica import Replica
from lakeload.history.versioned import VersionedTable, read_latest
from lakeload.jobs.upserts import get_deleted_customer_ids
from lakeload.operators.cleaning import add_load_date, cast_columns
from lakeload.runtime.frames import union_all
from lakeload.runtime.scratch import store
from lakeload.runtime.threads import run_concurrently
from lakeload.schemas import CUSTOMER, MONEY
from lakeload.sources.archive import Archive, landing_day
from lakeload.tables import catalog
from lakeload.tables.definitions import Table
from lakeload.tables.erasure import erase_keys
from lakeload.tables.writer import load
from lakeload.workspace import Workspace


def snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of the table."""
    return snapshots.snapshot(*_read_rows_and_commits(spark, data_dir))


def snapshot_at_version(
    spark: SparkSession, data_dir: str, version: int = 18
) -> DataFrame:
    """Return the table snapshot as of ``version``."""
    return snapshots.snapshot(*_read_rows_and_commits(spark, data_dir), version)


def snapshot_at_time(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2026, 2, 24)
) -> DataFrame:
    """Return the table snapshot as of the timestamp ``moment``."""
    return snapshots.snapshot_at_time(*_read_rows_and_commits(spark, data_dir), moment)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load with its rows written, rows removed and resulting table row count."""
    return snapshots.build_load_history(*_read_rows_and_commits(spark, data_dir))


def snapshot_changes(
    spark: SparkSession, data_dir: str, old: int = 9, new: int = 22
) -> DataFrame:
    """Return the net customer inserts and deletes between versions ``old`` and ``new``."""
    return snapshots.diff_snapshots(
        *_read_rows_and_commits(spark, data_dir), old, new, list(CUSTOMER)
    )


def orders_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order row with the customer's balance and city as of its landing time."""
    orders = Archive(spark, data_dir).feed("order_feed")
    events = orders.select("order_id", "customer_id", "landed_at")
    rows, commits = _read_rows_and_commits(spark, data_dir)
    joined = join_as_of(
        events, "landed_at", rows, commits, "customer_id", ["amount", "city"]
    )
    return joined.withColumnsRenamed(
        {"load_version": "customer_version", "amount": "balance"}
    )


def sync_from_change_feed(
    spark: SparkSession, data_dir: str, first_stop: int = 14
) -> DataFrame:
    """Sync a new replica to version ``first_stop``, then fully, and report changes per version."""
    rows, commits = _read_rows_and_commits(spark, data_dir)
    table = Workspace(spark, "sync_from_change_feed").database.table("customer_copy")
    replica = Replica(spark, table, list(CUSTOMER))
    replica.sync(rows, commits, through=first_stop, run=1)
    replica.sync(rows, commits, run=2)
    replica.verify(rows, commits)
    return replica.report(commits)


def read_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the table and its commit log, then read the latest snapshot by path."""
    table = Workspace(spark, "read_delta").database.table("customers")
    _create_working_copy(spark, data_dir, table)
    return read_latest(spark, table.location, {**CUSTOMER, "load_dt": "date"})


def restore_version(spark: SparkSession, data_dir: str, version: int = 16) -> DataFrame:
    """Restore a copy of the table to ``version`` and return the resulting snapshot."""
    working_copy = _create_working_copy(
        spark, data_dir, Workspace(spark, "restore").database.table("customers")
    )
    working_copy.restore(version)
    return working_copy.snapshot().select("load_version", *CUSTOMER, "load_dt")


def expire_versions(spark: SparkSession, data_dir: str, hours: int = 168) -> DataFrame:
    """Apply a retention period of ``hours`` to a table copy and report each version's status."""
    table = Workspace(spark, "expire_versions").database.managed_table("customers")
    working_copy = _create_working_copy(spark, data_dir, table)
    plan = working_copy.expire(timedelta(hours=hours)).withColumnRenamed(
        "row_count", "rows_before"
    )
    remaining_counts = working_copy.rows.groupBy("load_version").agg(
        row_count("rows_after")
    )
    return plan.join(remaining_counts, "load_version", "left").fillna(0, "rows_after")


def inspect_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a versioned and a plain table by version after dropping their catalog entries."""
    database = Workspace(spark, "inspect_warehouse").database
    parquet_df = Archive(spark, data_dir).feed("parquet_feed")
    run_concurrently(
        spark,
        lambda: _create_working_copy(
            spark, data_dir, database.table("customer_versions")
        ),
        lambda: load(parquet_df, database.table("customer_parquet")),
    )
    for name in catalog.list_tables(spark, database):
        catalog.drop_table(spark, database.table(name))
    summary = inspection.summarize_tables(spark, database, "customer_id")
    return summary.withColumnRenamed("distinct_keys", "distinct_customers")


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers from copies of the customer history and orders.

    Returns the erased and remaining row counts and the remaining total amount per partition.
    """
    archive = Archive(spark, data_dir)
    database = Workspace(spark, "erase_customers").database
    customers = database.table("customers", partition_by=["load_version"])
    orders = database.table("orders", partition_by=["load_dt"])
    typed_orders = cast_columns(archive.feed("order_feed"), {"amount": MONEY})
    deleted_ids, *_ = run_concurrently(
        spark,
        lambda: store(get_deleted_customer_ids(archive.feed("customer_updates"))),
        lambda: _create_working_copy(spark, data_dir, customers),
        lambda: load(add_load_date(typed_orders, landing_day()), orders),
    )

    def erase_and_report(table: Table) -> DataFrame:
        (partition_col,), erased_counts = table.partition_by, erase_keys(
            deleted_ids, table
        )
        remaining_totals = (
            catalog.read_table(spark, table)
            .groupBy(partition_col)
            .agg(row_count(), total_amount())
        )
        return erased_counts.join(remaining_totals, partition_col, "left").select(
            F.lit(table.name).alias("table_name"),
            F.col(partition_col).cast("string").alias("partition_value"),
            "rows_erased",
            F.coalesce("row_count", F.lit(0)).alias("rows_left"),
            "total_amount",
        )

    return union_all(
        run_concurrently(
            spark,
            partial(erase_and_report, customers),
            partial(erase_and_report, orders),
        )
    )


def _read_rows_and_commits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, data_dir)
    return archive.feed("customer_loads"), archive.feed("load_audit")


def _create_working_copy(
    spark: SparkSession, data_dir: str, table: Table
) -> VersionedTable:
    working_copy = VersionedTable(spark, table)
    working_copy.adopt(*_read_rows_and_commits(spark, data_dir))
    return working_copy
