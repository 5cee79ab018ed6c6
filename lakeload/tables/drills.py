"""Smoke tests of the operations that overwrite or delete data, for validating a new deployment.

File systems and catalogs differ most in these operations. Each drill runs one of them in an
isolated workspace, using the feed archive in ``data_dir``, and returns the resulting state. Drills
that need two batches split the rows by arrival time at the archive's cutoff.
"""

import logging
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count, total_amount
from lakeload.operators.cleaning import add_load_date, cast_columns
from lakeload.runtime import storage
from lakeload.runtime.frames import create_local_df, union_all
from lakeload.runtime.threads import run_concurrently
from lakeload.schemas import MONEY, ORDER_TYPES
from lakeload.sources.archive import CUTOFF, FEEDS, Archive, landing_day, split_at
from lakeload.tables import catalog, partitions
from lakeload.tables.catalog import read_table
from lakeload.tables.definitions import Table
from lakeload.tables.writer import WRITE_MODES, TableExistsError, load
from lakeload.workspace import Workspace

log = logging.getLogger(__name__)


def load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a partitioned table of raw orders with a later batch of different column types."""
    orders_df = add_load_date(
        Archive(spark, data_dir).feed("order_feed"), landing_day()
    )
    early_df, late_df = split_at(orders_df, CUTOFF)
    table = Workspace(spark, "load_overwrite").database.table(
        "orders", partition_by=["load_dt"]
    )
    load(early_df, table, "overwrite")
    load(cast_columns(late_df, ORDER_TYPES), table, "OVERWRITE")
    return read_table(spark, table)


def load_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two bulk feed batches in 'ignore' mode and return the table, which has only the first."""
    table = Workspace(spark, "load_ignore").database.table("customer_bulk")
    for batch_df in split_at(
        Archive(spark, data_dir).feed("bulk_feed"), CUTOFF, "delivered_on"
    ):
        load(batch_df, table, "ignore")
    return read_table(spark, table)


def load_error_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt two loads in 'error' mode and report the state of the table after each."""
    table = Workspace(spark, "load_error_if_exists").database.table("orders")
    attempts = []
    for attempt, batch_df in enumerate(
        split_at(_orders_with_amounts(spark, data_dir), CUTOFF), 1
    ):
        outcome = _try_load(batch_df, table, "error")
        totals_df = read_table(spark, table).agg(row_count(), total_amount())
        batch_count, table_totals = run_concurrently(
            spark, batch_df.count, totals_df.first
        )
        attempts.append((attempt, outcome, batch_count, *table_totals))
    columns_ddl = "attempt int, outcome string, batch_rows bigint, table_rows bigint"
    return create_local_df(
        spark, attempts, f"{columns_ddl}, total_amount decimal(28,2)"
    )


def load_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each write mode against a location that has data files but no catalog entry."""
    early_df, late_df = split_at(_orders_with_amounts(spark, data_dir), CUTOFF)
    workspace = Workspace(spark, "load_external")

    def load_over_existing_files(mode: str) -> DataFrame:
        table = Table(
            workspace.database, f"orders_{mode}", workspace.folder("elsewhere", mode)
        )
        load(early_df, table)
        catalog.drop_table(spark, table)
        outcome = F.lit(_try_load(late_df, table, mode)).alias("outcome")
        stored_df = spark.read.schema(early_df.schema).parquet(table.location)
        return stored_df.agg(
            F.lit(mode).alias("write_mode"), outcome, row_count(), total_amount()
        )

    tasks = (partial(load_over_existing_files, mode) for mode in WRITE_MODES)
    return union_all(run_concurrently(spark, *tasks))


def load_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders partitioned by month and load date, and return the totals per partition.

    A load with a missing partition column is attempted first and should be rejected.
    """
    orders_df = Archive(spark, data_dir).orders()
    with_month_df = orders_df.withColumn("order_month", F.trunc("order_date", "month"))
    database = Workspace(spark, "load_partitioned").database
    partition_columns = ["order_month", "load_dt"]
    try:
        load(with_month_df, database.table("orders", partition_by=["region"]))
    except ValueError as error:
        log.warning("%s", error)
    # The 'error' mode fails if the rejected load left anything behind.
    table = database.table("orders", partition_by=partition_columns)
    load(with_month_df, table, "error")
    return (
        read_table(spark, table)
        .groupBy(*partition_columns)
        .agg(row_count(), total_amount())
    )


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two batches directly to storage and report the partitions discovered after each."""
    table = Workspace(spark, "recover").database.table(
        "customer_loads", partition_by=["load_dt"]
    )
    batches = split_at(
        Archive(spark, data_dir).feed("customer_loads"), CUTOFF, "load_dt"
    )
    discovery_rounds = {}
    for round_number, batch_df in enumerate(batches, 1):
        batch_df.hint("rebalance", "load_dt").write.parquet(
            table.location, "append", "load_dt"
        )
        if catalog.table_exists(spark, table):
            catalog.recover_partitions(spark, table)
        else:
            catalog.declare_table(spark, table, FEEDS["customer_loads"])
        for partition in partitions.list_partitions(spark, table):
            discovery_rounds.setdefault(
                date.fromisoformat(partition["load_dt"]), round_number
            )
    totals_df = (
        read_table(spark, table).groupBy("load_dt").agg(row_count(), total_amount())
    )
    partitions_df = create_local_df(
        spark, discovery_rounds.items(), "load_dt date, found_in_round int"
    )
    return partitions_df.join(totals_df, "load_dt", "left")


def truncate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, truncate and reload a managed, an external and a partitioned table."""
    orders_df = add_load_date(
        Archive(spark, data_dir).feed("order_feed"), landing_day()
    )
    early_df, late_df = split_at(orders_df, CUTOFF)
    database = Workspace(spark, "truncate_table").database

    def truncate_and_reload(table: Table) -> tuple:
        load(early_df, table)
        rows_before = read_table(spark, table).count()
        partitions.truncate_table(spark, table)
        truncated_df = read_table(spark, table)
        truncated_shape = (truncated_df.count(), len(truncated_df.columns))
        load(late_df, table, "append")
        return (
            table.name,
            rows_before,
            *truncated_shape,
            read_table(spark, table).count(),
        )

    tables = (
        database.managed_table("managed"),
        database.table("external"),
        database.table("partitioned", partition_by=["load_dt"]),
    )
    return create_local_df(
        spark,
        run_concurrently(
            spark, *(partial(truncate_and_reload, table) for table in tables)
        ),
        "table_kind string, rows_before bigint, rows_emptied bigint, columns_emptied int, "
        "rows_reloaded bigint",
    )


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop external, managed and nonexistent tables, and report the rows left on storage."""
    customers_df = Archive(spark, data_dir).feed("parquet_feed")
    database = Workspace(spark, "drop_table").database

    def try_drop(table: Table, missing_ok: bool = True) -> tuple:
        try:
            outcome = (
                "dropped" if catalog.drop_table(spark, table, missing_ok) else "skipped"
            )
        except AnalysisException:
            outcome = "failed"
        return table.name, outcome, catalog.table_exists(spark, table)

    def load_and_drop(table: Table) -> tuple:
        load(customers_df, table)
        location = catalog.describe_table(spark, table)["location"]
        result = try_drop(table)
        remaining_count = (
            spark.read.parquet(location).count()
            if storage.has_data_files(spark, location)
            else 0
        )
        return *result, remaining_count

    tables = (database.table("external"), database.managed_table("managed"))
    results = run_concurrently(
        spark, *(partial(load_and_drop, table) for table in tables)
    )
    results.append((*try_drop(database.table("absent_tolerated")), None))
    results.append((*try_drop(database.table("absent_strict"), missing_ok=False), None))
    columns_ddl = (
        "scenario string, outcome string, exists_after boolean, rows_on_storage bigint"
    )
    return create_local_df(spark, results, columns_ddl)


def _orders_with_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_columns(Archive(spark, data_dir).feed("order_feed"), {"amount": MONEY})


def _try_load(batch_df: DataFrame, table: Table, mode: str) -> str:
    try:
        return load(batch_df, table, mode).outcome
    except TableExistsError:
        return "refused"
