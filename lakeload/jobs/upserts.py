"""Batch upserts that maintain the current-state customer and order tables.

Precedence depends only on column values, so merges are idempotent and independent of batch order.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.cleaning import select_declared
from lakeload.operators.ranking import greatest_per_key
from lakeload.runtime.threads import run_concurrently
from lakeload.schemas import CUSTOMER, CUSTOMER_CHANGE
from lakeload.tables import catalog
from lakeload.tables.definitions import Database, Table
from lakeload.tables.merge import (
    KEY_BUCKET,
    key_bucket,
    merge_into,
    merge_lazily,
    read_merged_rows,
)
from lakeload.tables.partitions import replace_partition
from lakeload.tables.writer import load

# Ordering columns used to select the latest customer change and the latest order version.
CHANGE_PRECEDENCE = ("changed_at", "change_id", "landed_at")
ORDER_PRECEDENCE = ("updated_at", "landed_at", "amount", "order_date", "customer_id")


def get_merge_target(database: Database, name: str) -> Table:
    """Return an external table definition partitioned by key bucket for merging."""
    return database.table(name, partition_by=[KEY_BUCKET])


def seed_customers(customers: DataFrame, table: Table) -> None:
    """Initialize the customer table from a full export. Any later change takes precedence."""
    seed_df = select_declared(select_declared(customers, CUSTOMER), CUSTOMER_CHANGE)
    load(seed_df.withColumn(KEY_BUCKET, key_bucket("customer_id")), table, "error")


def merge_customer_changes(
    changes: DataFrame, table: Table, lazily: bool = False
) -> None:
    """Merge inserts, updates and deletes. Changes without a ``customer_id`` are ignored.

    Deletes are kept as tombstones so that an older, late-arriving change cannot restore a deleted
    customer. Set ``lazily`` for small, frequent batches.
    """
    keyed_df = changes.dropna(subset="customer_id").withColumn(
        KEY_BUCKET, key_bucket("customer_id")
    )
    merge_fn = merge_lazily if lazily else merge_into
    merge_fn(keyed_df, table, "customer_id", _get_latest_changes)


def read_current_customers(spark: SparkSession, table: Table) -> DataFrame:
    """Return non-deleted customers with the ID and timestamp of their latest change."""
    merged_df = read_merged_rows(spark, table, "customer_id", _get_latest_changes)
    active_df = merged_df.filter(~F.col("change_type").eqNullSafe("delete"))
    return active_df.select(*CUSTOMER, "change_id", "changed_at")


def get_deleted_customer_ids(changes: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of each customer whose latest change is a delete."""
    keyed_df = changes.dropna(subset="customer_id")
    latest_df = _get_latest_changes(
        keyed_df.select("customer_id", *CHANGE_PRECEDENCE, "change_type")
    )
    return latest_df.filter(F.col("change_type") == "delete").select("customer_id")


def merge_orders(
    orders: DataFrame, batch_label: str, table: Table, null_key_table: Table
) -> None:
    """Upsert a batch of typed orders, which may contain new, updated or duplicate rows.

    Rows with a null ``order_id`` overwrite the ``batch_label`` partition of ``null_key_table``.
    """
    keyed_df = orders.dropna(subset="order_id").select(
        *("order_id", "customer_id", "order_date", "amount", "updated_at", "landed_at"),
        F.col("landed_at").cast("date").alias("first_load_dt"),
        key_bucket("order_id").alias(KEY_BUCKET),
    )
    null_key_df = orders.filter(F.isnull("order_id")).withColumn(
        "batch_label", F.lit(batch_label)
    )
    side_table = replace(null_key_table, partition_by=["batch_label"])
    run_concurrently(
        orders.sparkSession,
        lambda: merge_into(keyed_df, table, "order_id", _deduplicate_orders),
        lambda: replace_partition(
            null_key_df, side_table, {"batch_label": batch_label}
        ),
    )


def read_current_orders(spark: SparkSession, table: Table) -> DataFrame:
    """Return the latest version of each order with the date the order first landed."""
    return catalog.read_table(spark, table).drop(KEY_BUCKET)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return greatest_per_key(changes, ["customer_id"], CHANGE_PRECEDENCE)


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    aggregations = {"first_load_dt": F.min("first_load_dt")}
    return greatest_per_key(orders, ["order_id"], ORDER_PRECEDENCE, aggregations)
