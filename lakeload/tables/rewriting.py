"""Crash-safe, in-place partition rewrites.

Spark overwrites a partition by deleting its directory and then renaming the new one. To avoid data
loss, the rows to preserve are first backed up next to the table, and restored if they go missing.
"""

import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeload.functions.measures import row_count
from lakeload.functions.quoting import identifier
from lakeload.runtime import storage
from lakeload.runtime.scratch import ScratchDir, list_orphaned_scratch_dirs
from lakeload.tables import catalog
from lakeload.tables.definitions import Table
from lakeload.tables.partitions import in_partitions, partition_key, replace_partitions

log = logging.getLogger(__name__)


def rewrite_partitions(
    df: DataFrame, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Back up ``df``, apply ``transform`` to the backup and overwrite the partitions in the result.

    On an exception, lost partitions are restored immediately. If the process is killed,
    :func:`recover` restores them and must run before any other write to the table.
    """
    with ScratchDir(df.sparkSession, *_backup_location(table)) as scratch:
        backup_df = scratch.store(df)
        scratch.keep_on_failure()
        try:
            _put_back(transform(backup_df), table)
        except Exception:
            _restore_partitions(backup_df, table)
            scratch.keep_on_failure(False)
            raise


def recover(spark: SparkSession, table: Table) -> None:
    """Restore once from each backup left by an interrupted run. Backups need manual deletion."""
    for backup_dir in list_backups(spark, table):
        marker_path = posixpath.join(backup_dir, "_RECOVERED")
        if storage.has_data_files(spark, backup_dir) and not storage.exists(
            spark, marker_path
        ):
            _restore_partitions(
                spark.read.parquet(backup_dir, recursiveFileLookup=True), table
            )
            storage.touch(spark, marker_path)
        log.warning(
            "%s is left from a stopped rewrite, and is no longer needed", backup_dir
        )


def list_backups(spark: SparkSession, table: Table) -> list[str]:
    """List the backup directories left by interrupted rewrites of ``table``."""
    return list_orphaned_scratch_dirs(spark, *_backup_location(table))


def _restore_partitions(backup_df: DataFrame, table: Table) -> None:
    """Restore the partitions that have fewer rows in the table than in the backup."""
    spark, current_counts = backup_df.sparkSession, {}
    if catalog.attach_table(spark, table, backup_df.schema):
        table = catalog.resolve_registered_table(spark, table)
        spark.catalog.refreshTable(table.qualified_name)
        current_counts = _count_rows_by_partition(
            catalog.read_table(spark, table), table
        )
    incomplete_partitions = [
        dict(zip(table.partition_by, key))
        for key, backup_count in _count_rows_by_partition(backup_df, table).items()
        if backup_count > current_counts.get(key, 0)
    ]
    if incomplete_partitions:
        log.warning(
            "Restoring %d partitions of %s",
            len(incomplete_partitions),
            table.qualified_name,
        )
        _put_back(backup_df.filter(in_partitions(incomplete_partitions)), table)


def _count_rows_by_partition(rows: DataFrame, table: Table) -> dict[tuple, int]:
    counts_df = rows.groupBy(*map(identifier, table.partition_by)).agg(
        row_count("_rows")
    )
    keyed_counts_df = counts_df.select(partition_key(table.partition_by), "_rows")
    return {tuple(key): count for key, count in keyed_counts_df.collect()}


def _put_back(rows: DataFrame, table: Table) -> None:
    if table.partition_by:
        replace_partitions(rows, table, clustered=True)
    else:
        catalog.declare_table(rows.sparkSession, table, rows.schema)
        rows.write.insertInto(table.qualified_name, overwrite=True)


def _backup_location(table: Table) -> tuple[str, str]:
    """Return the parent directory and scratch label for the table's backups."""
    parent, name = posixpath.split(table.folder)
    return parent or ".", f"rewriting_{name}"
