"""Replace a table's data by renaming directories, with rollback on failure.

The old directory is renamed to a backup path and the staging directory is moved into place. Only
then is the backup archived under ``_replaced`` next to the table. This takes three renames
regardless of file count. Archived directories are never deleted here: like old table versions, they
are left to the operator's retention policy.
"""

import logging
import posixpath
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakeload.runtime import storage
from lakeload.runtime.scratch import UNIQUE_GLOB, unique_name
from lakeload.tables import catalog
from lakeload.tables.definitions import Table

log = logging.getLogger(__name__)

REPLACED_FOLDER = "_replaced"


def swap_in(
    spark: SparkSession, table: Table, staging_dir: str, schema: StructType
) -> None:
    """Replace the table's data with ``staging_dir``; roll back data and catalog entry on error."""
    location = table.folder
    backup_dir = _backup_path(table)
    with ExitStack() as rollback:
        rollback.callback(_refresh_table, spark, table)
        if storage.exists(spark, location):
            storage.move(spark, location, backup_dir)
            rollback.callback(
                _move_into_place, spark, backup_dir, location, f"{staging_dir}_vacant"
            )
        if catalog.table_exists(spark, table):
            original_ddl = spark.sql(
                f"SHOW CREATE TABLE {table.qualified_name}"
            ).first()[0]
            catalog.drop_table(spark, table)
            rollback.callback(spark.sql, original_ddl)
        rollback.callback(spark.sql, f"DROP TABLE IF EXISTS {table.qualified_name}")
        catalog.declare_table(spark, table, schema)
        _move_into_place(spark, staging_dir, location, f"{staging_dir}_vacant")
        rollback.callback(storage.move, spark, location, staging_dir)
        _refresh_table(spark, table)
        _archive_backup(spark, table)
        rollback.pop_all()


def recover_interrupted_swap(spark: SparkSession, table: Table) -> None:
    """Complete an interrupted swap if the new data is in place, otherwise restore the backup."""
    if not storage.exists(spark, _backup_path(table)):
        return
    if storage.has_data_files(spark, table.folder):
        _archive_backup(spark, table)
    else:
        log.warning(
            "Restoring %s after an overwrite that was stopped", table.qualified_name
        )
        _move_into_place(
            spark, _backup_path(table), table.folder, _archive_prefix(table)
        )
    _refresh_table(spark, table)


def list_replaced_folders(spark: SparkSession, table: Table) -> list[str]:
    """List the archived directories that hold previous versions of ``table``."""
    return storage.glob(spark, _archive_prefix(table) + UNIQUE_GLOB)


def _move_into_place(
    spark: SparkSession, folder: str, location: str, spare: str
) -> None:
    # Creating a managed table leaves an empty directory at the destination, so move that first.
    if storage.exists(spark, location) and not storage.has_data_files(spark, location):
        storage.move(spark, location, unique_name(spare))
    storage.move(spark, folder, location)


def _archive_backup(spark: SparkSession, table: Table) -> None:
    if storage.exists(spark, _backup_path(table)):
        storage.move(spark, _backup_path(table), unique_name(_archive_prefix(table)))


def _refresh_table(spark: SparkSession, table: Table) -> None:
    if catalog.table_exists(spark, table):
        partition_by = catalog.describe_table(spark, table).get("partition_columns", ())
        catalog.recover_partitions(spark, replace(table, partition_by=partition_by))
        spark.catalog.refreshTable(table.qualified_name)


def _backup_path(table: Table) -> str:
    parent, name = posixpath.split(table.folder)
    return posixpath.join(parent, f"_replacing_{name}")


def _archive_prefix(table: Table) -> str:
    parent, name = posixpath.split(table.folder)
    return posixpath.join(parent, REPLACED_FOLDER, name)
