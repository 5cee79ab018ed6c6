"""Load a DataFrame into a table using one of four write modes.

A plain ``saveAsTable`` deletes files at the table's location if the table is not in the catalog,
and truncates a table before computing the new rows. This module differs in two ways:

* Files at an external table's location count as an existing table.
* An overwrite that fails at any step preserves the old rows; see :mod:`lakeload.tables.swap`.
"""

import logging
import posixpath
import secrets
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession

from lakeload.functions.measures import row_count
from lakeload.functions.quoting import column
from lakeload.runtime import storage
from lakeload.runtime.scratch import ScratchDir
from lakeload.tables import catalog, swap
from lakeload.tables.definitions import Table
from lakeload.tables.fidelity import enforce_lossless_write

log = logging.getLogger(__name__)

WRITE_MODES = ("overwrite", "append", "ignore", "error")

_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


class TableExistsError(Exception):
    """Raised when the target table already exists and the write mode is 'error'."""


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load ('loaded' or 'skipped') and the number of rows written."""

    outcome: str
    rows: int = 0


def write_mode(name: str) -> str:
    """Return ``name`` in lowercase, raising ``ValueError`` if it is not in :data:`WRITE_MODES`."""
    if name.lower() not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {name!r}; choose from {', '.join(WRITE_MODES)}"
        )
    return name.lower()


def load(
    df: DataFrame, table: Table, mode: str = "overwrite", *, clustered: bool = False
) -> LoadResult:
    """Write ``df`` to ``table``, creating the table and its database if they do not exist.

    If the table exists, 'overwrite' replaces its rows, partitions and schema, 'append' adds the
    rows by column name, 'ignore' does nothing and 'error' raises :class:`TableExistsError`.
    See :func:`repartition_for_write` for ``clustered``.
    """
    spark, mode = df.sparkSession, write_mode(mode)
    swap.recover_interrupted_swap(spark, table)
    exists = catalog.table_exists(spark, table) or catalog.has_files(spark, table)
    if exists and mode == "error":
        raise TableExistsError(f"{table.qualified_name} already exists")
    if exists and mode == "ignore":
        log.info("Leaving %s as it is", table.qualified_name)
        return LoadResult("skipped")
    if exists and mode == "append":
        catalog.attach_table(spark, table, df.schema)
        table = catalog.resolve_registered_table(spark, table)

    write_metrics = Observation()
    output_df = repartition_for_write(df, table, clustered).observe(
        write_metrics, row_count()
    )
    _isolate_from_killed_jobs(spark)
    if not exists:
        _create_table(output_df, table)
    elif mode == "overwrite":
        _overwrite_table(output_df, table)
    else:
        _table_writer(output_df, table).mode("append").saveAsTable(table.qualified_name)

    result = LoadResult("loaded", write_metrics.get["row_count"])
    log.info("Wrote %d rows to %s in mode %s", result.rows, table.qualified_name, mode)
    return result


def publish(df: DataFrame, table: Table) -> DataFrame:
    """Overwrite ``table`` with ``df``, and return the stored rows."""
    load(df, table)
    return catalog.read_table(df.sparkSession, table)


def repartition_for_write(df: DataFrame, table: Table, clustered: bool) -> DataFrame:
    """Validate that ``df`` has the partition columns of ``table``, and rebalance it by them.

    Otherwise every task would write a small file into every partition. Rebalancing also splits a
    skewed partition across tasks. Pass ``clustered`` to skip the shuffle when each task already
    holds few table partitions, for example when a whole batch has one load date.
    """
    missing_cols = [name for name in table.partition_by if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"Cannot partition {table.qualified_name} by absent columns {missing_cols}"
        )
    if clustered or not table.partition_by:
        return df
    return df.hint("rebalance", *map(column, table.partition_by))


def file_writer(df: DataFrame, table: Table) -> DataFrameWriter:
    """Return a writer for ``df`` with the format, options and partitioning of ``table``."""
    writer = (
        enforce_lossless_write(df, table)
        .write.format(table.format)
        .options(**table.options)
    )
    return writer.partitionBy(*table.partition_by) if table.partition_by else writer


def _create_table(df: DataFrame, table: Table) -> None:
    if table.location and table.is_plain_files:
        file_writer(df, table).mode("append").save(table.location)
        catalog.declare_table(df.sparkSession, table, df.schema)
    else:
        catalog.create_database(df.sparkSession, table.database)
        _table_writer(df, table).saveAsTable(table.qualified_name)
        catalog.annotate_table(df.sparkSession, table)


def _overwrite_table(df: DataFrame, table: Table) -> None:
    spark = df.sparkSession
    if not table.is_plain_files:
        catalog.create_database(spark, table.database)
        writer = _table_writer(df, table).option("overwriteSchema", True)
        writer.mode("overwrite").saveAsTable(table.qualified_name)
        catalog.annotate_table(spark, table)
        return

    location = storage.qualify_path(spark, table.folder)
    if PurePosixPath(
        storage.qualify_path(spark, table.database.location)
    ).is_relative_to(location):
        raise ValueError(
            f"Overwriting {location} would erase the whole of {table.database.name}"
        )
    if catalog.table_exists(spark, table):
        metadata = catalog.describe_table(spark, table)
        table = catalog.inherit_metadata(table, metadata)
        if (
            metadata["type"] == "MANAGED"
            and storage.qualify_path(spark, metadata["location"]) != location
        ):
            raise ValueError(
                f"{table.qualified_name} is managed at {metadata['location']}"
            )
    with ScratchDir(spark, posixpath.dirname(location)) as scratch:
        file_writer(df, table).save(scratch.folder)
        swap.swap_in(spark, table, scratch.folder, df.schema)


def _table_writer(df: DataFrame, table: Table) -> DataFrameWriter:
    writer = file_writer(df, table)
    if table.location:
        writer.option("path", storage.qualify_path(df.sparkSession, table.location))
    return writer


def _isolate_from_killed_jobs(spark: SparkSession) -> None:
    """Set a random attempt ID so the session's writes use their own temporary directory.

    By default all applications share one under the table's location, so an append would also
    commit any files left there by a killed job.
    """
    if spark.conf.get(_ATTEMPT_SETTING, None) is None:
        spark.conf.set(_ATTEMPT_SETTING, secrets.randbelow(2**31))
