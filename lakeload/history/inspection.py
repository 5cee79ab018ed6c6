"""Discover a database's tables from storage and summarize each table version."""

import posixpath
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.functions.quoting import column
from lakeload.history import snapshots
from lakeload.history.versioned import VersionedTable, is_versioned
from lakeload.operators.cleaning import select_declared
from lakeload.runtime import storage
from lakeload.runtime.frames import create_local_df, union_all
from lakeload.schemas import COMMIT, to_ddl
from lakeload.tables import catalog
from lakeload.tables.definitions import (
    BOOKKEEPING_SUFFIXES,
    FILE_FORMATS,
    Database,
    Table,
)

_SUMMARY_SCHEMA = {
    "table_name": "string",
    **COMMIT,
    "is_current": "boolean",
    "row_count": "bigint",
    "distinct_keys": "bigint",
}


def list_stored_tables(spark: SparkSession, database: Database) -> list[Table]:
    """List user tables in the catalog or database directory, excluding bookkeeping tables."""
    dir_names = map(
        posixpath.basename, storage.glob(spark, posixpath.join(database.location, "*"))
    )
    names = set(catalog.list_tables(spark, database)) | {
        name
        for name in dir_names
        if re.fullmatch(r"(?!_)\w+", name, re.ASCII)
        and (
            catalog.has_files(spark, table := database.table(name))
            or is_versioned(spark, table)
        )
    }
    names -= {name + suffix for name in names for suffix in BOOKKEEPING_SUFFIXES}
    return [find_table(spark, database, name) for name in sorted(names)]


def find_table(spark: SparkSession, database: Database, name: str) -> Table:
    """Look up table ``name``, resolving its location and format from the catalog or its files."""
    table = database.table(name)
    if catalog.table_exists(spark, table):
        details = catalog.describe_table(spark, table)
        location = None if details["type"] == "MANAGED" else details["location"]
        return replace(table, location=location, format=details["provider"])
    if not storage.exists(spark, table.location):
        raise ValueError(f"{table.qualified_name} does not exist")
    if storage.exists(spark, posixpath.join(table.location, "_delta_log")):
        return replace(table, format="delta")
    filename_parts = "".join(
        storage.find_first_data_file(spark, table.location)[-1:]
    ).split(".")
    formats = (part for part in filename_parts if part in FILE_FORMATS)
    return replace(table, format=next(formats, table.format))


def summarize_tables(
    spark: SparkSession, database: Database, key: str | None = None
) -> DataFrame:
    """Return ``row_count`` and ``distinct_keys`` for each stored table as of each commit.

    A table without commits yields a single row, marked current, with a null version. A table
    without the ``key`` column reports zero distinct keys. Each table is scanned once, regardless
    of how many versions it has.
    """
    summaries = [create_local_df(spark, [], to_ddl(_SUMMARY_SCHEMA))]
    for table in list_stored_tables(spark, database):
        summarize = (
            _summarize_versions if is_versioned(spark, table) else _summarize_content
        )
        summary = summarize(spark, table, key).withColumn(
            "table_name", F.lit(table.name)
        )
        summaries.append(select_declared(summary, _SUMMARY_SCHEMA))
    return union_all(summaries).fillna(
        {"is_current": True, "row_count": 0, "distinct_keys": 0}
    )


def _summarize_content(spark: SparkSession, table: Table, key: str | None) -> DataFrame:
    catalog.attach_table(spark, table)
    keys = _keys(catalog.read_table(spark, table), key)
    return keys.agg(row_count(), F.count_distinct("key").alias("distinct_keys"))


def _summarize_versions(
    spark: SparkSession, table: Table, key: str | None
) -> DataFrame:
    versioned_table = VersionedTable(spark, table)
    latest_version = versioned_table.latest_version()
    if latest_version is None:
        return spark.range(1)
    commits = snapshots.with_epochs(versioned_table.commits)
    key_counts = (
        _keys(versioned_table.rows, key, "load_version")
        .groupBy("load_version", "key")
        .count()
    )
    # Once a key appears in an epoch, it is present in every later snapshot of that epoch.
    committed_counts = key_counts.join(
        commits.select("load_version", "epoch"), "load_version"
    )
    first_version = F.min("load_version").over(Window.partitionBy("epoch", "key"))
    added_counts = (
        committed_counts.withColumn(
            "is_new", F.isnotnull("key") & (F.col("load_version") == first_version)
        )
        .groupBy("load_version")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_if("is_new").alias("distinct_keys"),
        )
    )
    epoch_window = Window.partitionBy("epoch").orderBy("load_version")
    running_totals = {
        name: F.sum(name).over(epoch_window) for name in ("row_count", "distinct_keys")
    }
    is_current = {"is_current": F.col("load_version") == latest_version}
    return commits.join(added_counts, "load_version", "left").withColumns(
        running_totals | is_current
    )


def _keys(df: DataFrame, key: str | None, *extra_cols: str) -> DataFrame:
    return df.select(
        (column(key) if key in df.columns else F.lit(None)).alias("key"), *extra_cols
    )
