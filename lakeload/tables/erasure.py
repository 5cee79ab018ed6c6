"""Hard-delete rows by key from a table's files, e.g. for right-to-be-forgotten requests."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.quoting import identifier
from lakeload.runtime.frames import create_local_df
from lakeload.runtime.scratch import ScratchDir
from lakeload.tables import catalog, rewriting, swap
from lakeload.tables.definitions import Table
from lakeload.tables.partitions import in_partitions, partition_key, remove_partitions
from lakeload.tables.writer import repartition_for_write

log = logging.getLogger(__name__)


def erase_keys(keys: DataFrame, table: Table) -> DataFrame:
    """Delete the rows that match the single-column DataFrame ``keys``. Null keys never match.

    Returns ``rows_erased`` for each partition that had rows. Only partitions with matches are
    rewritten. The backup contains only retained rows, so an interruption neither loses those nor
    leaves extra copies of erased rows, and a rerun completes the erasure. Logs a warning for other
    directories that may still contain old rows of the table.
    """
    spark, (key,) = keys.sparkSession, keys.columns
    rewriting.recover(spark, table)
    catalog.attach_table(spark, table)
    table = catalog.resolve_registered_table(spark, table)
    target_df = catalog.read_table(spark, table)
    with ScratchDir(spark) as scratch:
        erasure_keys_df = scratch.store(
            keys.dropna().distinct().withColumn("_doomed", F.lit(True))
        )
        counts_df = (
            target_df.join(erasure_keys_df, key, "left")
            .groupBy(*map(identifier, table.partition_by))
            .agg(F.count("_doomed").alias("rows_erased"), F.count("*").alias("_rows"))
        )
        partition_counts = counts_df.withColumn(
            "_key", partition_key(table.partition_by)
        ).collect()
        affected_partitions = [row for row in partition_counts if row.rows_erased]
        if affected_partitions and table.partition_by:
            target_df = target_df.filter(
                in_partitions(row["_key"].asDict() for row in affected_partitions)
            )
        if affected_partitions:
            retained_df = target_df.join(erasure_keys_df, key, "left_anti").to(
                target_df.schema
            )
            rewriting.rewrite_partitions(
                retained_df,
                table,
                lambda df: repartition_for_write(df, table, clustered=False),
            )
    if table.partition_by:
        empty_partitions = (
            row["_key"].asDict()
            for row in affected_partitions
            if row.rows_erased == row["_rows"]
        )
        remove_partitions(spark, table, empty_partitions)
    for directory in (
        *swap.list_replaced_folders(spark, table),
        *rewriting.list_backups(spark, table),
    ):
        log.warning(
            "%s may still hold erased rows of %s", directory, table.qualified_name
        )
    return create_local_df(
        spark, [row[:-2] for row in partition_counts], counts_df.drop("_rows").schema
    )
