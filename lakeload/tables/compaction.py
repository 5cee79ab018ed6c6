"""Compact the small files that frequent appends leave in a table."""

import logging
import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.functions.quoting import column, identifier
from lakeload.runtime.frames import create_local_df
from lakeload.schemas import to_string_schema, to_ddl
from lakeload.tables import catalog, rewriting
from lakeload.tables.definitions import Table
from lakeload.tables.partitions import (
    Partition,
    in_partitions,
    list_partitions,
    partition_key,
)

log = logging.getLogger(__name__)

# The partitions to rewrite, each with its target file count.
FilePlan = list[tuple[Partition, int]]

TARGET_FILE_BYTES = 128 * 2**20


def get_file_stats(spark: SparkSession, table: Table) -> DataFrame:
    """Return the partition, ``file_path``, ``file_size`` and ``row_count`` of each non-empty file.

    No data columns are read.
    """
    keys = [
        *map(identifier, table.partition_by),
        "_metadata.file_path",
        "_metadata.file_size",
    ]
    return catalog.read_table(spark, table).groupBy(*keys).agg(row_count())


def get_partition_sizes(spark: SparkSession, table: Table) -> DataFrame:
    """Return the ``file_count``, ``size_bytes`` and ``row_count`` of each non-empty partition."""
    file_stats_df = get_file_stats(spark, table)
    return file_stats_df.groupBy(*map(identifier, table.partition_by)).agg(
        row_count("file_count"),
        F.sum("file_size").alias("size_bytes"),
        F.sum("row_count").alias("row_count"),
    )


def compact(
    spark: SparkSession, table: Table, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite partitions that have at least twice as many files as their size requires.

    Returns the result of :func:`get_partition_sizes` from before compaction.

    Swapping a partition directory is not atomic, so the rows are first backed up next to the
    table. If interrupted at any point, a rerun restores missing data and completes the compaction.
    Nothing else may write to the table until a run has finished.
    """
    rewriting.recover(spark, table)
    catalog.attach_table(spark, table)
    table = catalog.resolve_registered_table(spark, table)
    sizes_df = get_partition_sizes(spark, table)
    size_rows = sizes_df.withColumn("_key", partition_key(table.partition_by)).collect()
    plan: FilePlan = []
    for row in size_rows:
        target_file_count = math.ceil((row.size_bytes or 1) / file_bytes)
        if row.file_count >= 2 * target_file_count:
            plan.append(
                (row["_key"].asDict() if table.partition_by else {}, target_file_count)
            )
    log.info(
        "Compacting %d of %d partitions of %s",
        len(plan),
        len(size_rows),
        table.qualified_name,
    )
    if plan:
        _check_folder_names(spark, table)
        fragmented_df = catalog.read_table(spark, table).filter(
            in_partitions(partition for partition, _ in plan)
        )
        rewriting.rewrite_partitions(
            fragmented_df, table, lambda df: _repartition_by_file_plan(df, plan)
        )
    return create_local_df(spark, [row[:-1] for row in size_rows], sizes_df.schema)


def _check_folder_names(spark: SparkSession, table: Table) -> None:
    """Reject non-canonical partition directory names, such as ``month=02`` for an integer.

    Spark would write a separate ``month=2`` directory instead of replacing it.
    """
    if not table.partition_by:
        return
    df = catalog.read_table(spark, table)
    catalog_values = [
        tuple(partition.values()) for partition in list_partitions(spark, table)
    ]
    types = {name: df.schema[name].dataType for name in table.partition_by}
    raw_df = create_local_df(spark, catalog_values, to_ddl(to_string_schema(types)))
    typed_df = raw_df.withColumns(
        {name: column(name).cast(types[name]) for name in types}
    )
    canonical_values = [
        tuple(key) for (key,) in typed_df.select(partition_key(types)).collect()
    ]
    if mismatches := set(catalog_values) - set(canonical_values):
        raise ValueError(
            f"{table.qualified_name} has folders not named by Spark: {mismatches.pop()}"
        )


def _repartition_by_file_plan(df: DataFrame, plan: FilePlan) -> DataFrame:
    """Distribute each table partition's rows across dedicated tasks, one per file in ``plan``."""
    partitions, file_counts = zip(*plan)
    partition_columns = list(partitions[0])
    if not partition_columns:
        return df.repartition(file_counts[0])
    task_ranges_df = create_local_df(
        df.sparkSession,
        zip(partitions, accumulate(file_counts, initial=0), file_counts),
        f"_key struct<{to_ddl(to_string_schema(partition_columns))}>, _first_task int, _files int",
    )
    task_id = F.col("_first_task") + F.pmod(F.hash("_row"), "_files")
    return (
        df.withColumn("_row", F.monotonically_increasing_id())
        .join(task_ranges_df, partition_key(partition_columns) == F.col("_key"))
        .repartitionById(sum(file_counts), task_id)
        .select(*map(identifier, df.columns))
    )
