"""Upsert batches into a table that holds the current row for each key."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.quoting import column
from lakeload.runtime import storage
from lakeload.runtime.frames import create_local_df
from lakeload.runtime.scratch import ScratchDir
from lakeload.tables import catalog, rewriting
from lakeload.tables.definitions import PENDING_SUFFIX, Table
from lakeload.tables.partitions import (
    Partition,
    in_partitions,
    get_observed_partitions,
    partition_key,
    partition_values,
    replace_partitions,
    truncate_table,
)
from lakeload.tables.writer import repartition_for_write, load

# Deduplicates to one row per key. The result must not depend on row order or repeated rows.
Resolver = Callable[[DataFrame], DataFrame]

KEY_BUCKET = "key_bucket"
ROW_DIGEST = "row_digest"

_BUCKETS = 4096
_KEY_RANGE_BITS = 16
# JSON would otherwise truncate timestamps to milliseconds and write them in the session time zone.
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def key_bucket(key: str) -> Column:
    """Return the partition bucket for the integer column ``key``.

    Ranges of 65,536 consecutive keys share a bucket, so a batch of recent IDs touches few
    partitions, while a large table is still distributed evenly over a bounded number of them.
    """
    return F.pmod(F.hash(F.shiftright(key, _KEY_RANGE_BITS)), F.lit(_BUCKETS))


def merge_into(batch: DataFrame, table: Table, key: str, resolve: Resolver) -> None:
    """Upsert ``batch`` into ``table``, whose partition columns must be derived from ``key``.

    The batch is deduplicated first, which removes skew before the table is read, and then resolved
    against existing rows with the same keys. Unchanged rows are dropped and only partitions with
    changes are rewritten, so replaying a batch rewrites nothing. A failed merge loses no rows, and
    a retry completes it.
    """
    spark = batch.sparkSession
    rewriting.recover(spark, table)
    if not catalog.attach_table(spark, table, batch.schema):
        replace_partitions(resolve(batch), table)
        return

    target_df = catalog.read_table(spark, table)
    with ScratchDir(spark) as scratch:
        source_df, source_partitions = _store_with_partitions(
            resolve(batch), table, scratch
        )
        if not source_partitions:
            return
        matched_df = target_df.filter(in_partitions(source_partitions)).join(
            source_df.select(key), key, "left_semi"
        )
        matched_df = scratch.store(matched_df)
        upserts_df = _drop_unchanged_rows(
            resolve(matched_df.unionByName(source_df)), matched_df, key
        )
        changes_df, changed_partitions = _store_with_partitions(
            upserts_df, table, scratch
        )

        def apply_changes(df: DataFrame) -> DataFrame:
            merged_df = df.join(changes_df.select(key), key, "left_anti").unionByName(
                changes_df
            )
            return repartition_for_write(merged_df, table, clustered=False)

        if changed_partitions:
            rewriting.rewrite_partitions(
                target_df.filter(in_partitions(changed_partitions)),
                table,
                apply_changes,
            )


def merge_lazily(
    batch: DataFrame, table: Table, key: str, resolve: Resolver, fold_share: float = 0.2
) -> None:
    """Merge-on-read variant of :func:`merge_into`, for frequent batches that span many partitions.

    Deduplicated batches are appended to ``<name>_pending``, where they are immediately visible to
    :func:`read_merged_rows`. They are merged into the table once they reach ``fold_share`` of its
    size in bytes, which bounds write amplification over time.
    """
    spark = batch.sparkSession
    pending_table = _pending(table)
    if not catalog.attach_table(spark, table, batch.schema):
        merge_into(batch, table, key, resolve)
        return
    load(resolve(batch), pending_table, "append")
    if storage.size(spark, pending_table.folder) >= fold_share * storage.size(
        spark, table.folder
    ):
        merge_into(catalog.read_table(spark, pending_table), table, key, resolve)
        truncate_table(spark, pending_table)


def read_merged_rows(
    spark: SparkSession, table: Table, key: str, resolve: Resolver
) -> DataFrame:
    """Return the current rows of ``table``, including pending upserts from :func:`merge_lazily`."""
    target_df = catalog.read_table(spark, table)
    if not catalog.attach_table(spark, _pending(table), target_df.schema):
        return target_df
    spark.catalog.refreshTable(_pending(table).qualified_name)
    pending_df = catalog.read_table(spark, _pending(table))
    candidates_df = target_df.join(
        pending_df.select(key), key, "left_semi"
    ).unionByName(pending_df)
    return target_df.join(pending_df.select(key), key, "left_anti").unionByName(
        resolve(candidates_df)
    )


def append_unseen(batch: DataFrame, table: Table, narrow_by: str | None = None) -> None:
    """Append the distinct rows of ``batch`` that are not already in the partitioned ``table``.

    Rows are stored with a SHA-256 digest of their values. Existing digests are read only from the
    batch's partitions, and within each only for the batch's min/max range of the ``narrow_by``
    column. A few late-arriving rows are therefore compared with few existing rows.
    """
    spark = batch.sparkSession
    digest = F.unhex(F.sha2(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS), 256))
    new_df = batch.withColumn(ROW_DIGEST, digest).dropDuplicates([ROW_DIGEST])
    if catalog.attach_table(spark, table, new_df.schema):
        range_col = column(narrow_by) if narrow_by else F.lit(0)
        partition = partition_key(table.partition_by)
        bounds_df = batch.groupBy(partition.alias("_partition")).agg(
            F.min(range_col).alias("_least"), F.max(range_col).alias("_greatest")
        )
        bounds = bounds_df.collect()
        candidates_df = (
            catalog.read_table(spark, table)
            .filter(in_partitions(row["_partition"].asDict() for row in bounds))
            .join(
                create_local_df(spark, bounds, bounds_df.schema),
                partition == F.col("_partition"),
            )
            .filter(
                range_col.isNull()
                | range_col.between(F.col("_least"), F.col("_greatest"))
            )
        )
        new_df = new_df.join(candidates_df.select(ROW_DIGEST), ROW_DIGEST, "left_anti")
    load(new_df, table, "append")


def _store_with_partitions(
    df: DataFrame, table: Table, scratch: ScratchDir
) -> tuple[DataFrame, list[Partition]]:
    observation = Observation()
    return scratch.store(
        df.observe(observation, partition_values(table))
    ), get_observed_partitions(observation)


def _drop_unchanged_rows(
    resolved_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Drop each resolved row whose key has exactly one existing row with identical values."""
    row_struct = F.struct(*map(column, resolved_df.columns))
    existing_by_key_df = existing_df.groupBy(key).agg(
        F.when(F.count("*") == 1, F.first(row_struct)).alias("_stored")
    )
    joined_df = resolved_df.join(existing_by_key_df, key, "left")
    return joined_df.filter(~row_struct.eqNullSafe(F.col("_stored"))).drop("_stored")


def _pending(table: Table) -> Table:
    return replace(table.sibling(PENDING_SUFFIX), partition_by=())
