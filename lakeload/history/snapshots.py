"""Queries over the rows and commits of a versioned table.

Window functions run only on the commit log, which has one row per load regardless of table size.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.functions.quoting import identifier
from lakeload.operators.multiset import (
    add_change_type,
    expand_copies,
    sum_signed_copies,
)

# Broadcast threshold, in rows, for data derived from the commit log (a few numbers per row).
BROADCAST_LOG_ROWS = 500_000


class _VersionRange(NamedTuple):
    """A ``load_version`` range predicate and an upper bound on the number of matching commits."""

    contains: Column
    commit_count: int


def snapshot(
    rows: DataFrame, commits: DataFrame, version: int | None = None
) -> DataFrame:
    """Return the snapshot at ``version`` or the nearest earlier commit, defaulting to the latest.

    The version predicate is pushed down to the scan, so files from other versions are skipped.
    """
    version_range = _get_snapshot_range(commits, version)
    return _filter_committed_rows(
        rows, commits, version_range.contains, version_range.commit_count
    )


def snapshot_at_time(
    rows: DataFrame, commits: DataFrame, timestamp: datetime
) -> DataFrame:
    """Return the snapshot as of ``timestamp``, including commits made at exactly that time."""
    version = version_at(commits, timestamp)
    return rows.limit(0) if version is None else snapshot(rows, commits, version)


def version_at(commits: DataFrame, timestamp: datetime) -> int | None:
    """Return the highest version committed at or before ``timestamp``, if any."""
    prior_commits = commits.filter(
        F.col("load_ts") <= F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    )
    return prior_commits.agg(F.max("load_version")).first()[0]


def with_epochs(commits: DataFrame) -> DataFrame:
    """Add an ``epoch`` column: the running count of overwrites up to and including each commit.

    A version's snapshot consists of that version and all earlier versions in the same epoch.
    """
    version_window = Window.orderBy("load_version")
    return commits.withColumn("epoch", F.count_if(_is_overwrite()).over(version_window))


def build_load_history(
    rows: DataFrame, commits: DataFrame, sum_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each commit with ``rows_written``, ``rows_removed`` and resulting ``snapshot_rows``.

    ``sum_cols`` maps additional output column names to source columns to sum over each snapshot.
    """
    sum_cols = sum_cols or {}
    write_stats = rows.groupBy("load_version").agg(
        row_count("rows_written"),
        *(F.sum(source_col).alias(name) for name, source_col in sum_cols.items()),
    )
    loads = (
        with_epochs(commits)
        .join(write_stats, "load_version", "left")
        .fillna(0, "rows_written")
    )
    epoch_window = Window.partitionBy("epoch").orderBy("load_version")
    totals = {
        name: F.sum(name).over(epoch_window).cast(write_stats.schema[name].dataType)
        for name in sum_cols
    }
    previous_row_count = F.lag("snapshot_rows", default=0).over(
        Window.orderBy("load_version")
    )
    return (
        loads.withColumns(
            {"snapshot_rows": F.sum("rows_written").over(epoch_window), **totals}
        )
        .withColumn(
            "rows_removed", F.when(_is_overwrite(), previous_row_count).otherwise(0)
        )
        .select(
            *commits.columns, "rows_written", "snapshot_rows", "rows_removed", *sum_cols
        )
    )


def diff_snapshots(
    rows: DataFrame,
    commits: DataFrame,
    old_version: int,
    new_version: int,
    columns: Sequence[str],
) -> DataFrame:
    """Return the net inserts and deletes in ``columns`` from ``old_version`` to ``new_version``.

    Versions shared by both snapshots cancel out and are skipped. The rest are read in one scan.
    """
    (in_old, old_count), (in_new, new_count) = _get_snapshot_range(
        commits, old_version
    ), _get_snapshot_range(commits, new_version)
    in_symmetric_diff = (in_old & ~in_new) | (in_new & ~in_old)
    diff_df = _filter_committed_rows(
        rows, commits, in_symmetric_diff, old_count + new_count
    )
    weighted_df = diff_df.withColumn("copies", F.when(in_new, 1).otherwise(-1))
    return expand_copies(add_change_type(sum_signed_copies(weighted_df, columns)))


def change_feed(
    rows: DataFrame,
    commits: DataFrame,
    columns: Sequence[str],
    after_version: int | None = None,
) -> DataFrame:
    """Return the net changes in ``columns`` for each commit after ``after_version``.

    Each change record has a ``change_type``, the commit's ``load_version`` and a ``copies`` count.
    A stored row is treated as inserted by its own version and deleted by the next overwrite, so a
    single aggregation computes the changes for any number of commits.
    """
    later_commits_window = Window.orderBy(F.desc("load_version")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_overwrite = F.min(F.when(_is_overwrite(), F.col("load_version"))).over(
        later_commits_window
    )
    version_changes = (
        commits.select("load_version", next_overwrite.alias("hidden_by"))
        .selectExpr(
            "load_version",
            "stack(2, load_version, 1, hidden_by, -1) AS (commit, copies)",
        )
        .filter(
            F.isnotnull("commit")
            if after_version is None
            else F.col("commit") > after_version
        )
    )
    change_stats = version_changes.agg(
        F.min("load_version"), F.max("load_version"), row_count()
    )
    min_version, max_version, size = change_stats.first()
    rows_in_range = rows.filter(
        F.col("load_version").between(F.lit(min_version), F.lit(max_version))
    )
    weighted_df = rows_in_range.join(
        broadcast_if_small(version_changes, size), "load_version"
    ).select(F.col("commit").alias("load_version"), *map(identifier, columns), "copies")
    return add_change_type(sum_signed_copies(weighted_df, ["load_version", *columns]))


def plan_retention(
    rows: DataFrame, commits: DataFrame, retention: timedelta
) -> DataFrame:
    """Return each stored or committed version with its ``row_count`` and retention ``status``.

    The latest version is retained, along with any version committed within ``retention`` of the
    latest commit timestamp. A committed version is 'kept' if a retained snapshot depends on it and
    'expired' otherwise. An uncommitted version is 'abandoned' if a higher version has been
    committed and 'pending' otherwise.
    """
    version_col = F.col("load_version")
    global_window = Window.partitionBy()
    is_recent = F.col("load_ts") >= F.max("load_ts").over(global_window) - F.lit(
        retention
    )
    is_retained = is_recent | (version_col == F.max(version_col).over(global_window))
    reverse_epoch_window = Window.partitionBy("epoch").orderBy(version_col.desc())
    committed_versions = (
        with_epochs(commits)
        .withColumn("is_retained", is_retained)
        .select(
            version_col,
            F.bool_or("is_retained").over(reverse_epoch_window).alias("is_needed"),
        )
    )

    is_needed = F.col("is_needed")
    latest_version = F.max(F.when(is_needed.isNotNull(), version_col)).over(
        global_window
    )
    status = (
        F.when(is_needed, "kept")
        .when(~is_needed, "expired")
        .when(version_col < latest_version, "abandoned")
        .otherwise("pending")
    )
    versions = committed_versions.join(
        rows.groupBy(version_col).agg(row_count()), "load_version", "full"
    )
    return versions.select(version_col, status.alias("status"), "row_count").fillna(
        0, "row_count"
    )


def broadcast_if_small(log_df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to ``log_df`` if its row count, ``size``, is within the threshold.

    Above the threshold the join shuffles, and Spark automatically splits the skewed partitions of
    large versions.
    """
    return F.broadcast(log_df) if size <= BROADCAST_LOG_ROWS else log_df


def _is_overwrite() -> Column:
    return F.col("load_mode") == "overwrite"


def _get_snapshot_range(commits: DataFrame, version: int | None) -> _VersionRange:
    """Return the range from the last overwrite at or before ``version`` through ``version``."""
    version_col = F.col("load_version")
    visible_commits = (
        commits if version is None else commits.filter(version_col <= version)
    )
    range_start = F.coalesce(
        F.max(F.when(_is_overwrite(), version_col)), F.min(version_col)
    )
    min_version, max_version, count = visible_commits.agg(
        range_start, F.max(version_col), row_count()
    ).first()
    return _VersionRange(
        version_col.between(min_version, max_version) if count else F.lit(False), count
    )


def _filter_committed_rows(
    rows: DataFrame, commits: DataFrame, predicate: Column, size: int
) -> DataFrame:
    versions = broadcast_if_small(
        commits.filter(predicate).select("load_version"), size
    )
    committed_rows = rows.filter(predicate).join(versions, "load_version", "left_semi")
    return committed_rows.select(*map(identifier, rows.columns))
