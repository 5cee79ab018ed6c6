"""Incremental replication of a versioned table using its change feed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.quoting import identifier
from lakeload.history import snapshots
from lakeload.history.versioned import VersionedTable
from lakeload.operators.multiset import difference, expand_copies, sum_signed_copies
from lakeload.tables import catalog
from lakeload.tables.definitions import Table
from lakeload.tables.partitions import replace_partition


class ReplicaMismatchError(Exception):
    """Raised when a replica differs from the source snapshot at its last synced version."""


class Replica:
    """A replica of selected ``columns`` of a versioned table, with a log of received changes.

    The replica is itself versioned, using the source's version numbers. Its data and sync
    checkpoint therefore advance in a single commit, so an interrupted run is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, table: Table, columns: Sequence[str]
    ) -> None:
        self._spark = spark
        self._columns = list(columns)
        self._copy = VersionedTable(spark, table)
        self._changes = replace(table.sibling("_changes"), partition_by=("sync_run",))

    def read(self) -> DataFrame:
        """Return the latest snapshot of the replica."""
        return self._copy.snapshot().select(*map(identifier, self._columns))

    def changes(self) -> DataFrame:
        """Return all received changes. See :func:`lakeload.history.snapshots.change_feed`."""
        catalog.attach_table(self._spark, self._changes)
        return catalog.read_table(self._spark, self._changes)

    def sync(
        self,
        rows: DataFrame,
        commits: DataFrame,
        through: int | None = None,
        run: int | None = None,
    ) -> None:
        """Apply source commits since the last sync, up to and including ``through`` if given.

        ``run`` is the run number shown in the report. It defaults to the last committed run
        number plus one.
        """
        checkpoint = self._copy.commits.agg(
            F.max("load_version"), F.max(_sync_run_column())
        )
        synced_version, last_run = checkpoint.first()
        run = run or (last_run or 0) + 1
        if run <= (last_run or 0):
            raise ValueError(f"Run {run} does not follow run {last_run}")
        selected_commits = (
            commits
            if through is None
            else commits.filter(F.col("load_version") <= through)
        )
        target_version = selected_commits.agg(F.max("load_version")).first()[0]

        feed_metrics = Observation()
        feed = snapshots.change_feed(
            rows, selected_commits, self._columns, synced_version
        )
        delete_count = F.count_if(F.col("change_type") == "delete").alias("deletes")
        tagged_feed = feed.withColumn("sync_run", F.lit(run)).observe(
            feed_metrics, delete_count
        )
        replace_partition(tagged_feed, self._changes, {"sync_run": run})
        if target_version is None or (
            synced_version is not None and target_version <= synced_version
        ):
            return

        run_changes = self.changes().filter(F.col("sync_run") == run)
        weighted_df = run_changes.select(
            *map(identifier, self._columns), _signed_copies()
        )
        # Insert-only changes can be appended without reading the existing replica data.
        needs_overwrite = synced_version is not None and feed_metrics.get["deletes"] > 0
        if needs_overwrite:
            weighted_df = weighted_df.unionByName(
                self.read().withColumn("copies", F.lit(1))
            )
        output_df = expand_copies(sum_signed_copies(weighted_df, self._columns))
        self._copy.load(
            output_df,
            "overwrite" if needs_overwrite else "append",
            str(run),
            target_version,
        )

    def verify(self, rows: DataFrame, commits: DataFrame) -> None:
        """Raise :class:`ReplicaMismatchError` if the replica differs from the synced snapshot."""
        version = self._copy.latest_version()
        if version is None:
            return
        actual = self.read()
        expected = snapshots.snapshot(rows, commits, version).select(
            *map(identifier, actual.columns)
        )
        if mismatch_count := difference(expected, actual).count():
            raise ReplicaMismatchError(
                f"{mismatch_count} distinct rows differ from version {version}"
            )

    def report(self, commits: DataFrame) -> DataFrame:
        """Return the insert and delete counts, sync run and replica row count per source commit."""
        signed_changes = self.changes().select("load_version", _signed_copies())
        change_counts = signed_changes.groupBy("load_version").agg(
            F.sum(F.greatest("copies", F.lit(0))).alias("rows_inserted"),
            F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("rows_deleted"),
        )
        sync_runs = self._copy.commits.select("load_version", _sync_run_column())
        version_stats = (
            commits.select("load_version")
            .join(change_counts, "load_version", "left")
            .fillna(0)
            .join(sync_runs, "load_version", "left")
        )
        net_change = F.col("rows_inserted") - F.col("rows_deleted")
        return version_stats.select(
            *change_counts.columns,
            F.min("sync_run")
            .over(Window.orderBy(F.desc("load_version")))
            .alias("synced_in_run"),
            F.sum(net_change).over(Window.orderBy("load_version")).alias("copy_rows"),
        )


def _sync_run_column() -> Column:
    return F.col("batch_label").cast("int").alias("sync_run")


def _signed_copies() -> Column:
    sign = F.when(F.col("change_type") == "insert", 1).otherwise(-1)
    return (sign * F.col("copies")).alias("copies")
