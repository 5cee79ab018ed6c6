"""Versioned tables with atomic loads.

Each load writes its rows to a dedicated partition, then appends an entry to the commit log.
Concurrent readers are supported, but only one writer may run at a time.
"""

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.history import snapshots
from lakeload.operators.cleaning import select_declared
from lakeload.runtime import storage
from lakeload.runtime.frames import create_local_df
from lakeload.schemas import COMMIT, Schema, to_ddl
from lakeload.tables import catalog
from lakeload.tables.definitions import COMMITS_SUFFIX, EXPIRED_SUFFIX, Table
from lakeload.tables.partitions import (
    list_partitions,
    remove_partitions,
    replace_partition,
)
from lakeload.tables.writer import load, write_mode

# The optional batch label is an idempotency key that lets retries skip committed batches.
_LABELLED_COMMIT_SCHEMA = {**COMMIT, "batch_label": "string"}


@dataclass(frozen=True)
class Batch:
    """Rows to load as a single version, identified by a unique ``label``."""

    label: str
    rows: DataFrame
    mode: str


class VersionedTable:
    """The rows in ``table``, partitioned by version, and a commit log in a table beside it."""

    def __init__(self, spark: SparkSession, table: Table) -> None:
        self._spark = spark
        self._rows = replace(table, partition_by=("load_version",))
        log_template = replace(table, format="parquet", partition_by=())
        self._commits = log_template.sibling(COMMITS_SUFFIX)
        self._expired = log_template.sibling(EXPIRED_SUFFIX)
        catalog.attach_table(
            spark, self._rows, StructType.fromDDL("load_version bigint")
        )

    @property
    def rows(self) -> DataFrame:
        """All stored rows, including uncommitted ones."""
        if catalog.table_exists(self._spark, self._rows):
            return catalog.read_table(self._spark, self._rows)
        return create_local_df(self._spark, [], "load_version bigint")

    @property
    def commits(self) -> DataFrame:
        """The commit log."""
        if catalog.attach_table(self._spark, self._commits):
            return catalog.read_table(self._spark, self._commits)
        return create_local_df(self._spark, [], to_ddl(_LABELLED_COMMIT_SCHEMA))

    def latest_version(self) -> int | None:
        """Return the highest committed version, or ``None`` if there are no commits."""
        return self.commits.agg(F.max("load_version")).first()[0]

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Return the snapshot as of ``version`` (default: latest), raising if it has expired."""
        if version is not None and catalog.attach_table(self._spark, self._expired):
            version_col = F.col("load_version")
            resolved_version_df = self.commits.filter(version_col <= version).agg(
                F.max(version_col)
            )
            if resolved_version_df.intersect(
                catalog.read_table(self._spark, self._expired)
            ).count():
                raise ValueError(
                    f"Version {version} of {self._rows.qualified_name} has expired"
                )
        return snapshots.snapshot(self.rows, self.commits, version)

    def snapshot_at_time(self, timestamp: datetime) -> DataFrame:
        """Return the snapshot as of ``timestamp``. Naive datetimes are interpreted as UTC."""
        utc_timestamp = (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
        version = snapshots.version_at(self.commits, utc_timestamp)
        return self.rows.limit(0) if version is None else self.snapshot(version)

    def history(self) -> DataFrame:
        """Return each commit with its rows written, rows removed and resulting table row count."""
        return snapshots.build_load_history(self.rows, self.commits)

    def declare(self, schema: Schema) -> None:
        """Declare the schema so that the table can be read before its first load."""
        catalog.declare_table(
            self._spark, self._rows, {**schema, "load_version": "bigint"}
        )

    def adopt(self, rows: DataFrame, commits: DataFrame) -> None:
        """Create the table from another table's rows and commits, preserving version numbers."""
        load(rows, self._rows, "error")
        load(select_declared(commits, _LABELLED_COMMIT_SCHEMA), self._commits, "error")

    def load(
        self,
        df: DataFrame,
        mode: str,
        label: str | None = None,
        version: int | None = None,
    ) -> int:
        """Write and commit ``df`` as ``version``, defaulting to the next version.

        Any data left in that version's partition by an interrupted load is overwritten, so a retry
        can reuse the version without creating duplicates.
        """
        mode = write_mode(mode)
        if mode not in ("overwrite", "append"):
            raise ValueError(f"A version can overwrite or append, but not {mode}")
        latest = self.latest_version()
        if version is None:
            version = 0 if latest is None else latest + 1
        elif latest is not None and version <= latest:
            raise ValueError(
                f"Version {version} does not follow the latest version, {latest}"
            )
        versioned_df = df.withColumn("load_version", F.lit(version).cast("bigint"))
        replace_partition(versioned_df, self._rows, {"load_version": version})
        self.commit(version, mode, label)
        return version

    def commit(self, version: int, mode: str, label: str | None) -> None:
        """Make the rows of ``version`` visible by appending a single file to the commit log."""
        entry = (version, datetime.now(UTC).replace(tzinfo=None), mode, label)
        load(
            create_local_df(self._spark, [entry], to_ddl(_LABELLED_COMMIT_SCHEMA)),
            self._commits,
            "append",
        )

    def load_batches(self, batches: Iterable[Batch]) -> list[int]:
        """Load ``batches`` in order, skipping committed ones, and return the new versions."""
        batches = list(batches)
        existing_commits = self.commits.filter(
            F.col("batch_label").isin([batch.label for batch in batches])
        )
        committed_labels = {commit.batch_label for commit in existing_commits.collect()}
        pending = [batch for batch in batches if batch.label not in committed_labels]
        return [self.load(batch.rows, batch.mode, batch.label) for batch in pending]

    def restore(self, version: int) -> int:
        """Restore the snapshot at ``version`` as a new commit and return the new version.

        The new version is also higher than any uncommitted version, to avoid overwriting its rows.
        """
        stored_versions = [
            int(spec["load_version"])
            for spec in list_partitions(self._spark, self._rows)
        ]
        used_versions = [
            v for v in (*stored_versions, self.latest_version()) if v is not None
        ]
        return self.load(
            self.snapshot(version),
            "overwrite",
            version=max(used_versions, default=-1) + 1,
        )

    def expire(self, retention: timedelta) -> DataFrame:
        """Delete the rows of expired and abandoned versions and return the applied retention plan.

        See :func:`lakeload.history.snapshots.plan_retention`. Entire partitions are dropped, so no
        rows are rewritten. Commits remain as an audit trail and are marked as expired before their
        data is deleted.
        """
        plan = snapshots.plan_retention(self.rows, self.commits, retention)
        plan_rows = plan.collect()
        applied_plan = create_local_df(self._spark, plan_rows, plan.schema)
        expired_versions = applied_plan.filter(F.col("status") == "expired").select(
            "load_version"
        )
        load(expired_versions.coalesce(1), self._expired, "append")
        versions_to_drop = [
            row for row in plan_rows if row.status in ("expired", "abandoned")
        ]
        remove_partitions(
            self._spark,
            self._rows,
            [{"load_version": row.load_version} for row in versions_to_drop],
        )
        return applied_plan


def is_versioned(spark: SparkSession, table: Table) -> bool:
    """Check whether ``table`` has a commit log or data from an uncommitted first version."""
    commits_table = table.sibling(COMMITS_SUFFIX)
    return (
        catalog.table_exists(spark, commits_table)
        or catalog.has_files(spark, commits_table)
        or storage.exists(spark, posixpath.join(table.folder, "load_version=*"))
    )


def read_latest(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read the latest snapshot of the transaction-log table at ``path``, bypassing the catalog.

    Supports Delta tables, which require the Delta connector, and external
    :class:`VersionedTable` tables stored as Parquet.
    """
    if storage.exists(spark, posixpath.join(path, "_delta_log")):
        return spark.read.format("delta").load(path)
    schema_ddl = to_ddl({**schema, "load_version": "bigint"}) if schema else None
    commits = spark.read.schema(to_ddl(COMMIT)).parquet(
        path.rstrip("/") + COMMITS_SUFFIX
    )
    rows = spark.read.load(path, "parquet", schema_ddl)
    return snapshots.snapshot(rows, commits).drop("load_version")
