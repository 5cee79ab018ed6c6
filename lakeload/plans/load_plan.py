"""Configuration for a single load run."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakeload.functions.measures import row_count
from lakeload.history.versioned import VersionedTable
from lakeload.operators.cleaning import Rules, Step, apply_steps, standardize
from lakeload.runtime import storage
from lakeload.sources.source import Source
from lakeload.tables import catalog
from lakeload.tables.definitions import COMMITS_SUFFIX, Database, Table
from lakeload.tables.writer import LoadResult, TableExistsError, load, write_mode


@dataclass(frozen=True)
class LoadPlan:
    """A set of sources and the settings for loading them into tables.

    Attributes:
        sources: Sources keyed by target table name.
        database: The target database, including its warehouse directory.
        mode: The write mode: 'overwrite', 'append', 'ignore' or 'error'.
        storage_format: The file format of the tables.
        run_date: The load date of all sources, so a run never spans two dates. Defaults to today.
        rules: Configuration for the standard transform.
        steps: User-defined transformations, applied in order after the standard transform.
        partition_by: The partition columns of the tables.
        managed: Whether the tables are managed, meaning the catalog owns their files.
        storage_root: The base directory for relative source paths and table locations.
        locations: Directories of tables stored outside the warehouse, keyed by table name.
        versioned: Whether each load commits a new version and earlier ones stay readable.
    """

    sources: Mapping[str, Source]
    database: Database
    mode: str = "overwrite"
    storage_format: str = "parquet"
    run_date: date = field(default_factory=date.today)
    rules: Rules = field(default_factory=Rules)
    steps: Sequence[Step] = ()
    partition_by: Sequence[str] = ()
    managed: bool = False
    storage_root: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    versioned: bool = False

    def __post_init__(self) -> None:
        write_mode(self.mode)
        if self.versioned and self.partition_by:
            raise ValueError("Versioned tables are partitioned by their version alone")
        for name, location in self.locations.items():
            table_dir = PurePosixPath(
                posixpath.normpath(storage.resolve_path(self.storage_root, location))
            )
            paths = (
                posixpath.normpath(self.source(table).path) for table in self.sources
            )
            if not location or any(
                PurePosixPath(path).is_relative_to(table_dir) for path in paths
            ):
                raise ValueError(
                    f"The location {location!r} of {name} would hold a source"
                )

    def source(self, table_name: str) -> Source:
        """Return a table's source, with its path resolved against the storage root."""
        return self.sources[table_name].under(self.storage_root)

    def table(self, name: str) -> Table:
        """Return the table definition, using this plan's database, format and partitioning."""
        table_factory = (
            self.database.managed_table if self.managed else self.database.table
        )
        table = table_factory(
            name, format=self.storage_format, partition_by=self.partition_by
        )
        if name in self.locations:
            return replace(
                table,
                location=storage.resolve_path(self.storage_root, self.locations[name]),
            )
        return table

    def plain_table(self, name: str) -> Table:
        """Like :meth:`table`, but reject versioned plans. For jobs that bypass the commit log."""
        if self.versioned:
            raise ValueError(f"{name} is versioned, and takes only whole loads")
        return self.table(name)

    def load(self, rows: DataFrame, table_name: str) -> LoadResult:
        """Write ``rows`` to a table in this plan's mode, committing a new version if versioned."""
        spark = rows.sparkSession
        table = self.table(table_name)
        mode = write_mode(self.mode)
        if not self.versioned:
            if catalog.has_files(spark, table.sibling(COMMITS_SUFFIX)):
                raise ValueError(
                    f"{table.qualified_name} is versioned, but the plan is not"
                )
            return load(rows, table, mode, clustered=self.keeps_partitions_together)

        target = self.versions(spark, table_name)
        metrics = Observation()
        if mode in ("ignore", "error") and target.latest_version() is not None:
            if mode == "error":
                raise TableExistsError(f"{table.qualified_name} already exists")
            return LoadResult("skipped")
        target.load(
            rows.observe(metrics, row_count()),
            mode if mode == "append" else "overwrite",
        )
        return LoadResult("loaded", metrics.get["row_count"])

    def versions(self, spark: SparkSession, table_name: str) -> VersionedTable:
        """Return the :class:`VersionedTable` for a table in a versioned plan."""
        return VersionedTable(spark, self.table(table_name))

    def content(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the current rows of one of this plan's tables."""
        if self.versioned:
            return self.versions(spark, table_name).snapshot().drop("load_version")
        return catalog.read_table(spark, self.table(table_name))

    def transform(
        self, df: DataFrame, load_date: date | Column | None = None
    ) -> DataFrame:
        """Apply the rules, then the user-defined steps. ``load_date`` defaults to the run date."""
        resolved_date = self.run_date if load_date is None else load_date
        return apply_steps(standardize(df, self.rules, resolved_date), self.steps)

    @property
    def keeps_partitions_together(self) -> bool:
        """Whether each input file maps to one table partition, so the write needs no shuffle."""
        return not self.steps and set(self.partition_by) <= {
            self.rules.stamp,
            "source_system",
        }
