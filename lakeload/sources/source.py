"""A single entry point for reading sources in any supported format."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lakeload.history.versioned import read_latest
from lakeload.runtime import storage
from lakeload.schemas import Schema, to_ddl
from lakeload.sources.csv_files import read_csv
from lakeload.sources.json_files import read_json
from lakeload.sources.parsing import Reader

log = logging.getLogger(__name__)

# "versioned" is this library's own table format, backed by a commit log. Avro and Delta fail unless
# their connector is on the classpath.
FORMATS = ("csv", "json", "parquet", "orc", "avro", "delta", "versioned")
DEFAULT_FORMAT = "parquet"


@dataclass(frozen=True)
class Source:
    """A file-based data source from one upstream system.

    Attributes:
        name: The source name used in reports and in the ``source_system`` column.
        format: One of :data:`FORMATS`, case-insensitive. An unknown format logs a warning and
            falls back to Parquet.
        path: A file, a directory or a glob pattern.
        schema: The declared schema. Providing one avoids an inference pass for text formats.
        options: Spark reader options, such as ``sep``, ``nullValue`` or ``multiLine``.
    """

    name: str
    format: str
    path: str
    schema: Schema | None = None
    options: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        resolved_format = self.format.lower()
        if resolved_format not in FORMATS:
            log.warning(
                "Unknown format %r: reading %s as Parquet", self.format, self.name
            )
            resolved_format = DEFAULT_FORMAT
        object.__setattr__(self, "format", resolved_format)

    def under(self, root: str | None) -> Self:
        """Return a copy of this source, resolving a relative path against the storage ``root``."""
        return replace(self, path=storage.resolve_path(root, self.path))


def read(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``source`` into a DataFrame."""
    if source.format == "versioned":
        return read_latest(spark, source.path, source.schema)
    return read_paths(spark.read, source, source.path)


def read_if_present(spark: SparkSession, source: Source) -> DataFrame | None:
    """Read ``source``, or return ``None`` if its path does not exist."""
    if not storage.exists(spark, source.path):
        log.warning("Skipping %s: %s does not exist", source.name, source.path)
        return None
    return read(spark, source)


def read_paths(reader: Reader, source: Source, paths: str | list[str]) -> DataFrame:
    """Read ``paths`` as one scan or stream, with the format, schema and options of ``source``."""
    if source.format == "csv":
        return read_csv(reader, paths, source.schema, source.options)
    if source.format == "json":
        return read_json(reader, paths, source.schema, source.options)
    schema = to_ddl(source.schema) if source.schema else None
    return reader.load(paths, source.format, schema, **source.options)
