"""Database and table definitions. Instantiating one does not modify the catalog."""

import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from lakeload.functions.quoting import identifier

# Formats in which a table is just the files under its location. Other providers, such as Delta,
# track their own partitions and overwrite data in their own transactions.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")

# Suffixes of the internal tables that the library maintains alongside a user's table.
COMMITS_SUFFIX = "_commits"
EXPIRED_SUFFIX = "_commits_expired"
PENDING_SUFFIX = "_pending"
BOOKKEEPING_SUFFIXES = (COMMITS_SUFFIX, EXPIRED_SUFFIX, PENDING_SUFFIX)

# Options that text formats need for a lossless round trip. By default they truncate timestamps to
# milliseconds, and CSV trims whitespace, treats empty strings as null and splits rows at newlines.
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_LOSSLESS_OPTIONS = {
    "json": _LOSSLESS_TIMESTAMP_OPTIONS,
    "csv": {
        **_LOSSLESS_TIMESTAMP_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "\N{SYMBOL FOR NULL}",
    },
}


@dataclass(frozen=True)
class Database:
    """A database stored in a directory under ``warehouse``."""

    name: str
    warehouse: str
    comment: str | None = None

    def __post_init__(self) -> None:
        _validate_name(self.name)

    @property
    def location(self) -> str:
        """The default parent directory of the database's tables."""
        return posixpath.join(self.warehouse, self.name)

    def table(self, name: str, **settings: Any) -> "Table":
        """Define an external table in its own directory under the database's location."""
        return Table(self, name, posixpath.join(self.location, name), **settings)

    def managed_table(self, name: str, **settings: Any) -> "Table":
        """Define a managed table. The catalog picks its location and deletes its files on drop."""
        return Table(self, name, None, **settings)


@dataclass(frozen=True)
class Table:
    """A table that is external if it has a ``location``, and managed otherwise."""

    database: Database
    name: str
    location: str | None
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    comment: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _validate_name(self.name)

    @property
    def qualified_name(self) -> str:
        """The quoted ``database.table`` name for use in SQL."""
        return f"{identifier(self.database.name)}.{identifier(self.name)}"

    @property
    def folder(self) -> str:
        """The table's ``location``, or the catalog's default location for a managed table."""
        managed_location = posixpath.join(self.database.location, self.name.lower())
        return (self.location or managed_location).rstrip("/")

    @property
    def options(self) -> Mapping[str, str]:
        """The reader and writer options for the table's format."""
        return _LOSSLESS_OPTIONS.get(self.format.lower(), {})

    @property
    def is_plain_files(self) -> bool:
        """Whether the format is one of :data:`FILE_FORMATS`."""
        return self.format.lower() in FILE_FORMATS

    def sibling(self, suffix: str) -> Self:
        """Return a copy of this definition with ``suffix`` appended to its name and location."""
        location = self.location and self.location.rstrip("/") + suffix
        return replace(self, name=self.name + suffix, location=location)


def _validate_name(name: str) -> None:
    """Reject names that are unsafe as directory names: '..' or '' could overwrite other tables."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a valid name; use letters, digits and underscores"
        )
