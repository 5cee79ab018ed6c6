"""An isolated directory and database for one run of a predefined query."""

import posixpath

from pyspark.sql import SparkSession

from lakeload.runtime.scratch import get_checkpoint_dir, unique_name
from lakeload.tables.definitions import Database


class Workspace:
    """A unique directory on shared storage, with a database located inside it.

    Query results read from it lazily, so the directory is not deleted when the query returns.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        name = unique_name(label)
        self.root = posixpath.join(get_checkpoint_dir(spark), name)
        self.database = Database(name, self.folder("warehouse"))

    def folder(self, *parts: str) -> str:
        """Return the path of ``parts`` under the workspace root."""
        return posixpath.join(self.root, *parts)
