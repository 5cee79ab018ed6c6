"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from lakeload.runtime import storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_CONCURRENT_MOVES = 16
_UNIQUE_DIGITS = 12

# Matches the suffix appended by :func:`unique_name`.
UNIQUE_GLOB = "_" + "[0-9a-f]" * _UNIQUE_DIGITS


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeload-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:_UNIQUE_DIGITS]}"


def store(df: DataFrame, parent: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in a new directory and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics, which Spark uses
    to decide on broadcast joins.
    """
    spark = df.sparkSession
    output_dir = posixpath.join(
        parent or get_checkpoint_dir(spark), unique_name("stored")
    )
    df.write.parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


class ScratchDir:
    """Context manager for a temporary directory that is deleted on exit.

    Scratch directories are the only data that this library deletes automatically.
    """

    def __init__(
        self, spark: SparkSession, parent: str | None = None, label: str = "scratch"
    ) -> None:
        self._spark = spark
        self._root = posixpath.join(
            parent or get_checkpoint_dir(spark), unique_name(f"_{label}")
        )
        self._is_irreplaceable = False
        self.folder = posixpath.join(self._root, "data")

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, kind: object, error: BaseException | None, traceback: object
    ) -> None:
        if error is not None and self._is_irreplaceable:
            error.add_note(f"A copy of the rows remains in {self.folder}")
            return
        fs, root = storage.get_fs_and_path(self._spark, self._root)
        fs.delete(root, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is readable until the ``with`` block exits."""
        return store(df, self.folder)

    def keep_on_failure(self, enabled: bool = True) -> None:
        """Set whether to skip cleanup on error, for when this may be the only copy of the data."""
        self._is_irreplaceable = enabled

    def publish(self, destination: str, rename: Callable[[str], str] = str) -> None:
        """Move the staged output from :attr:`folder` to the ``destination`` directory.

        ``rename`` maps each file or subdirectory name to its path relative to ``destination``.
        """
        fs, staging_dir = storage.get_fs_and_path(self._spark, self.folder)
        _, target_dir = storage.get_fs_and_path(self._spark, destination)

        def move_entry(entry: JavaObject) -> None:
            target = target_dir.suffix("/" + rename(entry.getName()))
            fs.mkdirs(target.getParent())
            if fs.exists(target) or not fs.rename(entry, target):
                raise OSError(
                    f"Could not move {entry.toString()} to {target.toString()}"
                )

        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            list(pool.map(move_entry, storage.list_visible_entries(fs, staging_dir)))


def list_orphaned_scratch_dirs(
    spark: SparkSession, parent: str, label: str
) -> list[str]:
    """List the :class:`ScratchDir` paths with ``label`` left under ``parent`` by aborted runs."""
    return storage.glob(spark, posixpath.join(parent, f"_{label}{UNIQUE_GLOB}"))
