"""Path and listing utilities for any Hadoop file system the session is configured for."""

import posixpath
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark readers skip files and directories with these name prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def resolve_path(root: str | None, path: str) -> str:
    """Resolve ``path`` against the storage ``root``, unless it is absolute or a URI."""
    if not root or urlparse(path).scheme:
        return path
    return posixpath.join(root, path)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a full URI. The catalog and readers resolve relative paths differently."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing paths that match ``pattern``."""
    fs, path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches ``pattern``. Storage errors propagate to the caller."""
    fs, path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``, unless the path already exists."""
    fs, marker_path = get_fs_and_path(spark, path)
    fs.createNewFile(marker_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    (fs, src_path), (_, dst_path) = get_fs_and_path(spark, source), get_fs_and_path(
        spark, target
    )
    fs.mkdirs(fs.makeQualified(dst_path).getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not move {source} to {target}")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under ``folder``, or 0 if it does not exist."""
    fs, root = get_fs_and_path(spark, folder)
    return fs.getContentSummary(root).getLength() if fs.exists(root) else 0


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a non-hidden file at any depth."""
    return bool(find_first_data_file(spark, folder))


def find_first_data_file(spark: SparkSession, folder: str) -> list[str]:
    """Return the relative path segments of the first non-hidden file under ``folder``, if any."""
    fs, root = get_fs_and_path(spark, folder)

    def search(path: JavaObject) -> list[str]:
        statuses = fs.listStatusIterator(path)
        while statuses.hasNext():
            status = statuses.next()
            if _is_visible(status):
                child_segments = [] if status.isFile() else search(status.getPath())
                if child_segments or status.isFile():
                    return [status.getPath().getName(), *child_segments]
        return []

    return search(root) if fs.exists(root) else []


def list_visible_entries(fs: JavaObject, folder: JavaObject) -> list[JavaObject]:
    """List the non-hidden paths directly under ``folder``."""
    return [status.getPath() for status in fs.listStatus(folder) if _is_visible(status)]


def _is_visible(status: JavaObject) -> bool:
    return not status.getPath().getName().startswith(_HIDDEN_PREFIXES)
