"""Unpack archived feeds into a landing directory to replay or backfill a load."""

import posixpath
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.runtime.frames import create_local_df
from lakeload.runtime.scratch import ScratchDir

DAY_FOLDERS = "{year}/{month}/{day}"

# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
_IDS_PER_PARTITION = 2**33
# Spark only lists directories in parallel on the executors when there are more than 32.
_MIN_SHARDS = 40


def unpack_csv(lines: DataFrame, output_dir: str, columns: Iterable[str]) -> None:
    """Write archived CSV ``lines`` that share the same ``columns`` as files with a header.

    Each task writes one file with one header. This produces evenly sized files without a shuffle,
    regardless of the original file sizes.
    """
    records_df = lines.filter(F.col("line_no") != 1).select("line_text")
    blank_line_df = create_local_df(lines.sparkSession, [("",)], "line_text string")
    is_first_in_partition = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    header = F.when(is_first_in_partition, ",".join(columns))
    # The blank line ensures that a header is written even when there are no records.
    output_df = records_df.union(blank_line_df).select(
        F.concat_ws("\n", header, "line_text")
    )
    output_df.write.option("maxRecordsPerFile", 0).text(output_dir)


def unpack_files(files: DataFrame, output_dir: str) -> None:
    """Write each ``file_text`` to a separate file, partitioned by ``file_id``.

    Partition directories are grouped into one ``shard`` per task, so committing and listing them
    takes one operation per shard instead of one per file.
    """
    num_shards = max(files.sparkSession.sparkContext.defaultParallelism, _MIN_SHARDS)
    shard = F.pmod(F.hash("file_id"), F.lit(num_shards)).alias("shard")
    output_df = files.select(
        shard, "file_id", F.regexp_replace("file_text", r"\n\z", "")
    )
    output_df.repartitionById(num_shards, "shard").write.partitionBy(
        "shard", "file_id"
    ).text(output_dir)


def unpacked_file_id() -> Column:
    """Extract ``file_id`` from a path written by :func:`unpack_files`, without partition discovery."""
    partition_value = F.substring_index(
        F.substring_index("_metadata.file_path", "file_id=", -1), "/", 1
    )
    return partition_value.cast("bigint")


def unpack_by_day(df: DataFrame, day: Column, root: str) -> str:
    """Write ``df`` as Parquet into year/month/day directories and return their path template."""
    rebalanced_df = df.withColumn("day_folder", day).hint("rebalance", "day_folder")
    with ScratchDir(df.sparkSession, root) as scratch:
        rebalanced_df.write.partitionBy("day_folder").parquet(scratch.folder)
        scratch.publish(
            root, lambda name: name.removeprefix("day_folder=").replace("-", "/")
        )
    return posixpath.join(root, DAY_FOLDERS)
