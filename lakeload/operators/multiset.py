"""Multiset operations on tables: net differences that account for duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.quoting import identifier
from lakeload.runtime.frames import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def sum_signed_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum the signed ``copies`` grouped by ``columns``, dropping groups that net to zero."""
    totals = df.groupBy(*map(identifier, columns)).agg(F.sum("copies").alias("copies"))
    return totals.filter(F.col("copies") != 0)


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows whose count changed, with ``copies`` as the ``new`` count minus the ``old``."""
    signed_df = old.withColumn("copies", F.lit(-1)).unionByName(
        new.withColumn("copies", F.lit(1))
    )
    return sum_signed_copies(signed_df, old.columns)


def add_change_type(df: DataFrame) -> DataFrame:
    """Move the sign of ``copies`` into a leading ``change_type`` column: 'insert' or 'delete'."""
    change_type = F.when(F.col("copies") > 0, "insert").otherwise("delete")
    return df.select(change_type.alias("change_type"), "*").withColumn(
        "copies", F.abs("copies")
    )


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows whose count is not positive.

    Large counts are first split into chunks and repartitioned, so that no single task has to
    generate every copy of a row.
    """
    copies = F.col("copies")
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    chunked_df = (
        df.filter(copies > chunk_size)
        .withColumn("copies", F.explode(F.sequence(copies, F.lit(1), -chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    combined_df = df.filter(copies.between(1, chunk_size)).union(chunked_df)
    copy_indices = F.sequence(F.lit(1), F.least(copies, chunk_size))
    return combined_df.withColumn("copies", F.explode(copy_indices)).drop("copies")
