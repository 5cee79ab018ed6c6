"""Key skew profiling, hot key detection, salted joins and repartitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakeload.functions.measures import row_count
from lakeload.functions.quoting import identifier
from lakeload.runtime.frames import get_shuffle_partitions

# Keys below this share of the rows are never salted, which bounds the number of salted keys.
_MIN_HOT_KEY_SHARE = 0.001
_SALTING_TYPES = (
    IntegralType,
    DecimalType,
    StringType,
    TimestampType,
    TimestampNTZType,
)


def key_skew_profile(df: DataFrame, key: str) -> DataFrame:
    """Summarize per-key row counts and the most frequent key in one row. Null counts as a key."""
    count_desc_order = F.struct(-F.col("rows"), F.isnull(key), key)
    key_counts = df.groupBy(key).agg(row_count("rows"))
    return key_counts.agg(
        row_count("key_count"),
        F.avg("rows").alias("mean_rows"),
        F.stddev_samp("rows").alias("stddev_rows"),
        F.min("rows").alias("min_rows"),
        F.max("rows").alias("max_rows"),
        F.min_by(key, count_desc_order).alias(f"top_{key}"),
        (F.max("rows") / F.sum("rows")).alias("top_share"),
    )


def find_hot_keys(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``share`` of the rows with a non-null key, in one pass.

    Tasks shuffle a fixed-size frequent-items sketch instead of per-key counts. The estimation error
    is below a quarter of ``share``, so keys with half of ``share`` or less are never returned.
    """
    threshold = 0.75 * share
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(16 / share)
    summary = df.filter(F.isnotnull(key)).agg(
        F.call_function(
            "approx_top_k", F.col(key), F.lit(top_k), F.lit(max_tracked)
        ).alias("top"),
        row_count("total_rows"),
    )
    estimates = summary.select(
        F.inline("top").alias(key, "estimated_rows"), "total_rows"
    )
    return estimates.filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))


def salted_left_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    condition: Column | None = None,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``facts`` to ``lookup`` on ``key`` and ``condition``, salting to avoid skew.

    Fact rows with a hot or null join key are salted across all partitions, and only the lookup rows
    for hot keys are replicated per salt. Spark's built-in skew join handling does not apply when
    ``lookup`` has just been aggregated by the same key.

    Hot key detection scans the key column of ``facts`` once. Pass ``fact_keys`` if the same keys
    are cheaper to read from another DataFrame.
    """
    num_salts = get_shuffle_partitions(facts.sparkSession)
    is_hot = _is_hot(facts if fact_keys is None else fact_keys, key, num_salts)
    salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted_df = facts.withColumn("_salt", _salt(facts, is_hot, num_salts))
    replicated_df = (
        lookup.filter(F.isnotnull(key))
        .withColumn("_lookup_salt", F.explode(salts))
        .withColumnRenamed(key, "_lookup_key")
    )
    predicates = [
        F.col(key) == F.col("_lookup_key"),
        F.col("_salt") == F.col("_lookup_salt"),
    ]
    if condition is not None:
        predicates.append(condition)
    return salted_df.join(replicated_df, predicates, "left").drop(
        "_salt", "_lookup_key", "_lookup_salt"
    )


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], partitions: int
) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` and tag every row with its ``partition_no``."""
    return df.repartition(partitions, *keys).withColumn(
        "partition_no", F.spark_partition_id()
    )


def repartition_evenly(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Like :func:`repartition_by_key`, but salt hot keys across multiple partitions."""
    salt = _salt(df, _is_hot(df, key, partitions), partitions)
    return df.repartition(partitions, key, salt).withColumn(
        "partition_no", F.spark_partition_id()
    )


def summarize_key_placement(partitioned_df: DataFrame, key: str) -> DataFrame:
    """Return each key's row count, partition count and lowest partition number."""
    partition_counts = partitioned_df.groupBy(key, "partition_no").agg(
        row_count("rows")
    )
    return partition_counts.groupBy(key).agg(
        F.sum("rows").alias("row_count"),
        F.count("partition_no").cast("int").alias("partitions_holding"),
        F.min("partition_no").alias("partition_no"),
    )


def _is_hot(df: DataFrame, key: str, partitions: int) -> Column:
    """Build a predicate for null keys and keys that fill at least half an average partition."""
    hot_keys = find_hot_keys(
        df, key, max(0.5 / partitions, _MIN_HOT_KEY_SHARE)
    ).collect()
    return F.isnull(key) | F.col(key).isin([row[key] for row in hot_keys])


def _salt(df: DataFrame, is_hot: Column, num_salts: int) -> Column:
    """Derive a salt for hot-key rows from their values and input partition ID.

    Unlike a random salt, this is deterministic across task retries. Including the partition ID
    also spreads out exact duplicates.
    """
    hash_cols = [f.name for f in df.schema if isinstance(f.dataType, _SALTING_TYPES)]
    row_hash = F.hash(F.spark_partition_id(), *map(identifier, hash_cols))
    return F.when(is_hot, F.pmod(row_hash, F.lit(num_salts))).otherwise(0)
