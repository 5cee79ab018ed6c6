"""Deterministic, key-based sampling that keeps related rows together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1_000_000


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for approximately ``fraction`` of the non-null keys.

    Selection depends only on the key's string value and the seed. Tables sampled separately
    therefore keep the same keys and remain joinable, and no shuffle is needed.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(_HASH_BUCKETS)
    )
    return df.filter(F.isnotnull(key) & (bucket < fraction * _HASH_BUCKETS))
