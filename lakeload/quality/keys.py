"""Duplicate key and referential integrity reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count


def find_duplicate_keys(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their number of versions of ``columns`` and their delivery dates.

    A ``version_count`` of 1 means the key's rows are exact duplicates. These are pre-aggregated
    before the first shuffle, and the second carries only each key's set of ``delivered_on`` dates.
    """
    versions_df = (
        df.dropna(subset=key)
        .groupBy(*dict.fromkeys([key, *columns]))
        .agg(row_count("rows"), F.collect_set("delivered_on").alias("days"))
    )
    exploded_df = versions_df.select(
        key, "rows", F.posexplode_outer("days").alias("place", "day")
    )
    is_first_in_version = F.coalesce("place", F.lit(0)) == 0
    report_df = exploded_df.groupBy(key).agg(
        F.sum(F.when(is_first_in_version, F.col("rows"))).alias("row_count"),
        F.count_if(is_first_in_version).alias("version_count"),
        F.size(F.collect_set("day")).cast("bigint").alias("delivery_count"),
        F.min("day").alias("first_delivered_on"),
        F.max("day").alias("last_delivered_on"),
    )
    return report_df.filter(F.col("row_count") > 1)


def find_orphan_buyers(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return the buyers in ``orders_df`` whose ``customer_id`` is missing from ``customers_df``.

    Orders are aggregated to one row per buyer first, to avoid skew on the join key.
    """
    buyers_df = (
        orders_df.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            row_count(),
            F.count_distinct("order_id").alias("distinct_orders"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return buyers_df.join(
        customers_df.select("customer_id").distinct(), "customer_id", "left_anti"
    )
