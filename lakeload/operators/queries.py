"""Predefined transformations and key profiling queries over the feed archive in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators import cleaning, skew
from lakeload.operators.sampling import sample_by_key
from lakeload.runtime.frames import union_all
from lakeload.runtime.threads import run_concurrently
from lakeload.schemas import CUSTOMER, CUSTOMER_EXTRAS, MONEY, ORDER_TYPES
from lakeload.sources.archive import RUN_DATE, Archive
from lakeload.tables.writer import publish
from lakeload.workspace import Workspace


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the Parquet feed using a list that includes one numeric and two missing columns."""
    columns = ["customer_id", "customer_name", "email", "City", "notes"]
    trimmed_df = cleaning.trim_columns(
        Archive(spark, data_dir).feed("parquet_feed"), columns
    )
    return trimmed_df.select("customer_id", "customer_name", "email", "address", "city")


def trim_all_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all top-level string columns of the Parquet feed. Nested strings are unchanged."""
    trimmed_df = cleaning.trim_columns(Archive(spark, data_dir).feed("parquet_feed"))
    string_cols = [
        name for name, data_type in trimmed_df.dtypes if data_type == "string"
    ]
    return trimmed_df.select("customer_id", *string_cols, *CUSTOMER_EXTRAS)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the bulk feed's id, date, flag and amount, returning each next to its raw string."""
    raw_to_source = {
        "raw_id": "customer_id",
        "raw_date": "registration_date",
        "raw_flag": "is_active",
        "raw_amount": "amount",
    }
    bulk_df = Archive(spark, data_dir).feed("bulk_feed")
    with_raw_df = bulk_df.withColumns(
        {raw: F.col(name) for raw, name in raw_to_source.items()}
    )
    typed_df = cleaning.cast_columns(with_raw_df, {**CUSTOMER, **ORDER_TYPES})
    return typed_df.select(*(name for pair in raw_to_source.items() for name in pair))


def cast_with_unusable_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the Parquet feed using rules that include two invalid casts and one missing column."""
    casts = {
        "city": "WORDS",
        "registration_date": "STRING",
        "is_active": "INT",
        "amount": MONEY,
        "tags": "DATE",
        "order_date": "DATE",
    }
    df = cleaning.cast_columns(Archive(spark, data_dir).feed("parquet_feed"), casts)
    return df.select(
        "customer_id", "city", "registration_date", "is_active", "amount", "tags"
    )


def add_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Parquet feed's customers with the stale ``load_dt`` replaced by the run date."""
    dated_df = cleaning.add_load_date(
        Archive(spark, data_dir).feed("parquet_feed"), RUN_DATE
    )
    return dated_df.select("customer_id", "customer_name", "load_dt")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all strings in the bulk feed, cast its columns and add an ``ingested_on`` date."""
    rules = cleaning.Rules(trim=None, casts=CUSTOMER, stamp="ingested_on")
    return cleaning.standardize(
        Archive(spark, data_dir).feed("bulk_feed"), rules, RUN_DATE
    )


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the order feed's skew on ``customer_id``."""
    return skew.key_skew_profile(
        Archive(spark, data_dir).feed("order_feed"), "customer_id"
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return customers with at least ``share`` of the order feed, with estimated row counts."""
    return skew.find_hot_keys(
        Archive(spark, data_dir).feed("order_feed"), "customer_id", share
    )


def repartition_by_key(
    spark: SparkSession, data_dir: str, partitions: int = 200
) -> DataFrame:
    """Write the order feed hash-partitioned by customer, and report each customer's partition.

    A single task handles all rows of the largest customer; :func:`repartition_evenly` avoids that.
    """
    orders = Archive(spark, data_dir).feed("order_feed")
    table = Workspace(spark, "repartition_by_key").database.table("orders_by_customer")
    published_df = publish(
        skew.repartition_by_key(orders, ["customer_id"], partitions), table
    )
    placement = skew.summarize_key_placement(published_df, "customer_id")
    return placement.withColumn("partition_count", F.lit(partitions))


def repartition_evenly(
    spark: SparkSession, data_dir: str, partitions: int = 32
) -> DataFrame:
    """Write the order feed repartitioned by customer, salting keys too large for one partition."""
    orders = Archive(spark, data_dir).feed("order_feed")
    table = Workspace(spark, "repartition_evenly").database.table("orders_by_customer")
    published_df = publish(
        skew.repartition_evenly(orders, "customer_id", partitions), table
    )
    return skew.summarize_key_placement(published_df, "customer_id")


def sample_for_testing(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write test samples of the customers and orders, and count the rows per sampled customer."""
    archive = Archive(spark, data_dir)
    database = Workspace(spark, "sample_for_testing").database

    def write_sample(feed: str) -> DataFrame:
        sample_df = sample_by_key(archive.feed(feed), "customer_id", fraction, seed)
        published_df = publish(sample_df, database.table(feed))
        return published_df.select("customer_id", F.lit(feed).alias("feed"))

    samples = run_concurrently(
        spark, lambda: write_sample("parquet_feed"), lambda: write_sample("order_feed")
    )
    return (
        union_all(samples)
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("feed") == "parquet_feed").alias("customer_rows"),
            F.count_if(F.col("feed") == "order_feed").alias("order_rows"),
        )
    )
