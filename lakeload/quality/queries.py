"""Built-in data quality reports over the feed archive in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators.cleaning import Rules, select_declared, standardize
from lakeload.quality import columns, keys, loads, sketches
from lakeload.runtime.frames import union_tagged
from lakeload.schemas import CUSTOMER, ORDER_TYPES
from lakeload.sources.archive import Archive
from lakeload.sources.source import read
from lakeload.tables.catalog import read_table
from lakeload.tables.writer import publish
from lakeload.workspace import Workspace


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw Parquet feed's columns, data types and non-null counts."""
    return columns.profile_source(
        read(spark, Archive(spark, data_dir).parquet_source())
    )


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed bulk feed, then profile each column's nulls, distinct values and range."""
    customers_df = select_declared(Archive(spark, data_dir).feed("bulk_feed"), CUSTOMER)
    table = Workspace(spark, "table_statistics").database.table("customer_bulk")
    return columns.compute_column_statistics(publish(customers_df, table))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the bulk and order feeds that lenient casts convert to null."""
    archive = Archive(spark, data_dir)
    casts = {
        name: type_name for name, type_name in CUSTOMER.items() if type_name != "string"
    }
    reports = {
        feed: columns.count_cast_failures(archive.feed(feed), types)
        for feed, types in (("bulk_feed", casts), ("order_feed", ORDER_TYPES))
    }
    return union_tagged(reports, "table_name")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts and load dates of the customer loads, per country and overall."""
    return loads.summarize_loads(
        Archive(spark, data_dir).feed("customer_loads"), by=["country"]
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay and cumulative completeness of each order date, per load."""
    return loads.summarize_late_arrivals(
        Archive(spark, data_dir).orders(), "order_date"
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order row count with the median for the same weekday."""
    return loads.detect_volume_anomalies(Archive(spark, data_dir).orders())


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customers that would be duplicated by appending the bulk deliveries."""
    rules = Rules(trim=None, casts=CUSTOMER, stamp=None)
    bulk_df = standardize(Archive(spark, data_dir).feed("bulk_feed"), rules)
    return keys.find_duplicate_keys(bulk_df, "customer_id", list(CUSTOMER))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the buyers in the order feed that are missing from all three customer feeds."""
    archive = Archive(spark, data_dir)
    return keys.find_orphan_buyers(archive.feed("order_feed"), archive.customers())


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct key counts from stored daily sketches of orders."""
    table = Workspace(spark, "approx_distinct_keys").database.table("key_sketches")
    sketches.record_key_sketches(Archive(spark, data_dir).orders(), table)
    return sketches.estimate_cumulative_distinct_keys(read_table(spark, table))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount percentiles for each load date."""
    return sketches.estimate_amount_quantiles(Archive(spark, data_dir).orders())
