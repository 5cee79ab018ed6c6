"""Predefined table loads and catalog reports over the feed archive in ``data_dir``."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.operators.cleaning import Rules, select_declared, standardize
from lakeload.runtime.frames import union_all
from lakeload.runtime.threads import run_concurrently
from lakeload.schemas import CUSTOMER
from lakeload.sources.archive import CUTOFF, FEEDS, RUN_DATE, Archive, split_at
from lakeload.tables import catalog
from lakeload.tables.compaction import get_partition_sizes
from lakeload.tables.definitions import Table
from lakeload.tables.migration import migrate
from lakeload.tables.partitions import filter_by_load_date
from lakeload.tables.writer import load, publish
from lakeload.workspace import Workspace


def load_as_format(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = ("parquet", "orc")
) -> DataFrame:
    """Load the Parquet feed into one table per format and union the rows, tagged by format."""
    feed_df = Archive(spark, data_dir).feed("parquet_feed")
    customers_df = standardize(feed_df, Rules(trim=()), RUN_DATE)
    database = Workspace(spark, "load_as_format").database

    def publish_in_format(storage_format: str) -> DataFrame:
        table = database.table(f"customer_{storage_format}", format=storage_format)
        table_df = publish(customers_df, table)
        provider = catalog.describe_table(spark, table)["provider"].lower()
        return table_df.select(F.lit(provider).alias("storage_format"), "*")

    return union_all(
        run_concurrently(spark, *(partial(publish_in_format, name) for name in formats))
    )


def migrate_table_schema(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the bulk feed untyped up to ``cutoff``, migrate to a typed schema, append the rest."""
    early_df, late_df = split_at(
        Archive(spark, data_dir).feed("bulk_feed"), cutoff, "delivered_on"
    )
    table = Workspace(spark, "migrate").database.table(
        "customers", partition_by=["delivered_on"]
    )
    target_schema = {**CUSTOMER, "source_system": "string", "delivered_on": "date"}
    load(early_df, table)
    migrate(spark, table, target_schema)
    tagged_df = late_df.withColumn("source_system", F.lit("bulk"))
    load(select_declared(tagged_df, target_schema), table, "append")
    return catalog.read_table(spark, table)


def load_managed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the bulk feed with the default rules and load it into a managed table."""
    customers_df = Archive(spark, data_dir).feed("bulk_feed").select(*CUSTOMER)
    table = Workspace(spark, "load_managed").database.managed_table("customer_bulk")
    table_df = publish(standardize(customers_df, Rules(), RUN_DATE), table)
    if (table_type := catalog.describe_table(spark, table)["type"]) != "MANAGED":
        raise RuntimeError(
            f"The catalog registered {table.qualified_name} as {table_type}"
        )
    return table_df


def table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers partitioned by load date, refresh statistics and return catalog metadata."""
    table = Workspace(spark, "table_metadata").database.table(
        "customer_loads",
        partition_by=["load_dt"],
        comment="Customer loads",
        properties={"feed": "customers"},
    )
    load(Archive(spark, data_dir).feed("customer_loads").drop("load_version"), table)
    catalog.refresh_statistics(spark, table)
    return catalog.table_metadata(spark, table)


def filter_load_date(
    spark: SparkSession, data_dir: str, day: date = date(2026, 2, 21)
) -> DataFrame:
    """Return the customer rows loaded on ``day``, scanning only that partition."""
    database = Workspace(spark, "filter_load_date").database
    loads_df = Archive(spark, data_dir).feed("customer_loads").drop("load_version")
    return filter_by_load_date(
        publish(loads_df, database.table("loads", partition_by=["load_dt"])), day
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the customer change log as a table and read it by its qualified name."""
    (table,) = _register_feeds(spark, data_dir, ["customer_updates"])
    return catalog.read_table(spark, table)


def preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return up to ``rows`` arbitrary rows of the order table. The limit ends the scan early."""
    (table,) = _register_feeds(spark, data_dir, ["order_feed"])
    return catalog.read_table(spark, table).limit(rows)


def table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk feed and return the number of rows written and the table's row count."""
    table = Workspace(spark, "table_count").database.table("customer_bulk")
    result = load(Archive(spark, data_dir).feed("bulk_feed"), table)
    rows_written = F.lit(result.rows).cast("bigint").alias("rows_written")
    return catalog.read_table(spark, table).agg(rows_written, row_count())


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every feed in one database and list its tables with their column and row counts."""
    database = _register_feeds(spark, data_dir, FEEDS)[0].database
    summary_dfs = []
    for name in catalog.list_tables(spark, database):
        table_df = catalog.read_table(spark, database.table(name))
        metadata_cols = (
            F.lit(name).alias("table_name"),
            F.lit(len(table_df.columns)).alias("column_count"),
        )
        summary_dfs.append(table_df.agg(*metadata_cols, row_count()))
    return union_all(summary_dfs)


def table_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the change log table exists before and after loading, and its row count."""
    table = Workspace(spark, "table_exists").database.table("customer_updates")
    exists_before = catalog.table_exists(spark, table)
    table_df = publish(Archive(spark, data_dir).feed("customer_updates"), table)
    exists_after = catalog.table_exists(spark, table)
    return table_df.agg(
        F.lit(exists_before).alias("before_load"),
        F.lit(exists_after).alias("after_load"),
        row_count(),
    )


def create_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database and load a managed table into it.

    Return the database comment, whether the table is under its location, and the row count.
    """
    database = replace(
        Workspace(spark, "create_database").database, comment="Customer warehouse"
    )
    catalog.create_database(spark, database)
    metadata = spark.catalog.getDatabase(database.name)
    table = database.managed_table("customers")
    table_df = publish(Archive(spark, data_dir).feed("bulk_feed"), table)
    is_in_database_dir = catalog.table_location(spark, table).startswith(
        unquote(metadata.locationUri)
    )
    return table_df.agg(
        F.lit(metadata.description).alias("database_comment"),
        F.lit(is_in_database_dir).alias("holds_table"),
        row_count(),
    )


def create_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read an external table over the customer loads with a subset of their columns."""
    location = Archive(spark, data_dir).path("customer_loads")
    database = Workspace(spark, "create_external_table").database
    table = Table(
        database,
        "customers",
        location,
        comment="Customers",
        properties={"feed": "loads"},
    )
    catalog.declare_table(spark, table, {**CUSTOMER, "load_dt": "date"})
    return catalog.read_table(spark, table)


def create_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a table partitioned by delivery date, and return partition row counts."""
    database = Workspace(spark, "create_partitioned_table").database
    table = database.table("deliveries", partition_by=["delivered_on"])
    catalog.declare_table(spark, table, FEEDS["bulk_feed"])
    load(Archive(spark, data_dir).feed("bulk_feed"), table, "append")
    return get_partition_sizes(spark, table).select("delivered_on", "row_count")


def create_provider_table(
    spark: SparkSession, data_dir: str, provider: str = "orc"
) -> DataFrame:
    """Create and load a change log table using ``provider``, and return its non-column metadata."""
    database = Workspace(spark, "create_provider_table").database
    table = database.table(
        "changes", format=provider, properties={"change_feed": "true"}
    )
    catalog.declare_table(spark, table, FEEDS["customer_updates"])
    load(Archive(spark, data_dir).feed("customer_updates"), table, "append")
    catalog.refresh_statistics(spark, table)
    return catalog.table_metadata(spark, table).filter(F.col("section") != "column")


def _register_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[str]
) -> list[Table]:
    """Register each of ``feeds`` in a new database as an external table over its existing files."""
    archive = Archive(spark, data_dir)
    database = Workspace(spark, "archive").database
    tables = [Table(database, name, archive.path(name)) for name in feeds]
    for table in tables:
        catalog.declare_table(spark, table, FEEDS[table.name])
    return tables
