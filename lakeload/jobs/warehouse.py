"""Standard load plans, setup and post-deployment verification for the customer warehouse."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.operators.cleaning import Rules, select_declared
from lakeload.plans.load_plan import LoadPlan
from lakeload.runtime.frames import create_local_df, union_all
from lakeload.schemas import CUSTOMER, ORDER_TYPES, RAW_ORDER, to_ddl
from lakeload.sources.source import Source
from lakeload.tables import catalog
from lakeload.tables.definitions import Database

log = logging.getLogger(__name__)

FEED_TABLES = {
    "csv": "customer_csv",
    "json": "customer_json",
    "parquet": "customer_parquet",
}
CONSOLIDATED_TABLE = "customer_consolidated"
VERSIONED_TABLE = "customer_delta"
ORDER_TABLE = "order_updates"

_CUSTOMER_TABLE_SCHEMA = {**CUSTOMER, "load_dt": "date"}
_SUMMARY_SCHEMA = (
    "table_name string, row_count bigint, first_load_dt date, last_load_dt date"
)


def build_customer_plan(
    sources: Iterable[Source], database: Database, run_date: date
) -> LoadPlan:
    """Build a full-load plan for the customer feeds, with one table per source format."""
    sources_by_table = {FEED_TABLES[source.format]: source for source in sources}
    return LoadPlan(
        sources_by_table, database, run_date=run_date, rules=Rules(casts=CUSTOMER)
    )


def build_order_plan(source: Source, database: Database) -> LoadPlan:
    """Build a plan that appends daily order updates to the fact table."""
    sources = {ORDER_TABLE: source}
    rules = Rules(casts=ORDER_TYPES)
    return LoadPlan(sources, database, "append", rules=rules, partition_by=["load_dt"])


def read_order_table(spark: SparkSession, plan: LoadPlan) -> DataFrame:
    """Read the fact table for a :func:`build_order_plan` plan. It is empty until the first load."""
    table = plan.table(ORDER_TABLE)
    if catalog.attach_table(spark, table):
        return catalog.read_table(spark, table)
    return plan.transform(create_local_df(spark, [], to_ddl(RAW_ORDER)))


def create_warehouse(
    spark: SparkSession, database: Database, versioned_format: str = "parquet"
) -> None:
    """Create ``database`` and its five customer tables, preserving existing tables and files.

    Pass 'delta' as ``versioned_format`` on a cluster with the Delta Lake connector.
    """
    catalog.create_database(spark, database)
    for feed, name in FEED_TABLES.items():
        table = database.table(
            name,
            comment=f"Customers as the {feed} feed delivers them",
            properties={"feed": feed},
        )
        catalog.declare_table(spark, table, _CUSTOMER_TABLE_SCHEMA)

    consolidated_table = database.table(
        CONSOLIDATED_TABLE, partition_by=["load_dt"], comment="Customers of every feed"
    )
    consolidated_schema = {**CUSTOMER, "source_system": "string", "load_dt": "date"}
    catalog.declare_table(spark, consolidated_table, consolidated_schema)

    versioned_table = database.table(
        VERSIONED_TABLE,
        format=versioned_format,
        comment="Customers with a change feed",
        properties={"delta.enableChangeDataFeed": "true"},
    )
    catalog.declare_table(spark, versioned_table, _CUSTOMER_TABLE_SCHEMA)


def describe_warehouse(spark: SparkSession, database: Database) -> DataFrame:
    """Return column metadata and the row count for every catalog table in ``database``."""
    table_names = catalog.list_tables(spark, database)
    columns = []
    for table in map(database.table, table_names):
        partition_columns = catalog.describe_table(spark, table).get(
            "partition_columns", ()
        )
        columns += [
            (table.name, name, position, data_type, name in partition_columns)
            for position, (name, data_type) in enumerate(
                catalog.read_table(spark, table).dtypes, 1
            )
        ]
    columns_df = create_local_df(
        spark,
        columns,
        "table_name string, column_name string, column_no int, data_type string, "
        "is_partition boolean",
    )
    row_counts_df = summarize_tables(spark, database, table_names).select(
        "table_name", "row_count"
    )
    return columns_df.join(
        row_counts_df.withColumnRenamed("row_count", "table_rows"), "table_name"
    )


def verify_warehouse(
    spark: SparkSession, database: Database, expected_tables: Iterable[str]
) -> DataFrame:
    """Report whether each expected table exists, with :func:`summarize_tables` stats if it does."""
    expected_tables = list(expected_tables)
    catalog_tables = {name.lower() for name in catalog.list_tables(spark, database)}
    log.info(
        "Databases: %s; in %s: %s",
        catalog.list_databases(spark),
        database.name,
        catalog_tables,
    )
    existing_tables = [
        name for name in expected_tables if name.lower() in catalog_tables
    ]
    status_rows = [(name, name in existing_tables) for name in expected_tables]
    return create_local_df(
        spark, status_rows, "table_name string, table_exists boolean"
    ).join(summarize_tables(spark, database, existing_tables), "table_name", "left")


def summarize_tables(
    spark: SparkSession, database: Database, table_names: Iterable[str]
) -> DataFrame:
    """Return ``row_count``, ``first_load_dt`` and ``last_load_dt`` for each named table."""
    summary_dfs = [create_local_df(spark, [], _SUMMARY_SCHEMA)]
    for name in table_names:
        df = catalog.read_table(spark, database.table(name))
        summary_df = select_declared(df, {"load_dt": "date"}).agg(
            row_count(),
            F.min("load_dt").alias("first_load_dt"),
            F.max("load_dt").alias("last_load_dt"),
        )
        summary_dfs.append(summary_df.withColumn("table_name", F.lit(name)))
    return union_all(summary_dfs)
