"""Predefined load jobs that replay the feed archive in ``data_dir`` into a new warehouse."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.customers import masking
from lakeload.functions.casts import month_first_to_iso
from lakeload.functions.measures import row_count, total_amount
from lakeload.jobs import deliveries, incremental, ingest, upserts, warehouse
from lakeload.jobs.gate import load_with_quality_gate
from lakeload.jobs.metrics import load_with_metrics
from lakeload.jobs.quarantine import load_with_quarantine
from lakeload.jobs.warehouse import (
    CONSOLIDATED_TABLE,
    ORDER_TABLE,
    build_customer_plan,
    build_order_plan,
)
from lakeload.operators.cleaning import Rules, add_load_date, cast_columns
from lakeload.plans.load_plan import LoadPlan
from lakeload.quality.loads import count_landed_rows, reconcile
from lakeload.runtime.frames import union_all, union_tagged
from lakeload.runtime.scratch import store
from lakeload.runtime.threads import run_concurrently
from lakeload.schemas import CUSTOMER, ORDER_TYPES
from lakeload.sources.archive import (
    CUTOFF,
    RUN_DATE,
    Archive,
    parse_csv_records,
    parse_json_records,
    landing_day,
    split_at,
)
from lakeload.sources.dated import list_available_days
from lakeload.tables.catalog import declare_table, is_in_warehouse, read_table
from lakeload.tables.writer import load
from lakeload.workspace import Workspace


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV, JSON and Parquet customer feeds into separate tables and audit each load."""
    plan = _prepare_customer_load(spark, data_dir, "ingest_sources")
    measures = (
        row_count("rows_loaded"),
        F.count_if(F.isnull("customer_id")).alias("null_ids"),
    )
    audit_df = ingest.audit_loads(
        spark, plan, ingest.ingest(spark, plan), *measures, total_amount()
    )
    return audit_df.drop("rows_transformed", "source_schema", "error_text")


def ingest_csv_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the CSV customer files, casting columns and adding the load date."""
    workspace = Workspace(spark, "ingest_csv")
    source = Archive(spark, data_dir).land_csv(workspace.folder("csv"))
    return _load_and_read_table(
        spark, build_customer_plan([source], workspace.database, RUN_DATE)
    )


def ingest_json_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the JSON customer files, keeping malformed lines in ``corrupt_record``."""
    workspace = Workspace(spark, "ingest_json")
    source = Archive(spark, data_dir).land_json(workspace.folder("json"))
    return _load_and_read_table(
        spark, build_customer_plan([source], workspace.database, RUN_DATE)
    )


def ingest_parquet_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the Parquet customer export, preserving nested columns."""
    source = Archive(spark, data_dir).parquet_source()
    database = Workspace(spark, "ingest_parquet").database
    return _load_and_read_table(
        spark, build_customer_plan([source], database, RUN_DATE)
    )


def ingest_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and verify the order feed, trimming strings and adding the load date without casting."""
    return ingest.ingest_and_verify(
        spark,
        source_format="Parquet",
        path=Archive(spark, data_dir).path("order_feed"),
        database=Workspace(spark, "ingest_and_verify").database,
        table_name="order_raw",
        mode="overwrite",
        trim="name,description,notes",
        run_date=RUN_DATE,
    )


def ingest_to_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer feeds twice, two at custom locations, and report where rows are stored."""
    workspace = Workspace(spark, "ingest_to_locations")
    sources = Archive(spark, data_dir).land_customers(workspace.folder("landing"))
    plan = replace(
        build_customer_plan(sources, workspace.database, RUN_DATE - timedelta(days=1)),
        storage_root=workspace.root,
        locations={
            "customer_json": workspace.folder("shared", "customers"),
            "customer_parquet": "curated/customers",
        },
    )
    ingest.ingest(spark, plan, strict=True)
    ingest.ingest(spark, replace(plan, mode="append", run_date=RUN_DATE), strict=True)
    return union_all(
        read_table(spark, table)
        .agg(
            row_count(), total_amount(), F.count_distinct("load_dt").alias("load_days")
        )
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(is_in_warehouse(spark, table)).alias("in_warehouse"),
            spark.read.parquet(table.location)
            .agg(row_count())
            .scalar()
            .alias("rows_at_location"),
            "*",
        )
        for table in map(plan.table, plan.sources)
    )


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Parquet customers with custom transform steps that mask contact details."""
    plan = LoadPlan(
        {"customer_masked": Archive(spark, data_dir).parquet_source()},
        Workspace(spark, "custom_transform").database,
        run_date=RUN_DATE,
        rules=Rules(trim=None),
        steps=[masking.hash_email, masking.mask_phone, masking.keep_masked_columns],
    )
    return _load_and_read_table(spark, plan)


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the three customer feeds to one partitioned table, tagging rows with their source."""
    base_plan = _prepare_customer_load(spark, data_dir, "consolidate_sources")
    plan = replace(base_plan, mode="append", partition_by=["load_dt"])
    ingest.consolidate(spark, plan, CONSOLIDATED_TABLE, CUSTOMER)
    return read_table(spark, plan.table(CONSOLIDATED_TABLE))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer feeds and reconcile each feed's row counts from landing to target table."""
    archive = Archive(spark, data_dir)
    plan = _prepare_customer_load(spark, data_dir, "reconcile_counts")
    reconciliations = {}
    for report in ingest.ingest(spark, plan, strict=True):
        name = report.source_system
        landed_counts = count_landed_rows(
            archive.feed(f"{name}_feed"), has_header=name == "csv"
        )
        target_df = read_table(spark, plan.table(report.table_name))
        reconciliations[name] = reconcile(
            landed_counts, report.rows_read, report.rows_transformed, target_df
        )
    return union_tagged(reconciliations, "source_system")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer feeds and return duration and skew metrics for each stage."""
    plan = _prepare_customer_load(spark, data_dir, "run_metrics")
    metrics_table = plan.database.table("run_metrics")
    load_with_metrics(spark, plan, metrics_table)
    return read_table(spark, metrics_table)


def incremental_load(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Append the daily order folders to a fact table in two runs, split at ``cutoff``."""
    workspace = Workspace(spark, "incremental_load")
    source = Archive(spark, data_dir).land_orders(workspace.folder("orders"))
    plan = build_order_plan(source, workspace.database)
    days = [*list_available_days(spark, source.path), cutoff]
    incremental.load_days(
        spark, plan, ORDER_TABLE, min(days), cutoff - timedelta(days=1)
    )
    incremental.load_days(spark, plan, ORDER_TABLE, cutoff, max(days))
    return warehouse.read_order_table(spark, plan)


def reload_one_day(
    spark: SparkSession, data_dir: str, day: date = date(2026, 2, 17)
) -> DataFrame:
    """Load orders, reload ``day`` with month-first parsing and compare daily null date counts."""
    archive = Archive(spark, data_dir)
    plan = build_order_plan(
        archive.order_source(), Workspace(spark, "reload_one_day").database
    )
    raw_df = archive.feed("order_feed")
    table = plan.table(ORDER_TABLE)
    load(plan.transform(raw_df, landing_day()), table)
    null_date_count = F.count_if(F.isnull("order_date"))
    before_df = (
        read_table(spark, table)
        .groupBy("load_dt")
        .agg(null_date_count.alias("null_dates_before"))
    )
    before_df = store(before_df)

    def normalize_order_date(df: DataFrame) -> DataFrame:
        return df.withColumn("order_date", month_first_to_iso(F.col("order_date")))

    raw_day_df = raw_df.filter(landing_day() == day)
    incremental.reload_day(raw_day_df, plan, ORDER_TABLE, day, normalize_order_date)
    after_df = (
        read_table(spark, table)
        .groupBy("load_dt")
        .agg(row_count(), null_date_count.alias("null_dates_after"), total_amount())
    )
    return after_df.join(before_df, "load_dt").select(
        "load_dt", "row_count", "null_dates_before", "null_dates_after", "total_amount"
    )


def bulk_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the bulk deliveries to one table and return a summary of each delivery."""
    table = Workspace(spark, "bulk_append_load").database.table("customer_bulk")
    bulk_df = Archive(spark, data_dir).feed("bulk_feed")
    deliveries.append_deliveries(bulk_df, Rules(casts=CUSTOMER), table)
    return deliveries.summarize_deliveries(read_table(spark, table))


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV and JSON customer records and return the quarantined ones."""
    archive = Archive(spark, data_dir)
    database = Workspace(spark, "quarantine").database
    sources = {
        "csv": parse_csv_records(archive.feed("csv_feed")),
        "json": parse_json_records(archive.feed("json_feed")),
    }
    table = database.table("customer_sound")
    quarantine_table = database.table("customer_quarantine")
    load_with_quarantine(
        sources, CUSTOMER, "customer_id", table, quarantine_table, RUN_DATE
    )
    return read_table(spark, quarantine_table)


def gated_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily order partitions that pass the quality gate and report on every day."""
    raw_df = add_load_date(Archive(spark, data_dir).feed("order_feed"), landing_day())
    database = Workspace(spark, "gated_daily_load").database
    table = database.table(ORDER_TABLE, partition_by=["load_dt"])
    results_df = load_with_quality_gate(
        raw_df, ORDER_TYPES, table, holding=table.sibling("_held")
    )
    published_df = (
        read_table(spark, table).groupBy("load_dt").agg(row_count("rows_published"))
    )
    return results_df.join(published_df, "load_dt", "left").fillna(0, "rows_published")


def upsert_customer_updates(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Merge the change log into the Parquet customers in two batches and return current rows."""
    archive = Archive(spark, data_dir)
    table = upserts.get_merge_target(
        Workspace(spark, "upsert_customers").database, "customers"
    )
    upserts.seed_customers(archive.feed("parquet_feed"), table)
    for batch_df in split_at(archive.feed("customer_updates"), cutoff):
        upserts.merge_customer_changes(batch_df, table)
    return upserts.read_current_customers(spark, table).drop("changed_at")


def upsert_orders(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Upsert the order feed in two batches and return the latest version of each order."""
    orders_df = cast_columns(Archive(spark, data_dir).feed("order_feed"), ORDER_TYPES)
    database = Workspace(spark, "upsert_orders").database
    table = upserts.get_merge_target(database, "orders")
    null_key_table = database.table("orders_without_id")
    for label, batch_df in zip(
        (f"before_{cutoff}", f"from_{cutoff}"), split_at(orders_df, cutoff)
    ):
        upserts.merge_orders(batch_df, label, table, null_key_table)
    return upserts.read_current_orders(spark, table)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy archived customer loads to a table location, then create and describe the warehouse."""
    database = replace(
        Workspace(spark, "create_warehouse").database, comment="Customer warehouse"
    )
    existing_df = Archive(spark, data_dir).feed("customer_loads").drop("load_version")
    existing_df.write.parquet(database.table("customer_parquet").location)
    warehouse.create_warehouse(spark, database)
    return warehouse.describe_warehouse(spark, database)


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify a warehouse where the typed feeds are loaded but the CSV and JSON feeds are not."""
    archive = Archive(spark, data_dir)
    database = Workspace(spark, "verify_warehouse").database
    table_dfs = {
        ORDER_TABLE: add_load_date(archive.feed("order_feed"), landing_day()),
        "customer_parquet": add_load_date(archive.feed("parquet_feed"), RUN_DATE),
        "customer_delta": archive.feed("customer_loads"),
    }
    declare_table(
        spark, database.table("customer_csv"), {**CUSTOMER, "load_dt": "date"}
    )
    load_tasks = (
        partial(load, df, database.table(name)) for name, df in table_dfs.items()
    )
    run_concurrently(spark, *load_tasks)
    return warehouse.verify_warehouse(
        spark, database, [*table_dfs, "customer_csv", "customer_json"]
    )


def _prepare_customer_load(spark: SparkSession, data_dir: str, label: str) -> LoadPlan:
    """Extract the three customer feeds into a new workspace and return their load plan."""
    workspace = Workspace(spark, label)
    sources = Archive(spark, data_dir).land_customers(workspace.folder("landing"))
    return build_customer_plan(sources, workspace.database, RUN_DATE)


def _load_and_read_table(spark: SparkSession, plan: LoadPlan) -> DataFrame:
    """Run a single-source plan and read its target table."""
    (report,) = ingest.ingest(spark, plan, strict=True)
    return read_table(spark, plan.table(report.table_name))
