"""Streaming loads for the warehouse.

None of them sets a watermark, so late data is never dropped and results do not depend on
micro-batch boundaries, arrival order or restarts.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.casts import to_decimal
from lakeload.functions.measures import row_count, total_amount
from lakeload.jobs.upserts import merge_customer_changes
from lakeload.operators.cleaning import Rules, standardize
from lakeload.operators.ranking import greatest_per_key
from lakeload.plans.load_plan import LoadPlan
from lakeload.runtime.frames import union_all
from lakeload.schemas import CUSTOMER, MONEY, ORDER_TYPES
from lakeload.sources.archive import parse_csv_records, parse_json_records, landing_day
from lakeload.streaming.runner import (
    Schedule,
    append_to_table,
    apply_batches,
    read_stream,
)
from lakeload.tables.definitions import Table
from lakeload.tables.merge import append_unseen, merge_into

# A row is late if landed_at is more than this interval after updated_at.
LATE_THRESHOLD = "INTERVAL 1 HOUR"


def load_continuously(
    spark: SparkSession, plan: LoadPlan, table_name: str, schedule: Schedule
) -> None:
    """Append each file of a plan's source exactly once, using the processing date as the load date."""
    source_df = read_stream(spark, plan.source(table_name), schedule.batch_bytes)
    transformed_df = plan.transform(source_df, F.current_date())
    append_to_table(transformed_df, plan.plain_table(table_name), schedule)


def consolidate_customers(
    csv_lines: DataFrame, json_lines: DataFrame, table: Table, schedule: Schedule
) -> None:
    """Load streams of CSV and JSON lines into one table, using the landing date as the load date."""
    feeds = {
        "csv": parse_csv_records(csv_lines),
        "json": parse_json_records(json_lines),
    }
    tagged_df = union_all(
        df.select(*CUSTOMER, F.lit(name).alias("source_system"), "landed_at")
        for name, df in feeds.items()
    )
    standardized_df = standardize(tagged_df, Rules(casts=CUSTOMER), landing_day()).drop(
        "landed_at"
    )
    append_to_table(standardized_df, table, schedule)


def append_orders(
    orders: DataFrame, table: Table, schedule: Schedule, run: int
) -> None:
    """Standardize and append raw orders, recording ``run`` in ``loaded_in_run``."""
    tagged_df = orders.withColumn("loaded_in_run", F.lit(run))
    append_to_table(
        standardize(tagged_df, Rules(casts=ORDER_TYPES), landing_day()), table, schedule
    )


def drop_redelivered(orders: DataFrame, table: Table, schedule: Schedule) -> None:
    """Append orders, dropping exact duplicates regardless of arrival time. Corrections are kept.

    Deduplicating against the target table avoids unbounded streaming state. Duplicates share the
    same ``updated_at``, so each batch is only compared with rows for its own dates and order ids.
    """
    orders_df = orders.drop("landed_at").withColumn(
        "updated_on", F.col("updated_at").cast("date")
    )
    partitioned_table = replace(table, partition_by=["updated_on"])
    apply_batches(
        orders_df,
        partial(append_unseen, narrow_by="order_id"),
        partitioned_table,
        schedule,
    )


def upsert_customers(changes: DataFrame, table: Table, schedule: Schedule) -> None:
    """Merge the streamed change log into the customer table, without rewriting it every batch."""
    apply_batches(
        changes, partial(merge_customer_changes, lazily=True), table, schedule
    )


def track_hourly_metrics(orders: DataFrame, table: Table, schedule: Schedule) -> None:
    """Upsert :func:`hourly_metrics` into ``table``, rewriting only the affected month partitions."""
    month = F.trunc(F.col("hour_start").cast("date"), "month")
    metrics_df = hourly_metrics(orders).withColumn("month", month)
    partitioned_table = replace(table, partition_by=["month"])
    apply_batches(metrics_df, _upsert_hourly_metrics, partitioned_table, schedule)


def hourly_metrics(orders: DataFrame) -> DataFrame:
    """Count rows, late rows and invalid amounts, and sum amounts, per hour of ``updated_at``.

    When streaming, the state store holds one row per one-hour tumbling window.
    """
    amount_cols = {
        "raw_amount": F.col("amount"),
        "amount": to_decimal(F.col("amount"), MONEY),
    }
    is_late = F.col("landed_at") > F.col("updated_at") + F.expr(LATE_THRESHOLD)
    return (
        orders.dropna(subset="updated_at")
        .withColumns(amount_cols)
        .groupBy(F.window("updated_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            row_count(),
            F.count_if(is_late).alias("late_rows"),
            F.count_if(F.isnotnull("raw_amount") & F.isnull("amount")).alias(
                "bad_amounts"
            ),
            total_amount(),
        )
    )


def _upsert_hourly_metrics(hours: DataFrame, table: Table) -> None:
    """Upsert metrics by hour. Totals are cumulative, so the highest ``row_count`` is the latest."""
    keep_latest = partial(greatest_per_key, keys=["hour_start"], order=["row_count"])
    merge_into(hours, table, "hour_start", keep_latest)
