"""Idempotent loads that can resume after any interruption without losing or duplicating rows.

Each unit of work overwrites its own partition and is then checkpointed in a ledger. A restart skips
checkpointed units and reruns the rest, overwriting any output from earlier attempts.
"""

from dataclasses import replace
from datetime import date
from itertools import batched

from pyspark.sql import SparkSession

from lakeload.jobs.incremental import get_daily_table, transform_daily_rows
from lakeload.jobs.ingest import read_tagged_records
from lakeload.jobs.ledger import CheckpointLedger
from lakeload.plans.load_plan import LoadPlan
from lakeload.schemas import Schema
from lakeload.sources.dated import list_available_days, read_days
from lakeload.tables.partitions import replace_partition, replace_partitions

DAYS_PER_STEP = 16


def append_sources_once(
    spark: SparkSession,
    plan: LoadPlan,
    table_name: str,
    schema: Schema,
    ledger: CheckpointLedger,
) -> list[str]:
    """Append each source in ``plan`` to one table, exactly once per run date.

    The table is partitioned by load date and ``source_system``. Returns the names of the sources
    loaded by this attempt. Missing sources remain pending.
    """
    table = replace(
        plan.plain_table(table_name), partition_by=(plan.rules.stamp, "source_system")
    )
    loaded_sources = []
    for source in map(plan.source, plan.sources):
        key = source_checkpoint_key(plan.run_date, source.name)
        if (
            key in ledger
            or (df := read_tagged_records(spark, plan, source, schema)) is None
        ):
            continue
        replace_partition(
            df, table, dict(zip(table.partition_by, (plan.run_date, source.name)))
        )
        ledger.record([key])
        loaded_sources.append(source.name)
    return loaded_sources


def source_checkpoint_key(run_date: date, source_name: str) -> str:
    """Return the checkpoint key for a source and run date."""
    return f"{run_date}/{source_name}"


def list_pending_days(
    spark: SparkSession, plan: LoadPlan, table_name: str, ledger: CheckpointLedger
) -> list[date]:
    """Return the days that have a source folder but no checkpoint, in date order."""
    days = list_available_days(spark, plan.source(table_name).path)
    return [day for day in days if day.isoformat() not in ledger]


def backfill(
    spark: SparkSession,
    plan: LoadPlan,
    table_name: str,
    ledger: CheckpointLedger,
    end_date: date = date.max,
    days_per_step: int = DAYS_PER_STEP,
) -> list[date]:
    """Load pending daily folders up to and including ``end_date`` and return their dates.

    Checkpointed days are never reread or rewritten, so ``end_date`` should exclude folders that are
    still receiving data. Each step runs as one job: a larger ``days_per_step`` improves utilization
    on a large cluster, while a smaller one loses less work if the run is interrupted.
    """
    table = get_daily_table(plan, table_name)
    source = plan.source(table_name)
    pending = [
        day
        for day in list_pending_days(spark, plan, table_name, ledger)
        if day <= end_date
    ]
    for days in batched(pending, days_per_step):
        df = transform_daily_rows(read_days(spark, source, days), plan)
        replace_partitions(df, table, clustered=plan.keeps_partitions_together)
        ledger.record(day.isoformat() for day in days)
    return pending
