"""Loads of daily folders into a table that is partitioned by load date.

A row's load date is the day of its folder, so late rows belong to the day on which they landed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.cleaning import Step, apply_steps, standardize
from lakeload.plans.load_plan import LoadPlan
from lakeload.sources.dated import FOLDER_DAY, day_range, read_days
from lakeload.tables.definitions import Table
from lakeload.tables.partitions import replace_partition
from lakeload.tables.writer import LoadResult, load


def load_days(
    spark: SparkSession,
    plan: LoadPlan,
    table_name: str,
    start_date: date,
    end_date: date | None = None,
) -> LoadResult:
    """Append the folder for ``start_date``, or all folders from that date through ``end_date``.

    Runs as a single job with no shuffle, regardless of the number of days. This is not idempotent:
    loading a day twice duplicates its rows. Use :func:`reload_day` or
    :func:`lakeload.jobs.resumable.backfill` to avoid duplicates.
    """
    table = get_daily_table(plan, table_name)
    raw_df = read_days(spark, plan.source(table_name), day_range(start_date, end_date))
    if raw_df is None:
        return LoadResult("skipped")
    return load(
        transform_daily_rows(raw_df, plan),
        table,
        "append",
        clustered=plan.keeps_partitions_together,
    )


def reload_day(
    raw_df: DataFrame,
    plan: LoadPlan,
    table_name: str,
    load_date: date,
    repair_step: Step | None = None,
) -> None:
    """Overwrite the ``load_date`` partition from ``raw_df``, after an optional ``repair_step``.

    The reload is idempotent and leaves files in other partitions untouched.
    """
    transformed_df = plan.transform(
        repair_step(raw_df) if repair_step else raw_df, load_date
    )
    replace_partition(
        transformed_df, get_daily_table(plan, table_name), {plan.rules.stamp: load_date}
    )


def get_daily_table(plan: LoadPlan, table_name: str) -> Table:
    """Return the plan's table, validating that it is partitioned by load date only."""
    if list(plan.partition_by) != [plan.rules.stamp]:
        raise ValueError(
            f"Daily loads need a table partitioned by its stamp, {plan.rules.stamp}"
        )
    return plan.plain_table(table_name)


def transform_daily_rows(raw_df: DataFrame, plan: LoadPlan) -> DataFrame:
    """Transform rows from daily folders, using each row's folder date as its load date."""
    standardized_df = standardize(raw_df, plan.rules, F.col(FOLDER_DAY)).drop(
        FOLDER_DAY
    )
    return apply_steps(standardized_df, plan.steps)
