"""Full loads: read each source, standardize it and write it to its table."""

import logging
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.operators.cleaning import Rules, select_declared
from lakeload.plans.load_plan import LoadPlan
from lakeload.runtime import storage
from lakeload.runtime.frames import create_local_df, union_all
from lakeload.runtime.threads import DEFAULT_CONCURRENCY, run_concurrently
from lakeload.schemas import Schema
from lakeload.sources.source import Source, read_if_present
from lakeload.tables import catalog
from lakeload.tables.definitions import Database
from lakeload.tables.writer import LoadResult

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

_VERIFIED_FORMATS = ("csv", "json", "parquet")
_STACK_FRAME_PATTERN = re.compile(r"\s+(at |\.\.\. \d+ more)")
_REPORT_SCHEMA = (
    "source_system string, table_name string, status string, rows_read bigint, "
    "rows_transformed bigint, source_schema string, error_text string"
)


class LoadError(Exception):
    """Raised when a load or its post-load validation fails."""


@dataclass(frozen=True)
class SourceReport:
    """Load result for one source. ``status`` is 'loaded', 'skipped' or 'failed'."""

    source_system: str
    table_name: str
    status: str
    rows_read: int | None = None
    rows_transformed: int | None = None
    source_schema: str | None = None
    error_text: str | None = None


def ingest(
    spark: SparkSession,
    plan: LoadPlan,
    *,
    strict: bool = False,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[SourceReport]:
    """Load each source in ``plan`` into its table and return one report per source.

    Missing sources are skipped, and a failed source does not stop the others. In both cases the
    target table is unchanged. With ``strict``, failures raise :class:`LoadError` at the end.
    """
    catalog.create_database(spark, plan.database)
    load_tasks = (partial(_try_load_source, spark, plan, name) for name in plan.sources)
    reports = run_concurrently(spark, *load_tasks, concurrency=concurrency)
    if strict:
        raise_for_failures(reports)
    return reports


def raise_for_failures(reports: Sequence[SourceReport]) -> None:
    """Raise :class:`LoadError` if any report has status 'failed'."""
    failed = [report for report in reports if report.status == "failed"]
    if failed:
        raise LoadError("; ".join(f"{r.source_system}: {r.error_text}" for r in failed))


def load_source(spark: SparkSession, plan: LoadPlan, table_name: str) -> SourceReport:
    """Load one source, counting rows during the write where possible to avoid an extra scan."""
    source = plan.source(table_name)
    source_df = read_if_present(spark, source)
    if source_df is None:
        return SourceReport(source.name, table_name, "skipped")

    observation = Observation()
    # Custom steps may scan their input partially or repeatedly, making observed counts unreliable.
    input_df = source_df if plan.steps else source_df.observe(observation, row_count())
    result = plan.load(plan.transform(input_df), table_name)
    if result.outcome == "skipped":
        return SourceReport(source.name, table_name, "skipped")
    rows_read = source_df.count() if plan.steps else observation.get["row_count"]
    schema = source_df.schema.toDDL()
    log.info("Read %d rows from %s: %s", rows_read, source.name, schema)
    return SourceReport(
        source.name, table_name, "loaded", rows_read, result.rows, schema
    )


def reports_to_dataframe(
    spark: SparkSession, reports: Sequence[SourceReport]
) -> DataFrame:
    """Convert ``reports`` to a DataFrame with one row per report."""
    return create_local_df(spark, map(astuple, reports), _REPORT_SCHEMA)


def audit_loads(
    spark: SparkSession,
    plan: LoadPlan,
    reports: Sequence[SourceReport],
    *measures: Column,
) -> DataFrame:
    """Join each report with the aggregate ``measures`` computed from its target table."""
    reports_df = reports_to_dataframe(spark, reports)
    tables = [plan.table(report.table_name) for report in reports]
    metric_dfs = [
        plan.content(spark, table.name).agg(
            F.lit(table.name).alias("table_name"), *measures
        )
        for table in tables
        if catalog.table_exists(spark, table)
    ]
    if not metric_dfs:
        return reports_df
    audit_df = reports_df.join(union_all(metric_dfs), "table_name", "left")
    return audit_df.select(*reports_df.columns, *metric_dfs[0].columns[1:])


def consolidate(
    spark: SparkSession, plan: LoadPlan, table_name: str, schema: Schema
) -> LoadResult:
    """Load all available sources in ``plan`` into one table, tagging rows with ``source_system``.

    A single job writes all sources, so the load is all-or-nothing. Rows are not deduplicated
    within or across sources.
    """
    dfs = (
        read_tagged_records(spark, plan, plan.source(name), schema)
        for name in plan.sources
    )
    available_dfs = [df for df in dfs if df is not None]
    if not available_dfs:
        return LoadResult("skipped")
    return plan.load(union_all(available_dfs), table_name)


def read_tagged_records(
    spark: SparkSession, plan: LoadPlan, source: Source, schema: Schema
) -> DataFrame | None:
    """Read a source's ``schema`` columns, add ``source_system`` and apply the plan's transform.

    Returns None if the source is missing. Each source is cast separately, because a union would
    coerce mismatched types and lose values.
    """
    source_df = read_if_present(spark, source)
    if source_df is None:
        return None
    projected_df = select_declared(source_df, schema)
    return plan.transform(projected_df.withColumn("source_system", F.lit(source.name)))


def ingest_and_verify(
    spark: SparkSession,
    source_format: str,
    path: str,
    database: Database,
    table_name: str,
    mode: str = "overwrite",
    trim: str = "",
    run_date: date | None = None,
) -> DataFrame:
    """Load one source without casts, verify the row count, log a preview and return the table.

    ``trim`` is a comma-separated list of columns to trim.
    """
    if source_format.lower() not in _VERIFIED_FORMATS:
        raise ValueError(
            f"Unsupported format {source_format!r}; choose from {_VERIFIED_FORMATS}"
        )
    if not storage.exists(spark, path):
        raise LoadError(f"{path} does not exist")
    plan = LoadPlan(
        {table_name: Source(table_name, source_format, path)},
        database,
        mode,
        run_date=run_date or date.today(),
        rules=Rules(trim=[name.strip() for name in trim.split(",")], casts={}),
    )
    table = plan.table(table_name)
    keeps_existing_rows = mode.lower() != "overwrite" and catalog.attach_table(
        spark, table
    )
    rows_before = catalog.read_table(spark, table).count() if keeps_existing_rows else 0
    report = load_source(spark, plan, table_name)

    if not catalog.table_exists(spark, table):
        raise LoadError(f"{table.qualified_name} does not exist after loading {path}")
    loaded_df = catalog.read_table(spark, table)
    actual = loaded_df.count()
    expected = rows_before + (report.rows_read or 0)
    if report.status == "loaded" and actual != expected:
        raise LoadError(
            f"{table.qualified_name} holds {actual} rows instead of {expected}"
        )
    log.info(
        "%s holds %d rows: %s", table_name, actual, catalog.describe_table(spark, table)
    )
    log.info("First rows:\n%s", "\n".join(map(str, loaded_df.take(PREVIEW_ROWS))))
    return loaded_df


def _try_load_source(
    spark: SparkSession, plan: LoadPlan, table_name: str
) -> SourceReport:
    source_name = plan.sources[table_name].name
    try:
        return load_source(spark, plan, table_name)
    except Exception as error:
        log.debug("Traceback of the failed load", exc_info=True)
        summary = _format_error_chain(error)
        log.error("Loading %s failed: %s", source_name, summary)
        return SourceReport(source_name, table_name, "failed", error_text=summary)


def _format_error_chain(error: BaseException | None) -> str:
    """Join the distinct messages from ``error`` to its root cause, omitting stack frames."""
    lines = []
    while error is not None:
        lines += (str(error) or type(error).__name__).splitlines() + getattr(
            error, "__notes__", []
        )
        error = error.__cause__
    messages = (line.strip() for line in lines if not _STACK_FRAME_PATTERN.match(line))
    return " ".join(filter(None, dict.fromkeys(messages)))
