"""Load file feeds into warehouse tables, and check and maintain those tables."""

import argparse
import inspect
import logging
import tomllib
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakeload.history import inspection
from lakeload.history.versioned import VersionedTable, is_versioned
from lakeload.jobs import incremental, ingest, resumable, warehouse
from lakeload.jobs.ingest import LoadError
from lakeload.jobs.ledger import CheckpointLedger
from lakeload.jobs.metrics import load_with_metrics
from lakeload.plans.config import read_plan
from lakeload.plans.load_plan import LoadPlan
from lakeload.registry import get_builtin_queries
from lakeload.schemas import CUSTOMER
from lakeload.sources.dated import FOLDER_DAY, read_days
from lakeload.streaming.loads import load_continuously
from lakeload.streaming.runner import DEFAULT_BATCH_BYTES, Schedule
from lakeload.tables import catalog, compaction, partitions
from lakeload.tables.definitions import Database, Table
from lakeload.tables.writer import WRITE_MODES, TableExistsError

log = logging.getLogger(__name__)

_SHOWN_ROWS = 100

Command = Callable[[SparkSession, Namespace], object]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeload").setLevel(arguments.log_level)
    spark = SparkSession.builder.appName("lakeload").getOrCreate()
    try:
        result = arguments.command(spark, arguments)
    except (LoadError, TableExistsError, ValueError, OSError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(_SHOWN_ROWS, truncate=60)
    elif result is not None:
        print(result)
    return 0


def _run_ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Load every source of a plan into its table."""
    plan = _build_plan(arguments)
    reports = ingest.ingest(spark, plan)
    ingest.reports_to_dataframe(spark, reports).show(len(reports), truncate=60)
    ingest.raise_for_failures(reports)


def _run_consolidate(spark: SparkSession, arguments: Namespace) -> object:
    """Load all customer sources of a plan into one table, tagged by source."""
    plan = _build_plan(arguments)
    if plan.rules.stamp and not (plan.partition_by or plan.versioned):
        plan = replace(plan, partition_by=[plan.rules.stamp])
    return ingest.consolidate(spark, plan, arguments.table, CUSTOMER)


def _run_measure(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a plan and append per-stage timing and reconciliation results to a metrics table."""
    plan = _build_plan(arguments)
    metrics_table = plan.database.table(arguments.table)
    load_with_metrics(spark, plan, metrics_table)
    return partitions.filter_by_load_date(
        catalog.read_table(spark, metrics_table), plan.run_date, "run_date"
    )


def _run_load(spark: SparkSession, arguments: Namespace) -> None:
    """Load one source without a plan or casts, and verify the table."""
    ingest.ingest_and_verify(
        spark,
        arguments.format,
        arguments.path,
        _get_database(arguments),
        arguments.table,
        arguments.mode or "overwrite",
        arguments.trim,
        arguments.run_date,
    )


def _run_daily(spark: SparkSession, arguments: Namespace) -> object:
    """Append the daily folders for a date or date range."""
    plan = _build_plan(arguments)
    return incremental.load_days(
        spark, plan, arguments.table, arguments.day, arguments.through
    )


def _run_backfill(spark: SparkSession, arguments: Namespace) -> str:
    """Backfill pending daily folders, through yesterday by default. Safe to restart."""
    plan = _build_plan(arguments)
    ledger = CheckpointLedger(spark, plan.database.table(f"{arguments.table}_ledger"))
    end_date = arguments.through or date.today() - timedelta(days=1)
    days = resumable.backfill(spark, plan, arguments.table, ledger, end_date)
    return f"Loaded {len(days)} days"


def _run_reload(spark: SparkSession, arguments: Namespace) -> None:
    """Overwrite one day of a table with the current contents of its source folder."""
    plan = _build_plan(arguments)
    raw_df = read_days(spark, plan.source(arguments.table), [arguments.day])
    if raw_df is None:
        raise LoadError(f"{arguments.day} has no folder; its rows stay as they are")
    incremental.reload_day(
        raw_df.drop(FOLDER_DAY), plan, arguments.table, arguments.day
    )


def _run_stream(spark: SparkSession, arguments: Namespace) -> None:
    """Load the files that have landed since the last run, or stream new files continuously."""
    schedule = Schedule(arguments.checkpoint, arguments.every, arguments.batch_bytes)
    load_continuously(spark, _build_plan(arguments), arguments.table, schedule)


def _run_setup(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Create the customer tables in a plan's database."""
    database = _build_plan(arguments).database
    warehouse.create_warehouse(spark, database, arguments.versioned_format)
    return warehouse.describe_warehouse(spark, database).orderBy(
        "table_name", "column_no"
    )


def _run_verify(spark: SparkSession, arguments: Namespace) -> None:
    """Check that every table of a plan exists, and show its row count and load dates."""
    plan = _build_plan(arguments)
    missing = [
        name
        for name in plan.sources
        if not catalog.attach_table(spark, plan.table(name))
    ]
    warehouse.verify_warehouse(spark, plan.database, plan.sources).show(
        len(plan.sources), False
    )
    if missing:
        raise LoadError(f"Missing tables: {', '.join(missing)}")


def _run_describe(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show a table's columns, partitioning and details."""
    return catalog.table_metadata(spark, _get_existing_table(spark, arguments))


def _run_preview(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show a few rows of a table."""
    table = _get_existing_table(spark, arguments)
    return _build_plan(arguments).content(spark, table.name).limit(ingest.PREVIEW_ROWS)


def _run_tables(spark: SparkSession, arguments: Namespace) -> str:
    """List the tables of a database, including those not registered in the catalog."""
    return "\n".join(
        f"{table.name}\t{'versioned' if is_versioned(spark, table) else 'plain'}\t{table.folder}"
        for table in inspection.list_stored_tables(spark, _get_database(arguments))
    )


def _history(spark: SparkSession, arguments: Namespace) -> None:
    """Show a table's version history, with the rows written and removed per version."""
    history = _get_versioned_table(spark, arguments).history()
    history.orderBy("load_version").show(history.count(), truncate=False)


def _run_snapshot(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Read a table as of a version or timestamp. Defaults to the latest version."""
    if arguments.at and arguments.version is not None:
        raise ValueError("Give either a version or a moment")
    table = _get_versioned_table(spark, arguments)
    timestamp = arguments.at
    version = arguments.version
    snapshot = (
        table.snapshot_at_time(timestamp) if timestamp else table.snapshot(version)
    )
    return snapshot.write.parquet(arguments.output) if arguments.output else snapshot


def _run_compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact a table's small files into fewer, larger files."""
    compaction.compact(spark, _get_existing_table(spark, arguments))


def _run_truncate(spark: SparkSession, arguments: Namespace) -> None:
    """Remove all rows of a table, and keep its definition."""
    plan = _build_plan(arguments)
    table = _get_existing_table(spark, arguments)
    if plan.versioned:
        replace(plan, mode="overwrite").load(
            plan.content(spark, table.name).limit(0), table.name
        )
    else:
        partitions.truncate_table(spark, table)


def _run_drop(spark: SparkSession, arguments: Namespace) -> None:
    """Drop a table from the catalog. An external table's files are not deleted."""
    catalog.drop_table(spark, _build_plan(arguments).table(arguments.table))


def _run_query(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Run a built-in query over a feed archive."""
    query = get_builtin_queries()[arguments.name]
    settings = tomllib.loads("\n".join(arguments.set))
    if unknown := set(settings) - set(inspect.signature(query).parameters):
        raise ValueError(
            f"{arguments.name} has no setting {', '.join(sorted(unknown))}"
        )
    result = query(spark, arguments.archive, **settings)
    return result.write.parquet(arguments.output) if arguments.output else result


def _build_plan(arguments: Namespace) -> LoadPlan:
    options = {name: vars(arguments).get(name) for name in ("mode", "run_date")}
    overrides = {name: value for name, value in options.items() if value}
    plan = read_plan(arguments.plan)
    location_args = (arg.partition("=") for arg in arguments.location)
    locations = {
        **plan.locations,
        **{name: folder for name, _, folder in location_args},
    }
    return replace(plan, locations=locations, **overrides)


def _get_database(arguments: Namespace) -> Database:
    return Database(arguments.database, arguments.warehouse)


def _get_versioned_table(spark: SparkSession, arguments: Namespace) -> VersionedTable:
    if arguments.folder:
        table = Table(_get_database(arguments), arguments.table, arguments.folder)
    else:
        table = inspection.find_table(spark, _get_database(arguments), arguments.table)
    if not is_versioned(spark, table):
        raise LoadError(f"{table.qualified_name} keeps no versions")
    return VersionedTable(spark, table)


def _get_existing_table(spark: SparkSession, arguments: Namespace) -> Table:
    table = _build_plan(arguments).table(arguments.table)
    if not catalog.attach_table(spark, table):
        raise LoadError(f"{table.qualified_name} does not exist")
    return table


def _format_query_overview() -> str:
    lines = ["queries:"]
    for name, query in sorted(get_builtin_queries().items()):
        summary = inspect.getdoc(query).splitlines()[0].replace("``", "")
        lines.append(f"  {name:27}{summary}")
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeload", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING")
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    date_kwargs = {"type": date.fromisoformat}
    options = {
        "plan": {"help": "a TOML file that describes the load"},
        "table": {"help": "the table's name, without its database"},
        "day": {**date_kwargs, "help": "the day, as yyyy-mm-dd"},
        "format": {"help": "csv, json or parquet"},
        "path": {"help": "the source file or folder"},
        "name": {
            "choices": sorted(get_builtin_queries()),
            "metavar": "name",
            "help": "see below",
        },
        "archive": {"help": "the folder that holds the archived feeds"},
        "--mode": {"type": str.lower, "choices": WRITE_MODES, "help": "the write mode"},
        "--run-date": {**date_kwargs, "help": "the load date to stamp"},
        "--through": {**date_kwargs, "help": "the last day to load"},
        "--database": {"required": True, "help": "the target database"},
        "--warehouse": {
            "required": True,
            "help": "the folder under which the database lies",
        },
        "--trim": {"default": "", "help": "the columns to trim, separated by commas"},
        "--checkpoint": {
            "required": True,
            "help": "the folder in which progress is kept",
        },
        "--every": {
            "help": "keep running, with a batch at this interval, such as '5 minutes'"
        },
        "--batch-bytes": {
            "type": int,
            "default": DEFAULT_BATCH_BYTES,
            "help": "input per batch",
        },
        "--location": {
            "action": "append",
            "default": [],
            "help": "a place, as in table=folder",
        },
        "--folder": {"help": "where the table lies, if not under the warehouse"},
        "--version": {"type": int, "help": "the version to read"},
        "--at": {
            "type": datetime.fromisoformat,
            "help": "the moment to read, by default in UTC",
        },
        "--set": {
            "nargs": "+",
            "default": [],
            "help": "the query's settings, as in version=16",
        },
        "--versioned-format": {
            "default": "parquet",
            "help": "the format of the versioned table",
        },
        "--output": {
            "help": "a new folder to write the result to, instead of showing it"
        },
    }

    def add_command(
        name: str, command: Command, *option_names: str, epilog: str | None = None
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for option in (
            (*option_names, "--location") if "plan" in option_names else option_names
        ):
            subparser.add_argument(option, **options[option])

    write_options = ("--mode", "--run-date")
    db_options = ("--database", "--warehouse")
    add_command("ingest", _run_ingest, "plan", *write_options)
    add_command("consolidate", _run_consolidate, "plan", "table", *write_options)
    add_command("measure", _run_measure, "plan", "table", *write_options)
    add_command(
        "load",
        _run_load,
        "format",
        "path",
        "table",
        *db_options,
        "--trim",
        *write_options,
    )
    add_command("daily", _run_daily, "plan", "table", "day", "--through")
    add_command("backfill", _run_backfill, "plan", "table", "--through")
    add_command("reload", _run_reload, "plan", "table", "day")
    add_command(
        "stream",
        _run_stream,
        "plan",
        "table",
        "--checkpoint",
        "--every",
        "--batch-bytes",
    )
    add_command("setup", _run_setup, "plan", "--versioned-format")
    add_command("verify", _run_verify, "plan")
    add_command("describe", _run_describe, "plan", "table")
    add_command("preview", _run_preview, "plan", "table")
    add_command("tables", _run_tables, *db_options)
    add_command("history", _history, "table", *db_options, "--folder")
    add_command(
        "snapshot",
        _run_snapshot,
        "table",
        *db_options,
        "--folder",
        "--version",
        "--at",
        "--output",
    )
    add_command("compact", _run_compact, "plan", "table")
    add_command("truncate", _run_truncate, "plan", "table")
    add_command("drop", _run_drop, "plan", "table")
    add_command(
        "query",
        _run_query,
        "name",
        "archive",
        "--set",
        "--output",
        epilog=_format_query_overview(),
    )
    return parser
