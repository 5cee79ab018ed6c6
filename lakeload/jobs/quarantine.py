"""Load valid records and quarantine invalid ones with their source and rejection reason."""

import logging
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeload.functions.casts import any_uncastable, to_integer
from lakeload.jobs.ingest import LoadError
from lakeload.operators.cleaning import Rules, standardize
from lakeload.runtime.frames import union_tagged
from lakeload.runtime.scratch import ScratchDir
from lakeload.runtime.threads import run_concurrently
from lakeload.schemas import Schema
from lakeload.tables.definitions import Table
from lakeload.tables.writer import load

log = logging.getLogger(__name__)


def rejection_reason(schema: Schema, key: str) -> Column:
    """Return the first matching reason ('malformed', 'bad_id', 'bad_value'), or null if valid."""
    return (
        F.when(F.col("is_malformed"), "malformed")
        .when(to_integer(F.col(key)).isNull(), "bad_id")
        .when(
            any_uncastable({name: schema[name] for name in schema if name != key}),
            "bad_value",
        )
    )


def load_with_quarantine(
    sources: Mapping[str, DataFrame],
    schema: Schema,
    key: str,
    table: Table,
    quarantine_table: Table,
    run_date: date | None = None,
) -> None:
    """Standardize and append valid records to ``table``, and send the rest to ``quarantine_table``.

    ``sources`` maps source names to parsed but uncast records with ``file_id``, ``line_no``,
    ``line_text`` and ``is_malformed`` columns. Raises :class:`LoadError` if the loaded and
    rejected counts for any source do not add up to the number of records read.
    """
    records_df = union_tagged(sources, "source_system")
    read_obs = Observation()
    loaded_obs = Observation()
    rejected_obs = Observation()
    spark = records_df.sparkSession
    count_exprs = _counts_by_source(sources)
    flagged_df = records_df.withColumn(
        "reason", rejection_reason(schema, key)
    ).withColumn("line_text", F.when(F.isnotnull("reason"), F.col("line_text")))
    with ScratchDir(spark) as scratch:
        staged_df = scratch.store(flagged_df.observe(read_obs, *count_exprs))
        valid_df = staged_df.filter(F.isnull("reason")).select(*schema, "source_system")
        typed_df = standardize(valid_df, Rules(casts=schema), run_date).observe(
            loaded_obs, *count_exprs
        )
        rejected_df = (
            staged_df.filter(F.isnotnull("reason"))
            .select("source_system", "file_id", "line_no", "reason", "line_text")
            .observe(rejected_obs, *count_exprs)
        )
        run_concurrently(
            spark,
            lambda: load(typed_df, table, "append"),
            lambda: load(rejected_df, quarantine_table, "append"),
        )

    for name in sources:
        total, loaded, rejected = (
            obs.get[name] for obs in (read_obs, loaded_obs, rejected_obs)
        )
        log.info(
            "Of %d %s records, %d were loaded and %d rejected",
            total,
            name,
            loaded,
            rejected,
        )
        if loaded + rejected != total:
            raise LoadError(
                f"{name}: {loaded} loaded and {rejected} rejected, but {total} read"
            )


def _counts_by_source(source_names: Iterable[str]) -> list[Column]:
    return [
        F.count_if(F.col("source_system") == name).alias(name) for name in source_names
    ]
