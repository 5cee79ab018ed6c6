"""Profile a load plan to identify slow or skewed stages."""

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.plans.load_plan import LoadPlan
from lakeload.runtime.frames import create_local_df
from lakeload.runtime.scratch import ScratchDir
from lakeload.sources.source import read_if_present
from lakeload.tables import catalog
from lakeload.tables.definitions import Table
from lakeload.tables.writer import load

_METRICS_SCHEMA = (
    "run_date date, source_system string, stage_no int, stage string, duration_ms bigint, "
    "partition_count bigint, row_count bigint, min_partition_rows bigint, "
    "max_partition_rows bigint, size_bytes bigint, max_partition_bytes bigint, skew_ratio double"
)


def load_with_metrics(
    spark: SparkSession, plan: LoadPlan, metrics_table: Table
) -> None:
    """Run ``plan`` and append a row to ``metrics_table`` for each stage of each available source.

    Each stage's output is materialized to stop Spark from pipelining the read, transform and
    write. As a result, ``duration_ms`` covers only that stage and each source is parsed once.
    Sources run sequentially so they do not affect each other's timings.

    Partition metrics are based on the non-empty files each stage wrote in this run. ``skew_ratio``
    is the maximum row count per file divided by the mean.
    """
    metric_rows = [
        (plan.run_date, source.name, stage_no, *stage_metrics)
        for name, source in plan.sources.items()
        for stage_no, stage_metrics in enumerate(_measure_stages(spark, plan, name), 1)
    ]
    load(
        create_local_df(spark, metric_rows, _METRICS_SCHEMA).coalesce(1),
        metrics_table,
        "append",
    )


def _measure_stages(
    spark: SparkSession, plan: LoadPlan, table_name: str
) -> Iterator[tuple]:
    table = plan.table(table_name)
    start = time.perf_counter()
    source_df = read_if_present(spark, plan.source(table_name))
    if source_df is None:
        return
    with ScratchDir(spark) as scratch:
        source_df = scratch.store(source_df)
        yield "read", _milliseconds_since(start), *_compute_skew_stats(
            _get_file_stats(source_df)
        )

        start = time.perf_counter()
        output_df = scratch.store(plan.transform(source_df))
        yield "transform", _milliseconds_since(start), *_compute_skew_stats(
            _get_file_stats(output_df)
        )

        existing_files_df = create_local_df(spark, [], "file_path string")
        if catalog.attach_table(spark, table, output_df.schema):
            existing_files_df = scratch.store(
                _get_file_stats(catalog.read_table(spark, table))
            )
        start = time.perf_counter()
        plan.load(output_df, table_name)
        duration_ms = _milliseconds_since(start)
        files_df = _get_file_stats(catalog.read_table(spark, table))
        yield "load", duration_ms, *_compute_skew_stats(
            files_df.join(existing_files_df, "file_path", "left_anti")
        )


def _get_file_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("_metadata.file_path", "_metadata.file_size").agg(row_count())


def _compute_skew_stats(file_stats_df: DataFrame) -> Row:
    return file_stats_df.agg(
        row_count(),
        F.coalesce(F.sum("row_count"), F.lit(0)),
        F.min("row_count"),
        F.max("row_count"),
        F.sum("file_size"),
        F.max("file_size"),
        F.max("row_count") / F.avg("row_count"),
    ).first()


def _milliseconds_since(start: float) -> int:
    return int(1000 * (time.perf_counter() - start))
