"""A data quality gate that publishes or quarantines each daily batch in its entirety."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.casts import any_uncastable
from lakeload.functions.measures import row_count
from lakeload.operators.cleaning import cast_columns
from lakeload.runtime.frames import create_local_df
from lakeload.runtime.threads import run_concurrently
from lakeload.schemas import Schema
from lakeload.tables.definitions import Table
from lakeload.tables.partitions import in_partitions
from lakeload.tables.writer import load

MAX_BAD_ROW_RATIO = Fraction(1, 10)


def check_daily_quality(
    raw_df: DataFrame, schema: Schema, max_bad_ratio: Fraction = MAX_BAD_ROW_RATIO
) -> DataFrame:
    """Return ``row_count``, ``bad_rows`` and ``status`` for each ``load_dt``.

    A row is bad if casting to ``schema`` would turn any of its values into null. A day is 'held'
    if its bad row ratio exceeds ``max_bad_ratio`` and 'published' otherwise.
    """
    daily_counts = raw_df.groupBy("load_dt").agg(
        row_count(), F.count_if(any_uncastable(schema)).alias("bad_rows")
    )
    numerator, denominator = max_bad_ratio.as_integer_ratio()
    exceeds_threshold = F.col("bad_rows") * denominator > F.col("row_count") * numerator
    return daily_counts.withColumn(
        "status", F.when(exceeds_threshold, "held").otherwise("published")
    )


def load_with_quality_gate(
    raw_df: DataFrame,
    schema: Schema,
    table: Table,
    holding: Table,
    max_bad_ratio: Fraction = MAX_BAD_ROW_RATIO,
) -> DataFrame:
    """Cast and append passing days to ``table``, and quarantine failing days as-is in ``holding``.

    All days are validated before any write, so quarantined rows are never visible in ``table``.
    Returns the results of :func:`check_daily_quality`.
    """
    quality_df = check_daily_quality(raw_df, schema, max_bad_ratio)
    quality_results = quality_df.collect()
    quarantined_dates = [row.load_dt for row in quality_results if row.status == "held"]
    is_quarantined = in_partitions(
        {"load_dt": load_date} for load_date in quarantined_dates
    )
    run_concurrently(
        raw_df.sparkSession,
        lambda: load(
            cast_columns(raw_df.filter(~is_quarantined), schema), table, "append"
        ),
        lambda: load(raw_df.filter(is_quarantined), holding, "append"),
    )
    return create_local_df(raw_df.sparkSession, quality_results, quality_df.schema)
