"""Reports on load volume, timeliness and completeness.

All reports aggregate first, so window functions run over daily aggregates instead of raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.functions.text import is_blank

# A daily volume is anomalous outside these multiples of the median for the same weekday.
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5


def summarize_loads(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count, load date range and number of load days, per group and in total.

    The total row is flagged with ``is_total`` and is returned even for an empty table.
    """
    daily_df = df.groupBy(*by, "load_dt").agg(row_count("rows"))
    metrics = (
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.min("load_dt").alias("first_load_dt"),
        F.max("load_dt").alias("last_load_dt"),
        F.count_distinct("load_dt").alias("load_days"),
    )
    total_df = daily_df.agg(*metrics).select(F.lit(True).alias("is_total"), "*")
    if not by:
        return total_df
    groups_df = (
        daily_df.groupBy(*by).agg(*metrics).select(F.lit(False).alias("is_total"), "*")
    )
    return groups_df.unionByName(total_df, allowMissingColumns=True)


def summarize_late_arrivals(df: DataFrame, event_date: str) -> DataFrame:
    """Return the row count, delay and cumulative completeness per ``event_date`` and load date."""
    counts_df = (
        df.groupBy(event_date, "load_dt")
        .agg(row_count())
        .filter(F.isnotnull(event_date))
    )
    event_date_window = Window.partitionBy(event_date)
    running_total = F.sum("row_count").over(event_date_window.orderBy("load_dt"))
    return counts_df.select(
        event_date,
        "load_dt",
        F.datediff("load_dt", event_date).alias("days_late"),
        "row_count",
        running_total.alias("rows_so_far"),
        (running_total / F.sum("row_count").over(event_date_window)).alias(
            "share_so_far"
        ),
    )


def detect_volume_anomalies(
    df: DataFrame,
    low_ratio: float = LOW_VOLUME_RATIO,
    high_ratio: float = HIGH_VOLUME_RATIO,
) -> DataFrame:
    """Compare each day's row count with its weekday baseline, from the first load to the last.

    The baseline, ``usual_rows``, is the median of the other non-empty days with the same weekday.
    ``verdict`` is 'missing', 'unknown' (no baseline), 'low', 'high' or 'ok'.
    """
    load_dt = F.col("load_dt")
    volume = F.col("row_count")
    baseline = F.col("usual_rows")
    gap_end = F.coalesce(F.lead(load_dt).over(Window.orderBy(load_dt)) - 1, load_dt)
    daily_df = df.groupBy(load_dt).agg(row_count()).withColumn("gap_end", gap_end)
    calendar_df = daily_df.withColumn(
        "day", F.explode(F.sequence(load_dt, "gap_end"))
    ).select(
        F.col("day").alias("load_dt"),
        F.when(F.col("day") == load_dt, volume).otherwise(0).alias("row_count"),
    )

    weekday_window = Window.partitionBy(F.dayofweek(load_dt)).orderBy(load_dt)
    nonzero_volumes = F.collect_list(F.when(volume > 0, volume))
    peer_counts = F.concat(
        nonzero_volumes.over(weekday_window.rowsBetween(Window.unboundedPreceding, -1)),
        nonzero_volumes.over(weekday_window.rowsBetween(1, Window.unboundedFollowing)),
    )
    verdict = (
        F.when(volume == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(volume < low_ratio * baseline, "low")
        .when(volume > high_ratio * baseline, "high")
        .otherwise("ok")
    )
    return calendar_df.withColumn("usual_rows", _median(peer_counts)).withColumn(
        "verdict", verdict
    )


def count_landed_rows(df: DataFrame, has_header: bool = False) -> DataFrame:
    """Return one row with the total ``rows_landed`` and the header and blank line counts."""
    is_header = F.col("line_no") == 1 if has_header else F.lit(False)
    is_blank_line = (
        is_blank(F.col("line_text")) if "line_text" in df.columns else F.lit(False)
    )
    return df.agg(
        row_count("rows_landed"),
        F.count_if(is_header).alias("header_lines"),
        F.count_if(~is_header & is_blank_line).alias("blank_lines"),
    )


def reconcile(
    landed_df: DataFrame,
    rows_read: int | None,
    rows_transformed: int | None,
    target_df: DataFrame,
) -> DataFrame:
    """Add downstream row counts to :func:`count_landed_rows` output and flag whether they match."""
    stage_counts = {
        "rows_read": F.lit(rows_read).cast("bigint"),
        "rows_transformed": F.lit(rows_transformed).cast("bigint"),
        "rows_loaded": target_df.agg(row_count()).scalar(),
    }
    expected_count = F.col("rows_landed") - F.col("header_lines") - F.col("blank_lines")
    is_balanced = F.forall(
        F.array(*stage_counts), lambda count: count.eqNullSafe(expected_count)
    )
    return landed_df.withColumns(stage_counts).withColumn("is_balanced", is_balanced)


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    midpoint = (F.size(values) - 1) / 2
    lower, upper = (
        F.get(sorted_values, fn(midpoint).cast("int")) for fn in (F.floor, F.ceil)
    )
    return (lower + upper) / 2
