"""Point-in-time (as-of) joins between events and a versioned table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.history import snapshots
from lakeload.operators.ranking import greatest_per_key
from lakeload.operators.skew import salted_left_join


def join_as_of(
    events: DataFrame,
    time_col: str,
    rows: DataFrame,
    commits: DataFrame,
    join_key: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Enrich each event with the table's ``value_cols`` for its ``join_key`` as of ``time_col``.

    ``as_of_version`` is the table version at event time, and ``load_version`` is the version that
    wrote the matched row. The match is the key's latest row in that snapshot, with ties broken by
    the greatest ``value_cols``. Every event appears exactly once in the result.

    Snapshots are not materialized. Each stored row is assigned the version range in which it is
    the latest for its key, and a single range join matches each event's version to a range.
    """
    epochs = snapshots.with_epochs(commits)
    calendar = _build_version_calendar(epochs)
    calendar_size, max_date = calendar.agg(row_count(), F.max("_day")).first()
    version_epochs = snapshots.broadcast_if_small(
        epochs.select("load_version", "epoch"), calendar_size
    )

    dedup_keys = [join_key, "load_version"]
    # Deduplication leaves at most one row per key and commit, which bounds the window size.
    key_epoch_window = Window.partitionBy(join_key, "epoch").orderBy("load_version")
    validity_ranges = (
        greatest_per_key(rows.select(*dedup_keys, *value_cols), dedup_keys, value_cols)
        .join(version_epochs, "load_version")
        .withColumn("_successor", F.lead("load_version").over(key_epoch_window))
        .withColumnRenamed("epoch", "_row_epoch")
    )
    as_of_version = F.col("as_of_version")
    in_version_range = (
        (F.col("epoch") == F.col("_row_epoch"))
        & (as_of_version >= F.col("load_version"))
        & (F.isnull("_successor") | (as_of_version < F.col("_successor")))
    )
    versioned_events = _with_version(
        events, F.col(time_col), calendar, calendar_size, max_date
    )
    joined = salted_left_join(
        versioned_events, validity_ranges, join_key, in_version_range, fact_keys=events
    )
    return joined.select(*events.columns, "as_of_version", "load_version", *value_cols)


def _build_version_calendar(epochs: DataFrame) -> DataFrame:
    """Return each version's validity interval, exploded to one row per day it overlaps."""
    time_window = Window.orderBy("load_ts", "load_version")
    end_date = F.coalesce("_until", "_since").cast("date")
    return epochs.select(
        F.max("load_version").over(time_window).alias("as_of_version"),
        F.max("epoch").over(time_window).alias("epoch"),
        F.col("load_ts").alias("_since"),
        F.lead("load_ts").over(time_window).alias("_until"),
    ).withColumn("_day", F.explode(F.sequence(F.col("_since").cast("date"), end_date)))


def _with_version(
    events: DataFrame,
    event_time: Column,
    calendar: DataFrame,
    calendar_size: int,
    max_date: date | None,
) -> DataFrame:
    """Add the ``as_of_version`` and ``epoch`` in effect at each ``event_time``.

    The join key is the event date, capped at ``max_date``, the last date in the calendar.
    """
    dated_events = events.withColumn(
        "_day", F.least(event_time.cast("date"), F.lit(max_date).cast("date"))
    )
    in_interval = (event_time >= F.col("_since")) & (
        F.isnull("_until") | (event_time < F.col("_until"))
    )
    if calendar_size > snapshots.BROADCAST_LOG_ROWS:
        return salted_left_join(dated_events, calendar, "_day", in_interval)
    return dated_events.join(
        F.broadcast(calendar),
        [dated_events["_day"] == calendar["_day"], in_interval],
        "left",
    )
