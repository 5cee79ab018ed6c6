"""Build validity periods from a change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakeload.runtime.frames import get_shuffle_partitions
from lakeload.runtime.scratch import store

_SAMPLES_PER_SLICE = 100


def build_validity_periods(
    changes: DataFrame,
    key: str,
    time_col: str,
    tiebreakers: Sequence[str],
    state: Column,
    num_slices: int | None = None,
) -> DataFrame:
    """Return the ``state`` transitions per ``key``, with each period's end as ``valid_to``.

    Changes are ordered by ``time_col``, then ``tiebreakers``. A null ``state`` is a delete: it
    closes the current period without opening another. Changes that repeat the state are ignored.

    A window partitioned by key would sort a hot key's entire log in one task. Instead, the log is
    range-partitioned into ``num_slices`` evenly sized slices that are processed independently. For
    a key that spans slices, only its first and last change in each slice depend on other slices,
    so only those boundary rows are shuffled again.
    """
    order_cols = [time_col, *tiebreakers]
    num_slices = num_slices or get_shuffle_partitions(changes.sparkSession)
    bounds = _sample_range_bounds(changes.select(key, *order_cols), num_slices)
    sliced_df = changes.withColumn(
        "_slice", _find_range_index(F.struct(key, *order_cols), bounds, num_slices)
    )

    slice_window = Window.partitionBy("_slice", key).orderBy(*order_cols)
    is_first = F.row_number().over(slice_window) == 1
    is_unchanged = state.eqNullSafe(F.lag(state).over(slice_window))
    is_split = F.array_contains(
        F.slice(bounds, F.greatest("_slice", F.lit(1)), 2)[key], F.col(key)
    )
    is_boundary = F.coalesce(is_split, F.lit(True)) & (
        F.col("_is_first") | F.isnull("valid_to")
    )
    candidates = store(
        sliced_df.repartitionById(num_slices, "_slice")
        .withColumns({"_is_first": is_first, "_repeats": is_unchanged})
        .filter(F.col("_is_first") | ~F.col("_repeats"))
        .withColumn("valid_to", F.lead(time_col).over(slice_window))
        .withColumn("_is_edge", is_boundary)
    )

    key_window = Window.partitionBy(key).orderBy(*order_cols)
    is_continuation = F.col("_is_first") & state.eqNullSafe(
        F.lag(state).over(key_window)
    )
    transition_time = F.when(F.col("_continues"), F.col("valid_to")).otherwise(
        F.col(time_col)
    )
    next_transition_time = F.expr("lead(_first_real_change) IGNORE NULLS").over(
        key_window
    )
    columns = [*changes.columns, "valid_to"]
    boundary_df = (
        candidates.filter("_is_edge")
        .withColumn("_continues", is_continuation)
        .withColumn("_first_real_change", transition_time)
        .withColumn("valid_to", F.coalesce("valid_to", next_transition_time))
        .filter(~F.col("_continues"))
    )
    interior_df = candidates.filter("NOT _is_edge")
    return (
        interior_df.select(columns)
        .union(boundary_df.select(columns))
        .filter(state.isNotNull())
    )


def _sample_range_bounds(df: DataFrame, num_slices: int) -> Column:
    """Return a sorted array of up to ``num_slices - 1`` rows that split ``df`` roughly evenly."""
    sample_df = df.sample(
        min(_SAMPLES_PER_SLICE * num_slices / max(df.count(), 1), 1.0), seed=0
    )
    sample = sample_df.agg(F.sort_array(F.collect_list(F.struct("*")))).first()[0]
    bounds = [
        sample[len(sample) * i // num_slices] for i in range(1, num_slices) if sample
    ]
    structs = (
        F.struct(*map(F.lit, row)).cast(df.schema.toNullable()) for row in bounds
    )
    return F.sort_array(F.array(*structs).cast(ArrayType(df.schema.toNullable())))


def _find_range_index(sort_key: Column, bounds: Column, num_slices: int) -> Column:
    """Count the ``bounds`` less than or equal to ``sort_key`` using binary search."""
    steps = F.lit([2**power for power in reversed(range(num_slices.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
