"""Select the top-ranked row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.quoting import identifier


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls rank lowest.

    The remaining columns break ties, so the result never depends on row order. ``totals`` are
    aggregates over all rows of a key; each adds a column or replaces the one with the same name.

    This uses an aggregation instead of a window: partial aggregation shuffles one row per key from
    each task, so a hot key costs no more than any other.
    """
    totals = totals or {}
    specified_cols = {*keys, *order, *totals}
    sort_cols = [*order, *(name for name in df.columns if name not in specified_cols)]
    aggregated_df = df.groupBy(*map(identifier, keys)).agg(
        F.max(F.struct(*map(identifier, sort_cols))).alias("_winner"),
        *(expr.alias(name) for name, expr in totals.items()),
    )
    output_cols = dict.fromkeys([*df.columns, *totals])
    return aggregated_df.select("*", "_winner.*").select(*map(identifier, output_cols))
