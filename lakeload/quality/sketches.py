"""Approximate statistics per load date, using mergeable, bounded-size HLL and KLL sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.operators.ranking import greatest_per_key
from lakeload.schemas import MONEY
from lakeload.tables.definitions import Table
from lakeload.tables.writer import load

PERCENTILES = (1, 25, 50, 75, 99)

# 2**15 registers take 16 KB and give a standard error of 0.6%.
_REGISTER_BITS = 15
# Gives a rank error of about 0.15%.
_QUANTILE_ACCURACY = 2048


def record_key_sketches(orders_df: DataFrame, table: Table) -> None:
    """Append the row count and HLL key sketches of each ``load_dt`` in ``orders_df`` to ``table``.

    Call this with each load's rows. Recording a day again supersedes its earlier summary.
    """
    daily_df = orders_df.groupBy("load_dt").agg(
        row_count(),
        F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"),
        F.hll_sketch_agg("order_id", _REGISTER_BITS).alias("orders"),
    )
    load(daily_df.withColumn("recorded_at", F.current_timestamp()), table, "append")


def estimate_cumulative_distinct_keys(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct key counts using only the stored sketches."""
    window = Window.orderBy("load_dt")
    return greatest_per_key(sketches_df, ["load_dt"], ["recorded_at"]).select(
        "load_dt",
        "row_count",
        F.hll_sketch_estimate("customers").alias("customers_on_day"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(window)).alias(
            "customers_so_far"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("orders").over(window)).alias(
            "orders_so_far"
        ),
    )


def estimate_amount_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate ``percentiles`` of the non-null amounts for each load date.

    Amounts are sketched as integer cents instead of doubles to avoid precision loss, so every
    estimate exactly matches one of that day's amounts, however large.
    """
    cents_df = df.select(
        "load_dt", (F.col("amount") * 100).cast("bigint").alias("cents")
    )
    daily_df = cents_df.groupBy("load_dt").agg(
        F.count("cents").alias("value_count"),
        F.kll_sketch_agg_bigint("cents", _QUANTILE_ACCURACY).alias("sketch"),
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates_df = daily_df.filter(F.col("value_count") > 0).select(
        "*",
        F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks)).alias(
            "place", "cents"
        ),
    )
    return estimates_df.select(
        "load_dt",
        F.get(F.lit(list(percentiles)), "place").alias("percentile"),
        "value_count",
        (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("amount"),
    )
