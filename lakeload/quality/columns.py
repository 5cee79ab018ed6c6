"""Column-level data profiling.

Value profiles unpivot the columns and aggregate twice, first by value and then by column. This
takes one scan regardless of column count, and skewed values are pre-aggregated before the shuffle.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.casts import is_uncastable
from lakeload.functions.measures import row_count
from lakeload.functions.quoting import column
from lakeload.runtime.frames import create_local_df
from lakeload.schemas import Schema


def profile_source(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and non-null count."""
    column_profiles = (
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            row_count(),
            F.count(column(name)).alias("filled_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    )
    return df.agg(F.array(*column_profiles).alias("entries")).select(
        F.inline("entries")
    )


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Compute each column's exact null and distinct counts, and its min and max as strings.

    Values are unpivoted into one slot column per data type, so they compare in their native type.
    """
    types = {field.name: field.dataType for field in df.schema}
    slots = {
        f"slot_{index}": dtype
        for index, dtype in enumerate(dict.fromkeys(types.values()))
    }
    nulls = {slot: F.lit(None).cast(dtype).alias(slot) for slot, dtype in slots.items()}
    value_exprs = {
        name: [
            column(name).alias(slot) if slots[slot] == dtype else nulls[slot]
            for slot in slots
        ]
        for name, dtype in types.items()
    }
    is_null = F.coalesce(*(F.col(slot).cast("string") for slot in slots)).isNull()
    return (
        _count_values(df, value_exprs)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(is_null).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.coalesce(*(F.min(slot).cast("string") for slot in slots)).alias(
                "min_value"
            ),
            F.coalesce(*(F.max(slot).cast("string") for slot in slots)).alias(
                "max_value"
            ),
        )
    )


def count_cast_failures(raw_df: DataFrame, types: Schema) -> DataFrame:
    """Count cast failures per column in ``types`` and report the most frequent failing value."""
    value_exprs = {
        name: [
            column(name).isNull().alias("is_null"),
            F.when(is_uncastable(column(name), type_name), column(name)).alias(
                "failure"
            ),
        ]
        for name, type_name in types.items()
    }
    is_failure = F.isnotnull("failure")
    failure_sort_key = F.when(is_failure, F.struct(-F.col("rows"), "failure"))
    return (
        _count_values(raw_df, value_exprs)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(F.col("is_null")).alias("null_count"),
            _count_rows_where(is_failure).alias("failed_count"),
            F.min(failure_sort_key)["failure"].alias("top_failure"),
            F.max(F.when(is_failure, F.col("rows")).otherwise(0)).alias(
                "top_failure_count"
            ),
        )
    )


def _count_values(
    df: DataFrame, value_exprs: Mapping[str, Iterable[Column]]
) -> DataFrame:
    """Count ``rows`` per ``column_name`` and value. Every column appears, even for empty input."""
    structs = (
        F.struct(F.lit(c).alias("column_name"), *exprs)
        for c, exprs in value_exprs.items()
    )
    unpivoted_df = df.select(F.inline(F.array(*structs)))
    zero_counts_df = create_local_df(
        df.sparkSession,
        [(c, 0) for c in value_exprs],
        "column_name string, rows bigint",
    )
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(row_count("rows"))
    return counts_df.unionByName(zero_counts_df, allowMissingColumns=True)


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))
