"""Select golden records and detect conflicts across customer feeds.

The input is typed customer records with their ``source_system``, as produced by consolidation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.functions.text import trim_to_null
from lakeload.operators.ranking import greatest_per_key
from lakeload.schemas import CUSTOMER

# Sources from the least to the most trusted.
SOURCES = ("csv", "json", "parquet")

_ATTRIBUTES = tuple(name for name in CUSTOMER if name != "customer_id")


def select_golden_records(
    records: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return each customer's golden record and ``record_count``, without merging fields.

    The golden record has the most non-null attributes. Ties are broken by source priority and then
    by the greatest attribute values, so the result is deterministic.
    """
    ranking_cols = {
        "_filled": sum(F.isnotnull(name).cast("int") for name in _ATTRIBUTES),
        "_trust": F.array_position(F.lit(list(sources)), F.col("source_system")),
    }
    candidates = _normalize_records(records).withColumns(ranking_cols)
    aggregates = {"record_count": row_count()}
    golden = greatest_per_key(
        candidates, ["customer_id"], [*ranking_cols, *_ATTRIBUTES], aggregates
    )
    return golden.drop(*ranking_cols)


def find_source_conflicts(
    records: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return each customer's record count per source and the columns with conflicting values.

    A column has a conflict if and only if its min and max differ, which avoids collecting distinct
    values per customer.
    """
    counts = (
        F.count_if(F.col("source_system") == name).alias(f"{name}_rows")
        for name in sources
    )
    conflicts = (F.when(F.min(name) != F.max(name), name) for name in _ATTRIBUTES)
    return (
        _normalize_records(records)
        .groupBy("customer_id")
        .agg(*counts, F.array_compact(F.array(*conflicts)).alias("conflict_columns"))
    )


def _normalize_records(records: DataFrame) -> DataFrame:
    """Drop records without an id, trim string columns and convert empty strings to null."""
    trimmed = {
        name: trim_to_null(F.col(name))
        for name in CUSTOMER
        if CUSTOMER[name] == "string"
    }
    return (
        records.select(*CUSTOMER, "source_system")
        .dropna(subset="customer_id")
        .withColumns(trimmed)
    )
