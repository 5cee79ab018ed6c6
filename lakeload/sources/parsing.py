"""Shared helpers for the CSV and JSON readers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

Reader = DataFrameReader | DataStreamReader

# The column where Spark's parsers store malformed records (columnNameOfCorruptRecord).
RAW_RECORD = "_raw_record"


def merge_reader_options(*option_maps: Mapping[str, object] | None) -> dict[str, str]:
    """Merge reader options as Spark does: keys are case-insensitive and later values take precedence."""
    return {
        name.lower(): str(value).lower() if isinstance(value, bool) else str(value)
        for options in option_maps
        for name, value in (options or {}).items()
    }


def with_parsed(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add the expensive ``parse_expr`` as a column that is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter that uses it,
    which would parse each record several times. Generator output is not inlined.
    """
    return df.withColumn(name, F.explode(F.array(parse_expr)))


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode each ``file_text`` into one row per line, with ``line_no`` and ``line_text``."""
    lines = F.posexplode(F.split("file_text", r"\r?\n")).alias("line_no", "line_text")
    return (
        files.select("*", lines)
        .withColumn("line_no", F.col("line_no") + 1)
        .drop("file_text")
    )
