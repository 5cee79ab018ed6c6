"""The standard transform between read and load: trim, cast, then add the load date.

Each step is a single projection, so the transform needs no shuffle and preserves every row.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from lakeload.functions.casts import lenient_cast
from lakeload.functions.quoting import column, identifier
from lakeload.schemas import MONEY, Schema

log = logging.getLogger(__name__)

Step = Callable[[DataFrame], DataFrame]

# Defaults for loads that do not configure their own rules.
DEFAULT_TRIM = ("name", "description", "email")
DEFAULT_CASTS: Schema = {
    "customer_id": "bigint",
    "order_date": "date",
    "amount": MONEY,
    "customer_name": "string",
    "is_active": "boolean",
}


@dataclass(frozen=True)
class Rules:
    """Configuration for the standard transform. Rules for missing columns are skipped.

    Attributes:
        trim: Columns to strip of leading and trailing spaces. ``None`` means all string columns.
        casts: The target type of each column. An empty mapping disables casting.
        stamp: The name of the load date column. ``None`` disables adding it.
    """

    trim: Sequence[str] | None = DEFAULT_TRIM
    casts: Schema = field(default_factory=lambda: dict(DEFAULT_CASTS))
    stamp: str | None = "load_dt"


def standardize(
    df: DataFrame, rules: Rules, load_date: date | Column | None = None
) -> DataFrame:
    """Trim and cast columns, then add the load date. This transform is idempotent."""
    cleaned_df = cast_columns(trim_columns(df, rules.trim), rules.casts)
    return (
        add_load_date(cleaned_df, load_date, rules.stamp) if rules.stamp else cleaned_df
    )


def trim_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim spaces (U+0020 only) from ``columns``, or from all top-level string columns.

    Names are case-sensitive. Any non-string column listed is cast to string.
    """
    if columns is None:
        columns = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    existing = set(df.columns)
    return df.withColumns(
        {
            name: F.trim(column(name).cast("string"))
            for name in columns
            if name in existing
        }
    )


def cast_columns(df: DataFrame, casts: Schema) -> DataFrame:
    """Cast columns to the types in ``casts``; invalid values become null.

    If the target type is unknown or the cast is unsupported, a warning is logged and the column is
    left unchanged.
    """
    source_types = {f.name: f.dataType for f in df.schema}
    cast_exprs = {}
    for name, type_name in casts.items():
        if name not in source_types or source_types[name].simpleString() == type_name:
            continue
        try:
            expr = lenient_cast(
                column(name), source_types[name], DataType.fromDDL(type_name)
            )
            # Analyze each cast separately to detect unsupported ones without running a job.
            df.select(expr)
        except AnalysisException as error:
            log.warning(
                "Not casting %s to %s: %s", name, type_name, error.getCondition()
            )
        else:
            cast_exprs[name] = expr
    return df.withColumns(cast_exprs)


def add_load_date(
    df: DataFrame, load_date: date | Column | None = None, column_name: str = "load_dt"
) -> DataFrame:
    """Add or replace the column ``column_name`` with ``load_date`` (today by default)."""
    date_col = F.current_date() if load_date is None else F.lit(load_date).cast("date")
    return df.withColumn(column_name, date_col)


def select_declared(df: DataFrame, schema: Schema) -> DataFrame:
    """Conform ``df`` to the columns, order and types of ``schema``. Missing columns become null.

    Column names fall back to a case-insensitive match.
    """
    resolved = {name.lower(): name for name in df.columns}
    resolved |= {name.lower(): name for name in df.columns if name in schema}
    exprs = (
        (
            identifier(resolved[name.lower()])
            if name.lower() in resolved
            else F.lit(None).cast(dtype)
        )
        for name, dtype in schema.items()
    )
    return cast_columns(df.select(*exprs).toDF(*schema), schema)


def apply_steps(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply user-defined transformations in order."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)
