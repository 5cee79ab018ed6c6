"""Reject values that a storage format would silently corrupt."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from lakeload.functions.quoting import column
from lakeload.tables.definitions import Table

# ORC uses the hybrid Julian/Gregorian calendar, which skips this inclusive date range.
_GREGORIAN_CUTOVER_GAP = ("1582-10-05", "1582-10-14")


def enforce_lossless_write(df: DataFrame, table: Table) -> DataFrame:
    """Add a lazy check to ``df`` that fails the job on values ``table`` cannot store losslessly."""
    match table.format.lower():
        case "orc":
            target_types, description = (
                DateType,
                TimestampType,
            ), f"a day in {' to '.join(_GREGORIAN_CUTOVER_GAP)}"

            def is_lossy(value: Column) -> Column:
                return value.cast("date").between(*_GREGORIAN_CUTOVER_GAP)

        case "csv":
            target_types, description = (StringType,), "the text that stands for null"

            def is_lossy(value: Column) -> Column:
                return value == table.options["nullValue"]

        case _:
            return df
    fields = (field for field in df.schema if field.name not in table.partition_by)
    conditions = (
        _any_nested_match(column(field.name), field.dataType, target_types, is_lossy)
        for field in fields
    )
    error = F.raise_error(
        f"{table.qualified_name} is {table.format} and cannot store {description}"
    )
    return df.filter(
        F.when(reduce(operator.or_, conditions, F.lit(False)), error).otherwise(True)
    )


def _any_nested_match(
    value: Column,
    data_type: DataType,
    target_types: tuple[type, ...],
    predicate: Callable[[Column], Column],
) -> Column:
    """Check if ``value`` or a nested value has one of ``target_types`` and matches ``predicate``."""
    match data_type:
        case StructType():
            conditions = (
                _any_nested_match(
                    value[field.name], field.dataType, target_types, predicate
                )
                for field in data_type
            )
            return reduce(operator.or_, conditions, F.lit(False))
        case ArrayType():
            return F.exists(
                value,
                lambda item: _any_nested_match(
                    item, data_type.elementType, target_types, predicate
                ),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _any_nested_match(
                F.map_entries(value), ArrayType(entry_type), target_types, predicate
            )
    return predicate(value) if isinstance(data_type, target_types) else F.lit(False)
