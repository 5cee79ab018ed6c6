"""Lenient casts: invalid values become null, whether or not the session runs in ANSI mode.

Strings are validated against a pattern before casting. This makes the accepted formats explicit
and avoids the cost of Spark throwing and catching an exception for every invalid value. Leading
and trailing ASCII whitespace is always ignored.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

from lakeload.functions.quoting import column

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
NUMBER_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE][+-]?\d++)?"
INTEGER_PATTERN = r"[+-]?\d++"

_DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?s:[ T].*)?)?)?"
# No decimal type has more digits than this on either side of the decimal point.
_MAX_DECIMAL_PRECISION = 38

# Accepted boolean literals (case-insensitive).
_TRUE_VALUES = ("t", "true", "y", "yes", "1")
_FALSE_VALUES = ("f", "false", "n", "no", "0")


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``, ignoring surrounding whitespace."""
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def to_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer. Fractions are truncated; exponents yield null."""
    truncated = F.regexp_replace(text, r"(?<!\d)(\d*+)\.\d*+", "0$1")
    integer_text = F.when(matches_pattern(text, INTEGER_PATTERN), text)
    return integer_text.when(
        matches_pattern(text, DECIMAL_PATTERN), truncated
    ).try_cast(data_type)


def to_decimal(text: Column, data_type: DataType | str) -> Column:
    """Parse a decimal with an optional exponent, rounding half away from zero."""
    decimal_text = F.when(matches_pattern(text, DECIMAL_PATTERN), text)
    return decimal_text.when(
        matches_pattern(text, NUMBER_PATTERN), _normalize_exponent(text)
    ).try_cast(data_type)


def to_date(text: Column) -> Column:
    """Parse a valid date in yyyy, yyyy-m or yyyy-m-d format. A time after a full date is ignored."""
    return F.when(matches_pattern(text, _DATE_PATTERN), text).try_cast("date")


def to_boolean(text: Column) -> Column:
    """Parse an accepted boolean literal, ignoring case."""
    literals = "|".join(_TRUE_VALUES + _FALSE_VALUES)
    return F.when(matches_pattern(text, f"(?i:{literals})"), text).try_cast("boolean")


def lenient_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` from ``source_type`` to ``target_type``, returning null on failure."""
    if isinstance(source_type, StringType):
        match target_type:
            case IntegralType():
                return to_integer(value, target_type)
            case DecimalType():
                return to_decimal(value, target_type)
            case DateType():
                return to_date(value)
            case BooleanType():
                return to_boolean(value)
    return value.try_cast(target_type)


def is_uncastable(text: Column, type_name: str) -> Column:
    """Return whether a lenient cast would silently turn a non-null ``text`` into null."""
    typed = lenient_cast(text, StringType(), DataType.fromDDL(type_name))
    return text.isNotNull() & typed.isNull()


def any_uncastable(schema: Mapping[str, str]) -> Column:
    """Return whether any text column named in ``schema`` fails to cast to its declared type."""
    checks = (
        is_uncastable(column(name), schema[name])
        for name in schema
        if schema[name] != "string"
    )
    return reduce(operator.or_, checks, F.lit(False))


def month_first_to_iso(text: Column) -> Column:
    """Reformat exact MM/dd/yyyy strings as yyyy-MM-dd, leaving other values unchanged."""
    return F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")


def _normalize_exponent(number: Column) -> Column:
    """Normalize scientific notation, returning null on decimal overflow and 0 on underflow.

    Rescaling a value such as 1e-999999999 directly would stall a task for minutes.
    """
    digits = F.regexp_replace(number, r"\A[\s+0.-]*+|\.|(?s:[eE].*)", "")
    scale = F.length(F.regexp_extract(number, r"\.(\d*+)", 1))
    exponent = F.regexp_extract(number, r"[eE](\S++)", 1).try_cast("double")
    magnitude = exponent + F.length(digits) - scale
    sign = F.regexp_extract(number, r"\A\s*+(-?)", 1)
    normalized = F.format_string("%s0.%se%d", sign, digits, magnitude.try_cast("int"))
    is_zero = (digits == "") | (magnitude < -_MAX_DECIMAL_PRECISION)
    return F.when(is_zero, "0").when(magnitude <= _MAX_DECIMAL_PRECISION, normalized)
