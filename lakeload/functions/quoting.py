"""SQL quoting helpers for identifiers and literals that may contain dots, spaces or quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format ``value`` as an escaped SQL string literal, or NULL if it is ``None``."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column ``name`` without treating dots as nested field access."""
    return F.col(identifier(name))
