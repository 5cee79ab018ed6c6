"""Registry of the built-in queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable, Iterable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lakeload.customers import queries as customers
from lakeload.history import queries as history
from lakeload.jobs import queries as jobs
from lakeload.operators import queries as operators
from lakeload.quality import queries as quality
from lakeload.sources import queries as sources
from lakeload.streaming import queries as streaming
from lakeload.tables import drills
from lakeload.tables import queries as tables

Query = Callable[[SparkSession, str], DataFrame]

_SHARED_SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(?P<name>\w+)(?: (?P<argument>[^{}]+))?\}\}")


def get_builtin_queries() -> dict[str, Query]:
    """Return the built-in queries of all packages, keyed by name."""
    modules = [
        jobs,
        sources,
        tables,
        drills,
        operators,
        quality,
        customers,
        history,
        streaming,
    ]
    return discover_queries(modules)


def discover_queries(modules: Iterable[ModuleType]) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query`` over the archive tables, or None if absent.

    The SQL is read from ``sql/<query>.sql`` next to the query's module. A ``{{name argument}}``
    directive includes ``lakeload/sql/<name>.sql``, with the argument substituted for ``$1``.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path.read_text(encoding="utf-8")) if path.exists() else None


def _expand_includes(sql: str) -> str:
    def render_include(match: re.Match[str]) -> str:
        template = (_SHARED_SQL_DIR / f"{match['name']}.sql").read_text(
            encoding="utf-8"
        )
        return (
            "(\n"
            + _expand_includes(template.replace("$1", match["argument"] or ""))
            + ")"
        )

    return _INCLUDE_PATTERN.sub(render_include, sql)
