"""Parse a load plan from a TOML file. See ``examples/`` for the format."""

import os
import pkgutil
import re
import tomllib
from collections.abc import Mapping
from datetime import date
from pathlib import Path
from typing import Any

from lakeload.operators.cleaning import Rules
from lakeload.plans.load_plan import LoadPlan
from lakeload.schemas import to_string_schema
from lakeload.sources.source import Source
from lakeload.tables.definitions import Database

_VARIABLE_PATTERN = re.compile(r"\$\{(?P<name>\w+)(?::-(?P<default>[^}]*))?\}")


def read_plan(path: str | Path, env: Mapping[str, str] = os.environ) -> LoadPlan:
    """Read a load plan from the TOML file at ``path``.

    Top-level keys map to :class:`LoadPlan` attributes. Strings may reference environment variables
    as ``${NAME}`` or ``${NAME:-default}``, so that one file serves several deployments. Unknown
    keys raise an error, since ignoring them would silently apply a default.
    """
    settings = _expand_variables(
        tomllib.loads(Path(path).read_text(encoding="utf-8")), env
    )
    try:
        settings["database"] = Database(**settings.get("database", {}))
        settings["rules"] = _parse_rules(settings.get("rules", {}))
        settings["sources"] = {
            table: _parse_source(table, config)
            for table, config in settings.get("sources", {}).items()
        }
        settings["steps"] = [
            pkgutil.resolve_name(step) for step in settings.get("steps", ())
        ]
        if "run_date" in settings:
            settings["run_date"] = date.fromisoformat(str(settings["run_date"]))
        return LoadPlan(**settings)
    except TypeError as error:
        raise ValueError(f"{path} is not a valid plan: {error}") from error


def _parse_rules(config: dict[str, Any]) -> Rules:
    """Parse the rules. TOML has no null, so ``trim = "all"`` and ``stamp = false`` map to None."""
    if config.get("trim") == "all":
        config["trim"] = None
    elif isinstance(config.get("trim"), str):
        raise TypeError('trim must be a list of columns or "all"')
    if config.get("stamp") is False:
        config["stamp"] = None
    return Rules(**config)


def _parse_source(table_name: str, config: dict[str, Any]) -> Source:
    """Parse a source, named after its table by default. A list schema declares string columns."""
    if isinstance(config.get("schema"), list):
        config["schema"] = to_string_schema(config["schema"])
    return Source(**{"name": table_name, **config})


def _expand_variables(value: Any, env: Mapping[str, str]) -> Any:
    def resolve_variable(variable: re.Match[str]) -> str:
        resolved = env.get(variable["name"], variable["default"])
        if resolved is None:
            raise ValueError(
                f"The plan needs the environment variable {variable['name']}"
            )
        return resolved

    match value:
        case str():
            return _VARIABLE_PATTERN.sub(resolve_variable, value)
        case list():
            return [_expand_variables(item, env) for item in value]
        case dict():
            return {key: _expand_variables(item, env) for key, item in value.items()}
    return value
