"""Date-partitioned sources with one directory per day.

The source path is a template with the placeholders ``{year}``, ``{month}`` and
``{day}``, for example ``orders/{year}/{month}/{day}``.
"""

import logging
import re
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.cleaning import select_declared
from lakeload.runtime import storage
from lakeload.sources.source import Source, read_paths

log = logging.getLogger(__name__)

FOLDER_DAY = "folder_day"

_FILE_PATH = "_metadata.file_path"
_PLACEHOLDER_PATTERN = re.compile(r"\{(year|month|day)\}")
_DIGITS = {"year": 4, "month": 2, "day": 2}
# Above this many days, a single listing is cheaper than one existence check per directory.
_MAX_INDIVIDUAL_CHECKS = 7


def day_range(start: date, end: date | None = None) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive. ``end`` defaults to ``start``."""
    return [
        start + timedelta(offset) for offset in range(((end or start) - start).days + 1)
    ]


def format_day_path(template: str, day: date) -> str:
    """Fill the placeholders of ``template`` with the zero-padded parts of ``day``."""
    _check_template(template)
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"{getattr(day, match[1]):0{_DIGITS[match[1]]}}", template
    )


def list_available_days(spark: SparkSession, template: str) -> list[date]:
    """Return the dates that have a directory, in ascending order."""
    pattern, groups = _day_pattern(template)
    glob_pattern = _PLACEHOLDER_PATTERN.sub(
        lambda match: "[0-9]" * _DIGITS[match[1]], template
    )
    days = set()
    for path in storage.glob(spark, glob_pattern):
        try:
            days.add(date(*map(int, re.match(pattern, path).group(*groups))))
        except ValueError:
            log.warning("Ignoring %s: it does not name a real day", path)
    return sorted(days)


def read_days(
    spark: SparkSession, source: Source, days: Iterable[date]
) -> DataFrame | None:
    """Read the given days and add each row's partition date as ``folder_day``.

    Only the requested directories are read, in a single scan. Missing directories are logged
    and skipped. Returns ``None`` if none of them exist.
    """
    requested_days = set(days)
    if len(requested_days) > _MAX_INDIVIDUAL_CHECKS:
        existing_days = requested_days.intersection(
            list_available_days(spark, source.path)
        )
    else:
        existing_days = {
            day
            for day in requested_days
            if storage.exists(spark, format_day_path(source.path, day))
        }
    for day in sorted(requested_days - existing_days):
        log.warning("Skipping %s of %s: it has no folder", day, source.name)
    if not existing_days:
        return None
    paths = [format_day_path(source.path, day) for day in sorted(existing_days)]
    df = read_paths(spark.read, source, paths)
    return df.withColumn(FOLDER_DAY, _extract_file_day(df, source.path, existing_days))


def read_day(spark: SparkSession, source: Source, day: date) -> DataFrame:
    """Read a single day, without the ``folder_day`` column.

    A missing day returns an empty DataFrame with the declared schema, or else the latest day's.
    """
    df = read_days(spark, source, [day])
    if df is not None:
        return df.drop(FOLDER_DAY)
    if not source.schema and (
        available_days := list_available_days(spark, source.path)
    ):
        return read_day(spark, source, available_days[-1]).limit(0)
    return select_declared(spark.range(0), source.schema or {})


def _extract_file_day(df: DataFrame, template: str, days: set[date]) -> Column:
    """Extract the date from each row's file path.

    Running a regex on every row's path costs more than loading the row. Unless the template has
    wildcards, the date offsets are the same in all paths, so they are taken from one sample path.
    """
    if len(days) == 1 or not (sample := df.select(_FILE_PATH).first()):
        return F.lit(min(days))
    pattern, groups = _day_pattern(template)
    if re.search(r"[*?\[{]", _PLACEHOLDER_PATTERN.sub("", template)):
        iso_replacement = "-".join(f"${group}" for group in groups)
        return F.regexp_replace(_FILE_PATH, pattern, iso_replacement).cast("date")
    spans = map(re.match(pattern, sample[0]).span, groups)
    date_parts = (
        F.substring(_FILE_PATH, start + 1, end - start).cast("int")
        for start, end in spans
    )
    return F.make_date(*date_parts)


def _day_pattern(template: str) -> tuple[str, list[int]]:
    """Return a regex for paths under ``template`` and its year, month and day group indices."""
    _check_template(template)
    tokens = _PLACEHOLDER_PATTERN.split(template)[1:-1]
    placeholders = tokens[::2]
    date_pattern = "".join(
        re.escape(token) if index % 2 else rf"(\d{{{_DIGITS[token]}}})"
        for index, token in enumerate(tokens)
    )
    return rf"^.*(?<!\d){date_pattern}(?!\d).*", [
        placeholders.index(part) + 1 for part in _DIGITS
    ]


def _check_template(template: str) -> None:
    if set(_PLACEHOLDER_PATTERN.findall(template)) != set(_DIGITS):
        raise ValueError(
            f"{template} must hold the placeholders {{year}}, {{month}} and {{day}}"
        )
