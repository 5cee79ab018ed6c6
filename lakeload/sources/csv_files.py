"""Read CSV files and parse CSV lines.

Declared columns are read as strings and cast afterwards. This preserves leading zeros in zip codes,
and an invalid value becomes null without affecting the rest of the record.
"""

import re
import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.casts import NUMBER_PATTERN, matches_pattern
from lakeload.functions.quoting import column
from lakeload.functions.text import is_blank
from lakeload.operators.cleaning import cast_columns
from lakeload.schemas import Schema, to_string_schema, to_ddl
from lakeload.sources.parsing import (
    RAW_RECORD,
    Reader,
    merge_reader_options,
    with_parsed,
)

# Spark reader options that apply unless a source overrides them.
DEFAULT_OPTIONS = {
    "header": True,
    "inferSchema": True,
    "nullValue": "",
    "nanValue": "NaN",
}
# Options that enable file-level or record-level validation in Spark's parser.
_VALIDATION_OPTIONS = ("mode", "enforceschema", "columnnameofcorruptrecord")
# Spark's parser fails the whole job if a single record has more fields than maxColumns.
_MAX_PARSER_COLUMNS = 20_480


def read_csv(
    reader: Reader,
    paths: str | list[str],
    schema: Schema | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read CSV files in the dialect defined by the Spark reader ``options``.

    Fields map to ``schema`` by position; missing fields are null and extra ones are dropped. Empty
    fields are null whether quoted or not, and blank lines are skipped. Without a schema, Spark
    infers the types in an extra pass, unless ``inferSchema`` is disabled.

    With a schema, single-line records may have any number of fields. With inference, ``multiLine``
    or an option such as ``mode``, Spark's column limit applies; set ``maxColumns`` to raise it.
    """
    reader_options = merge_reader_options(DEFAULT_OPTIONS, options)
    reader_options.setdefault("emptyvalue", reader_options["nullvalue"])
    reader = reader.options(**reader_options)
    if schema is None:
        return reader.csv(paths)

    if reader_options.get("multiline") == "true":
        # In multiLine mode, Spark parses a whitespace-only line as a record with missing fields.
        reader = reader.option("columnNameOfCorruptRecord", RAW_RECORD)
        records_df = reader.schema(to_ddl(to_string_schema([*schema, RAW_RECORD]))).csv(
            paths
        )
        is_blank_line = is_blank(column(records_df.columns[0])) & is_blank(
            F.col(RAW_RECORD)
        )
        raw_df = records_df.filter(~is_blank_line.eqNullSafe(True)).drop(RAW_RECORD)
    elif any(name in reader_options for name in _VALIDATION_OPTIONS):
        raw_df = reader.schema(to_ddl(to_string_schema(schema))).csv(paths)
    else:
        raw_df = _read_line_by_line(reader, paths, list(schema), reader_options)

    float_exprs = {
        name: _normalize_float_text(column(name), reader_options["nanvalue"])
        for name, type_name in schema.items()
        if type_name.lower() in ("float", "double")
    }
    return cast_columns(raw_df.withColumns(float_exprs), schema)


def parse_csv_lines(lines_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse each non-blank ``line_text`` into string ``columns``, by position.

    The result keeps the columns of ``lines_df`` and adds ``is_malformed``, which flags records with
    too few or too many fields.
    """
    options = {"columnnameofcorruptrecord": RAW_RECORD}
    fields = _parse_line(F.col("line_text"), [*columns, RAW_RECORD], options)
    parsed_df = with_parsed(
        lines_df.filter(~is_blank(F.col("line_text"))), "_fields", fields
    )
    return (
        parsed_df.select("*", "_fields.*")
        .withColumn("is_malformed", F.isnotnull(RAW_RECORD))
        .drop("_fields", RAW_RECORD)
    )


def split_fields(line: Column) -> Column:
    """Split a comma-separated line into raw fields, keeping quotes. See :func:`unquote_field`."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_field_pattern({})}),"), 1
    )


def unquote_field(field: Column) -> Column:
    """Unquote a raw field from :func:`split_fields`. Empty fields become null."""
    unquoted = F.from_csv(field, "value string", {"maxColumns": "8"})["value"]
    is_quoted = field.startswith('"')
    return F.when(~field.isin("", '"'), F.when(is_quoted, unquoted).otherwise(field))


def _read_line_by_line(
    reader: Reader,
    paths: str | list[str],
    columns: list[str],
    options: Mapping[str, str],
) -> DataFrame:
    """Read whole lines with Spark's CSV reader, which skips headers, then parse them separately.

    The reader allocates a buffer of ``maxColumns`` fields per file, so that limit must stay small.
    """
    sentinel = "\uffff" + secrets.token_hex(8)
    whole_line_options = {
        "sep": sentinel,
        "quote": "",
        "nullValue": sentinel,
        "maxColumns": 1,
    }
    df = reader.options(**whole_line_options).schema("_line string").csv(paths)
    # Partition columns come from column=value directory names and are not in the files.
    partition_cols = [name for name in df.columns if name != "_line"]
    data_cols = [name for name in columns if name not in partition_cols]
    fields = _parse_line(F.col("_line"), data_cols, options)
    return with_parsed(df, "_fields", fields).select(
        "_fields.*", *map(column, partition_cols)
    )


def _parse_line(line: Column, columns: list[str], options: Mapping[str, str]) -> Column:
    """Parse a line into a struct of string ``columns``.

    To work around Spark's parser, first drop extra fields from very long lines and close a
    dangling quote at the end of the line.
    """
    separator, quote, _ = _get_dialect(options)
    field_regex = f"(?:{_field_pattern(options)}{re.escape(separator)})"
    truncated = F.regexp_substr(line, F.lit(rf"\A{field_regex}{{{len(columns)}}}+"))
    repaired = F.when(F.octet_length(line) >= _MAX_PARSER_COLUMNS, truncated)
    if quote:
        has_open_quote = line.endswith(quote) & line.rlike(
            rf"\A{field_regex}*+{re.escape(quote)}\z"
        )
        repaired = F.coalesce(
            repaired, F.when(has_open_quote, F.concat(line, F.lit(quote)))
        )
    parser_options = {**options, "maxcolumns": str(_MAX_PARSER_COLUMNS + len(columns))}
    return F.from_csv(
        F.coalesce(repaired, line), to_ddl(to_string_schema(columns)), parser_options
    )


def _get_dialect(options: Mapping[str, str]) -> tuple[str, str, str]:
    separator = options.get("sep", options.get("delimiter", ","))
    return (
        separator.replace(r"\t", "\t"),
        options.get("quote", '"'),
        options.get("escape", "\\"),
    )


def _field_pattern(options: Mapping[str, str]) -> str:
    """Build a field regex: an optional, possibly unclosed quoted part, then up to the separator."""
    separator, quote, escape = map(re.escape, _get_dialect(options))
    escaped = quote * 2 if escape in ("", quote) else f"{escape}.?"
    quoted = f"(?:{quote}(?:[^{quote}{escape}]++|{escaped})*+)?+" if quote else ""
    return f"(?s:{quoted}(?:(?!{separator}).)*+)"


def _normalize_float_text(text: Column, nan_token: str) -> Column:
    """Map ``nan_token`` to "NaN", keep numeric strings and return null for anything else."""
    return F.when(text == nan_token, "NaN").when(
        matches_pattern(text, NUMBER_PATTERN), text
    )
