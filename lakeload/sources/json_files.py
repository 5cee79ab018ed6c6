"""Readers for JSON Lines and multiline JSON documents.

Declared scalar columns are read as strings and cast afterwards, so 17 and "17" are the same id and
an invalid value affects only its own field. A record must be exactly one valid object. Spark's file
reader also accepts trailing garbage and expands an array into zero or more rows, so sources with a
declared schema are read as text and validated here.
"""

import re
import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.quoting import identifier
from lakeload.functions.text import is_blank
from lakeload.operators.cleaning import cast_columns
from lakeload.schemas import Schema, to_string_schema, to_ddl
from lakeload.sources.parsing import (
    RAW_RECORD,
    Reader,
    merge_reader_options,
    with_parsed,
)

STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": RAW_RECORD,
}
_STRING = f'"{STRING_CONTENT}"'
_FLOAT = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
# Numbers that round-trip through a double unchanged. Excluding them lets most lines skip tokenizing.
_PLAIN_FLOAT = r"-?[1-9]\d{0,6}+\.\d{0,7}[1-9](?![\deE])"
_LOSSY_FLOAT = rf"(?=[-\d])(?!{_PLAIN_FLOAT})(?:{_FLOAT})"
_UP_TO_FLOAT_MEMBER = rf'\G((?:[^":]++|{_STRING}|:\s*+(?!{_FLOAT}))*+:\s*+)({_FLOAT})'
# Matches a bracket, or everything up to the next bracket outside a string literal.
_TOKEN = rf'(?s)(?:[^"\[\]{{}}]++|{_STRING})++|.'
# Characters in valid JSON that must be escaped inside a string literal.
_ESCAPES = {"\\": r"\\", '"': r"\"", "\t": r"\t", "\n": r"\n", "\r": r"\r"}
# The opening JSON bracket for each nested Spark type.
_OPENERS = {"array": "[", "struct": "{", "map": "{"}


def read_json(
    reader: Reader,
    paths: str | list[str],
    schema: Schema | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read JSON Lines or, with the ``multiLine`` option, one JSON document per file.

    With a ``schema``, a malformed line or document produces one row of nulls with its raw text in
    ``corrupt_record``. Without one, Spark infers the schema in an extra pass.
    """
    reader_options = merge_reader_options(options)
    reader = reader.options(**reader_options)
    if schema is None:
        return reader.json(paths)

    is_multiline = reader_options.get("multiline") == "true"
    raw_col = "file_text" if is_multiline else "line_text"
    raw_df = reader.text(paths, wholetext=is_multiline).withColumnRenamed(
        "value", raw_col
    )
    records_df = (parse_json_documents if is_multiline else parse_json_lines)(
        raw_df, schema
    )
    return cast_columns(records_df, schema).select(
        *map(identifier, schema),
        F.when(F.col("is_malformed"), F.col(raw_col)).alias("corrupt_record"),
        *(identifier(name) for name in raw_df.columns if name != raw_col),
    )


def parse_json_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Extract the keys in ``schema`` from each non-blank ``line_text``.

    Scalar columns are returned as strings for the caller to cast, preserving the original text of
    numbers, arrays and objects. Nested columns have their declared type, or are null on a type
    mismatch. The result keeps the columns of ``lines`` and adds ``is_malformed``, which flags lines
    that are not exactly one valid object.
    """
    line = F.col("line_text")
    record = F.col("_record")
    quoted_json = _quote_members(line, schema, depth=1)
    non_blank_df = lines.filter(~is_blank(line))
    records_df = with_strict_json(
        non_blank_df, "_record", line, _string_struct_type(schema), quoted_json
    )
    columns = {name: record[name] for name in schema}
    if nested_schema := _nested_columns(schema):
        records_df = with_parsed(
            records_df,
            "_nested",
            F.from_json(line, to_ddl(nested_schema), _STRICT_OPTIONS),
        )
        columns |= _nested_values(record, F.col("_nested"), nested_schema)
    columns["is_malformed"] = record.isNull()
    return records_df.withColumns(columns).drop("_record", "_nested")


def parse_json_documents(files: DataFrame, schema: Schema) -> DataFrame:
    """Like :func:`parse_json_lines`, but parse each ``file_text`` as an object or array of objects.

    Any other document produces a single malformed row, even if it contains some valid objects.
    """
    text = F.col("file_text")
    objects = F.col("_objects")
    record = F.col("_record")
    is_array = text.rlike(r"\A\s*+\[")
    array_json = F.when(is_array, text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    documents_df = with_strict_json(
        files.filter(~is_blank(text)),
        "_objects",
        array_json,
        f"array<{_string_struct_type(schema)}>",
        _quote_members(array_json, schema, depth=2),
    )
    columns = {name: record[name] for name in schema}
    if nested_schema := _nested_columns(schema):
        typed_records = F.from_json(
            array_json, f"array<struct<{to_ddl(nested_schema)}>>", _STRICT_OPTIONS
        )
        documents_df = with_parsed(documents_df, "_nested", typed_records)
        columns |= _nested_values(record, F.get("_nested", "_position"), nested_schema)
    columns["is_malformed"] = record.isNull()

    is_valid = F.forall(objects, F.isnotnull) & (is_array | (F.size(objects) == 1))
    record_array = F.when(is_valid, objects).otherwise(F.array(F.lit(None)))
    records_df = documents_df.select(
        "*", F.posexplode(record_array).alias("_position", "_record")
    )
    return records_df.withColumns(columns).drop(
        "_objects", "_nested", "_position", "_record"
    )


def with_strict_json(
    df: DataFrame,
    name: str,
    text: Column,
    data_type: str,
    override_text: Column | None = None,
) -> DataFrame:
    """Add ``text`` parsed as ``data_type``, or null if it is not exactly one such JSON value.

    A non-null ``override_text`` supplies the value instead, but ``text`` must still be valid.

    Spark's parser ignores anything after the first value. To detect this, the text is wrapped as a
    single-element array in a map, followed by a random sentinel key. Truncated input or trailing
    content either hides the sentinel or changes the size of the map or array.
    """
    sentinel_key = secrets.token_hex(16)
    override_json = (
        F.lit("") if override_text is None else F.coalesce(override_text, F.lit(""))
    )
    wrapped_json = F.concat(
        F.lit('{"lists":{"text":['),
        text,
        F.lit(f'],"{sentinel_key}":['),
        override_json,
        F.lit("]}}"),
    )
    wrapper_ddl = f"lists map<string, array<{data_type}>>, {RAW_RECORD} string"
    arrays = F.col(name)["lists"]
    corrupt_record = F.col(name)[RAW_RECORD]
    original = arrays["text"]
    override = arrays[sentinel_key]
    is_valid = (
        corrupt_record.isNull()
        & (F.size(arrays) == 2)
        & (F.size(original) == 1)
        & override.isNotNull()
    )
    value = F.when(is_valid, F.coalesce(F.get(override, 0), F.get(original, 0)))
    return with_parsed(
        df, name, F.from_json(wrapped_json, wrapper_ddl, _STRICT_OPTIONS)
    ).withColumn(name, value)


def _quote_members(text: Column, schema: Schema, depth: int) -> Column:
    """Return ``text`` with the floats, arrays and objects at nesting ``depth`` quoted as strings.

    Otherwise the parser would reformat them and lose precision by converting to double. Returns
    null in the common case where no scalar column is affected.
    """

    def append_token(acc: Column, token: Column) -> Column:
        next_level = (
            acc.level
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        escaped = token
        for char, escape in _ESCAPES.items():
            escaped = F.replace(escaped, F.lit(char), F.lit(escape))
        output = (
            F.when((acc.level > depth) & (next_level > depth), escaped)
            .when(next_level > depth, F.concat(F.lit('"'), token))
            .when(acc.level > depth, F.concat(token, F.lit('"')))
            .otherwise(F.regexp_replace(token, _UP_TO_FLOAT_MEMBER, '$1"$2"'))
        )
        return make_state(next_level, F.concat(acc.text, output))

    def make_state(level: Column, output: Column) -> Column:
        return F.struct(level.alias("level"), output.alias("text"))

    scalar_keys = [re.escape(name) for name in schema if not _opener(schema[name])]
    # A key containing an escape sequence could decode to any column name.
    key_pattern = "|".join([*scalar_keys, r'[^"\\]*+\\[^"]*+'])
    # Require a quote before the colon to avoid matching inside times such as "05:38:51.250".
    has_float_or_nesting = text.rlike(rf'"\s*+:\s*+(?:[\[{{]|{_LOSSY_FLOAT})')
    needs_quoting = has_float_or_nesting & (
        text.rlike(rf":\s*+{_LOSSY_FLOAT}")
        | text.rlike(rf'"(?:{key_pattern})"\s*+:\s*+[\[{{]')
    )
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return F.when(
        needs_quoting,
        F.aggregate(tokens, make_state(F.lit(0), F.lit("")), append_token)["text"],
    )


def _string_struct_type(schema: Schema) -> str:
    return f"struct<{to_ddl(to_string_schema(schema))}>"


def _opener(type_name: str) -> str | None:
    return _OPENERS.get(type_name.partition("<")[0].strip().lower())


def _nested_columns(schema: Schema) -> Schema:
    return {name: type_name for name, type_name in schema.items() if _opener(type_name)}


def _nested_values(
    string_record: Column, typed_record: Column, nested_schema: Schema
) -> dict[str, Column]:
    """Return each nested column's typed value, or null if its opening bracket is wrong for the type."""
    return {
        name: F.when(
            string_record[name].startswith(_opener(type_name)), typed_record[name]
        )
        for name, type_name in nested_schema.items()
    }
