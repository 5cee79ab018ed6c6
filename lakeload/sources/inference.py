"""Schema inference and profiling for text sources before they are loaded.

Each value is mapped to a bitmask of compatible types, and a column's masks are ANDed in a partial
aggregate. This checks and counts all values in a single, order-independent pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.casts import INTEGER_PATTERN, NUMBER_PATTERN, to_date
from lakeload.functions.measures import row_count
from lakeload.functions.quoting import column
from lakeload.runtime.scratch import store
from lakeload.sources.json_files import STRING_CONTENT, with_strict_json

# Candidate types, narrowest first. A column that matches none of them falls back to string.
_TYPES = ("int", "bigint", "double", "date", "boolean", "array", "struct")
_STRING_MARKER = "'"


def infer_csv_schema(df: DataFrame) -> DataFrame:
    """Return the record count, non-null count and narrowest type of each untyped CSV column."""
    values = F.array(*map(column, df.columns))
    fields_df = df.select(
        F.posexplode(values).alias("place", "value"), F.lit(1).alias("records")
    )
    # Zero-count placeholder rows ensure that an empty source still lists its columns.
    placeholders_df = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None).cast("string"), F.lit(0)
    )
    stats_df = (
        fields_df.union(placeholders_df)
        .groupBy("place")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("value").alias("filled_count"),
            F.bit_and(_csv_type_mask(F.col("value"))).alias("fits"),
        )
    )
    return stats_df.select(
        (F.col("place") + 1).alias("column_no"),
        F.get(F.lit(df.columns), "place").alias("column_name"),
        "record_count",
        "filled_count",
        _narrowest_type(F.col("fits")).alias("inferred_type"),
    )


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Return the non-null count and narrowest type of each top-level key in ``line_text``.

    Lines that are not exactly one valid object are ignored. Duplicate keys use the last value.
    """
    # Prefix every string with a marker, since 17 and "17" are identical once parsed as strings.
    marked_json = F.regexp_replace(
        "line_text", f'"({STRING_CONTENT})"', f'"{_STRING_MARKER}$1"'
    )
    parsed_df = with_strict_json(lines, "members", marked_json, "map<string,string>")
    # Append a null sentinel entry to each object to count objects in the same pass.
    entries = F.array_append(_deduplicate_keys(F.col("members")), F.lit(None))
    stats_df = store(
        parsed_df.dropna(subset="members")
        .select(F.inline(entries))
        .groupBy("key")
        .agg(
            row_count("objects"),
            F.count("value").alias("filled_count"),
            F.bit_and(_json_type_mask(F.col("value"))).alias("fits"),
        )
    )
    return stats_df.filter(F.isnotnull("key")).select(
        F.substr("key", F.lit(len(_STRING_MARKER) + 1)).alias("field_name"),
        stats_df.filter(F.isnull("key"))
        .select("objects")
        .scalar()
        .alias("record_count"),
        "filled_count",
        _narrowest_type(F.col("fits")).alias("inferred_type"),
    )


def _deduplicate_keys(map_col: Column) -> Column:
    keys = F.map_keys(map_col)
    entries = F.map_entries(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _csv_type_mask(value: Column) -> Column:
    int_value = F.when(_is_full_match(value, INTEGER_PATTERN), value).try_cast("bigint")
    date_value = F.when(_is_full_match(value, r"\d{4}-\d\d-\d\d"), to_date(value))
    return (
        F.when(
            int_value.between(-(2**31), 2**31 - 1),
            _type_mask("int", "bigint", "double"),
        )
        .when(int_value.isNotNull(), _type_mask("bigint", "double"))
        .when(_is_full_match(value, f"{NUMBER_PATTERN}|NaN"), _type_mask("double"))
        .when(date_value.isNotNull(), _type_mask("date"))
        .when(_is_full_match(value, "(?i:true|false)"), _type_mask("boolean"))
        .when(value.isNotNull(), _type_mask())
    )


def _json_type_mask(value: Column) -> Column:
    int_value = F.when(_is_full_match(value, INTEGER_PATTERN), value).try_cast("bigint")
    return (
        F.when(value.startswith(_STRING_MARKER), _type_mask())
        .when(value.startswith("["), _type_mask("array"))
        .when(value.startswith("{"), _type_mask("struct"))
        .when(value.isin("true", "false"), _type_mask("boolean"))
        .when(int_value.isNotNull(), _type_mask("bigint", "double"))
        .when(value.isNotNull(), _type_mask("double"))
    )


def _is_full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")


def _type_mask(*types: str) -> int:
    return sum(1 << _TYPES.index(name) for name in types)


def _narrowest_type(mask: Column) -> Column:
    candidates = (
        F.when(mask.bitwiseAND(_type_mask(name)) != 0, name) for name in _TYPES
    )
    return F.coalesce(*candidates, F.lit("string"))
