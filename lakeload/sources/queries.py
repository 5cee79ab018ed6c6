"""Predefined read and profiling queries over the feed archive in ``data_dir``."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.operators.cleaning import select_declared
from lakeload.runtime.frames import union_all
from lakeload.runtime.threads import run_concurrently
from lakeload.schemas import CUSTOMER, CUSTOMER_EXTRAS, to_string_schema
from lakeload.sources import inference, landing
from lakeload.sources.archive import FEEDS, Archive
from lakeload.sources.dated import read_day
from lakeload.sources.parsing import explode_lines
from lakeload.sources.source import Source, read, read_if_present
from lakeload.workspace import Workspace

SEMICOLON_DIALECT = {
    "header": False,
    "inferSchema": False,
    "sep": ";",
    "nullValue": "NULL",
    "nanValue": "n.a.",
}
MULTILINE_DIALECT = {"multiLine": True, "quote": '"', "escape": "\\"}


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``tidy`` CSV exports, letting Spark infer the schema.

    Inference treats zip codes as numbers and drops their leading zeros, which is why loads declare
    an explicit schema instead.
    """
    landing_dir = Workspace(spark, "read_csv").folder("tidy")
    landing.unpack_csv(
        explode_lines(Archive(spark, data_dir).exports("tidy")), landing_dir, CUSTOMER
    )
    return read(spark, Source("tidy", "csv", landing_dir))


def read_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headerless semicolon-delimited exports as strings, with a double amount and NaN flag."""
    landing_dir = Workspace(spark, "read_csv_dialect").folder("semicolon")
    Archive(spark, data_dir).exports("semicolon").select("file_text").write.text(
        landing_dir
    )
    schema = {**to_string_schema(CUSTOMER), "amount": "double"}
    df = read(spark, Source("semicolon", "csv", landing_dir, schema, SEMICOLON_DIALECT))
    is_nan = F.isnan("amount")
    amount = F.when(~is_nan, F.col("amount"))
    return df.withColumns({"amount": amount, "amount_is_nan": is_nan})


def read_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports with multiline quoted fields, using the customer schema."""
    source = Source("multiline", "csv", "multiline", CUSTOMER, MULTILINE_DIALECT)
    return _read_exports(spark, data_dir, source).select("file_id", *CUSTOMER)


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON feed with an inferred schema, keeping malformed lines in ``_corrupt_record``."""
    workspace = Workspace(spark, "read_json_lines")
    source = Archive(spark, data_dir).land_json(workspace.folder("json"))
    inferred_df = read(spark, replace(source, schema=None))
    if set(inferred_df.columns) - {"_corrupt_record"}:
        return inferred_df
    # Spark rejects the query if it inferred no data columns, so fall back to the declared schema.
    fallback_df = read(spark, source)
    return fallback_df.select(F.col("corrupt_record").alias("_corrupt_record"))


def read_json_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer id and the nested tags and loyalty fields of each valid JSON feed record."""
    source = Archive(spark, data_dir).land_json(
        Workspace(spark, "read_json_nested").folder("json")
    )
    df = read(
        spark, replace(source, schema={"customer_id": "bigint", **CUSTOMER_EXTRAS})
    )
    return df.filter(F.isnull("corrupt_record")).drop("corrupt_record")


def read_json_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers from the multiline JSON exports. A malformed file produces one flagged row."""
    source = Source("pretty_json", "json", "pretty_json", CUSTOMER, {"multiLine": True})
    is_malformed = F.isnotnull("corrupt_record").alias("is_broken")
    return _read_exports(spark, data_dir, source).select(
        "file_id", *CUSTOMER, is_malformed
    )


def read_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Parquet customer feed with its stored schema, including nested columns."""
    return read(spark, Archive(spark, data_dir).parquet_source())


def read_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and summarize four feeds by format name. One name is unknown and falls back to Parquet."""
    archive = Archive(spark, data_dir)
    sources = archive.land_customers(Workspace(spark, "read_by_format").root)
    sources.append(Source("orders", "parquet", archive.path("order_feed")))
    summary_dfs = []
    for requested_format, landed_source in zip(
        ("CSV", "Json", "parquet", "columnar"), sources, strict=True
    ):
        source = replace(landed_source, format=requested_format)
        df = select_declared(
            read(spark, source), {"customer_id": "bigint", "email": "string"}
        )
        summary_df = df.agg(
            F.lit(requested_format).alias("requested_format"),
            F.lit(source.format).alias("used_format"),
            row_count(),
            F.count_distinct("customer_id").alias("distinct_ids"),
            F.count("email").alias("filled_emails"),
        )
        summary_dfs.append(summary_df)
    return union_all(summary_dfs)


def read_optional(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = (*FEEDS, "returns_feed")
) -> DataFrame:
    """Report whether each of ``feeds`` exists under the archive root, along with its row count."""
    count_dfs = []
    for name in feeds:
        source = Source(name, "parquet", f"{name}.parquet", FEEDS.get(name)).under(
            data_dir
        )
        df = read_if_present(spark, source)
        labels = (
            F.lit(name).alias("source_name"),
            F.lit(df is not None).alias("is_present"),
        )
        count_dfs.append(
            (spark.range(0) if df is None else df).agg(*labels, row_count())
        )
    return union_all(count_dfs)


def read_dated_path(
    spark: SparkSession, data_dir: str, day: date = date(2026, 2, 9)
) -> DataFrame:
    """Read the orders that landed on ``day``, scanning only that day's directory."""
    source = Archive(spark, data_dir).land_orders(
        Workspace(spark, "read_dated_path").root
    )
    return read_day(spark, source, day)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and inferred column types for the CSV feed and the ``tidy`` exports."""
    archive = Archive(spark, data_dir)
    workspace = Workspace(spark, "infer_csv_schema")

    def profile_source(name: str, lines: DataFrame) -> DataFrame:
        landing.unpack_csv(lines, workspace.folder(name), CUSTOMER)
        source = Source(
            name, "csv", workspace.folder(name), options={"inferSchema": False}
        )
        profile_df = inference.infer_csv_schema(read(spark, source))
        return profile_df.select(F.lit(name).alias("source_name"), "*")

    profile_dfs = run_concurrently(
        spark,
        lambda: profile_source("feed", archive.feed("csv_feed")),
        lambda: profile_source("tidy", explode_lines(archive.exports("tidy"))),
    )
    return union_all(profile_dfs)


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and non-null count of each field in the JSON feed."""
    landing_dir = Workspace(spark, "infer_json_schema").folder("json")
    source = Archive(spark, data_dir).land_json(landing_dir)
    return inference.infer_json_schema(spark.read.text(source.path).toDF("line_text"))


def _read_exports(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Unpack the exports archived under ``source.path`` and read them with a ``file_id`` column."""
    landed_source = source.under(Workspace(spark, source.name).root)
    landing.unpack_files(
        Archive(spark, data_dir).exports(source.path), landed_source.path
    )
    df = read(
        spark,
        replace(landed_source, options={**source.options, "recursiveFileLookup": True}),
    )
    return df.withColumn("file_id", landing.unpacked_file_id())
