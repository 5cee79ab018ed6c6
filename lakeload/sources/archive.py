"""The feed archive: a directory with one Parquet table for each feed that the warehouse ingests.

Text feeds are archived as one row per line (``csv_feed``, ``json_feed``) or one row per file
(``export_files``). Reports parse them in place. To replay a load, they are first extracted to a
landing directory and then ingested as regular files.
"""

import posixpath
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import schemas
from lakeload.operators.cleaning import add_load_date, cast_columns, select_declared
from lakeload.runtime.frames import union_all
from lakeload.runtime.threads import run_concurrently
from lakeload.schemas import CUSTOMER, to_string_schema, to_ddl
from lakeload.sources import landing
from lakeload.sources.csv_files import parse_csv_lines
from lakeload.sources.json_files import parse_json_lines
from lakeload.sources.source import Source

FEEDS = {
    "csv_feed": schemas.FILE_LINE,
    "json_feed": schemas.FILE_LINE,
    "parquet_feed": {
        **CUSTOMER,
        "amount": "double",
        **schemas.CUSTOMER_EXTRAS,
        "load_dt": "date",
    },
    "bulk_feed": {**to_string_schema(CUSTOMER), "delivered_on": "date"},
    "export_files": schemas.WHOLE_FILE,
    "order_feed": schemas.RAW_ORDER,
    "customer_updates": schemas.CUSTOMER_CHANGE,
    "customer_loads": {"load_version": "bigint", **CUSTOMER, "load_dt": "date"},
    "load_audit": schemas.COMMIT,
}

# Defaults for the built-in queries: the load date they assign, and the start date of the second
# batch when a feed is replayed in two batches.
RUN_DATE = date(2026, 3, 1)
CUTOFF = date(2026, 2, 15)


@dataclass(frozen=True)
class Archive:
    """Provides access to the feeds archived under ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, feed: str) -> str:
        """Return the path of the Parquet table for ``feed``."""
        return posixpath.join(self.folder, f"{feed}.parquet")

    def feed(self, name: str) -> DataFrame:
        """Read the raw archived rows of one of :data:`FEEDS`."""
        return self.spark.read.schema(to_ddl(FEEDS[name])).parquet(self.path(name))

    def exports(self, folder: str) -> DataFrame:
        """Return the ``file_id`` and ``file_text`` of the files delivered to ``folder``."""
        files_df = self.feed("export_files")
        return files_df.filter(F.col("folder") == folder).select("file_id", "file_text")

    def orders(self) -> DataFrame:
        """Read the order feed, cast dates and amounts, and add the landing date as ``load_dt``."""
        typed_df = cast_columns(self.feed("order_feed"), schemas.ORDER_TYPES)
        return add_load_date(typed_df, landing_day())

    def customers(self) -> DataFrame:
        """Union the typed records of the three customer feeds, tagged with ``source_system``."""
        feeds = {
            "csv": parse_csv_records(self.feed("csv_feed")),
            "json": parse_json_records(self.feed("json_feed")),
            "parquet": self.feed("parquet_feed"),
        }
        return union_all(
            select_declared(df, CUSTOMER).withColumn("source_system", F.lit(name))
            for name, df in feeds.items()
        )

    def land_csv(self, landing_dir: str) -> Source:
        """Extract the CSV customer feed to ``landing_dir``."""
        landing.unpack_csv(self.feed("csv_feed"), landing_dir, CUSTOMER)
        return Source("csv", "csv", landing_dir, to_string_schema(CUSTOMER))

    def land_json(self, landing_dir: str) -> Source:
        """Extract the JSON customer feed to ``landing_dir``."""
        self.feed("json_feed").select("line_text").write.text(landing_dir)
        return Source("json", "json", landing_dir, to_string_schema(CUSTOMER))

    def parquet_source(self) -> Source:
        """Return a source that reads the Parquet customer feed in place."""
        return Source("parquet", "parquet", self.path("parquet_feed"))

    def land_customers(self, root: str) -> list[Source]:
        """Extract the customer feeds to ``root``. Return the CSV, JSON and Parquet sources."""
        landed_sources = run_concurrently(
            self.spark,
            lambda: self.land_csv(posixpath.join(root, "csv")),
            lambda: self.land_json(posixpath.join(root, "json")),
        )
        return [*landed_sources, self.parquet_source()]

    def order_source(self) -> Source:
        """Return a source that reads the order feed in place."""
        return Source("orders", "parquet", self.path("order_feed"), schemas.RAW_ORDER)

    def land_orders(self, root: str) -> Source:
        """Write the order feed under ``root``, partitioned by landing date."""
        path_template = landing.unpack_by_day(
            self.feed("order_feed"), landing_day(), root
        )
        return replace(self.order_source(), path=path_template)


def parse_csv_records(lines_df: DataFrame) -> DataFrame:
    """Parse archived CSV lines into untyped customer records, skipping each file's header line."""
    return parse_csv_lines(lines_df.filter(F.col("line_no") != 1), CUSTOMER)


def parse_json_records(lines_df: DataFrame) -> DataFrame:
    """Parse archived JSON lines into untyped customer records."""
    return parse_json_lines(lines_df, CUSTOMER)


def landing_day() -> Column:
    """Return the date part of ``landed_at``."""
    return F.col("landed_at").cast("date")


def split_at(
    df: DataFrame, cutoff: date, ts_col: str = "landed_at"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that arrived before ``cutoff`` and those on or after it."""
    is_before_cutoff = F.col(ts_col) < F.lit(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
