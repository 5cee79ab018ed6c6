"""Load and summarize successive bulk deliveries, identified by their ``delivered_on`` date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count, total_amount
from lakeload.operators.cleaning import Rules, standardize
from lakeload.tables import catalog
from lakeload.tables.definitions import Table
from lakeload.tables.writer import load


def standardize_deliveries(bulk_df: DataFrame, rules: Rules) -> DataFrame:
    """Standardize all deliveries with ``rules``, using the delivery date as the load date."""
    return standardize(bulk_df, rules, F.col("delivered_on")).drop("delivered_on")


def split_deliveries(df: DataFrame, date_col: str = "load_dt") -> dict[date, DataFrame]:
    """Split ``df`` into one DataFrame per delivery date, in date order."""
    load_dates = sorted(df.agg(F.collect_set(date_col)).first()[0])
    return {
        load_date: df.filter(F.col(date_col) == load_date) for load_date in load_dates
    }


def append_deliveries(bulk_df: DataFrame, rules: Rules, table: Table) -> None:
    """Standardize each delivery and append it to ``table``, leaving earlier ones untouched."""
    standardized_df = standardize_deliveries(bulk_df, rules)
    catalog.declare_table(bulk_df.sparkSession, table, standardized_df.schema)
    for delivery in split_deliveries(standardized_df, rules.stamp).values():
        load(delivery, table, "append")


def summarize_deliveries(customers: DataFrame) -> DataFrame:
    """Return rows appended, cumulative row count, new customers and total amount per load date."""
    load_stats = customers.groupBy("load_dt").agg(
        row_count("rows_appended"), total_amount()
    )
    new_customer_counts = (
        customers.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.min("load_dt").alias("load_dt"))
        .groupBy("load_dt")
        .agg(row_count("new_customers"))
    )
    return load_stats.join(new_customer_counts, "load_dt", "left").select(
        "load_dt",
        "rows_appended",
        F.sum("rows_appended").over(Window.orderBy("load_dt")).alias("rows_after"),
        F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
        "total_amount",
    )
