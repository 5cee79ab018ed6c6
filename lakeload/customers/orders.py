"""Enrich and aggregate typed orders, handling skew from a few high-volume customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count, total_amount
from lakeload.jobs.upserts import ORDER_PRECEDENCE
from lakeload.operators.ranking import greatest_per_key
from lakeload.operators.skew import salted_left_join

_CUSTOMER_COLUMNS = ("customer_name", "city", "country")


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's name, city and country and a ``customer_found`` flag to every order.

    Customers are deduplicated first so that the join cannot fan out.
    """
    details = customers.select("customer_id", *_CUSTOMER_COLUMNS)
    unique_customers = greatest_per_key(details, ["customer_id"], _CUSTOMER_COLUMNS)
    customer_lookup = unique_customers.withColumn("customer_found", F.lit(True))
    return salted_left_join(orders, customer_lookup, "customer_id").fillna(
        False, "customer_found"
    )


def compute_order_totals(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, total amount and first and last order dates.

    Corrected or resent orders are deduplicated to their highest-precedence version.
    """
    versions = orders.dropna(subset="order_id").select("order_id", *ORDER_PRECEDENCE)
    return (
        greatest_per_key(versions, ["order_id"], ORDER_PRECEDENCE)
        .groupBy("customer_id")
        .agg(
            row_count("order_count"),
            total_amount(),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
