"""Built-in customer tables and reports over the feed archive in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.customers import orders, records
from lakeload.customers.activity import score_activity, train_activity_model
from lakeload.customers.identities import link_identities
from lakeload.customers.matching import find_similar_customers
from lakeload.customers.validity import build_customer_history
from lakeload.operators.cleaning import select_declared
from lakeload.runtime.frames import union_all
from lakeload.schemas import CUSTOMER
from lakeload.sources.archive import Archive
from lakeload.tables.writer import publish
from lakeload.workspace import Workspace

# Hold out one in every N customers from training for model evaluation.
HOLDOUT_EVERY = 5


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's golden record from the three feeds."""
    return _publish_result(
        records.select_golden_records(Archive(spark, data_dir).customers()), "golden"
    )


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's record count per feed and the columns with conflicting values."""
    return records.find_source_conflicts(Archive(spark, data_dir).customers())


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all order rows with the customer's name and location from the Parquet feed."""
    archive = Archive(spark, data_dir)
    facts = archive.orders().select("order_id", "customer_id", "landed_at", "amount")
    return _publish_result(
        orders.enrich_orders(facts, archive.feed("parquet_feed")), "enriched_orders"
    )


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order totals per customer, counting each corrected or resent order once."""
    return _publish_result(
        orders.compute_order_totals(Archive(spark, data_dir).orders()), "order_totals"
    )


def customer_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's SCD Type 2 history with validity periods."""
    changes = Archive(spark, data_dir).feed("customer_updates")
    return _publish_result(build_customer_history(changes), "customer_history")


def link_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the identity of every customer id in the Parquet and bulk feeds."""
    feeds = map(Archive(spark, data_dir).feed, ("parquet_feed", "bulk_feed"))
    contact_schema = {
        name: CUSTOMER[name] for name in ("customer_id", "email", "phone")
    }
    return link_identities(
        union_all(select_declared(feed, contact_schema) for feed in feeds)
    )


def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id pairs in the three feeds with similar names and addresses but no shared contact."""
    return find_similar_customers(Archive(spark, data_dir).customers())


def predict_active_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each customer in the Parquet feed is active."""
    typed = select_declared(Archive(spark, data_dir).feed("parquet_feed"), CUSTOMER)
    is_holdout = F.col("customer_id") % HOLDOUT_EVERY == 0
    customers = typed.dropna(subset="customer_id").withColumn("is_holdout", is_holdout)
    model_path = Workspace(spark, "predict_active_flag").folder("model")
    train_activity_model(customers.filter(~is_holdout), model_path)
    scored = score_activity(customers, model_path)
    return scored.select("customer_id", "is_active", "is_holdout", "p_active")


def _publish_result(df: DataFrame, name: str) -> DataFrame:
    return publish(df, Workspace(df.sparkSession, name).database.table(name))
