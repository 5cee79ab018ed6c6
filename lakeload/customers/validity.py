"""Build SCD Type 2 customer history from the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.periods import build_validity_periods
from lakeload.schemas import CUSTOMER


def build_customer_history(changes: DataFrame) -> DataFrame:
    """Return one row per customer version, with ``valid_from``, ``valid_to`` and ``is_current``.

    Redelivered changes are deduplicated by keeping the earliest arrival. A delete closes the
    current version, and a no-op update does not open a new one.
    """
    payload = F.struct(
        *CUSTOMER, "change_type", F.col("changed_at").alias("valid_from")
    )
    distinct_changes = (
        changes.dropna(subset="customer_id")
        .groupBy("change_id")
        .agg(F.min_by(payload, "landed_at").alias("first"))
        .select("change_id", "first.*")
    )
    state = F.when(F.col("change_type") != "delete", F.struct(*CUSTOMER))
    periods = build_validity_periods(
        distinct_changes, "customer_id", "valid_from", ["change_id"], state
    )
    return periods.drop("change_type").withColumn("is_current", F.isnull("valid_to"))
