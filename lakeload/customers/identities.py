"""Identity resolution: group customer ids linked transitively by shared emails or phones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.functions.text import ascii_lower
from lakeload.operators.components import connected_components
from lakeload.operators.skew import salted_left_join

# Contacts shared by more ids than this are ignored as placeholders, such as none@example.com.
MAX_IDS_PER_CONTACT = 10

_MIN_PHONE_DIGITS = 7


def link_identities(
    records: DataFrame, max_ids: int = MAX_IDS_PER_CONTACT
) -> DataFrame:
    """Map each ``customer_id`` to its group's ``identity_id`` (lowest id) and ``identity_size``."""
    edges = shared_contacts(records, max_ids).select(
        F.array_min("ids"), F.explode("ids")
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    identities = components.groupBy("component").agg(
        F.min("customer_id").alias("identity_id"), row_count("identity_size")
    )
    linked = salted_left_join(components, identities, "component")
    customer_ids = records.select("customer_id").dropna().distinct()
    return customer_ids.join(linked, "customer_id", "left").select(
        "customer_id",
        F.coalesce("identity_id", "customer_id").alias("identity_id"),
        F.coalesce("identity_size", F.lit(1)).alias("identity_size"),
    )


def shared_contacts(
    records: DataFrame, max_ids: int = MAX_IDS_PER_CONTACT
) -> DataFrame:
    """Return each ``contact`` shared by two to ``max_ids`` customers, with their ``ids``.

    ``max_ids + 1`` ids are enough to detect a placeholder, so each task shuffles at most that many
    per contact. This avoids collecting a placeholder's millions of ids in a single partition.
    """
    customer_contacts = (
        records.dropna(subset="customer_id")
        .select("customer_id", F.explode(_normalize_contacts()).alias("contact"))
        .dropna(subset="contact")
        .distinct()
    )
    row_num = F.row_number().over(Window.partitionBy("contact").orderBy("customer_id"))
    capped = customer_contacts.withColumn("place", row_num).filter(
        F.col("place") <= max_ids + 1
    )
    groups = capped.groupBy("contact").agg(F.collect_list("customer_id").alias("ids"))
    return groups.filter(F.size("ids").between(2, max_ids))


def _normalize_contacts() -> Column:
    """Return an array of the normalized email and phone, each null if it fails basic validation."""
    email = ascii_lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    return F.array(
        F.when(F.col("email").contains("@"), email),
        F.when(F.length(digits) >= _MIN_PHONE_DIGITS, digits),
    )
