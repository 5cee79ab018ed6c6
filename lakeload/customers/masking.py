"""Load steps that mask contact PII. Enable them by listing them in a plan's ``steps``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import ascii_lower, trim_to_null

_VISIBLE_PHONE_CHARACTERS = 4


def hash_email(df: DataFrame) -> DataFrame:
    """Add ``email_hash``, the SHA-256 hash of the trimmed, ASCII-lowercased email."""
    return df.withColumn(
        "email_hash", F.sha2(ascii_lower(trim_to_null(F.col("email"))), 256)
    )


def mask_phone(df: DataFrame) -> DataFrame:
    """Add ``phone_masked``, replacing all but the last four characters with asterisks."""
    mask = F.repeat(F.lit("*"), F.length("phone") - _VISIBLE_PHONE_CHARACTERS)
    suffix = F.right("phone", F.lit(_VISIBLE_PHONE_CHARACTERS))
    return df.withColumn("phone_masked", F.concat(mask, suffix))


def keep_masked_columns(df: DataFrame) -> DataFrame:
    """Select only the masked contact details and the other columns that analysts need."""
    return df.select(
        "customer_id", "email_hash", "phone_masked", "country", "amount", "load_dt"
    )
