"""Common aggregate expressions for load reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count(name: str = "row_count") -> Column:
    """Count rows, including duplicates."""
    return F.count(F.lit(1)).alias(name)


def total_amount() -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum("amount").alias("total_amount")
