"""Migrate an existing table to its declared schema without reloading from source."""

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from lakeload.operators.cleaning import select_declared
from lakeload.schemas import Schema
from lakeload.tables import catalog, swap
from lakeload.tables.definitions import Table
from lakeload.tables.writer import load

log = logging.getLogger(__name__)


class SchemaDifference(NamedTuple):
    """A column whose stored and declared types differ. ``None`` means the column is missing."""

    column: str
    stored: str | None
    declared: str | None


def diff_schema(
    spark: SparkSession, table: Table, declared: Schema
) -> list[SchemaDifference]:
    """Return the differences between the schema of ``table`` and the ``declared`` schema."""
    stored_types = dict(catalog.read_table(spark, table).dtypes)
    declared_types = {
        name: DataType.fromDDL(declared[name]).simpleString() for name in declared
    }
    comparisons = (
        SchemaDifference(name, stored_types.get(name), declared_types.get(name))
        for name in declared_types | stored_types
    )
    return [diff for diff in comparisons if diff.stored != diff.declared]


def migrate(
    spark: SparkSession, table: Table, declared: Schema, drop_undeclared: bool = False
) -> list[SchemaDifference]:
    """Rewrite ``table`` with the ``declared`` schema if it differs, and return the differences.

    Values are cast leniently and new columns are null. The name, location and partitioning are
    preserved, and as with any overwrite, a failure leaves the previous table intact. Undeclared
    columns raise ``ValueError`` unless ``drop_undeclared`` is set.
    """
    swap.recover_interrupted_swap(spark, table)
    catalog.attach_table(spark, table)
    differences = diff_schema(spark, table, declared)
    for column, stored_type, declared_type in differences:
        log.info(
            "%s stores %s as %s; declared is %s",
            table.qualified_name,
            column,
            stored_type,
            declared_type,
        )
    if not drop_undeclared and (
        undeclared := [diff.column for diff in differences if not diff.declared]
    ):
        raise ValueError(
            f"Migrating {table.qualified_name} would drop its columns {undeclared}"
        )
    if differences:
        migrated_df = select_declared(catalog.read_table(spark, table), declared)
        load(
            migrated_df,
            catalog.resolve_registered_table(spark, table),
            "overwrite",
            clustered=True,
        )
    return differences
