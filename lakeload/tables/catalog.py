"""Create, look up, describe and drop tables in the session catalog."""

import json
import logging
import posixpath
from collections.abc import Mapping
from dataclasses import replace
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeload.functions.quoting import identifier, literal
from lakeload.runtime import storage
from lakeload.runtime.frames import create_local_df
from lakeload.schemas import Schema, to_ddl
from lakeload.tables.definitions import Database, Table

log = logging.getLogger(__name__)

_SELF_DESCRIBING_FORMATS = ("parquet", "orc", "avro")


def create_database(spark: SparkSession, database: Database) -> None:
    """Create ``database`` with its comment and location if it does not exist."""
    comment = f"COMMENT {literal(database.comment)}" if database.comment else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(database.name)} {comment} "
        f"LOCATION {literal(storage.qualify_path(spark, database.location))}"
    )


def list_databases(spark: SparkSession) -> list[str]:
    """Return the sorted names of the databases in the catalog."""
    return sorted(row.namespace for row in spark.sql("SHOW DATABASES").collect())


def list_tables(spark: SparkSession, database: Database) -> list[str]:
    """Return the sorted table names in ``database``, or an empty list if it does not exist."""
    if database.name.lower() not in map(str.lower, list_databases(spark)):
        return []
    table_rows = spark.sql(f"SHOW TABLES IN {identifier(database.name)}").collect()
    return sorted(row.tableName for row in table_rows if not row.isTemporary)


def table_exists(spark: SparkSession, table: Table) -> bool:
    """Return whether ``table`` is registered in the catalog."""
    return spark.catalog.tableExists(table.qualified_name)


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    """Read ``table`` by its qualified name."""
    return spark.table(table.qualified_name)


def declare_table(
    spark: SparkSession, table: Table, schema: Schema | StructType
) -> None:
    """Create ``table`` if it does not exist. Existing files at its location are used unchanged."""
    create_database(spark, table.database)
    columns_ddl = (
        schema.toNullable().toDDL()
        if isinstance(schema, StructType)
        else to_ddl(schema)
    )
    clauses = [f"({columns_ddl}) USING {identifier(table.format)}"]
    if table.options:
        clauses.append(_key_value_clause("OPTIONS", table.options))
    if table.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(identifier, table.partition_by))})"
        )
    if table.location:
        clauses.append(
            f"LOCATION {literal(storage.qualify_path(spark, table.location))}"
        )
    if table.comment:
        clauses.append(f"COMMENT {literal(table.comment)}")
    if table.properties:
        clauses.append(_key_value_clause("TBLPROPERTIES", table.properties))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table.qualified_name} {' '.join(clauses)}")
    recover_partitions(spark, table)


def annotate_table(spark: SparkSession, table: Table) -> None:
    """Set the comment and properties of ``table`` on its existing catalog entry."""
    if table.comment:
        spark.sql(
            f"COMMENT ON TABLE {table.qualified_name} IS {literal(table.comment)}"
        )
    if table.properties:
        properties = _key_value_clause("TBLPROPERTIES", table.properties)
        spark.sql(f"ALTER TABLE {table.qualified_name} SET {properties}")


def has_files(spark: SparkSession, table: Table) -> bool:
    """Return whether an external table, registered or not, has data files at its location."""
    return bool(table.location) and storage.has_data_files(spark, table.location)


def attach_table(
    spark: SparkSession, table: Table, expected: StructType | None = None
) -> bool:
    """Return whether ``table`` exists, registering it first if it has files but no catalog entry.

    This happens after an external table is dropped, or in a new session without a metastore.
    The schema is inferred from the files; ``expected`` supplies the types that text formats and
    partition directory names do not preserve.
    """
    if table_exists(spark, table):
        return True
    if not has_files(spark, table):
        return False
    *directories, _ = storage.find_first_data_file(spark, table.location)
    partition_columns = [
        unquote(name.partition("=")[0]) for name in directories if "=" in name
    ]
    table = (
        _with_partitioning(table, partition_columns) if table.is_plain_files else table
    )
    if (
        expected
        and table.is_plain_files
        and table.format.lower() not in _SELF_DESCRIBING_FORMATS
    ):
        schema = expected
    else:
        reader = spark.read.options(mergeSchema=True, **table.options)
        inferred_schema = reader.load(table.location, table.format).schema
        partition_fields = {
            field.name: field
            for field in expected or ()
            if field.name in table.partition_by
        }
        schema = StructType(
            [partition_fields.get(field.name, field) for field in inferred_schema]
        )
    declare_table(spark, table, schema)
    return True


def recover_partitions(spark: SparkSession, table: Table) -> None:
    """Register partition directories written directly to storage. No files are modified."""
    if not (table.partition_by and table.is_plain_files):
        return
    if table.location is None or storage.exists(spark, table.location):
        spark.catalog.recoverPartitions(table.qualified_name)


def add_columns(spark: SparkSession, table: Table, columns: Schema) -> None:
    """Add any ``columns`` missing from ``table``. They are null for existing rows."""
    existing_columns = {name.lower() for name in read_table(spark, table).columns}
    new_columns = {
        name: columns[name] for name in columns if name.lower() not in existing_columns
    }
    if new_columns:
        spark.sql(
            f"ALTER TABLE {table.qualified_name} ADD COLUMNS ({to_ddl(new_columns)})"
        )


def drop_table(spark: SparkSession, table: Table, missing_ok: bool = True) -> bool:
    """Drop ``table`` and return whether it existed. An external table's files are retained."""
    if missing_ok and not table_exists(spark, table):
        log.info("Not dropping %s: it does not exist", table.qualified_name)
        return False
    spark.sql(f"DROP TABLE {table.qualified_name}")
    return True


def refresh_statistics(spark: SparkSession, table: Table) -> None:
    """Update the catalog statistics of ``table``, including row count, for readers and planning."""
    spark.sql(f"ANALYZE TABLE {table.qualified_name} COMPUTE STATISTICS")


def describe_table(spark: SparkSession, table: Table) -> dict[str, Any]:
    """Return the full catalog metadata for ``table``."""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {table.qualified_name} AS JSON").first()[0]
    )


def resolve_registered_table(spark: SparkSession, table: Table) -> Table:
    """Validate that files can be added to ``table`` and return it with its catalog metadata."""
    details = describe_table(spark, table)
    if details["provider"].lower() != table.format.lower():
        raise ValueError(
            f"{table.qualified_name} is {details['provider']}, not {table.format}"
        )
    if storage.exists(spark, posixpath.join(details["location"], "_spark_metadata")):
        raise ValueError(
            f"{table.qualified_name} shows only the files that its stream has written"
        )
    return _with_partitioning(
        inherit_metadata(table, details), details.get("partition_columns", [])
    )


def inherit_metadata(table: Table, details: Mapping[str, Any]) -> Table:
    """Return ``table`` with the comment and properties from ``details`` applied as defaults."""
    return replace(
        table,
        comment=table.comment or details.get("comment"),
        properties={**details.get("table_properties", {}), **table.properties},
    )


def table_location(spark: SparkSession, table: Table) -> str:
    """Return the location of a registered table, whether external or managed."""
    return describe_table(spark, table)["location"]


def is_in_warehouse(spark: SparkSession, table: Table) -> bool:
    """Return whether the registered location of ``table`` is under its database's warehouse."""
    location = PurePosixPath(storage.qualify_path(spark, table_location(spark, table)))
    return location.is_relative_to(
        storage.qualify_path(spark, table.database.warehouse)
    )


def table_metadata(spark: SparkSession, table: Table) -> DataFrame:
    """Return the catalog metadata of ``table`` as ``section``, ``entry_name`` and ``entry_value``.

    Columns, partition columns, details, properties and statistics are in separate sections, so a
    column named ``type`` cannot collide with the table's type.
    """
    details = describe_table(spark, table)
    column_types = dict(read_table(spark, table).dtypes)
    sections = {
        "column": column_types,
        "partition": {
            name: column_types[name] for name in details.get("partition_columns", ())
        },
        "detail": {
            "type": details["type"].lower(),
            "format": details["provider"].lower(),
            "comment": details.get("comment"),
        },
        "property": details.get("table_properties", {}),
        "statistic": {"rows": details.get("statistics", {}).get("num_rows")},
    }
    entries = [
        (section, name, str(value))
        for section, values in sections.items()
        for name, value in values.items()
        if value is not None
    ]
    return create_local_df(
        spark, entries, "section string, entry_name string, entry_value string"
    )


def _with_partitioning(table: Table, actual: list[str]) -> Table:
    expected = list(table.partition_by)
    if expected and list(map(str.lower, expected)) != list(map(str.lower, actual)):
        raise ValueError(
            f"{table.qualified_name} is partitioned by {actual}, not by {expected}"
        )
    return replace(table, partition_by=actual)


def _key_value_clause(keyword: str, values: Mapping[str, str]) -> str:
    pairs = (f"{literal(name)} = {literal(value)}" for name, value in values.items())
    return f"{keyword} ({', '.join(pairs)})"
