"""List, overwrite and truncate table partitions.

Rows are deleted through Spark's table statements, never by deleting paths.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.quoting import column, identifier, literal
from lakeload.runtime.frames import create_empty_df
from lakeload.tables import catalog
from lakeload.tables.definitions import Table
from lakeload.tables.writer import repartition_for_write, file_writer, load

# Maps partition columns to values. An unpartitioned table is one partition with an empty mapping.
Partition = Mapping[str, object]

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def list_partitions(spark: SparkSession, table: Table) -> list[Partition]:
    """Return the partitions registered in the catalog, with their values as strings."""
    partitions = []
    for (path,) in spark.sql(f"SHOW PARTITIONS {table.qualified_name}").collect():
        pairs = (map(unquote, segment.split("=", 1)) for segment in path.split("/"))
        partitions.append(
            {
                name: None if value == _NULL_PARTITION_NAME else value
                for name, value in pairs
            }
        )
    return partitions


def partition_key(columns: Iterable[str]) -> Column:
    """Return a struct of the partition ``columns``, formatted as in partition directory names."""
    return F.struct(
        *(F.expr(_partition_value_sql(name)).alias(name) for name in columns)
    )


def partition_values(table: Table) -> Column:
    """Return an aggregate named ``partitions`` that collects the distinct partition keys."""
    return F.collect_set(partition_key(table.partition_by)).alias("partitions")


def get_observed_partitions(observation: Observation) -> list[Partition]:
    """Return the partitions collected by observing :func:`partition_values`."""
    return [row.asDict() for row in observation.get["partitions"]]


def in_partitions(partitions: Iterable[Partition]) -> Column:
    """Return a predicate that matches rows in ``partitions`` and allows partition pruning."""
    specs = [_spelled(partition) for partition in partitions]
    if not specs:
        return F.lit(False)
    # Comparing arrays is null-safe and takes one set lookup for any number of partition columns.
    columns_sql = ", ".join(map(_partition_value_sql, specs[0]))
    array_literals = (
        f"array({', '.join(map(literal, partition.values()))})" for partition in specs
    )
    return F.expr(f"array({columns_sql}) IN ({', '.join(array_literals)})")


def filter_by_load_date(
    df: DataFrame, load_date: date | None = None, date_column: str = "load_dt"
) -> DataFrame:
    """The rows of one load date, today by default. Of a table partitioned by it, one partition."""
    return df.filter(
        column(date_column)
        == (F.current_date() if load_date is None else F.lit(load_date))
    )


def replace_partitions(
    df: DataFrame, table: Table, *, clustered: bool = False
) -> list[Partition]:
    """Overwrite the partitions present in ``df`` and return them. Other partitions are unchanged.

    New files are staged and committed only after all are written. A failed job therefore changes
    nothing, retries create no duplicates, and ``df`` may read from ``table`` itself.
    The table is created if it does not exist.
    """
    if not table.partition_by:
        raise ValueError(f"{table.qualified_name} has no partitions to replace")
    spark = df.sparkSession
    observation = Observation()
    exists = catalog.attach_table(spark, table, df.schema)
    repartitioned_df = repartition_for_write(
        _align_to_table_schema(df, table) if exists else df, table, clustered
    )
    observed_df = repartitioned_df.observe(observation, partition_values(table))
    if not exists:
        load(observed_df, table, "error", clustered=True)
        return get_observed_partitions(observation)

    writer = file_writer(
        observed_df, catalog.resolve_registered_table(spark, table)
    ).mode("overwrite")
    writer.save(catalog.table_location(spark, table), partitionOverwriteMode="dynamic")
    replaced_partitions = get_observed_partitions(observation)
    if replaced_partitions and table.is_plain_files:
        clauses = " ".join(map(_partition_clause, replaced_partitions))
        spark.sql(f"ALTER TABLE {table.qualified_name} ADD IF NOT EXISTS {clauses}")
    spark.catalog.refreshTable(table.qualified_name)
    return replaced_partitions


def replace_partition(df: DataFrame, table: Table, partition: Partition) -> None:
    """Overwrite ``partition`` with ``df``, or remove it if ``df`` is empty.

    All rows of ``df`` must belong to ``partition``.
    """
    if not replace_partitions(df, table, clustered=True):
        remove_partitions(df.sparkSession, table, [partition])


def remove_partitions(
    spark: SparkSession, table: Table, partitions: Iterable[Partition]
) -> None:
    """Drop ``partitions`` from the catalog and delete their rows from storage."""
    partitions = list(partitions)
    if not table.is_plain_files:
        for partition in partitions:
            conditions = (
                f"{identifier(name)} <=> {literal(partition[name])}"
                for name in partition
            )
            spark.sql(
                f"DELETE FROM {table.qualified_name} WHERE {' AND '.join(conditions)}"
            )
        return

    clauses = [_partition_clause(partition) for partition in partitions]
    if table.location:
        # Dropping a partition of an external table leaves its files behind, so empty it first.
        data_column_count = len(catalog.read_table(spark, table).columns) - len(
            table.partition_by
        )
        empty_query = f"SELECT {', '.join(['NULL'] * data_column_count)} WHERE false"
        for clause in clauses:
            spark.sql(f"INSERT OVERWRITE {table.qualified_name} {clause} {empty_query}")
    if clauses:
        spark.sql(
            f"ALTER TABLE {table.qualified_name} DROP IF EXISTS {', '.join(clauses)}"
        )


def truncate_table(spark: SparkSession, table: Table) -> None:
    """Delete all rows of ``table``, preserving its schema, location and partitioning.

    Spark rejects ``TRUNCATE TABLE`` on external tables, so they are overwritten with an empty
    DataFrame instead.
    """
    details = catalog.describe_table(spark, table)
    if details["type"] == "MANAGED" and table.is_plain_files:
        spark.sql(f"TRUNCATE TABLE {table.qualified_name}")
    elif table.is_plain_files:
        empty_df = create_empty_df(spark, catalog.read_table(spark, table).schema)
        empty_df.write.insertInto(table.qualified_name, overwrite=True)
    else:
        spark.sql(f"DELETE FROM {table.qualified_name}")
    # In dynamic partition overwrite mode, the empty write above leaves every partition in place.
    if table.is_plain_files and details.get("partition_columns"):
        remove_partitions(spark, table, list_partitions(spark, table))


def _align_to_table_schema(df: DataFrame, table: Table) -> DataFrame:
    """Align ``df`` to the table's column order and types, which path-based writes do not check."""
    schema = catalog.read_table(df.sparkSession, table).schema
    mismatched_columns = {name.lower() for name in df.columns} ^ {
        name.lower() for name in schema.names
    }
    if mismatched_columns:
        raise ValueError(
            f"The rows and {table.qualified_name} differ in {sorted(mismatched_columns)}"
        )
    return df.to(schema)


def _partition_value_sql(name: str) -> str:
    return f"nullif(string({identifier(name)}), '')"


def _spelled(partition: Partition) -> dict[str, str | None]:
    """Convert partition values such as dates, integers and booleans to Spark's string format."""

    def format_value(value: object) -> str:
        return str(value).lower() if isinstance(value, bool) else str(value)

    return {
        name: None if value is None else format_value(value)
        for name, value in partition.items()
    }


def _partition_clause(partition: Partition) -> str:
    assignments = (
        f"{identifier(name)} = {literal(value)}"
        for name, value in _spelled(partition).items()
    )
    return f"PARTITION ({', '.join(assignments)})"
