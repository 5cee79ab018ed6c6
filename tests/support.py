"""Test helpers for comparing results, inspecting query plans and building inputs."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeload.runtime.frames import create_local_df
from lakeload.schemas import to_ddl
from lakeload.sources.archive import FEEDS


def to_multiset(rows):
    """Convert rows to a multiset so comparisons ignore order but count duplicates."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(_to_hashable(row) for row in rows)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    return value


def values(df, column):
    """Return the sorted values of a column."""
    return sorted(row[column] for row in df.collect())


def run_sql(statement, data_dir):
    """Run DuckDB SQL against the feed archive and return an Arrow table."""
    with duckdb.connect() as connection:
        for feed in FEEDS:
            path = Path(data_dir) / f"{feed}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(feed)
        return pa.table(connection.sql(statement))


def assert_matches_sql(df, statement, data_dir):
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    expected_table = run_sql(statement, data_dir)
    schema = from_arrow_schema(expected_table.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == schema.simpleString()
    actual = to_multiset(df)
    expected = to_multiset(expected_table.to_pylist())
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not (unexpected or missing), f"unexpected: {unexpected}\nmissing: {missing}"


def physical_plan(df):
    """Return the formatted physical plan, or the initial plan if the query has not run yet."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def write_files(directory, files):
    """Write text files from a mapping of relative path to content, and return the directory."""
    for relative_path, text in files.items():
        path = Path(directory) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(directory)


def list_data_files(directory):
    """Map each data file under a directory to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def failing(df):
    """Add a filter that raises at execution time to simulate a mid-job failure."""
    return df.where(
        F.assert_true(F.rand() < -F.monotonically_increasing_id(), "made up").isNull()
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    data = [[row.get(column) for column in schema] for row in rows]
    return create_local_df(spark, data, to_ddl(schema))


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def find_connected_components(edges):
    """Find the connected components of an edge list by merging overlapping sets."""
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return sorted(map(sorted, components))
