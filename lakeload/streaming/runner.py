"""Helpers for reading file streams and running checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeload.runtime import storage
from lakeload.sources.source import Source, read_paths
from lakeload.tables import catalog
from lakeload.tables.definitions import Table
from lakeload.tables.fidelity import enforce_lossless_write
from lakeload.tables.writer import repartition_for_write

DEFAULT_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: A checkpoint directory on shared storage. Reusing it resumes the query.
        every: The trigger interval, such as '5 minutes', for a query that runs until it is
            stopped. By default the query processes all available data and then terminates.
        batch_bytes: Approximate input size per micro-batch, so a backlog is loaded incrementally.
    """

    checkpoint: str
    every: str | None = None
    batch_bytes: int = DEFAULT_BATCH_BYTES


def read_stream(
    spark: SparkSession, source: Source, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Read ``source`` as a file stream, limited to about ``batch_bytes`` per micro-batch."""
    if not source.schema:
        raise ValueError(
            f"Source {source.name} must declare its schema to be read as a stream"
        )
    # With the default maxFileAge, Spark would skip files copied in with an old modification time.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    return read_paths(reader, source, source.path)


def append_to_table(stream: DataFrame, table: Table, schedule: Schedule) -> None:
    """Append ``stream`` to ``table`` exactly once. The stream must be the table's only writer.

    Spark's file sink logs the files of each batch, so a batch replayed after a restart is committed
    only once and readers never see a partial batch. Rows are repartitioned first, so the number of
    output files depends on the batch size rather than the number of input files.
    """
    spark = stream.sparkSession
    catalog.create_database(spark, table.database)
    output_df = repartition_for_write(
        enforce_lossless_write(stream, table), table, clustered=False
    )
    writer = (
        _build_writer(output_df, schedule).format(table.format).options(**table.options)
    )
    if table.partition_by:
        writer.partitionBy(*table.partition_by)
    if table.location:
        writer.option("path", storage.qualify_path(spark, table.location))
    _await_and_refresh(writer.toTable(table.qualified_name), spark, table)


def apply_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Table], None],
    table: Table,
    schedule: Schedule,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and the target ``table``.

    A batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    writer = _build_writer(stream, schedule).outputMode("update")
    query = writer.foreachBatch(
        lambda batch_df, _: process_batch(batch_df, table)
    ).start()
    _await_and_refresh(query, stream.sparkSession, table)


def _build_writer(stream: DataFrame, schedule: Schedule) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", schedule.checkpoint)
    if schedule.every:
        return writer.trigger(processingTime=schedule.every)
    return writer.trigger(availableNow=True)


def _await_and_refresh(
    query: StreamingQuery, spark: SparkSession, table: Table
) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if catalog.table_exists(spark, table):
        spark.catalog.refreshTable(table.qualified_name)
