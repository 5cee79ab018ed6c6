"""Spark helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeload.functions.quoting import column
from lakeload.llm.arrays import run_offsets, batch_slices
from lakeload.runtime.scratch import store

Columns = Sequence[object]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLICE_BYTES = 1 << 21


def materialize(df: DataFrame, parent: str | None = None) -> DataFrame:
    """Write ``df`` to ``parent`` or the shared checkpoint directory so it survives executor loss.

    Its shuffle files are never read again, so they are cleaned up immediately. Joining materialized
    tables also lets Spark split skewed keys across tasks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return store(df, parent)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totaling about ``slice_bytes`` each, to bound task memory."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, slice_bytes
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_column: str | None = None,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to record batches, sliced by the byte size of ``size_column`` if given."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            chunks = (
                iter_text_slices(batch[size_column], slice_bytes)
                if size_column
                else [slice(None)]
            )
            yield from (func(batch[chunk]) for chunk in chunks)

    return _map_in_arrow(df, process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    size_column: str | None = None,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each batch and its group offsets.

    Unlike ``applyInArrow``, this handles many small groups in one call. The ``keys`` must be
    non-null integer columns, and the caller must ensure that each group fits in memory.
    """

    def apply_to_groups(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        if size_column:
            row_bytes = pc.binary_length(batch[size_column]).to_numpy() + 1
        else:
            row_bytes = np.full(len(batch), batch.nbytes // len(batch))
        byte_offsets = np.append(0, np.cumsum(row_bytes))[offsets]
        for chunk in batch_slices(np.diff(byte_offsets), slice_bytes):
            bounds = offsets[chunk.start : chunk.stop + 1]
            yield func(batch[bounds[0] : bounds[-1]], bounds - bounds[0])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = []
        for input_batch in filter(len, batches):
            batch = pa.concat_batches([*pending_group, input_batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))
            yield from apply_to_groups(batch, offsets[:-1])
            pending_group = [batch.take(np.arange(offsets[-2], len(batch)))]
        for batch in pending_group:
            yield from apply_to_groups(batch, np.array([0, len(batch)]))

    return _map_in_arrow(
        df.repartition(*keys).sortWithinPartitions(*keys), process_batches, schema
    )


def _map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                    arrow_schema
                )
        # Workers are reused and would otherwise retain their peak memory across later tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def join_results(rows: DataFrame, results_df: DataFrame, **keys: Column) -> DataFrame:
    """Add the non-key columns of ``results_df`` to ``rows`` with a null-safe left join.

    ``keys`` maps each join key column of ``results_df`` to the matching expression on ``rows``.
    """
    result_columns = [name for name in results_df.columns if name not in keys]
    aliases = {
        f"carried_{index}": name
        for index, name in enumerate(rows.drop(*result_columns).columns)
    }
    left_df = rows.select(
        *(column(name).alias(alias) for alias, name in aliases.items()),
        *(key.alias(f"own_{name}") for name, key in keys.items()),
    )
    join_conditions = [F.col(f"own_{name}").eqNullSafe(F.col(name)) for name in keys]
    input_columns = (F.col(alias).alias(name) for alias, name in aliases.items())
    return left_df.join(results_df, join_conditions, "left").select(
        *input_columns, *result_columns
    )


def row_key(hash_func: Callable[[str], Column] = F.xxhash64) -> dict[str, Column]:
    """Return a document's join keys. The text hash disambiguates null or duplicate ids."""
    return {"doc_id": F.col("doc_id"), "text_hash": hash_func("text")}
