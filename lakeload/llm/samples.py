"""Deterministic, size-limited sampling for fitting models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EXTRA_SAMPLE_ROWS = 100


def get_ids_with_label(labels: DataFrame, label: int) -> DataFrame:
    """Return each distinct ``doc_id`` whose labels all equal ``label``.

    Rows with a null id or label are ignored.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    label_matches = labels_by_doc.agg(F.every(F.col("label") == label).alias("agreed"))
    return label_matches.filter("agreed").select(F.col("doc_id").cast("long"))


def draw(df: DataFrame, row_count: int, max_rows: int, seed: int = 0) -> DataFrame:
    """Uniformly sample at most ``max_rows`` of the ``row_count`` rows by hashing their values.

    Rows whose hash is far too high to be selected are filtered out first. Otherwise every partition
    would send ``max_rows`` rows to the single task that selects the lowest hashes.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    fraction = (2 * max_rows + _EXTRA_SAMPLE_ROWS) / max(row_count, 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(max_rows)
    )
