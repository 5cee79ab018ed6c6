"""Readers for the Parquet tables in a corpus directory."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (fold, num_folds) per label. A document is held out if crc32(doc_id) % num_folds == fold.
_HELD_OUT_FOLDS = {"toxic": (2, 4), "quality": (0, 5)}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(posixpath.join(data_dir, "embeddings.parquet"))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_name: str
) -> DataFrame:
    """Read ``doc_id`` and the 0/1 column ``label_name``, as ``label``, for the training split."""
    labels_df = spark.read.parquet(posixpath.join(data_dir, "labels.parquet"))
    return labels_df.filter(~is_held_out(label_name)).select(
        "doc_id", F.col(label_name).alias("label")
    )


def is_held_out(label_name: str) -> Column:
    """Return whether a document is in the holdout set for ``label_name``. False for null ids."""
    fold, num_folds = _HELD_OUT_FOLDS[label_name]
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
