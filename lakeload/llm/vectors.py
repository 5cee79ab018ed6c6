"""Embedding validation, normalization and similarity helpers for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector(vectors: DataFrame) -> Column:
    """Return whether a row has a non-null id and a valid embedding.

    An embedding is invalid if it is null, is all zeros, has a null or non-finite component, or does
    not have the most common dimension among the otherwise valid rows.
    """
    embedding = F.col("embedding")
    is_well_formed = (
        F.col("vec_id").isNotNull()
        & F.forall(embedding, lambda x: F.abs(x) < float("inf"))
        & F.exists(embedding, lambda x: x != 0)
    )
    dim = (
        vectors.filter(is_well_formed)
        .agg(F.mode(F.size(embedding), deterministic=True))
        .first()[0]
    )
    return F.coalesce(is_well_formed & (F.size(embedding) == dim), F.lit(False))


def to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert a non-empty batch of equal-length vectors to a matrix with one row per vector."""
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale each by an exact power of two so squaring cannot overflow."""
    rows = rows.astype(np.float64)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def l2_normalize(rows: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, in double precision."""
    rows = rescale_rows(rows)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. Equal pairs give bit-identical results in any row."""
    left = rescale_rows(left)
    right = rescale_rows(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )
