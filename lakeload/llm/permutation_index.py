"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Based on Amato and Savino, "Approximate similarity search in metric spaces using inverted files"
(2008). Similar vectors rank a set of pivots in a similar order, so each vector is added to the
posting lists of its nearest pivots along with their positions. A query scans the posting lists of
its own nearest pivots to rank vectors by Spearman's footrule, and the top candidates are reranked
by exact cosine similarity.

The index is hash-partitioned by id and embedding into shards of bounded size, which spreads
duplicates and dense regions evenly. Each block of queries is searched against every shard, and each
shard returns only its top results per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.arrays import counts_to_offsets
from lakeload.llm.samples import draw
from lakeload.llm.steps import Columns, map_groups
from lakeload.llm.vectors import (
    cosine_similarities,
    to_matrix,
    l2_normalize,
    is_valid_vector,
)

_BATCH_ROWS = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Settings for index size and search cost.

    ``pivots`` pivots are selected from ``sample_rows`` sampled vectors, and each vector is indexed by
    its ``prefix`` nearest pivots. In each shard, the top ``rerank_share`` by footrule distance, and
    at least ``min_rerank`` vectors, are reranked exactly. A higher share improves recall.
    """

    pivots: int = 1024
    prefix: int = 128
    sample_rows: int = 4096
    rerank_share: float = 0.05
    min_rerank: int = 128
    shard_rows: int = 8192
    block_queries: int = 2048


class InvertedIndex:
    """Posting lists mapping each pivot to the rows whose prefix contains it, and its position there."""

    def __init__(self, prefixes: np.ndarray, num_pivots: int) -> None:
        self._size, self._length = prefixes.shape
        rows, positions = np.divmod(
            np.argsort(prefixes, axis=None, kind="stable"), self._length
        )
        bounds = counts_to_offsets(np.bincount(prefixes.ravel(), minlength=num_pivots))[
            1:-1
        ]
        self._rows = np.split(rows, bounds)
        self._positions = np.split(positions.astype(float), bounds)

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to ``prefix``: the sum of pivot position differences.

        A pivot missing from a prefix is treated as being one position past its end.
        """
        # Prefixes with no pivot in common are at the maximum distance. A shared pivot at positions
        # i and j replaces two missing-pivot penalties with |i - j|, saving 2 (length - max(i, j)).
        postings = [self._rows[pivot] for pivot in prefix]
        max_positions = np.concatenate([self._positions[pivot] for pivot in prefix])
        query_positions = np.repeat(
            np.arange(len(postings), dtype=float), [len(rows) for rows in postings]
        )
        np.maximum(max_positions, query_positions, out=max_positions)
        savings = np.bincount(
            np.concatenate(postings), self._length - max_positions, self._size
        )
        return self._length * (self._length + 1) - 2 * savings.astype(np.int64)


def nearest_pivots(
    points: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each unit vector's ``prefix_length`` nearest pivots, nearest first."""
    batches = np.array_split(points.astype(np.float32), -(-len(points) // _BATCH_ROWS))
    dtype = np.min_scalar_type(len(pivots))
    return np.concatenate(
        [
            np.argsort(batch @ -pivots.T)[:, :prefix_length].astype(dtype)
            for batch in batches
        ]
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and the exact cosine ``score``.
    A query never matches its own id, and ties go to the smaller id. Rows that fail
    :func:`.is_valid_vector` for ``vectors`` are excluded from both sides. Rows that share an id are
    deduplicated, keeping the best score. The result is empty if there are no candidates or queries.
    """
    is_valid = is_valid_vector(vectors)
    candidates, valid_queries = (
        df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding").distinct()
        for df in (vectors, queries)
    )
    num_candidates = candidates.count()
    pivots = _select_farthest_pivots(
        draw(candidates, num_candidates, config.sample_rows).toArrow(), config
    )
    num_shards = max(math.ceil(num_candidates / config.shard_rows), 1)
    num_blocks = max(math.ceil(valid_queries.count() / config.block_queries), 1)

    def assign_tiles(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.select(
            "*",
            F.lit(partition_col == "block").alias("is_query"),
            F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions)).alias(
                partition_col
            ),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        )

    tiles = assign_tiles(
        candidates, "shard", num_shards, "block", num_blocks
    ).unionByName(assign_tiles(valid_queries, "block", num_blocks, "shard", num_shards))
    shard_results = map_groups(
        tiles,
        ["shard", "block"],
        lambda tile, _: _search_shard(tile, pivots, k, config),
        "query_id long, vec_id long, score double",
        slice_bytes=1,
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        shard_results.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _select_farthest_pivots(sample: pa.Table, config: SearchConfig) -> np.ndarray:
    """Select pivots from the sample by farthest-first traversal, so no single cluster dominates."""
    if not len(sample):
        return np.empty((0, 0), np.float32)
    points = l2_normalize(to_matrix(sample["embedding"].combine_chunks())).astype(
        np.float32
    )
    max_similarity = np.full(len(points), -np.inf)
    selected = []
    for _ in range(min(config.pivots, len(points))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[selected[-1]])
    return points[selected]


def _search_shard(
    tile: pa.RecordBatch, pivots: np.ndarray, k: int, config: SearchConfig
) -> Columns:
    tile = tile.sort_by([("is_query", "ascending"), ("vec_id", "ascending")])
    shard_size = tile["is_query"].false_count
    ids = tile["vec_id"].to_numpy()
    if shard_size in (0, len(tile)):
        return [], [], []
    vectors = to_matrix(tile["embedding"])
    prefixes = nearest_pivots(l2_normalize(vectors), pivots, config.prefix)
    index = InvertedIndex(prefixes[:shard_size], len(pivots))
    rerank_count = max(
        math.ceil(config.rerank_share * shard_size), config.min_rerank, 4 * k
    )
    results = []
    for query_idx in range(shard_size, len(tile)):
        ranked = (
            np.sort(
                index.footrule(prefixes[query_idx]) * shard_size + np.arange(shard_size)
            )
            % shard_size
        )
        candidates = ranked[ids[ranked] != ids[query_idx]][:rerank_count]
        scores = cosine_similarities(vectors[candidates], vectors[query_idx, None])
        order = np.lexsort((candidates, -scores))
        top_k = order[
            np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
        ]
        results.append(
            (np.full(len(top_k), ids[query_idx]), ids[candidates[top_k]], scores[top_k])
        )
    return [np.concatenate(column) for column in zip(*results, strict=True)]
