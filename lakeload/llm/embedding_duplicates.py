"""Exact clustering of near-duplicate embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. One coarse cover tree level, fitted on a bounded sample,
then partitions the vectors into cells. Each cell is split into blocks of bounded size, with one
tree per block. A block pair is traversed unless the covering radii of its cells rule out a match.
A traversal returns link counts and a spanning forest, never the individual pairs.

Pruning depends on how well the vectors cluster. No exact method can prune uniformly distributed
high-dimensional vectors, in which case all block pairs are compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import cover_tree
from lakeload.llm.arrays import merge_labels, counts_to_offsets
from lakeload.llm.components import smallest_reachable
from lakeload.llm.cover_tree import CoverTree
from lakeload.llm.samples import draw
from lakeload.llm.steps import Columns, join_results, map_groups, materialize
from lakeload.llm.vectors import to_matrix, l2_normalize, is_valid_vector

_BATCH_ROWS = 1024


@dataclass(frozen=True)
class _CellIndex:
    """Top-level cell index. Cell ``i`` holds the blocks from ``blocks[i]`` to ``blocks[i + 1]``."""

    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray

    def partners(self, block: int, threshold: float) -> np.ndarray:
        """Return the blocks of all cells that may contain a match for a vector in ``block``."""
        cell = self.blocks.searchsorted(block, "right") - 1
        distances = np.linalg.norm(self.centres - self.centres[cell], axis=1)
        max_distance = cover_tree.cosine_to_distance(threshold) + cover_tree.TOLERANCE
        is_near = distances <= max_distance + (self.radii + self.radii[cell])
        return np.flatnonzero(np.repeat(is_near, np.diff(self.blocks)))


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_rows: int = 8192,
    sample_rows: int = 4096,
) -> DataFrame:
    """Cluster embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    ``n_links`` counts the other rows with cosine similarity of at least ``threshold``, including
    exact duplicates. ``component_id`` is the minimum id in the connected component, and that vector
    is kept. Rows that fail :func:`.is_valid_vector` have no links and are kept. Rows that share an
    id have separate link counts but join one component. ``block_rows`` and ``sample_rows`` do not
    affect the result.
    """
    digest = F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    hashed = vectors.select(
        "vec_id", "embedding", F.when(is_valid_vector(vectors), digest).alias("digest")
    )
    unique_vectors = materialize(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").cast("long").alias("first_id"),
            F.count("*").alias("weight"),
            F.first("embedding").alias("embedding"),
        )
        .withColumn("point", F.monotonically_increasing_id())
    )
    block_links = materialize(
        _link_block_pairs(unique_vectors, threshold, block_rows, sample_rows)
    )

    id_lookup = unique_vectors.select("point", "first_id")
    link_counts = block_links.groupBy("point").agg(
        (F.sum("linked") - 1).alias("n_links")
    )
    summary = materialize(
        unique_vectors.join(link_counts, "point").select(
            "digest", "first_id", "n_links"
        )
    )
    with_counts = materialize(
        join_results(hashed.drop("embedding"), summary, digest=F.col("digest"))
    )
    edges = block_links.join(id_lookup, "point").join(
        id_lookup.toDF("label", "label_id"), "label"
    )
    components = smallest_reachable(
        edges.select("first_id", "label_id").union(
            with_counts.select("vec_id", "first_id")
        )
    )
    component_id = F.when(F.col("first_id").isNotNull(), F.col("reached"))
    return (
        with_counts.join(components.toDF("vec_id", "reached"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce(component_id, "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _link_block_pairs(
    unique_vectors: DataFrame, threshold: float, block_rows: int, sample_rows: int
) -> DataFrame:
    """Return the weighted match count ``linked`` and a ``label`` per ``point`` and block pair."""
    assigned, cell_index = _assign_blocks(
        unique_vectors, threshold, block_rows, sample_rows
    )

    def build_tree(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        ids, weights = (batch[name].to_numpy() for name in ("point", "weight"))
        tree = CoverTree.build(ids, weights, to_matrix(batch["embedding"]), threshold)
        block = batch["block"][0].as_py()
        return [block], [cell_index.partners(block, threshold)], [tree.to_bytes()]

    def compare_trees(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        return _summarize_links(
            [CoverTree.from_bytes(blob.as_py()) for blob in batch["tree"]], threshold
        )

    schema = "block long, partners array<long>, tree binary"
    trees = map_groups(assigned, ["block"], build_tree, schema, slice_bytes=1)
    pair_cols = ("block", "partner")
    tiles = trees.withColumn("partner", F.explode("partners")).select(
        F.least(*pair_cols).alias("low"), F.greatest(*pair_cols).alias("high"), "tree"
    )
    schema = "point long, linked long, label long"
    return map_groups(tiles, ["low", "high"], compare_trees, schema, slice_bytes=1)


def _assign_blocks(
    unique_vectors: DataFrame, threshold: float, block_rows: int, sample_rows: int
) -> tuple[DataFrame, _CellIndex]:
    """Assign each vector to a ``block`` in the cell of its nearest centre."""
    centres = _select_centres(unique_vectors, threshold, block_rows, sample_rows)

    def find_nearest_centre(embeddings: pa.Array) -> pa.Array:
        points = l2_normalize(to_matrix(embeddings))
        batches = np.array_split(points, -(-len(points) // _BATCH_ROWS))
        cell = np.concatenate([(batch @ centres.T).argmax(axis=1) for batch in batches])
        distances = np.linalg.norm(points - centres[cell], axis=1)
        return pa.StructArray.from_arrays([cell, distances], ["cell", "away"])

    nearest_cell = F.arrow_udf(find_nearest_centre, "cell long, away double")(
        "embedding"
    )
    with_cells = unique_vectors.withColumn("home", nearest_cell)
    sizes = np.zeros(len(centres), np.int64)
    radii = np.zeros(len(centres))
    cell_stats = with_cells.groupBy("home.cell").agg(F.count("*"), F.max("home.away"))
    for cell, size, radius in cell_stats.collect():
        sizes[cell], radii[cell] = size, radius
    block_offsets = counts_to_offsets(-(-sizes // block_rows))
    start, stop = (F.lit(block_offsets)[F.col("home.cell") + step] for step in (0, 1))
    block = (start + F.pmod(F.xxhash64("digest"), stop - start)).alias("block")
    return with_cells.select("point", "weight", "embedding", block), _CellIndex(
        centres, radii, block_offsets
    )


def _select_centres(
    unique_vectors: DataFrame, threshold: float, block_rows: int, sample_rows: int
) -> np.ndarray:
    """Return the centres of the finest sample cover whose cells average at least one full block."""
    count = unique_vectors.count()
    sample = draw(unique_vectors.select("embedding"), count, sample_rows).toArrow()
    if not len(sample):
        return np.empty((0, 0))
    points = l2_normalize(to_matrix(sample["embedding"].combine_chunks()))
    selected = [0]
    for radius in cover_tree.level_radii(threshold):
        candidates = np.unique(cover_tree.assign_centres(points, radius))
        if len(candidates) > count / block_rows:
            break
        selected = candidates
    return points[selected]


def _summarize_links(trees: list[CoverTree], threshold: float) -> Columns:
    """Return the ids, weighted match counts and component labels of matching rows in two trees.

    A single tree is compared with itself, in which case every row also matches itself.
    """
    pair = (trees[0], trees[-1])
    bases = (0, len(trees[0].ids) * (len(trees) - 1))
    ids = np.concatenate([tree.ids for tree in trees])
    labels = np.arange(len(ids))
    weights = [
        [np.diff(counts_to_offsets(tree.weights)[bounds]) for bounds in tree.offsets]
        for tree in pair
    ]
    node_links = [
        [np.zeros_like(level_weights) for level_weights in levels] for levels in weights
    ]
    for level, *nodes in cover_tree.find_linked_nodes(*pair, threshold):
        for side in range(len(trees)):
            np.add.at(
                node_links[side][level],
                nodes[side],
                weights[1 - side][level][nodes[1 - side]],
            )
        centres = (
            bases[side] + pair[side].offsets[level][nodes[side]] for side in (0, 1)
        )
        labels = merge_labels(labels, *centres)

    # Propagate each node's links to its rows, which transitively connects them to its centre.
    link_counts = np.zeros(len(ids), np.int64)
    for tree, base, levels in zip(trees, bases, node_links, strict=False):
        for offsets, counts in zip(tree.offsets, levels, strict=True):
            counts, centre = (
                np.repeat(values, np.diff(offsets)) for values in (counts, offsets[:-1])
            )
            link_counts[base : base + len(counts)] += counts
            labels = merge_labels(
                labels, base + np.flatnonzero(counts), base + centre[counts > 0]
            )
    return (
        ids[link_counts > 0],
        link_counts[link_counts > 0],
        ids[labels[link_counts > 0]],
    )
