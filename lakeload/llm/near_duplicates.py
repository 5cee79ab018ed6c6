"""Near-duplicate document clustering using MinHash, a Hamming join and exact verification.

A duplicate cluster has quadratically many edges but only needs a spanning tree. Candidate pairs
from the Hamming join are therefore verified in two passes, neither of which materializes them:

1. The candidate cluster around each bucket leader is verified in blocks of bounded size. A few
   representatives are replicated to all its blocks, so a cluster of any size gets a single label.
2. Pairs within the radius that still differ in block and label are found by comparing signatures
   tile by tile, then verified together with the other pairs between the same two blocks.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import hamming_join
from lakeload.llm.arrays import merge_labels
from lakeload.llm.components import smallest_reachable
from lakeload.llm.minhash import MinHashConfig
from lakeload.llm.steps import Columns, map_groups, map_slices, materialize

_BLOCK_BYTES = 1 << 21
_NUM_REPRESENTATIVES = 8
# Widen the radius for candidate clusters. Otherwise an outlier at a cluster's edge would be
# compared with all of its members in many buckets.
_CLUSTER_RADIUS_FACTOR = 1.75
_TILE_COLUMNS = ("tile_row", "tile_column")


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig(), block_rows: int = 256
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle counts as
    one shingle. ``component_id`` is the minimum id reachable through verified matches, and that
    document is kept. Texts that are null or have no words never match. Rows with a null id never
    match and are kept. Rows that share an id are one document, matched through any of its texts.
    ``block_rows`` limits how many documents are compared at once and does not affect the result.
    """
    sketches = _compute_sketches(docs, config)
    components = _find_components(docs, sketches, config, block_rows).toDF(
        "doc_id", "reached"
    )
    return (
        sketches.join(components, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("reached", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates`, deduplicated by id and text."""
    duplicate_ids = (
        cluster_near_duplicates(docs, config).filter("NOT kept").select("doc_id")
    )
    retained_docs = docs.join(materialize(duplicate_ids), "doc_id", "left_anti")
    return retained_docs.dropDuplicates(["doc_id", "text"]).to(docs.schema)


def _compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], batch["bytes"], *config.sketch(batch["text"])

    texts = docs.select("doc_id", "text", F.octet_length("text").alias("bytes"))
    schema = "doc_id long, bytes long, n_shingles long, digest binary, signature binary"
    return materialize(map_slices(texts, sketch_batch, schema, "text"))


def _find_components(
    docs: DataFrame, sketches: DataFrame, config: MinHashConfig, block_rows: int
) -> DataFrame:
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first_doc = F.min(F.struct("doc_id", "bytes", "signature")).alias("first")
    unique_sketches = materialize(
        valid_sketches.groupBy("digest").agg(first_doc).select("digest", "first.*")
    )
    canonical_ids = unique_sketches.select("digest", F.col("doc_id").alias("label"))
    exact_matches = valid_sketches.join(canonical_ids, "digest").select(
        "doc_id", "label"
    )

    radius = config.radius
    buckets = hamming_join.find_shared_buckets(unique_sketches, radius)
    texts = docs.select("doc_id", "text").filter(F.col("text").rlike(r"\S"))
    texts = materialize(
        texts.join(buckets.select("doc_id").distinct(), "doc_id").distinct()
    )

    anchored = hamming_join.assign_anchors(
        buckets, unique_sketches, int(_CLUSTER_RADIUS_FACTOR * radius)
    )
    first_pass = materialize(
        _verify_candidates(
            _assign_cluster_tiles(anchored, unique_sketches, block_rows), texts, config
        )
    )

    unresolved = materialize(_get_unresolved_buckets(buckets, first_pass))
    candidates = hamming_join.find_candidate_blocks(
        unresolved, unique_sketches, radius, block_rows
    )
    pair_cols = ("block", "other_block")
    tile_assignments = candidates.select(
        F.least(*pair_cols), F.greatest(*pair_cols), "doc_id", F.lit(False)
    )
    second_pass = materialize(_verify_candidates(tile_assignments, texts, config))
    return smallest_reachable(
        exact_matches.union(first_pass.union(second_pass).select("doc_id", "label"))
    )


def _assign_cluster_tiles(
    anchored: DataFrame, unique_sketches: DataFrame, block_rows: int
) -> DataFrame:
    """Hash-partition each anchor's cluster into blocks, replicating its representatives to each."""
    anchored = materialize(
        anchored.join(unique_sketches.select("doc_id", "bytes"), "doc_id")
    )
    sampled_ids = (
        F.min_by("doc_id", F.xxhash64("doc_id", F.lit(seed)))
        for seed in range(_NUM_REPRESENTATIVES)
    )
    num_blocks = F.ceil(
        F.greatest(F.count("*") / block_rows, F.sum("bytes") / _BLOCK_BYTES)
    )
    clusters = materialize(
        anchored.groupBy("anchor").agg(
            num_blocks.alias("blocks"),
            F.array_distinct(F.array("anchor", *sampled_ids)).alias("witnesses"),
        )
    )
    non_representatives = (
        anchored.join(clusters, "anchor")
        .filter(~F.array_contains("witnesses", F.col("doc_id")))
        .select(
            "anchor", F.pmod(F.xxhash64("doc_id"), "blocks"), "doc_id", F.lit(False)
        )
    )
    cluster_blocks = clusters.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return non_representatives.union(
        cluster_blocks.select("anchor", "block", F.explode("witnesses"), F.lit(True))
    )


def _get_unresolved_buckets(buckets: DataFrame, first_pass: DataFrame) -> DataFrame:
    """Build the second-pass buckets, in which members that share a ``label`` are not compared.

    A candidate cluster spans many buckets. It gets the same label in all of them, so its members
    are compared only once, in a dedicated bucket.
    """
    assignment = F.struct(
        F.xxhash64(*_TILE_COLUMNS).alias("block"),
        F.col(_TILE_COLUMNS[0]).alias("anchor"),
        "label",
    )
    assigned = (
        first_pass.groupBy("doc_id")
        .agg(F.min(assignment).alias("seat"))
        .select("doc_id", "seat.*")
    )
    cross_cluster = buckets.join(assigned, "doc_id", "left").select(
        "key",
        "doc_id",
        F.coalesce("block", F.xxhash64("doc_id")).alias("block"),
        F.coalesce("anchor", "doc_id").alias("label"),
    )
    return cross_cluster.union(
        assigned.select(F.xxhash64("anchor"), "doc_id", "block", "label")
    )


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compare full shingle sets within each tile and give connected documents the same ``label``.

    Each row of ``tile_assignments`` holds two tile coordinates, a document id and a representative
    flag (``is_witness``). Representatives are preferred as labels, so that labels are consistent
    across the blocks of one anchor.
    """

    def label_components(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        sort_order = dict.fromkeys(
            [*_TILE_COLUMNS, "is_witness", "doc_id"], "ascending"
        )
        batch = batch.sort_by(list((sort_order | {"is_witness": "descending"}).items()))
        match_matrices = config.linked_pairs(batch["text"], offsets)
        labels = [
            start + merge_labels(np.arange(end - start), *matches.nonzero())
            for (start, end), matches in zip(
                pairwise(offsets), match_matrices, strict=True
            )
        ]
        key_columns = batch.select([*_TILE_COLUMNS, "doc_id"]).columns
        return *key_columns, batch["doc_id"].take(np.concatenate(labels))

    tile_docs = tile_assignments.toDF(*_TILE_COLUMNS, "doc_id", "is_witness").join(
        texts, "doc_id"
    )
    schema = ", ".join(f"{name} long" for name in (*_TILE_COLUMNS, "doc_id", "label"))
    return map_groups(tile_docs, _TILE_COLUMNS, label_components, schema, "text")
