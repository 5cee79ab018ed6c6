"""Self-join signatures within a Hamming radius using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
If two signatures differ in at most ``radius`` symbols and are split into ``radius // 2 + 1`` chunks,
then by the pigeonhole principle some chunk differs in at most one symbol. Each signature is indexed
by every chunk with each symbol masked in turn, so all pairs within the radius share a bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import (
    mix64,
    counts_to_run_ids,
    concat_ranges,
    run_offsets,
    batch_slices,
)
from lakeload.llm.steps import Columns, map_groups, map_slices, materialize
from lakeload.llm.words import raw_bytes

_BATCH_PAIRS = 1 << 14


def bucket_keys(signatures: np.ndarray, radius: int) -> np.ndarray:
    """Return one bucket key per signature symbol: the hash of its chunk with that symbol masked."""
    length = signatures.shape[1]
    if radius >= length:
        raise ValueError(
            f"Signatures of {length} symbols are too short for a radius of {radius}"
        )
    positions = np.arange(1, length + 1, dtype=np.uint64)
    symbol_hashes = mix64(signatures + (positions << 16))
    chunk_ids = np.arange(length) * (radius // 2 + 1) // length
    chunk_hashes = np.add.reduceat(
        symbol_hashes, np.unique(chunk_ids, return_index=True)[1], axis=1
    )
    return mix64(chunk_hashes[:, chunk_ids] - symbol_hashes + positions).view(np.int64)


def find_shared_buckets(signatures: DataFrame, radius: int) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``leader`` (minimum id) for buckets with multiple members."""

    def build_postings(batch: pa.RecordBatch) -> Columns:
        keys = bucket_keys(_unpack_signatures(batch["signature"]), radius)
        return keys.ravel(), np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])

    doc_signatures = signatures.select("doc_id", "signature")
    postings = map_slices(
        doc_signatures, build_postings, "key long, doc_id long", "signature"
    )
    buckets = postings.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    return materialize(
        postings.join(materialize(buckets.filter("n > 1").drop("n")), "key")
    )


def assign_anchors(buckets: DataFrame, signatures: DataFrame, radius: int) -> DataFrame:
    """Assign a cluster ``anchor`` to each ``doc_id`` that has a bucket leader within the radius.

    The anchor is the smallest such leader, or that leader's own leader if it has one. The extra hop
    includes documents at the edge of a cluster.
    """

    def filter_within_radius(batch: pa.RecordBatch) -> Columns:
        distances = (
            _unpack_signatures(batch["signature"]) != _unpack_signatures(batch["other"])
        ).sum(axis=1)
        return batch.select(["doc_id", "leader"]).filter(distances <= radius).columns

    signatures = signatures.select("doc_id", "signature")
    candidates = (
        buckets.filter("doc_id != leader")
        .select("doc_id", "leader")
        .distinct()
        .join(signatures, "doc_id")
        .join(signatures.toDF("leader", "other"), "leader")
    )
    matches = map_slices(candidates, filter_within_radius, "doc_id long, leader long")
    leaders = materialize(
        matches.groupBy("doc_id").agg(F.min("leader").alias("leader"))
    )
    two_hop_leaders = leaders.join(leaders.toDF("leader", "above"), "leader", "left")
    return two_hop_leaders.select(
        "doc_id", F.coalesce("above", "leader").alias("anchor")
    )


def find_candidate_blocks(
    buckets: DataFrame, signatures: DataFrame, radius: int, side: int
) -> DataFrame:
    """Return each ``doc_id`` and ``block`` with every ``other_block`` containing a candidate match.

    ``buckets`` has ``key``, ``doc_id``, ``block`` and ``label``. Candidate pairs are within the
    radius and share a bucket in which both their blocks and labels differ. Returning blocks instead
    of document pairs keeps the result small when many signatures are similar.

    Each bucket is hash-partitioned by block into slices of about ``side`` members, and each pair of
    slices is compared independently. Members with the bucket's most common label go into dedicated
    slices that are never compared with each other, which skips comparisons within a known cluster.
    """
    label_stats = buckets.groupBy("key", "label").agg(
        F.count("*").alias("n"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    unresolved = (
        label_stats.groupBy("key")
        .agg(
            F.max_by("label", "n").alias("main_label"),
            F.ceil(F.max("n") / side).alias("main_slices"),
            F.ceil((F.sum("n") - F.max("n")) / side).alias("other_slices"),
            (F.min("low") < F.max("high")).alias("spans_blocks"),
        )
        .filter("spans_blocks AND other_slices > 0")
    )
    is_main = F.col("label") == F.col("main_label")
    other_slices = F.col("other_slices")
    block_hash = F.xxhash64("key", "block")
    slice_id = F.when(
        is_main, other_slices + F.pmod(block_hash, "main_slices")
    ).otherwise(F.pmod(block_hash, other_slices))
    paired_slices = F.sequence(
        F.lit(0), other_slices + F.when(is_main, 0).otherwise(F.col("main_slices")) - 1
    )
    tiles = (
        buckets.join(materialize(unresolved), "key")
        .join(signatures.select("doc_id", "signature"), "doc_id")
        .withColumn("own", slice_id)
        .withColumn("met", F.explode(paired_slices))
        .select(
            F.xxhash64("key", F.least("own", "met"), F.greatest("own", "met")).alias(
                "tile"
            ),
            F.signum(F.col("own") - F.col("met")).cast("int").alias("half"),
            *("doc_id", "signature", "block", "label"),
        )
    )
    schema = "block long, other_block long, doc_ids array<long>"
    return (
        map_groups(tiles, ["tile"], lambda *args: _compare_tiles(*args, radius), schema)
        .groupBy("block", "other_block")
        .agg(F.array_distinct(F.flatten(F.collect_set("doc_ids"))).alias("doc_ids"))
        .select(F.explode("doc_ids").alias("doc_id"), "block", "other_block")
    )


def _compare_tiles(batch: pa.RecordBatch, offsets: np.ndarray, radius: int) -> Columns:
    """Compare the two halves of each tile, or all its rows if it pairs a slice with itself."""
    batch = batch.sort_by(
        [("tile", "ascending"), ("half", "ascending"), ("block", "ascending")]
    )
    symbols = _unpack_signatures(batch["signature"])
    tile, half, label = (batch[name].to_numpy() for name in ("tile", "half", "label"))
    block_ids, block = np.unique(batch["block"].to_numpy(), return_inverse=True)
    rows = np.arange(len(batch))
    # A row's candidates start after its half, or after its block in a single-slice tile.
    group_offsets = run_offsets(tile, half, block * (half == 0))
    candidate_starts = np.repeat(group_offsets[1:], np.diff(group_offsets))
    candidate_counts = np.repeat(offsets[1:], np.diff(offsets)) - candidate_starts
    matches = [rows[:0]]
    for chunk in batch_slices(candidate_counts, _BATCH_PAIRS):
        a = counts_to_run_ids(candidate_counts[chunk]) + chunk.start
        b = concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
        is_unresolved = (label[a] != label[b]) & (block[a] != block[b])
        a, b = a[is_unresolved], b[is_unresolved]
        is_close = (symbols[a] != symbols[b]).sum(axis=1, dtype=np.uint16) <= radius
        a, b = a[is_close], b[is_close]
        matches.append(
            np.unique(np.append(block[b] * len(rows) + a, block[a] * len(rows) + b))
        )
    other_block, row = np.divmod(np.unique(np.concatenate(matches)), len(rows))
    list_offsets = run_offsets(other_block, block[row])
    doc_ids = pa.LargeListArray.from_arrays(list_offsets, batch["doc_id"].take(row))
    return (
        block_ids[block[row[list_offsets[:-1]]]],
        block_ids[other_block[list_offsets[:-1]]],
        doc_ids,
    )


def _unpack_signatures(signatures: pa.Array) -> np.ndarray:
    return raw_bytes(signatures)[0].view(np.uint16).reshape(len(signatures), -1)
