"""Exact substring deduplication: remove all occurrences of long substrings repeated in the corpus.

The corpus is too large to index on one machine, so the index is sharded by content. The *anchor*
of a ``min_bytes`` window is its minimizer: the fixed-length substring with the lowest hash.
Consecutive windows with the same anchor form a *segment*. Equal windows have equal anchors, so all
their occurrences fall in the segments of one anchor. Each task builds a run-length index over the
segments of its anchors and uses matching statistics to find long matches.

Three optimizations keep shards small without changing the result. Anchors that occur only once are
skipped. At most two copies of identical segments are indexed. Anchors that are still skewed, such
as those at the edge of a passage shared by many documents, are re-segmented with longer anchors.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm import arrays
from lakeload.llm.run_length_index import RunLengthIndex
from lakeload.llm.steps import (
    Columns,
    join_results,
    map_groups,
    map_slices,
    materialize,
)
from lakeload.llm.words import raw_bytes

# Segment and index in small batches so that the working arrays fit in the CPU cache.
_SEGMENT_BATCH_BYTES = 1 << 17
_INDEX_BATCH_BYTES = 1 << 15


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Add the maximal runs of removed bytes as ``spans`` and the remaining bytes as ``kept``.

    A byte of UTF-8 text is removed if it lies in a ``min_bytes`` window that also occurs elsewhere,
    either in the same text (overlaps included) or in another row. All occurrences are removed, so
    duplicate rows lose their entire text if it is long enough. Matches never cross text boundaries.
    ``kept`` is binary because a span may end inside a character. Null text is treated as empty, and
    ids are ignored. ``shard_bytes`` limits how much text a task indexes for a single anchor.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(_digest(data), data, F.lit(1)).toDF("text_id", "data", "copies")
    anchor_lengths = sorted(
        {-(-min_bytes // 3), min_bytes - min_bytes // 12, min_bytes}
    )
    repeated_spans = materialize(
        _find_repeated_spans(texts, min_bytes, anchor_lengths, shard_bytes)
    )
    spans = F.coalesce("spans", F.array())
    docs_with_spans = join_results(docs, repeated_spans, text_id=_digest(data))
    return docs_with_spans.withColumns(
        {"spans": spans, "kept": _remove_spans(data, spans)}
    )


def _digest(data: Column) -> Column:
    return F.substring(F.unhex(F.sha1(data)), 1, 16)


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, anchor_lengths: list[int], shard_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` per ``text_id``, counting each text ``copies`` times."""
    segments = materialize(_segment_texts(texts, min_bytes, anchor_lengths[0]))
    occurrences = F.sum(F.col("copies") + F.col("echoes")).alias("n")
    repeated_anchors = (
        segments.groupBy("anchor").agg(occurrences).filter("n > 1").select("anchor")
    )
    candidates = materialize(
        segments.join(materialize(repeated_anchors), "anchor").drop("echoes")
    )

    representative = F.min(F.struct("text_id", "start", "length")).alias("holder")
    distinct_segments = materialize(
        candidates.groupBy("anchor", "digest")
        .agg(
            F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies"),
            representative,
        )
        .select("anchor", "digest", "copies", "holder.*")
    )
    is_skewed = (F.sum(F.col("length") * F.col("copies")) > shard_bytes) & (
        len(anchor_lengths) > 1
    )
    skewed_anchors = (
        distinct_segments.groupBy("anchor")
        .agg(is_skewed.alias("is_crowded"))
        .filter("is_crowded")
    )
    skewed_anchors = materialize(skewed_anchors)
    segment_data = materialize(
        _with_segment_data(
            distinct_segments.join(skewed_anchors, "anchor", "left"), texts
        )
    )

    matches = _find_long_matches(segment_data.filter("is_crowded IS NULL"), min_bytes)
    if not skewed_anchors.isEmpty():
        skewed_segments = segment_data.filter("is_crowded").select(
            _segment_id().alias("text_id"), "data", "copies"
        )
        matches = materialize(matches).union(
            _find_repeated_spans(
                skewed_segments, min_bytes, anchor_lengths[1:], shard_bytes
            )
        )
    matches = materialize(matches.toDF("segment_id", "marks"))
    absolute_span = F.struct(
        *(F.expr(f"start + mark.{field} AS {field}") for field in ("start", "end"))
    )
    return _merge_spans(
        candidates.join(matches, _segment_id() == F.col("segment_id"))
        .withColumn("mark", F.explode("marks"))
        .groupBy("text_id")
        .agg(F.collect_set(absolute_span).alias("marks"))
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ``marks``. A span ends where no interval remains open."""
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return matches.select(
        "text_id",
        *(
            F.sort_array(f"marks.{field}").alias(f"{field}s")
            for field in ("start", "end")
        ),
    ).select(
        "text_id",
        F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
            "spans"
        ),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def concat_gaps(text_bytes: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.octet_length(text_bytes)),
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(gaps, "").cast("binary")

    # Bind the text to a lambda variable so it is cast to binary once, not once per gap.
    return F.transform(F.array(data), concat_gaps)[0]


def _segment_id() -> Column:
    return F.unhex(
        F.concat(*(F.lpad(F.hex(name), 16, "0") for name in ("anchor", "digest")))
    )


def _segment_texts(texts: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    def segment_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = raw_bytes(batch["data"])
        starts, ends, anchors = find_segment_boundaries(
            data, offsets, min_bytes, anchor_bytes
        )
        raw = data.tobytes()
        bounds = list(zip(starts.tolist(), ends.tolist(), strict=True))
        digests = np.array(
            [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in bounds], np.uint64
        )
        # If two windows in a segment are equal, the substring shared by all its windows recurs.
        may_self_match = [
            raw[b - min_bytes : a + min_bytes] in raw[b - min_bytes + 1 : b]
            for a, b in bounds
        ]
        rows = np.searchsorted(offsets, starts, "right") - 1
        source_columns = batch.select(["text_id", "copies"]).take(rows).columns
        return (
            *source_columns,
            starts - offsets[rows],
            ends - starts,
            anchors,
            digests.view(np.int64),
            may_self_match,
        )

    schema = "text_id binary, copies int, start int, length int, anchor long, digest long, echoes int"
    eligible_texts = texts.filter(F.octet_length("data") >= min_bytes)
    return map_slices(
        eligible_texts, segment_batch, schema, "data", _SEGMENT_BATCH_BYTES
    )


def find_segment_boundaries(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return segment starts, ends and anchor hashes for texts of at least ``min_bytes``."""
    anchors = arrays.sliding_minimum(
        _window_hashes(data, anchor_bytes), min_bytes - anchor_bytes + 1
    )
    # Windows starting at or after these offsets would cross into the next text.
    limits = offsets[1:] - min_bytes + 1
    bounds = np.unique(
        np.concatenate([arrays.run_offsets(anchors), offsets[:-1], limits])
    )
    is_within_text = (
        bounds[:-1] < limits[np.searchsorted(offsets, bounds[:-1], "right") - 1]
    )
    run_starts = bounds[:-1][is_within_text]
    stops = bounds[1:][is_within_text]
    # Periodic text can keep the same anchor indefinitely, so split runs at fixed intervals.
    segment_counts = -(-(stops - run_starts) // min_bytes)
    starts = np.repeat(run_starts, segment_counts) + min_bytes * arrays.concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    stops = np.minimum(np.repeat(stops, segment_counts), starts + min_bytes)
    return starts, stops + min_bytes - 1, anchors[starts].view(np.int64)


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes by repeatedly combining shorter window hashes."""
    hashed_width = min(width, 8)
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) - hashed_width + 1, "<u8", padded, strides=1)
    hashes = arrays.mix64(words << (64 - 8 * hashed_width))
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        combined = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        hashed_width = hashed_width + step
    return hashes


def _with_segment_data(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its representative text."""
    segment_struct = F.struct(
        "anchor", "digest", "copies", "is_crowded", "start", "length"
    )
    segments_by_text = materialize(
        segments.groupBy("text_id").agg(F.collect_list(segment_struct).alias("wishes"))
    )

    def extract_segment(segment: Column) -> Column:
        data = F.substring("data", segment.start + 1, segment.length)
        return segment.withField("data", data).dropFields("start", "length")

    distinct_texts = texts.select("text_id", "data").dropDuplicates(["text_id"])
    return distinct_texts.join(segments_by_text, "text_id").select(
        F.inline(F.transform("wishes", extract_segment))
    )


def _find_long_matches(segments: DataFrame, min_bytes: int) -> DataFrame:
    def find_spans(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        duplicate_rows = np.flatnonzero(batch["copies"].to_numpy() > 1)
        data, offsets = raw_bytes(
            batch["data"].take(np.append(np.arange(len(batch)), duplicate_rows))
        )
        bounds = offsets[: len(batch) + 1] + np.arange(len(batch) + 1)
        match_lengths = RunLengthIndex.build(data, offsets).matching_statistics(
            min_bytes
        )
        starts, stops = arrays.find_true_runs(match_lengths[: bounds[-1]] >= min_bytes)
        rows = np.searchsorted(bounds, starts, "right") - 1
        endpoints = [starts - bounds[rows], stops + min_bytes - 1 - bounds[rows]]
        list_offsets = arrays.run_offsets(rows)
        spans = pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(endpoints, ["start", "end"])
        )
        return batch["text_id"].take(rows[list_offsets[:-1]]), spans

    keyed_segments = segments.select(
        "anchor", _segment_id().alias("text_id"), "copies", "data"
    )
    schema = "text_id binary, spans array<struct<start: int, end: int>>"
    return map_groups(
        keyed_segments, ["anchor"], find_spans, schema, "data", _INDEX_BATCH_BYTES
    )
