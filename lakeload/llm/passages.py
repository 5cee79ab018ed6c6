"""Remove passages that are near-duplicates of an earlier passage in the same or another document.

A *subsequence* is ``min_words`` consecutive words, and its tokens are the shingles of those words.

1. For each of several hash functions, group a text's subsequences by min-hash into compact windows.
2. Match every window with the earliest window in the corpus that has the same min-hash. This costs
   one row per window, regardless of how many documents share a passage.
3. Interval-join the matched windows of each text. Subsequences covered by enough of them become
   candidates, and each match identifies the source document and the words to align them with.
4. Verify the candidates against their full shingle sets.
5. The earliest window may share only a short phrase, so search for each unconfirmed subsequence
   in all distinct earlier windows of its min-hashes, in tiles of bounded size.

From step 3 on, each text is a single row holding its tokens and its shared windows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm import arrays
from lakeload.llm.compact_windows import compact_windows, jaccard_similarities
from lakeload.llm.steps import (
    Columns,
    join_results,
    map_groups,
    map_slices,
    materialize,
    row_key,
    iter_text_slices,
)
from lakeload.llm.window_search import Windows, find_first_matches
from lakeload.llm.word_hashes import hash_words, find_word_bounds
from lakeload.llm.words import raw_bytes
from lakeload.runtime.scratch import ScratchDir

_ROW_KEY = ("doc_id", "text_hash")
_ROW_SCHEMA = "doc_id long, text_hash int"
_SPANS_TYPE = "array<struct<start: int, end: int, source_id: long>>"
_MATCH_SCHEMA = f"{_ROW_SCHEMA}, source_id long, start int, end int"
_CANDIDATE_FIELDS = ("source_id", "source_hash", "shift", "first", "count")
_CANDIDATES_TYPE = "array<struct<source_id: long, source_hash: int, shift: int, first: int, count: int>>"
_WINDOW_SCHEMA = f"{_ROW_SCHEMA}, value long, first int, count int, skips int, asks int"
_PACK_SCHEMA = "key long, windows binary"
_ROLE_SCHEMA = f"role int, {_PACK_SCHEMA}"
_POSITION_FIELDS = (*_ROW_KEY, "centre")
_POSITIONED_WINDOW_DTYPE = np.dtype(
    {
        "names": ["value", *_POSITION_FIELDS, "first", "stop", "weight"],
        "formats": ["<i8"] * 2 + ["<i4"] * 5,
    }
)
_SOURCED_WINDOW_DTYPE = np.dtype(
    [(name, "<i8") for name in ("value", "doc_id", "source_id")]
    + [
        (name, "<i4")
        for name in ("source_hash", "holders", "shift", "text_hash", "first", "stop")
    ]
)
_WINDOW_FIELDS = [("value", "<i8"), ("first", "<i4"), ("count", "<i4")]
_SHARED_WINDOW_DTYPE = np.dtype(
    [*_WINDOW_FIELDS, ("has_earlier", "?"), ("is_hot", "?")]
)
_UNRESOLVED_WINDOW_DTYPE = np.dtype(
    [*_WINDOW_FIELDS, ("skips", "<i4"), ("asks", "<i4"), ("is_hot", "?")]
)
_DOC_WINDOW_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i4"), *_UNRESOLVED_WINDOW_DTYPE.descr]
)

_SHINGLE_FACTOR = 0x9E3779B97F4A7C15
_WORD_BYTES = 6
_CACHE_BYTES = 1 << 19
_PACKING_BYTES = 1 << 23
_BUCKET_WINDOWS = 1 << 18
_MIN_BUCKETS = 1024
_PACK_WINDOWS = 512
_GATHER_PASSES = 2
_HOT_KEY_THRESHOLD = 8
_BLOCK_WINDOWS = 4096
_SEARCH_BYTES = 1 << 19
_SEARCH_PASSES = 3


@dataclass(frozen=True)
class MatchConfig:
    """Settings that determine when a passage counts as a near-duplicate.

    Two runs of ``min_words`` words match if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``threshold``. They are compared if they share ``min_shared`` of
    their ``hashes`` min-hashes, which holds for 99.3% of pairs exactly at the default threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 5
    min_shared: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_shared <= self.hashes
        ):
            raise ValueError(f"Unusable matching settings: {self}")

    @property
    def width(self) -> int:
        """The number of shingles in a subsequence."""
        return self.min_words - self.shingle_words + 1

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and their count per text. Texts under ``min_words`` have none."""
        data, offsets = raw_bytes(texts)
        starts, ends = find_word_bounds(data, offsets)
        words = hash_words(data, starts, ends)
        offsets = starts.searchsorted(offsets)
        if len(redundant := self.idle_places(words, offsets)):
            words = np.delete(words, redundant)
            offsets = offsets - redundant.searchsorted(offsets)
        shingles = words
        for i in range(1, self.shingle_words):
            shingles = shingles[:-1] * _SHINGLE_FACTOR + words[i:]
        lengths = np.diff(offsets)
        counts = (lengths - self.shingle_words + 1) * (lengths >= self.min_words)
        return (
            arrays.mix64(shingles[arrays.concat_ranges(offsets[:-1], counts)]),
            counts,
        )

    def idle_places(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions past the first ``2 * min_words`` in each run of equal word hashes.

        These words are redundant: they only repeat the previous subsequence, get the same match
        result, and would each need a window of their own. Matching uses the remaining words.
        """
        is_repeat = np.zeros(len(words) + 1, bool)
        is_repeat[1:-1] = words[1:] == words[:-1]
        is_repeat[offsets] = False
        starts, ends = arrays.find_true_runs(is_repeat)
        starts = starts + 2 * self.min_words - 1
        return arrays.concat_ranges(starts, np.maximum(ends - starts, 0))


def remove_repeated_passages(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add each text's repeated ``passages``, and the text without them as ``kept_text``.

    A passage is a maximal run of words covered by subsequences that match an earlier one: either in
    a document with a smaller id, or in the same text without overlap. The first occurrence is thus
    kept. Each passage has a zero-based ``start`` and exclusive ``end`` in words, and the smallest id
    that confirmed it as ``source_id``. It is removed together with its trailing whitespace.

    Words are compared without normalization. Null texts, texts shorter than a subsequence, and rows
    without an id are left unchanged. Rows that share an id never count as each other's source.
    """
    # Every window carries this key, and its hash only has to distinguish texts with the same id.
    keys = row_key(F.hash)
    rows = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        *(key.alias(name) for name, key in keys.items()), "text"
    )
    num_buckets = _bucket_count(rows, config)
    with ScratchDir(docs.sparkSession) as scratch:
        with ScratchDir(docs.sparkSession) as candidate_scratch:
            texts = _find_candidate_texts(
                rows, config, num_buckets, candidate_scratch.folder
            )
            matches = _verify_candidates(texts, config, scratch.folder)
            windows = _find_unresolved_windows(
                texts, matches, config, num_buckets, candidate_scratch.folder
            )
            unresolved = materialize(
                _with_tokens(windows, texts, config, num_buckets), scratch.folder
            )
        for tiles in _build_tiles(unresolved, config, scratch.folder):
            matches = matches.unionByName(
                materialize(_search_tiles(tiles, config), scratch.folder)
            )
        spans = F.sort_array(F.collect_set(F.struct("start", "end", "source_id")))
        spans_by_text = materialize(
            matches.groupBy(*_ROW_KEY).agg(spans.alias("passages"))
        )

    def remove_passages(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            parts = iter_text_slices(texts, _CACHE_BYTES)
            yield from (
                _remove_matched_passages(texts[part], spans[part], config)
                for part in parts
            )

    remove_passages_udf = F.arrow_udf(
        remove_passages, f"passages {_SPANS_TYPE}, kept string"
    )
    result = remove_passages_udf(F.make_valid_utf8("text"), "passages")
    docs_with_spans = join_results(docs, spans_by_text, **keys)
    return docs_with_spans.withColumns(
        {"passages": result["passages"], "kept_text": result["kept"]}
    )


def _find_shared_windows(
    rows: DataFrame, config: MatchConfig, num_buckets: int, folder: str
) -> DataFrame:
    """Find the windows that share a min-hash, with the number that share it as ``holders``.

    Each covers the starts ``first`` to ``stop``, and ``shift`` aligns it with its source, the
    earliest window with that min-hash. One row per window would cost more than the matching itself,
    so windows are shuffled in binary packs: by min-hash bucket, then by text bucket.
    If a min-hash is hot in a batch, its earliest window there carries the total ``weight``. The
    others are salted and get their source through a join, so a common passage cannot skew a bucket.
    """

    def pack_by_min_hash(batch: pa.RecordBatch) -> Columns:
        parts = iter_text_slices(batch["text"], _CACHE_BYTES)
        windows = np.concatenate(
            [_compute_windows(batch[part], config) for part in parts]
        )
        hot_idx, runs = _group_by_min_hash(windows, _HOT_KEY_THRESHOLD)
        windows["weight"][hot_idx] = 0
        windows["weight"][hot_idx[runs[:-1]]] = np.diff(runs)
        salt = np.arange(len(windows)) * (windows["weight"] == 0)
        return _pack_by((windows["value"] + salt) % num_buckets, windows)

    def pack_by_text(
        windows: np.ndarray, sources: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        sources = sources.take(arrays.counts_to_run_ids(np.diff(offsets)))
        fields = {
            **{name: windows[name] for name in _POSITIONED_WINDOW_DTYPE.names},
            "source_id": sources["doc_id"],
            "source_hash": sources["text_hash"],
            "holders": sources["weight"],
            "shift": sources["centre"] - windows["centre"],
        }
        sourced = np.rec.fromarrays(
            [fields[n] for n in _SOURCED_WINDOW_DTYPE.names], _SOURCED_WINDOW_DTYPE
        )
        return _pack_by(_text_bucket(windows, num_buckets), sourced)

    def find_sources(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        windows = _unpack(batch["windows"], _POSITIONED_WINDOW_DTYPE)[0]
        weighted, salted = (
            windows.compress(m) for m in (windows["weight"], windows["weight"] == 0)
        )
        shared_idx, runs = _group_by_min_hash(weighted, 1)
        shared_windows = weighted.take(shared_idx)
        sources = weighted.take(shared_idx[runs[:-1]])
        frequencies = np.add.reduceat(shared_windows["weight"], runs[:-1])
        sources["weight"] = np.minimum(frequencies, np.iinfo(np.int32).max)
        hot_sources = sources.compress(frequencies > _HOT_KEY_THRESHOLD)
        return _pack_with_roles(
            pack_by_text(shared_windows, sources, runs), salted, hot_sources
        )

    def add_sources(batch: pa.RecordBatch) -> Columns:
        windows, offsets = _unpack(batch["windows"], _POSITIONED_WINDOW_DTYPE)
        return pack_by_text(
            windows, _unpack(batch["awaited"], _POSITIONED_WINDOW_DTYPE)[0], offsets
        )

    packed = map_slices(rows, pack_by_min_hash, _PACK_SCHEMA, "text", _PACKING_BYTES)
    shared = map_groups(
        packed, ["key"], find_sources, _ROLE_SCHEMA, "windows", _PACKING_BYTES
    )
    sourced, joined = _join_packs_by_role(shared, folder)
    joined = map_slices(joined, add_sources, _PACK_SCHEMA, "windows", _PACKING_BYTES)
    return sourced.unionByName(materialize(joined, folder))


def _pack_with_roles(
    ready: Columns, pending: np.ndarray, lookup: np.ndarray
) -> Columns:
    """Return packs tagged by role: 0 for ``ready``, 1 for ``pending`` and 2 for ``lookup``.

    Pending and lookup windows are packed by min-hash, which is their join key.
    """
    by_min_hash = (_pack_by(windows["value"], windows) for windows in (pending, lookup))
    keys, packs = zip(ready, *by_min_hash, strict=True)
    roles = arrays.counts_to_run_ids([len(role_keys) for role_keys in keys])
    return roles, np.concatenate(keys), pa.concat_arrays(packs)


def _join_packs_by_role(packs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`_pack_with_roles` into ready packs and joined pending packs.

    Each pending pack is inner-joined to one lookup pack with the same key, added as ``awaited``.
    """
    packs = materialize(packs, folder)
    ready, pending, lookup = (
        packs.filter(F.col("role") == n).drop("role") for n in range(3)
    )
    lookup = lookup.withColumnRenamed("windows", "awaited").dropDuplicates(["key"])
    return ready, pending.join(materialize(lookup, folder), "key")


def _bucket_count(rows: DataFrame, config: MatchConfig) -> int:
    """Estimate how many buckets are needed for each bucket's windows to fit in memory."""
    total_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    expected_windows = (
        total_bytes // _WORD_BYTES * 2 * config.hashes // (config.width + 1)
    )
    return max(_MIN_BUCKETS, expected_windows // _BUCKET_WINDOWS)


def _text_bucket(rows: DataFrame | np.ndarray, num_buckets: int) -> Column | np.ndarray:
    """Compute each row's text bucket, using arithmetic that gives the same result in Spark and NumPy."""
    prime, factor = 2**31 - 1, 1_583_458_089
    mixed = (rows["doc_id"] % prime + rows["text_hash"]) * factor % prime
    return (mixed + prime) % prime % num_buckets


def _compute_windows(batch: pa.RecordBatch, config: MatchConfig) -> np.ndarray:
    """Compute the compact windows of all texts for every hash function, each with a weight of one."""
    tokens, counts = config.tokens(batch["text"])
    offsets = arrays.counts_to_offsets(counts)
    parts = []
    for seed in arrays.mix64(np.arange(1, config.hashes + 1, dtype=np.uint64)):
        hashes = tokens * (seed | 1)
        left, centre, right = compact_windows(hashes, counts, config.width)
        parts.append(
            (hashes[centre].view(np.int64), centre, left, right - config.width + 1)
        )
    min_hashes, *positions = map(np.concatenate, zip(*parts, strict=True))
    row = offsets.searchsorted(positions[0], "right") - 1
    key_columns = (batch[name].to_numpy()[row] for name in _ROW_KEY)
    fields = (
        min_hashes,
        *key_columns,
        *(pos - offsets[row] for pos in positions),
        np.ones_like(row),
    )
    return np.rec.fromarrays(fields, _POSITIONED_WINDOW_DTYPE)


def _group_by_min_hash(
    windows: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group windows by min-hash, keeping the groups whose total weight exceeds ``threshold``.

    Return the window indices, earliest first within each group, and the group offsets.
    """
    # A slot's total weight is an upper bound for each min-hash in it, so few windows need sorting.
    slots = windows["value"] & ((1 << len(windows).bit_length()) - 1)
    order = np.flatnonzero((np.bincount(slots, windows["weight"]) > threshold)[slots])
    order = order[np.argsort(windows["value"][order])]
    runs = arrays.run_offsets(windows["value"][order])
    is_frequent = np.add.reduceat(windows["weight"][order], runs[:-1]) > threshold
    order = order[np.repeat(is_frequent, np.diff(runs))]
    order = order[
        np.lexsort(
            [windows[name][order] for name in (*_POSITION_FIELDS[::-1], "value")]
        )
    ]
    return order, arrays.counts_to_offsets(np.diff(runs)[is_frequent])


def _find_candidate_texts(
    rows: DataFrame, config: MatchConfig, num_buckets: int, folder: str
) -> DataFrame:
    """Return one row per text that has shared windows, with the ``tokens`` around those windows.

    ``candidates`` holds ranges of ``count`` starts from ``first``, aligned with a source by
    ``shift``. ``windows`` is narrowed to the starts that share enough min-hashes with any other
    windows, and is sorted with the most frequent min-hash first.
    """

    def build_candidates(
        texts: pa.RecordBatch, shared: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        text_idx = arrays.counts_to_run_ids(np.diff(offsets))
        first, min_hashes, frequencies = (
            shared[name] for name in ("first", "value", "holders")
        )
        order = np.lexsort((first, min_hashes, -frequencies, text_idx))
        # Duplicate rows produce identical windows, so deduplicate them.
        order = order[
            arrays.run_offsets(text_idx, min_hashes[order], first[order])[:-1]
        ]
        text_idx = text_idx[order]
        deduped = shared.take(order)
        tokens, counts = config.tokens(texts["text"])
        bounds = arrays.counts_to_offsets(counts)
        base = bounds[text_idx]
        first = deduped["first"] + base
        stop = deduped["stop"] + base
        is_other_text = (deduped["source_id"] != deduped["doc_id"]) | (
            deduped["source_hash"] != deduped["text_hash"]
        )
        has_earlier = is_other_text | (deduped["shift"] != 0)

        row, low, high = _intersect_intervals(
            first, stop, *_find_covered_runs(first, stop, config.min_shared)
        )
        is_hot = deduped["holders"][row] > block_windows
        fields = (
            deduped["value"][row],
            low - base[row],
            high - low,
            has_earlier[row],
            is_hot,
        )
        text_offsets = text_idx[row].searchsorted(np.arange(len(bounds)))
        windows = _pack(np.rec.fromarrays(fields, _SHARED_WINDOW_DTYPE), text_offsets)

        matched = np.flatnonzero(has_earlier)
        alignment = [deduped[name][matched] for name in _CANDIDATE_FIELDS[:3]]
        row, low, high = _merge_intervals_by_key(
            first[matched],
            stop[matched],
            [*alignment, text_idx[matched]],
            config.min_shared,
        )
        fields = (
            *(column[row] for column in alignment),
            low - base[matched[row]],
            high - low,
        )
        text_offsets = text_idx[matched[row]].searchsorted(np.arange(len(bounds)))
        candidates = pa.StructArray.from_arrays(fields, _CANDIDATE_FIELDS)

        # A subsequence aligned with a window contains its centre, so it starts less than a width away.
        tokens = _zero_uncovered_tokens(
            tokens, first - config.width, stop + 2 * config.width
        )
        columns = (
            _pack(tokens, bounds),
            windows,
            pa.ListArray.from_arrays(text_offsets, candidates),
        )
        return *texts.select(list(_ROW_KEY)).columns, *columns

    block_windows = _BLOCK_WINDOWS
    schema = (
        f"{_ROW_SCHEMA}, tokens binary, windows binary, candidates {_CANDIDATES_TYPE}"
    )
    with ScratchDir(rows.sparkSession) as scratch:
        shared = _find_shared_windows(rows, config, num_buckets, scratch.folder)
        combined = _union_texts_and_packs(rows, "text", shared, num_buckets)
        # Process the buckets in several passes, so only one pass's shuffle files are on disk at a time.
        passes = (
            combined.filter(F.col("key") % _GATHER_PASSES == n)
            for n in range(_GATHER_PASSES)
        )
        parts = (
            _map_packs(df, "text", _SOURCED_WINDOW_DTYPE, build_candidates, schema)
            for df in passes
        )
        return reduce(
            DataFrame.unionByName, [materialize(part, folder) for part in parts]
        )


def _union_texts_and_packs(
    texts: DataFrame, content_col: str, packs: DataFrame, num_buckets: int
) -> DataFrame:
    """Union the texts that have a non-empty ``content_col`` with their window packs, keyed by bucket."""
    texts = texts.filter(F.octet_length(content_col) > 0)
    texts = texts.select(F.col("doc_id").cast("long"), "text_hash", content_col)
    texts = texts.withColumns(
        {"key": _text_bucket(texts, num_buckets), "windows": F.lit(b"")}
    )
    return texts.unionByName(packs, allowMissingColumns=True)


def _map_packs(
    combined: DataFrame,
    content_col: str,
    dtype: np.dtype,
    func: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`_map_texts`, but for the texts and windows from :func:`_union_texts_and_packs`."""

    def process_batch(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        windows = _unpack(batch["windows"], dtype)[0]
        if not len(windows):
            return [[]]
        text_rows = np.flatnonzero(batch["doc_id"].is_valid())
        doc_ids, text_hashes = (
            batch[name].take(text_rows).to_numpy() for name in _ROW_KEY
        )
        unique_ids, rank = np.unique(doc_ids, return_inverse=True)
        keys, first_idx = np.unique((rank << 32) + text_hashes, return_index=True)
        text_idx = keys.searchsorted(
            (unique_ids.searchsorted(windows["doc_id"]) << 32) + windows["text_hash"]
        )
        order = _stable_argsort(text_idx)
        offsets = arrays.run_offsets(text_idx[order])
        texts = batch.select([*_ROW_KEY, content_col]).take(
            text_rows[first_idx[text_idx[order[offsets[:-1]]]]]
        )
        results = []
        for part in iter_text_slices(texts[content_col], _CACHE_BYTES):
            bounds = offsets[part.start : part.stop + 1]
            part_windows = windows.take(order[bounds[0] : bounds[-1]])
            results.append(func(texts[part], part_windows, bounds - bounds[0]))
        return [pa.concat_arrays(column) for column in zip(*results, strict=True)]

    return map_groups(combined, ["key"], process_batch, schema, "windows")


def _map_texts(
    texts: DataFrame,
    content_col: str,
    details: DataFrame,
    func: Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of distinct texts, their detail rows, and the offsets of those rows.

    Each text includes its ``content_col`` column. Texts without detail rows are skipped.
    """

    def process_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        is_detail = pc.binary_length(batch[content_col]).to_numpy() == 0
        detail_offsets = arrays.counts_to_offsets(is_detail)[offsets]
        groups = np.flatnonzero(np.diff(detail_offsets))
        if not len(groups):
            return [[]]
        text_rows = np.flatnonzero(~is_detail)[(offsets - detail_offsets)[groups]]
        detail_batch = batch.drop_columns(content_col).filter(is_detail)
        return func(
            batch.take(text_rows),
            detail_batch,
            np.append(detail_offsets[groups], len(detail_batch)),
        )

    texts = texts.select(*_ROW_KEY, content_col).filter(F.octet_length(content_col) > 0)
    details = details.withColumn(
        content_col, F.lit("").cast(texts.schema[content_col].dataType)
    )
    combined = texts.unionByName(details, allowMissingColumns=True)
    return map_groups(
        combined, _ROW_KEY, process_batch, schema, content_col, _CACHE_BYTES
    )


def _merge_intervals_by_key(
    first: np.ndarray, stop: np.ndarray, keys: list[np.ndarray], min_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge intervals with equal ``keys``, keeping the parts covered by ``min_depth`` of any key.

    For each part, return the index of one of the intervals merged to form it, its start and its end.
    Parts are ordered by the last key.
    """
    if not len(first):
        return first, first, stop
    order = np.lexsort(keys)
    first, stop = first[order], stop[order]
    shifts, _ = _compute_group_shifts(
        stop, arrays.run_offsets(*(key[order] for key in keys))
    )
    first_idx, ends = _merge_intervals(first + shifts, stop + shifts)
    covered_runs = _find_covered_runs(first, stop, min_depth)
    row, low, high = _intersect_intervals(
        first[first_idx], ends - shifts[first_idx], *covered_runs
    )
    return order[first_idx[row]], low, high


def _find_covered_runs(
    starts: np.ndarray, ends: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs covered by at least ``depth`` intervals."""
    low = np.sort(starts)[depth - 1 :]
    high = np.sort(ends)[: len(low)]
    low, high = low[low < high], high[low < high]
    first_idx, high = _merge_intervals(low, high)
    return low[first_idx], high


def _intersect_intervals(
    starts: np.ndarray, ends: np.ndarray, run_starts: np.ndarray, run_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the interval index, start and end of each intersection of an interval with a run."""
    first_run = run_ends.searchsorted(starts, "right")
    counts = run_starts.searchsorted(ends) - first_run
    row = arrays.counts_to_run_ids(counts)
    run = arrays.concat_ranges(first_run, counts)
    return (
        row,
        np.maximum(starts[row], run_starts[run]),
        np.minimum(ends[row], run_ends[run]),
    )


def _compute_group_shifts(
    stop: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return shifts that move each group's intervals into a disjoint range, and the total length."""
    bases = arrays.counts_to_offsets(np.maximum.reduceat(stop, group_offsets[:-1]) + 1)
    return np.repeat(bases[:-1], np.diff(group_offsets)), bases[-1]


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals, returning each union's first interval index and end."""
    order = np.argsort(starts, kind="stable")
    max_ends = np.maximum.accumulate(ends[order])
    is_last = np.ones(len(starts), bool)
    is_last[:-1] = starts[order][1:] > max_ends[:-1]
    return order[np.roll(is_last, 1)], max_ends[is_last]


def _pack(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the items between each pair of consecutive ``offsets`` into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _pack_by(keys: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Pack items by key and return the keys and packs. A key with many items gets several packs."""
    order = _stable_argsort(keys)
    runs = arrays.run_offsets(keys[order], np.arange(len(keys)) // _PACK_WINDOWS)
    return keys[order[runs[:-1]]], _pack(items.take(order), runs)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return indices that group equal keys together. NumPy sorts narrow dtypes in linear time."""
    keys = keys.astype(np.uint64)
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def _unpack(
    packed: pa.Array, dtype: DTypeLike = np.uint32
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the items and offsets passed to :func:`_pack`. The default ``dtype`` is for tokens."""
    data, offsets = raw_bytes(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _zero_uncovered_tokens(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Truncate tokens to 32 bits and zero those outside all intervals, so they compress well."""
    runs = _find_covered_runs(np.maximum(starts, 0), np.minimum(ends, len(tokens)), 1)
    return tokens.astype(np.uint32) * _is_in_runs(*runs, len(tokens))


def _is_in_runs(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions below ``length`` that lie in the sorted, disjoint runs."""
    sizes = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=length)
    return np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)


def _pack_token_slices(
    tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Pack the ``sizes[i]`` tokens starting at ``starts[i]`` into one binary value for each ``i``."""
    return _pack(
        tokens[arrays.concat_ranges(starts, sizes)], arrays.counts_to_offsets(sizes)
    )


def _verify_candidates(texts: DataFrame, config: MatchConfig, folder: str) -> DataFrame:
    """Return the word ranges where candidates meet the similarity threshold with their source."""
    width = config.width

    def verify_batch(
        texts: pa.RecordBatch, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Columns:
        sizes = batch["count"].to_numpy()
        row = arrays.counts_to_run_ids(sizes)
        step = arrays.concat_ranges(0 * sizes, sizes)
        start = batch["first"].to_numpy()[row] + step
        tokens, bounds = _unpack(texts["tokens"])
        source_tokens, source_bounds = _unpack(batch["excerpt"])
        # Near either end of the source, clamp to the nearest complete subsequence.
        source_first = batch["first"].to_numpy() + batch["shift"].to_numpy()
        underflow = np.minimum(source_first, 0)
        aligned = (step + underflow[row]).clip(0, np.diff(source_bounds)[row] - width)
        positions = np.repeat(bounds[:-1], np.diff(offsets))[row] + start
        similarity = jaccard_similarities(
            tokens, positions, source_tokens, source_bounds[row] + aligned, width
        )
        is_other_doc = batch["doc_id"].to_numpy() != batch["source_id"].to_numpy()
        is_same_text = batch["text_hash"].to_numpy() == batch["source_hash"].to_numpy()
        source_precedes = (source_first - underflow)[
            row
        ] + aligned + config.min_words <= start
        is_valid_source = is_other_doc[row] | (is_same_text[row] & source_precedes)
        is_confirmed = (similarity >= config.threshold) & is_valid_source

        runs = arrays.run_offsets(row, is_confirmed)
        first_idx, last_idx = (
            idx[is_confirmed[runs[:-1]]] for idx in (runs[:-1], runs[1:] - 1)
        )
        key_columns = (
            batch.select([*_ROW_KEY, "source_id"]).take(row[first_idx]).columns
        )
        return *key_columns, start[first_idx], start[last_idx] + config.min_words

    source_range = F.struct(
        F.col("source_id").alias("doc_id"),
        F.col("source_hash").alias("text_hash"),
        (F.col("first") + F.col("shift")).alias("first"),
        "count",
    )
    candidates = texts.select(*_ROW_KEY, F.inline("candidates")).withColumn(
        "range", source_range
    )
    with ScratchDir(texts.sparkSession) as scratch:
        excerpts = _extract_excerpts(candidates.select("range.*"), texts, config)
        excerpts = materialize(excerpts, scratch.folder).hint("shuffle_hash")
        paired = candidates.join(excerpts, "range").drop("range")
        candidate_texts = texts.filter(F.size("candidates") > 0)
        return materialize(
            _map_texts(candidate_texts, "tokens", paired, verify_batch, _MATCH_SCHEMA),
            folder,
        )


def _extract_excerpts(
    ranges: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Extract the tokens of ``count`` subsequences from ``first``, clamped to the text's bounds."""

    def extract_batch(
        texts: pa.RecordBatch, range_batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Columns:
        (tokens, bounds), row = _unpack(texts["tokens"]), arrays.counts_to_run_ids(
            np.diff(offsets)
        )
        first, count = (range_batch[name].to_numpy() for name in ("first", "count"))
        starts, last_starts = (
            bounds[row] + pos.clip(0, np.diff(bounds)[row] - config.width)
            for pos in (first, first + count - 1)
        )
        return range_batch.to_struct_array(), _pack_token_slices(
            tokens, starts, last_starts - starts + config.width
        )

    schema = f"range {ranges.schema.simpleString()}, excerpt binary"
    return _map_texts(texts, "tokens", ranges.distinct(), extract_batch, schema)


def _find_unresolved_windows(
    texts: DataFrame,
    confirmed: DataFrame,
    config: MatchConfig,
    num_buckets: int,
    folder: str,
) -> DataFrame:
    """Find all windows of the min-hashes that must be searched for an unconfirmed subsequence.

    Each window has ``count`` starts from ``first``. The ``asks`` starts after the first ``skips``
    are the queries. ``is_hot`` is set if its min-hash has more windows than fit in one block.
    Hot windows are matched to query windows through a join, and the others within buckets.
    The result is packed by text bucket.
    """

    def mark_query_ranges(batch: pa.RecordBatch) -> np.ndarray:
        windows, offsets = _unpack(batch["windows"], _SHARED_WINDOW_DTYPE)
        shifts, length = _compute_group_shifts(
            windows["first"] + windows["count"], offsets
        )
        first = windows["first"] + shifts
        base = np.repeat(
            shifts[offsets[:-1]], batch["settled"].value_lengths().fill_null(0)
        )
        resolved = (
            field.to_numpy() + base for field in batch["settled"].flatten().flatten()
        )
        unresolved = arrays.find_true_runs(
            arrays.interval_coverage(*resolved, length) == 0
        )
        matched = np.flatnonzero(windows["has_earlier"])
        row, low, high = _intersect_intervals(
            first[matched], first[matched] + windows["count"][matched], *unresolved
        )

        # All starts in the segment between two consecutive edges lie in the same windows.
        edges, edge_idx = np.unique(np.append(low, high), return_inverse=True)
        low, high = np.split(edge_idx, 2)
        row, segment = np.repeat(matched[row], high - low), arrays.concat_ranges(
            low, high - low
        )

        # A match shares ``min_shared`` min-hashes, so the ``min_shared - 1`` most frequent can be skipped.
        counts = np.bincount(segment)
        rank = np.empty_like(segment)
        rank[np.argsort(segment, kind="stable")] = arrays.concat_ranges(
            0 * counts, counts
        )
        row, segment = (idx[rank >= config.min_shared - 1] for idx in (row, segment))

        runs = arrays.run_offsets(row)
        row, low, high = (
            row[runs[:-1]],
            edges[segment[runs[:-1]]],
            edges[segment[runs[1:] - 1] + 1],
        )
        skip_counts, query_counts = np.zeros((2, len(windows)), np.int32)
        skip_counts[row], query_counts[row] = low - first[row], high - low
        key_columns = (
            np.repeat(batch[name].to_numpy(), np.diff(offsets)) for name in _ROW_KEY
        )
        fields = (
            *(windows[name] for name, _ in _WINDOW_FIELDS),
            skip_counts,
            query_counts,
            windows["is_hot"],
        )
        return np.rec.fromarrays((*key_columns, *fields), _DOC_WINDOW_DTYPE)

    def pack_by_min_hash(batch: pa.RecordBatch) -> Columns:
        parts = iter_text_slices(batch["windows"], _CACHE_BYTES)
        windows = np.concatenate([mark_query_ranges(batch[part]) for part in parts])
        regular, hot = (
            windows.compress(mask) for mask in (~windows["is_hot"], windows["is_hot"])
        )
        hot_queries = hot.compress(hot["asks"] > 0)
        hot_queries = hot_queries.take(
            np.unique(hot_queries["value"], return_index=True)[1]
        )
        return _pack_with_roles(
            _pack_by(regular["value"] % num_buckets, regular), hot, hot_queries
        )

    def filter_queried_hashes(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        windows = _unpack(batch["windows"], _DOC_WINDOW_DTYPE)[0]
        min_hashes = pa.array(windows["value"])
        queried = windows.compress(
            pc.is_in(min_hashes, min_hashes.filter(windows["asks"] > 0))
        )
        return _pack_by(_text_bucket(queried, num_buckets), queried)

    def pack_by_text(batch: pa.RecordBatch) -> Columns:
        windows = _unpack(batch["windows"], _DOC_WINDOW_DTYPE)[0]
        return _pack_by(_text_bucket(windows, num_buckets), windows)

    start_range = F.struct("start", (F.col("end") - config.min_words + 1).alias("stop"))
    resolved = confirmed.groupBy(*_ROW_KEY).agg(
        F.collect_list(start_range).alias("settled")
    )
    text_windows = texts.select(*_ROW_KEY, "windows").filter(
        F.octet_length("windows") > 0
    )
    joined = text_windows.join(resolved, list(_ROW_KEY), "left")
    packs = map_slices(
        joined, pack_by_min_hash, _ROLE_SCHEMA, "windows", _PACKING_BYTES // 2
    )
    regular, hot = _join_packs_by_role(packs, folder)
    regular = map_groups(
        regular, ["key"], filter_queried_hashes, _PACK_SCHEMA, "windows", _PACKING_BYTES
    )
    return regular.unionByName(
        map_slices(hot, pack_by_text, _PACK_SCHEMA, "windows", _PACKING_BYTES)
    )


def _with_tokens(
    packs: DataFrame, texts: DataFrame, config: MatchConfig, num_buckets: int
) -> DataFrame:
    """Return one row per text that has unresolved ``windows``, with the ``tokens`` they cover."""

    def attach_tokens(
        texts: pa.RecordBatch, doc_windows: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        fields = [doc_windows[name] for name in _UNRESOLVED_WINDOW_DTYPE.names]
        windows = np.rec.fromarrays(fields, _UNRESOLVED_WINDOW_DTYPE)
        tokens, bounds = _unpack(texts["tokens"])
        first = windows["first"] + np.repeat(bounds[:-1], np.diff(offsets))
        tokens = _zero_uncovered_tokens(
            tokens, first, first + windows["count"] + config.width - 1
        )
        return (
            *texts.select(list(_ROW_KEY)).columns,
            _pack(tokens, bounds),
            _pack(windows, offsets),
        )

    schema = f"{_ROW_SCHEMA}, tokens binary, windows binary"
    combined = _union_texts_and_packs(texts, "tokens", packs, num_buckets)
    return _map_packs(combined, "tokens", _DOC_WINDOW_DTYPE, attach_tokens, schema)


def _build_tiles(
    texts: DataFrame, config: MatchConfig, folder: str
) -> Iterator[DataFrame]:
    """Yield the unresolved windows and their ``tokens`` in tiles that can be searched independently.

    The windows of a min-hash that is not hot form a single tile, in which any of them can be a source.
    Min-hashes are split across several passes, so only one pass's shuffle files are on disk at a time.
    """

    def extract_windows(predicate: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        def extract_batch(batch: pa.RecordBatch) -> Columns:
            tokens, bounds = _unpack(batch["tokens"])
            windows, offsets = _unpack(batch["windows"], _UNRESOLVED_WINDOW_DTYPE)
            selected = np.flatnonzero(predicate(windows))
            row = offsets.searchsorted(selected, "right") - 1
            fields = {
                name: windows[name][selected]
                for name in _UNRESOLVED_WINDOW_DTYPE.names[:-1]
            }
            starts = bounds[row] + fields["first"]
            sizes = fields["count"] + config.width - 1
            key_columns = batch.select(list(_ROW_KEY)).take(row).columns
            return (
                *key_columns,
                *fields.values(),
                _pack_token_slices(tokens, starts, sizes),
            )

        schema = f"{_WINDOW_SCHEMA}, tokens binary"
        return map_slices(texts, extract_batch, schema, "tokens", _CACHE_BYTES).drop(
            "count"
        )

    def is_regular_in_pass(pass_idx: int, windows: np.ndarray) -> np.ndarray:
        return ~windows["is_hot"] & (windows["value"] % _SEARCH_PASSES == pass_idx)

    hot = _build_hot_key_tiles(
        materialize(extract_windows(lambda windows: windows["is_hot"]), folder), folder
    )
    single_tile_columns = {
        "is_source": F.lit(True),
        "our_block": F.lit(0),
        "their_block": F.lit(0),
    }
    for pass_idx in range(_SEARCH_PASSES):
        regular = extract_windows(partial(is_regular_in_pass, pass_idx)).withColumns(
            single_tile_columns
        )
        yield regular.unionByName(
            hot.filter(F.pmod("value", F.lit(_SEARCH_PASSES)) == pass_idx)
        )


def _build_hot_key_tiles(windows: DataFrame, folder: str) -> DataFrame:
    """Pair each block of a min-hash's query windows with each block of its distinct windows.

    The distinct windows are the sources and have no queries. Deduplication keeps the earliest copy.
    """
    is_query = F.col("asks") > 0
    content_hash = F.xxhash64("tokens")
    block_counts = windows.groupBy("value").agg(
        F.ceil(F.count_if(is_query) / _BLOCK_WINDOWS).alias("our_blocks"),
        F.ceil(F.count_distinct(content_hash) / _BLOCK_WINDOWS).alias("their_blocks"),
    )
    hot_keys = materialize(
        block_counts.filter("our_blocks > 1 OR their_blocks > 1"), folder
    )
    rank = F.rank().over(Window.partitionBy("value", "tokens").orderBy("doc_id"))
    sources = (
        windows.withColumn("rank", rank)
        .filter("rank = 1")
        .groupBy("value", "tokens", *_ROW_KEY)
        .agg(F.min("first").alias("first"))
        .withColumns({"skips": F.lit(0), "asks": F.lit(0)})
    )

    def assign_tiles(df: DataFrame, partition_col: str, replica_col: str) -> DataFrame:
        num_partitions, num_replicas = (
            F.coalesce(f"{name}s", F.lit(1)) for name in (partition_col, replica_col)
        )
        return df.join(hot_keys, "value", "left").select(
            *sources.columns,
            F.pmod(F.xxhash64(*_ROW_KEY, "first"), num_partitions).alias(partition_col),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(replica_col),
        )

    queries = assign_tiles(windows.filter(is_query), "our_block", "their_block")
    tiles = queries.unionByName(assign_tiles(sources, "their_block", "our_block"))
    return tiles.withColumn("is_source", ~is_query)


def _search_tiles(tiles: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the word ranges where query windows match an earlier source in the same tile."""

    def search_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        tile_idx = arrays.counts_to_run_ids(np.diff(offsets))
        first, text_hash, doc_id = (
            batch[name].to_numpy() for name in ("first", "text_hash", "doc_id")
        )
        order = np.lexsort((first, text_hash, doc_id, tile_idx))
        is_source = batch["is_source"].to_numpy(zero_copy_only=False)[order]

        # Deduplicate identical sources, keeping the earliest and any in other texts with the same id.
        content_key = batch[
            "tokens"
        ].dictionary_encode().indices.to_numpy() + tile_idx * len(batch)
        source_rows = order[is_source]
        _, first_idx, group = np.unique(
            content_key[source_rows], return_index=True, return_inverse=True
        )
        earliest = source_rows[first_idx[group]]
        is_id_collision = (doc_id[source_rows] == doc_id[earliest]) & (
            text_hash[source_rows] != text_hash[earliest]
        )
        is_source[np.flatnonzero(is_source)] = (
            source_rows == earliest
        ) | is_id_collision

        source_offsets = arrays.counts_to_offsets(is_source)
        low = source_offsets[offsets[tile_idx]]
        high = source_offsets[:-1]
        is_query = (batch["asks"].to_numpy()[order] > 0) & (low < high)
        if not is_query.any():
            return [[]]
        query_batch = batch.take(order[is_query])
        source_batch = batch.take(order[is_source])
        queries, sources = (
            Windows(*_unpack(b["tokens"]), config.width)
            for b in (query_batch, source_batch)
        )
        query_cols, source_cols = (
            {
                name: side[name].to_numpy()
                for name in (*_ROW_KEY, "first", "skips", "asks")
            }
            for side in (query_batch, source_batch)
        )

        def to_word_offset(positions: np.ndarray) -> np.ndarray:
            return (
                positions
                + (query_cols["first"] - queries.bounds[:-1])[queries.owner[positions]]
            )

        def get_max_source_start(
            positions: np.ndarray, source_idx: np.ndarray
        ) -> np.ndarray:
            is_other_doc = (
                query_cols["doc_id"][queries.owner[positions]]
                != source_cols["doc_id"][source_idx]
            )
            is_same_text = (
                query_cols["text_hash"][queries.owner[positions]]
                == source_cols["text_hash"][source_idx]
            )
            max_disjoint_start = (
                to_word_offset(positions)
                - config.min_words
                - source_cols["first"][source_idx]
            )
            return np.select(
                [is_other_doc, is_same_text], [config.width, max_disjoint_start], -1
            )

        query_positions = arrays.concat_ranges(
            queries.bounds[:-1] + query_cols["skips"], query_cols["asks"]
        )
        first_matches = find_first_matches(
            queries,
            query_positions,
            sources,
            low[is_query],
            high[is_query],
            get_max_source_start,
            config.threshold,
        )
        matched = query_positions[first_matches[query_positions] >= 0]
        window_idx = queries.owner[matched]
        source_idx = first_matches[matched]
        runs = arrays.run_offsets(
            window_idx, source_idx, matched - np.arange(len(matched))
        )
        first_pos = matched[runs[:-1]]
        last_pos = matched[runs[1:] - 1]
        key_columns = (
            query_batch.select(list(_ROW_KEY)).take(queries.owner[first_pos]).columns
        )
        return (
            *key_columns,
            source_cols["doc_id"][first_matches[first_pos]],
            to_word_offset(first_pos),
            to_word_offset(last_pos) + config.min_words,
        )

    # Hash the keys into one column, since Spark can sort by a single number without comparing rows.
    keys = "value", "our_block", "their_block"
    tiles = tiles.withColumn("tile", F.xxhash64(*keys)).drop(*keys)
    return map_groups(
        tiles, ["tile"], search_batch, _MATCH_SCHEMA, "tokens", _SEARCH_BYTES
    )


def _remove_matched_passages(
    texts: pa.Array, spans: pa.Array, config: MatchConfig
) -> pa.Array:
    """Merge each text's sorted match spans into passages and remove them from the text.

    Span positions do not count the redundant words found by :meth:`MatchConfig.idle_places`.
    """
    matched_texts = pc.if_else(spans.is_null(), "", texts)
    data, offsets = raw_bytes(matched_texts)
    word_starts, word_ends = find_word_bounds(data, offsets)
    word_offsets = word_starts.searchsorted(offsets)
    row = arrays.counts_to_run_ids(spans.value_lengths().fill_null(0))
    start, end, source_ids = (field.to_numpy() for field in spans.flatten().flatten())
    # Identical words have equal lengths, so most texts need no hashing to rule out redundant words.
    if len(redundant := config.idle_places(word_ends - word_starts, word_offsets)):
        redundant = config.idle_places(
            hash_words(data, word_starts, word_ends), word_offsets
        )
    positions = np.delete(np.arange(len(word_starts) + 1), redundant)
    last_offset = config.min_words - 1
    base = positions.searchsorted(word_offsets)[row]
    start = positions[base + start + last_offset] - last_offset
    end = positions[base + end]
    # Adding the row index prevents passages in adjacent texts from merging.
    first_idx, end = _merge_intervals(start + row, end + row)
    row, start, end = row[first_idx], start[first_idx], end - row[first_idx]
    first_word = word_offsets[row]
    fields = (
        start - first_word,
        end - first_word,
        np.minimum.reduceat(source_ids, first_idx),
    )
    passages = pa.ListArray.from_arrays(
        row.searchsorted(np.arange(len(texts) + 1)),
        pa.StructArray.from_arrays(fields, ["start", "end", "source_id"]),
    )

    byte_offsets = np.append(word_starts, len(data))
    sizes = np.minimum(byte_offsets[end], offsets[row + 1]) - byte_offsets[start]
    kept_bytes = data[
        ~_is_in_runs(byte_offsets[start], byte_offsets[start] + sizes, len(data))
    ]
    bounds = offsets - arrays.counts_to_offsets(sizes)[passages.offsets]
    kept_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(bounds), pa.py_buffer(kept_bytes)
    )
    kept_texts = pc.if_else(spans.is_null(), texts, kept_texts.cast(texts.type))
    return pa.StructArray.from_arrays(
        [passages.cast(spans.type), kept_texts], ["passages", "kept"]
    )
