"""Tests for repeated passage removal against a brute-force comparison of all subsequences."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.llm import arrays, passages, window_search
from lakeload.llm.compact_windows import compact_windows, jaccard_similarities
from lakeload.llm.passages import MatchConfig, remove_repeated_passages
from lakeload.llm.word_hashes import hash_words, find_word_bounds
from lakeload.llm.words import TokenizedTexts, raw_bytes
from tests.llm.support import (
    documents,
    replace_random_words,
    prose,
    split,
    with_clashing_columns,
    words,
)
from tests.support import to_multiset


def subtrees(values, start, end):
    if start < end:
        root = min(range(start, end), key=values.__getitem__)
        yield from subtrees(values, start, root)
        yield start, root, end
        yield from subtrees(values, root + 1, end)


def find_repeated_word_positions(texts, threshold):
    """Return (text, word) indices in 50-word spans that match an earlier, non-overlapping span."""
    spans_by_shingle, positions = {}, set()
    for doc_id, tokens in enumerate(map(split, texts)):
        shingles = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
        spans = [frozenset(shingles[i : i + 46]) for i in range(len(tokens) - 49)]
        for start, query in enumerate(spans):
            for shingle in spans[start - 50] if start >= 50 else ():
                spans_by_shingle.setdefault(shingle, set()).add(spans[start - 50])
            candidates = set().union(
                *(spans_by_shingle.get(shingle, ()) for shingle in query)
            )
            if any(
                len(query & candidate) >= threshold * len(query | candidate)
                for candidate in candidates
            ):
                positions.update(
                    (doc_id, word_idx) for word_idx in range(start, start + 50)
                )
        for span in spans:
            for shingle in span:
                spans_by_shingle.setdefault(shingle, set()).add(span)
    return positions


def get_removed_word_positions(cleaned_rows):
    return {
        (row.doc_id, word_idx)
        for row in cleaned_rows
        for passage in row.passages
        for word_idx in range(passage.start, passage.end)
    }


def first_matches(queries, sources, width, threshold):
    """Return the first matching source index for each span of each query window, or -1 if none."""
    query_windows, source_windows = (
        window_search.Windows(
            np.concatenate(side).astype(np.uint32),
            arrays.counts_to_offsets(list(map(len, side))),
            width,
        )
        for side in (queries, sources)
    )
    starts = arrays.concat_ranges(
        query_windows.bounds[:-1], query_windows.lengths - width + 1
    )
    low = np.zeros(len(queries), int)
    high = np.full(len(queries), len(sources))
    matches = window_search.find_first_matches(
        query_windows,
        starts,
        source_windows,
        low,
        high,
        lambda pos, source: source_windows.lengths[source],
        threshold,
    )
    return matches[starts].tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), min_size=1), st.integers(1, 6)
)
def test_compact_windows_match_cartesian_subtrees_meeting_min_width(texts, width):
    values = sum(texts, [])
    counts = np.array([len(text) for text in texts])
    actual = compact_windows(np.array(values, np.uint64) << 40, counts, width)
    nodes = [
        node
        for end, count in zip(np.cumsum(counts), counts, strict=True)
        for node in subtrees(values, end - count, end)
    ]
    assert list(zip(*actual, strict=True)) == [
        (max(left, centre - width + 1), centre, min(right, centre + width))
        for left, centre, right in nodes
        if right - left >= width
    ]


def test_removes_all_exact_and_most_near_duplicates_without_false_positives(spark):
    texts = [prose(seed, 260) for seed in range(25)]
    for seed, original in enumerate(texts[:25]):
        excerpt = " ".join(split(original)[seed : seed + 50 + 6 * seed])
        passage = split(replace_random_words(excerpt, seed // 6, seed))
        passage[60:60] = ["inserted"] * (seed % 2)
        prefix = words(100 + seed, seed % 3 * 40)
        suffix = words(200 + seed, seed)
        texts.append(" ".join(prefix + passage + suffix))
    texts += [f"{prose(seed, 70)} {prose(7, 60)}" for seed in range(300, 320)]
    texts += [
        f"{prose(seed, 70)} {prose(400, 30)} {prose(-seed, 9)}"
        for seed in range(401, 410)
    ]
    texts += [
        f"{prose(500, 30)} {'la ' * count}{prose(501, 70)}"
        for count in (35, 200, 51, 90)
    ]
    cleaned_rows = remove_repeated_passages(documents(spark, texts)).collect()
    removed = get_removed_word_positions(cleaned_rows)
    exact = find_repeated_word_positions(texts, 1)
    near = find_repeated_word_positions(texts, 0.8)
    assert exact <= removed <= near
    assert len(removed - exact) > 0.8 * len(near - exact)
    for row in cleaned_rows:
        expected_words = [
            word
            for i, word in enumerate(split(row.text))
            if (row.doc_id, i) not in removed
        ]
        assert split(row.kept_text) == expected_words


def test_detects_duplicate_passage_when_all_shingles_occur_earlier(spark):
    passage = words(1, 50)
    distractors = [
        " ".join(words(i + 10, 60) + passage[i : i + 15]) for i in range(0, 40, 5)
    ]
    distractors = [
        " ".join(passage[i : i + 15] * 5) for i in range(0, 40, 5)
    ] + distractors
    texts = [*distractors, " ".join(passage), " ".join(passage)]
    cleaned_df = remove_repeated_passages(
        documents(spark, texts), MatchConfig(hashes=2)
    )
    changed_df = cleaned_df.filter("size(passages) > 0")
    assert to_multiset(
        changed_df.select("doc_id", "passages", "kept_text")
    ) == to_multiset([(len(texts) - 1, [(0, 50, len(texts) - 2)], "")])


def test_detects_near_duplicate_when_all_shingles_occur_earlier(spark):
    passage = words(1, 50)
    distractors = [" ".join(passage[i : i + 5] + ["la"] * 45) for i in range(46)]
    distractors += [" ".join(passage[i : i + 15] * 5) for i in range(0, 40, 5)]
    texts = [
        *distractors,
        " ".join(passage),
        " ".join([*passage[:25], "changed", *passage[26:]]),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, texts)).filter(
        f"doc_id >= {len(distractors)}"
    )
    assert to_multiset(cleaned_df.select("passages", "kept_text")) == to_multiset(
        [([], texts[-2]), ([(0, 50, len(distractors))], "")]
    )


def test_finds_all_matches_with_enough_shared_hashes_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(passages, "_BLOCK_WINDOWS", 8)
    texts = [
        replace_random_words(prose(1, 90), 2 + seed % 3, seed) for seed in range(40)
    ]
    config = MatchConfig()
    seeds = arrays.mix64(np.arange(1, config.hashes + 1, dtype=np.uint64)) | 1
    seen_spans, expected = [], set()
    for doc_id, text in enumerate(texts):
        tokens, _ = config.tokens(pa.array([text]))
        spans = np.lib.stride_tricks.sliding_window_view(tokens, config.width)
        spans = [
            (set(span.tolist()), set(np.outer(span, seeds).min(axis=0).tolist()))
            for span in spans
        ]
        for start, (query, hashes) in enumerate(spans):
            candidates = (
                candidate
                for candidate, seen_hashes in seen_spans
                if len(hashes & seen_hashes) >= 2
            )
            if any(len(query & candidate) >= 41 for candidate in candidates):
                expected.update(
                    (doc_id, word_idx) for word_idx in range(start, start + 50)
                )
        seen_spans += spans
    removed = get_removed_word_positions(
        remove_repeated_passages(documents(spark, texts)).collect()
    )
    assert expected <= removed <= find_repeated_word_positions(texts, 0.8)


def test_removes_duplicate_within_document_unless_it_overlaps_source(spark):
    passage = words(3, 50)
    near_duplicate_words = [
        *passage,
        *words(4, 30),
        *passage[:25],
        "changed",
        *passage[26:],
    ]
    texts = [" ".join(passage[i : i + 5] + [f"la{i}"] * 45) for i in range(46)]
    texts += [
        " ".join(near_duplicate_words),
        f"{prose(1, 60)} {prose(2, 30)} {prose(1, 60)}",
    ]
    texts += [f"{prose(5, 9)} " * 11, "na " * 99, "ho " * 100]
    cleaned_df = remove_repeated_passages(documents(spark, texts)).filter(
        "size(passages) > 0"
    )
    assert to_multiset(cleaned_df.select("doc_id", "passages")) == to_multiset(
        [(46, [(80, 130, 46)]), (47, [(85, 150, 47)]), (50, [(50, 100, 50)])]
    )


token_windows = st.lists(
    st.lists(st.sampled_from([*range(7), 2**31, 2**32 - 1]), min_size=5, max_size=9),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(
    token_windows, token_windows, st.integers(1, 5), st.sampled_from([0.3, 0.6, 0.8, 1])
)
def test_search_returns_first_similar_window(queries, sources, width, threshold):
    def get_spans(window):
        return [set(window[i : i + width]) for i in range(len(window) - width + 1)]

    candidates = [
        (source_idx, span)
        for source_idx, window in enumerate(sources)
        for span in get_spans(window)
    ]
    assert first_matches(queries, sources, width, threshold) == [
        next(
            (
                i
                for i, span in candidates
                if len(query & span) / len(query | span) >= threshold
            ),
            -1,
        )
        for window in queries
        for query in get_spans(window)
    ]


def test_search_prunes_windows_that_only_share_a_common_phrase(monkeypatch):
    input_sizes = []
    original_distinct = window_search._distinct

    def distinct_spy(is_counted, *args):
        input_sizes.append(len(is_counted))
        return original_distinct(is_counted, *args)

    monkeypatch.setattr(window_search, "_distinct", distinct_spy)
    windows = [[*range(40), *range(100 + 6 * i, 106 + 6 * i)] for i in range(500)]
    assert first_matches(windows, windows, 46, 0.8) == list(range(500))
    assert sum(input_sizes) <= 10 * 500 * 46


def test_search_skips_exhaustive_scan_for_aligned_window(monkeypatch):
    scanned_starts = []
    original_best = window_search._best

    def best_spy(query_windows, starts, *args):
        scanned_starts.extend(starts)
        return original_best(query_windows, starts, *args)

    monkeypatch.setattr(window_search, "_best", best_spy)
    query = [*range(10, 40), 999, *range(41, 80)]
    assert first_matches([query], [list(range(91))], 46, 0.8) == [0] * 25
    assert scanned_starts == []


@settings(deadline=None, database=None)
@given(token_windows, token_windows, st.integers(1, 5), st.data())
def test_jaccard_similarities_match_set_based_reference(left, right, width, data):
    left, right = (np.concatenate(side).astype(np.uint32) for side in (left, right))
    step = st.sampled_from([1, 1, 0, -1, 2, 7])
    starts = np.cumsum(data.draw(st.lists(st.tuples(step, step), min_size=1)), axis=0)
    starts %= [len(left) - width + 1, len(right) - width + 1]
    set_pairs = [
        (set(left[a : a + width]), set(right[b : b + width])) for a, b in starts
    ]
    actual = jaccard_similarities(left, starts[:, 0], right, starts[:, 1], width)
    assert actual.tolist() == [len(a & b) / len(a | b) for a, b in set_pairs]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text("ab\0\b\t\n\v\f\r\x0e\x1f \x85\xa0ñ語"))
)
def test_word_hashes_match_xxhash_for_all_lengths(texts):
    all_lengths_text = " ".join("abcdefghijklmnopqrst"[:length] for length in range(21))
    for batch in (
        pa.array(texts, pa.string()),
        pa.array(["first", *texts, all_lengths_text])[1:],
    ):
        data, offsets = raw_bytes(batch)
        starts, ends = find_word_bounds(data, offsets)
        expected = TokenizedTexts.split(batch)
        assert hash_words(data, starts, ends).tolist() == expected.hashes().tolist()
        assert starts.searchsorted(offsets).tolist() == expected.offsets.tolist()


def test_long_duplicate_does_not_materialize_one_row_per_window(spark, monkeypatch):
    row_counts = []
    original_materialize = passages.materialize

    def materialize_spy(*args):
        materialized_df = original_materialize(*args)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(passages, "materialize", materialize_spy)
    length, config = 200_000, MatchConfig()
    text = prose(1, length)
    cleaned_df = remove_repeated_passages(documents(spark, [text, text]))
    assert to_multiset(cleaned_df.select("doc_id", "passages")) == to_multiset(
        [(0, []), (1, [(0, length, 0)])]
    )
    windows_per_text = 2 * length * config.hashes // (config.width + 1)
    assert max(row_counts) < windows_per_text / 10


def test_handles_doc_ids_across_full_int64_range(spark):
    doc_ids = [-(2**63), -(2**31), -1, 0, 2**31 - 1, 2**32, 2**53 + 1, 2**63 - 1]
    rows = [(doc_id, prose(seed, 60)) for doc_id in doc_ids for seed in range(4)]
    cleaned_df = remove_repeated_passages(documents(spark, rows))
    assert to_multiset(cleaned_df.select("doc_id", "passages")) == to_multiset(
        (doc_id, [] if doc_id == doc_ids[0] else [(0, 60, doc_ids[0])])
        for doc_id, _ in rows
    )


def test_high_frequency_passage_resolves_to_single_source(spark):
    texts = [
        f"{prose(seed, seed % 7)} edge{seed} {prose(-1000, 50)}" for seed in range(90)
    ]
    rows = [(3 * i % 91, text) for i, text in enumerate(texts)]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), MatchConfig(threshold=1)
    )
    assert to_multiset(cleaned_df.select("doc_id", "passages")) == to_multiset(
        (doc_id, [(i % 7 + 1, i % 7 + 51, 0)] if doc_id else [])
        for i, (doc_id, _) in enumerate(rows)
    )


def test_handles_edge_case_rows(spark):
    text = prose(1, 60)
    long_text = prose(2, 80_000)
    repetitive_text = "la " * 400
    rows = [(1, text), (1, text), (2, text), (2, text), (2, "other"), (None, text)]
    rows += [(3, None), (4, "")]
    rows += [
        (5, long_text),
        (6, f"  {long_text}\n"),
        (7, repetitive_text),
        (8, repetitive_text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "passages", "text_hash", "value"
    )
    cleaned_df = remove_repeated_passages(docs_df).select(
        "doc_id", "kept_text", "text_hash"
    )
    expected = [
        text,
        text,
        "",
        "",
        "other",
        text,
        None,
        "",
        long_text,
        "  ",
        "la " * 50,
        "",
    ]
    assert to_multiset(cleaned_df) == to_multiset(
        (row[0], kept_text, "other") for row, kept_text in zip(rows, expected)
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
