"""Tests for repeated substring removal against brute-force substring counting."""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.llm.repeats import remove_repeats
from lakeload.llm.run_length_index import RunLengthIndex
from lakeload.llm.words import raw_bytes
from tests.llm.support import (
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)
from tests.support import to_multiset


def brute_force_remove_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        is_removed = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                is_removed[i : i + min_length] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(text)), is_removed.item)
            if is_duplicate
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], kept_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00", max_size=14), min_size=1, max_size=5))
def test_matching_statistics_return_longest_repeated_prefix_lengths(strings):
    index = RunLengthIndex.build(*raw_bytes(pa.array(strings)))
    suffixes = [string[i:] for string in strings for i in range(len(string) + 1)]
    counts = Counter(
        suffix[:end] for suffix in suffixes for end in range(1, len(suffix) + 1)
    )
    expected = [
        sum(counts[suffix[:end]] > 1 for end in range(1, len(suffix) + 1))
        for suffix in suffixes
    ]
    assert index.matching_statistics().tolist() == expected
    assert index.lengths.sum() == len(suffixes)


def test_duplicate_texts_add_few_runs_to_index():
    single_index, duplicated_index = (
        RunLengthIndex.build(*raw_bytes(pa.array([prose(1, 200)] * n))) for n in (1, 50)
    )
    assert len(duplicated_index.symbols) < len(single_index.symbols) + 2 * 50


@pytest.mark.parametrize(
    ("size", "shard_bytes"), [(200, 1 << 18), (200, 1500), (24, 200), (1, 1)]
)
def test_remove_repeats_matches_brute_force(spark, size, shard_bytes):
    base_text = prose(1, 300)
    shared_text = prose(2, 60)
    long_text = prose(3, 40_000)
    digits = "".join(map(str, range(100, 200)))
    texts = [
        *(replace_random_words(base_text, seed % 6, seed) for seed in range(8)),
        *(
            f"{prose(seed, seed % 50)} {shared_text} {prose(-seed, 40)}"
            for seed in range(100, 140)
        ),
        *[
            long_text,
            long_text[7000:7400],
            f"<{digits[:200]}>",
            f"[{digits[:200]}]",
            *[digits[-199:]] * 2,
        ],
        *[
            "z" * 201,
            "y" * 200,
            "xw" * 3000,
            "q" * 150,
            "q" * 150,
            "é" + "語" * 70,
            "ũ" + "語" * 70,
        ],
        *[None, ""],
    ]
    duplicate_text = prose(4, 90)
    rows = [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, prose(5, 90)),
        (None, base_text),
    ]
    cleaned_df = remove_repeats(documents(spark, rows), size, shard_bytes)
    assert to_multiset(cleaned_df.select("doc_id", "spans", "kept")) == to_multiset(
        brute_force_remove_repeats(rows, size)
    )


def test_overwrites_output_columns_and_preserves_others(spark):
    docs_df = with_clashing_columns(
        documents(spark, ["a"]), "spans", "kept", "text_id", "data"
    )
    row = remove_repeats(docs_df).first()
    assert (row.spans, row.kept, row.text_id, row["a.b"]) == (
        [],
        b"a",
        "other",
        "other",
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
