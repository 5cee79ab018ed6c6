"""Test MinHash near-duplicate clustering against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lakeload.llm import hamming_join
from lakeload.llm.minhash import MinHashConfig
from lakeload.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from lakeload.runtime.frames import create_local_df
from tests.llm.support import (
    documents,
    replace_random_words,
    prose,
    min_id_by_component,
    split,
    with_clashing_columns,
)
from tests.support import to_multiset

TRIGRAM_SIMILARITY = MinHashConfig(shingle_words=3, threshold=0.85)


def brute_force_clusters(texts, config):
    shingle_size = config.shingle_words
    threshold = Fraction(str(config.threshold))
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = min_id_by_component(range(len(shingle_sets)), edges)
    return to_multiset(
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    )


@pytest.mark.parametrize("radius", [0, 1, 8, 31, 37, 95])
def test_signatures_within_hamming_radius_always_share_a_bucket(radius):
    rng = np.random.default_rng(radius)
    signatures = rng.integers(0, 4096, (500, 96)).astype(np.uint16)
    mismatch_mask = rng.permuted(np.tile(np.arange(96) < radius, (500, 1)), axis=1)
    mismatch_mask[0] = np.diff(np.arange(97) * radius // 96)
    keys = [
        hamming_join.bucket_keys(batch, radius)
        for batch in (signatures, signatures + mismatch_mask)
    ]
    assert (keys[0] == keys[1]).any(axis=1).all()


def test_tiled_join_finds_exactly_the_pairs_within_hamming_radius(spark):
    signatures = np.random.default_rng(0).integers(0, 2, (90, 12)).astype(np.uint16)
    labels = [0 if doc_id % 2 else doc_id for doc_id in range(90)]
    rows = [
        (doc_id, signature.tobytes(), doc_id, labels[doc_id])
        for doc_id, signature in enumerate(signatures)
    ]
    members_df = create_local_df(
        spark, rows, "doc_id long, signature binary, block long, label long"
    )
    buckets_df = hamming_join.find_shared_buckets(members_df, 3).join(
        members_df.drop("signature"), "doc_id"
    )
    candidates_df = hamming_join.find_candidate_blocks(
        buckets_df, members_df, 3, side=2
    )
    close_pairs = np.argwhere(
        (signatures[:, None] != signatures).sum(axis=2) <= 3
    ).tolist()
    assert to_multiset(candidates_df) == to_multiset(
        (a, a, b) for a, b in close_pairs if labels[a] != labels[b]
    )


@pytest.mark.parametrize("similarity", [TRIGRAM_SIMILARITY, MinHashConfig()])
def test_clusters_match_brute_force(spark, similarity):
    base_text = prose(1, 120)
    shared_prefix = prose(2, 70)
    long_text = prose(3, 60_000)
    edit_chain = [prose(4, 150)]
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    texts = [
        replace_random_words(base_text, 7, 999),
        *(replace_random_words(base_text, 1 + seed % 5, seed) for seed in range(90)),
        *(f"{shared_prefix} {prose(seed, seed % 30)}" for seed in range(100, 160)),
        *edit_chain,
        *[
            long_text,
            replace_random_words(long_text, 200, 0),
            base_text.upper(),
            base_text.replace(" ", "\t\n"),
            base_text,
            base_text,
        ],
        *[
            None,
            None,
            "",
            " \n",
            "one",
            "ONE",
            "one two",
            "two one",
            "É",
            "é",
            "a " * 4,
            "a " * 5,
        ],
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), similarity, block_rows=8
    )
    assert to_multiset(clusters_df) == brute_force_clusters(texts, similarity)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(22)]
    texts = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    clusters_df = cluster_near_duplicates(documents(spark, texts), TRIGRAM_SIMILARITY)
    assert to_multiset(clusters_df) == to_multiset(
        [(0, 20, 0, True), (1, 17, 0, False), (2, 16, 2, True)]
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text, other_text = prose(1, 80), prose(2, 80)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, None),
        (5, other_text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "kept", "label", "signature"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "kept")) == to_multiset(
        (doc_id, "other") for doc_id in (1, None, 3, 4, 5)
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
