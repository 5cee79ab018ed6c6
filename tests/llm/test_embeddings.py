"""Test embedding clustering and nearest neighbour search against brute-force cosine similarity."""

import numpy as np
import pytest

from lakeload.llm.cover_tree import CoverTree, level_radii, find_linked_nodes
from lakeload.llm.embedding_duplicates import cluster_embeddings
from lakeload.llm.permutation_index import (
    InvertedIndex,
    SearchConfig,
    nearest_neighbours,
)
from tests.llm.support import (
    cosine_matrix,
    embeddings,
    min_id_by_component,
    with_clashing_columns,
)
from tests.support import to_multiset

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
    [1.0] * 3,
]


def make_clustered_vectors(count, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, dimensions))[rng.integers(0, 9, count)]
    noise = rng.normal(size=centres.shape)
    return centres + noise * rng.choice([0, 0.02, 0.3, 2], (count, 1))


def build_cover_tree(vectors):
    return CoverTree.build(
        np.arange(len(vectors)), np.ones(len(vectors), np.int64), vectors, 0.9
    )


def test_cover_tree_satisfies_nesting_and_covering_invariants():
    tree = build_cover_tree(make_clustered_vectors(600, 8))
    for level, radius in enumerate(level_radii(0.9), start=1):
        assert set(tree.offsets[level - 1]) <= set(tree.offsets[level])
        assert tree.radii[level].max() <= radius


def test_tight_cluster_is_linked_or_pruned_as_one_node():
    cluster = 1 + np.random.default_rng(0).normal(0, 0.01, (500, 16))
    assert [
        len(a)
        for _, a, _ in find_linked_nodes(
            build_cover_tree(cluster), build_cover_tree(cluster), 0.9
        )
    ] == [1]
    assert not list(
        find_linked_nodes(build_cover_tree(cluster), build_cover_tree(-cluster), 0.9)
    )


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.995), (24, 0.9)])
def test_clusters_match_brute_force(spark, dimensions, threshold):
    vectors = make_clustered_vectors(500, dimensions)
    adjacency = cosine_matrix(vectors) >= threshold
    labels = min_id_by_component(
        range(500), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    clusters_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors)), threshold, 25, sample_rows=100
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, label, vec_id == label)
        for vec_id, label in labels.items()
    ]
    assert to_multiset(clusters_df) == to_multiset(expected)


def test_clustering_handles_edge_case_vectors_and_ids(spark):
    rows = [(vec_id, [1.0, 2.0]) for vec_id in (1, 1, None)] + [
        (2, [1e300, 2e300]),
        (3, [-1.0, 0.0]),
    ]
    vectors_df = embeddings(
        spark, rows + list(enumerate(INVALID_VECTORS * 2, start=10))
    )
    clusters_df = cluster_embeddings(
        with_clashing_columns(vectors_df, "digest", "n_links", "weight")
    )
    linked_rows = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert to_multiset(clusters_df) == to_multiset(
        linked_rows
        + [(vec_id, 0, vec_id, True) for vec_id in (3, None, *range(10, 24))]
    )


def test_inverted_index_computes_footrule_distance():
    permutations = np.random.default_rng(0).permuted(
        np.tile(np.arange(12), (40, 1)), axis=1
    )
    ranks = np.minimum(np.argsort(permutations), 5)
    distances = InvertedIndex(permutations[:, :5], 12).footrule(permutations[0, :5])
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


@pytest.mark.parametrize("crowd", [0, 2000])
def test_recall_is_at_least_90_percent_and_scores_are_exact(spark, crowd):
    vectors = np.random.default_rng(1).normal(size=(6000, 64))
    vectors[:crowd] = vectors[0] + 0.1 * vectors[:crowd]
    vectors_df = embeddings(spark, enumerate(vectors))
    neighbours = nearest_neighbours(
        vectors_df.filter("vec_id % 50 = 0"),
        vectors_df,
        5,
        SearchConfig(shard_rows=3000),
    )
    neighbours, similarities = neighbours.collect(), cosine_matrix(
        vectors
    ) - 3 * np.eye(6000)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 6000, 50)
        for vec_id in similarities[query_id].argsort()[-5:]
    }
    assert len(neighbours) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(expected)
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-14
        for row in neighbours
    )


def test_search_handles_edge_case_vectors_and_ids(spark):
    rows = [(vec_id, [3.0, 4.0]) for vec_id in (5, 4, 4, 3, None)] + [(2, [-4.0, 3.0])]
    vectors_df = embeddings(spark, rows + list(enumerate(INVALID_VECTORS, start=10)))
    vectors_df = with_clashing_columns(vectors_df, "score", "shard", "query_id")
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id > 4"), vectors_df, 5, SearchConfig(shard_rows=2)
    )
    assert to_multiset(neighbours_df) == to_multiset(
        [(5, 1, 3, 1.0), (5, 2, 4, 1.0), (5, 3, 2, 0.0)]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert cluster_embeddings(empty_df).collect() == []
    assert nearest_neighbours(empty_df, empty_df).collect() == []
