"""Tests for k-means tree nearest-neighbour search against a brute-force reference."""

import heapq
from collections import defaultdict
from math import inf, nan
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm import corpus, plain
from tests.llm.corpus import to_multiset, table
from tillworks.llm import kmeans_tree
from tillworks.llm.kmeans_tree import KMeansTree
from tillworks.llm.neighbours import TreeIndex, TreeSettings

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_TREE_SETTINGS = TreeSettings(
    branching=4, leaf_rows=16, sample_rows=500, shard_rows=100, block_queries=30
)


def search(spark, rows, queries, k: int, recall: float = 0.95):
    index = TreeIndex(
        corpus.with_conflicting_columns(
            table(spark, rows, EMBEDDING_SCHEMA), "leaf", "vector"
        ),
        SMALL_TREE_SETTINGS,
    )
    return index.search(table(spark, queries, EMBEDDING_SCHEMA), k, recall)


def make_clustered_vectors(num_vectors: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(5)
    centroids = rng.standard_normal((12, 16))
    return centroids[np.arange(num_vectors) % 12] + noise * rng.standard_normal(
        (num_vectors, 16)
    )


@pytest.mark.parametrize("noise", [0.3, 10.0])
def test_recall_on_clustered_and_unclustered_vectors_with_varying_norms(spark, noise):
    vectors = make_clustered_vectors(1200, noise) * np.linspace(0.5, 2, 1200)[:, None]
    rows = list(enumerate(vectors.tolist()))
    exact_scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in plain.brute_force_neighbours(
            rows, rows[::11], 10
        )
    }
    hits_by_query = defaultdict(list)
    for row in search(spark, rows, rows[::11], 10).orderBy("rank").collect():
        assert row.score == exact_scores.get((row.query_id, row.vec_id), row.score)
        hits_by_query[row.query_id].append((-row.score, row.vec_id))
    assert all(
        len(hits) == 10 and hits == sorted(hits) for hits in hits_by_query.values()
    )
    retrieved_pairs = {
        (query_id, vec_id)
        for query_id, hits in hits_by_query.items()
        for _, vec_id in hits
    }
    assert len(retrieved_pairs & set(exact_scores)) >= 0.9 * len(exact_scores)


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark):
    vectors = make_clustered_vectors(600, 1.0)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result = search(spark, rows, rows[::8], 5, recall=1)
    assert to_multiset(result) == to_multiset(
        plain.brute_force_neighbours(rows, rows[::8], 5)
    )


def test_top_ranked_leaves_contain_query_cluster():
    vectors = make_clustered_vectors(600, 0.05)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = KMeansTree(vectors, len(vectors), branching=4, leaf_rows=20, seed=0)
    leaves = tree.leaves_of(vectors)
    for cluster in range(12):
        ranked_leaves = list(tree.best_leaves(vectors[cluster]))
        cluster_leaves = set(leaves[cluster::12])
        assert sorted(ranked_leaves) == list(range(tree.leaves))
        assert cluster_leaves <= set(ranked_leaves[: tree.leaves // 4])


@pytest.mark.parametrize("branching", [2, 32])
@pytest.mark.parametrize(
    "vectors",
    [
        make_clustered_vectors(600, 0.3),
        make_clustered_vectors(600, 10.0),
        (make_clustered_vectors(600, 1.0) > 1) * 1.0,
        np.ones((9, 2)),
    ],
    ids=["clustered", "shapeless", "with ties", "all the same"],
)
def test_batch_routing_matches_single_query_leaf_order(vectors, branching):
    tree = KMeansTree(vectors, len(vectors), branching, leaf_rows=3, seed=0)
    queries = np.vstack([vectors[::7], 0 * vectors[0]])
    expected = [list(tree.best_leaves(query)) for query in queries]
    for num_probes in (1, tree.leaves):
        assert (
            list(map(list, tree.best_leaves_of_each(queries, num_probes))) == expected
        )


def test_uses_heap_traversal_only_when_probing_few_leaves(monkeypatch):
    vectors = make_clustered_vectors(600, 10.0)
    tree = KMeansTree(vectors, len(vectors), branching=4, leaf_rows=8, seed=0)
    monkeypatch.setattr(kmeans_tree, "heapq", heapq_spy := Mock(wraps=heapq))
    for num_probes, uses_heap in ((tree.leaves // 2, False), (1, True)):
        top_leaves = [
            next(ranked_leaves)
            for ranked_leaves in tree.best_leaves_of_each(vectors[:5], num_probes)
        ]
        assert len(top_leaves) == 5 and heapq_spy.heappop.called == uses_heap


def test_skips_invalid_rows_and_returns_all_valid_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 5.0]),
        (4, [3.0, 0.0]),
    ]
    invalid_rows = enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]], 10
    )
    rows = [*valid_rows[:-1], (4, [3.0]), *invalid_rows, (None, [9.0, 9.0])]
    assert to_multiset(search(spark, rows, rows, 20)) == to_multiset(
        plain.brute_force_neighbours(valid_rows, valid_rows, 20)
    )


@pytest.mark.parametrize("rows, queries", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows, queries):
    result = search(spark, [(1, [1.0])] * rows, [(1, [1.0])] * queries, 3)
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )
