"""Hierarchical k-means tree with best-bin-first traversal for maximum inner product search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np

_LLOYD_STEPS = 12
# Heap traversal costs several times more per leaf than sorting, but sorting processes every leaf.
_MAX_WALKED_SHARE = 1 / 8


@dataclass(frozen=True)
class _Node:
    """An internal node. `centres` holds the centroid of each child, which is a node or a leaf id.

    `reach` holds the expected margin by which each child's best vector outscores its centroid, for
    a unit-norm query.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _kmeans_clusters(
    vectors: np.ndarray, count: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return up to `count` clusters using Lloyd's algorithm, or one if all vectors are equal."""
    distinct = np.unique(vectors, axis=0)
    centroids = rng.choice(distinct, min(count, len(distinct)), replace=False)
    for _ in range(_LLOYD_STEPS):
        labels = _nearest(vectors, centroids)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centroids = np.stack([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _flatten_tree(root: _Node) -> tuple[list[_Node], np.ndarray]:
    """Return the internal nodes and a matrix of branch ids with one leaf-to-root path per column.

    Branches are numbered by node, then by child. Shorter paths are padded at the front by repeating
    the leaf's branch id.
    """
    nodes, paths, stack, num_branches = [], {}, [(root, [])], 0
    while stack:
        node, path = stack.pop()
        if isinstance(node, int):
            paths[node] = path
            continue
        nodes.append(node)
        stack += [
            (child, [branch, *path])
            for branch, child in enumerate(node.children, num_branches)
        ]
        num_branches += len(node.children)
    depth = max(map(len, paths.values()))
    padded_paths = [
        path[:1] * (depth - len(path)) + path for _, path in sorted(paths.items())
    ]
    return nodes, np.column_stack(padded_paths)


class KMeansTree:
    """A k-means tree fitted on a sample drawn from `total_rows` vectors.

    Nodes are split until each leaf represents about `leaf_rows` vectors of the full dataset. The
    number of leaves never exceeds the sample size, which bounds the size of the tree.
    """

    def __init__(
        self,
        sample: np.ndarray,
        total_rows: int,
        branching: int,
        leaf_rows: int,
        seed: int,
    ):
        self.dimensions = sample.shape[1]
        self.leaves = 0
        rng = np.random.default_rng(seed)
        scale = total_rows / len(sample)

        def build_subtree(vectors: np.ndarray) -> _Node | int:
            k = min(
                branching, ceil(len(vectors) * scale / leaf_rows), len(vectors) // 2
            )
            if k > 1 and len(clusters := _kmeans_clusters(vectors, k, rng)) > 1:
                return build_node(clusters)
            self.leaves += 1
            return self.leaves - 1

        def build_node(clusters: list[np.ndarray]) -> _Node:
            centroids = np.stack([cluster.mean(axis=0) for cluster in clusters])
            reach = [
                sqrt(2 * log(len(cluster) * scale) * cluster.var(axis=0).mean())
                for cluster in clusters
            ]
            return _Node(
                centroids,
                np.array(reach),
                [build_subtree(cluster) for cluster in clusters],
            )

        self._root = build_node([sample])
        self._nodes, self._paths = _flatten_tree(self._root)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf_ids[rows] = node
            else:
                labels = _nearest(vectors[rows], node.centres)
                stack += [
                    (node.children[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
        return leaf_ids

    def best_leaves_of_each(
        self, queries: np.ndarray, num_probes: int
    ) -> Iterator[Iterator[int]]:
        """Return `best_leaves` for a small batch of queries, each probing about `num_probes` leaves."""
        if num_probes <= _MAX_WALKED_SHARE * self.leaves:
            return map(self.best_leaves, queries)
        norms = np.array([[np.linalg.norm(query)] for query in queries])
        column_vectors = queries[:, :, None]
        branch_scores = np.empty((len(queries), self._paths.max() + 1))
        end = 0
        for node in self._nodes:
            start, end = end, end + len(node.children)
            branch_scores[:, start:end] = (node.centres @ column_vectors)[
                ..., 0
            ] + norms * node.reach
        return map(self.best_leaves, queries, branch_scores)

    def best_leaves(
        self, query: np.ndarray, branch_scores: np.ndarray | None = None
    ) -> Iterator[int]:
        """Iterate over all leaves, always expanding the highest-scoring unexplored branch.

        Of any two leaves, the one with the higher minimum branch score below their lowest common
        ancestor comes first. Given all `branch_scores`, a sort can therefore replace the traversal,
        provided no scores are tied.
        """
        if branch_scores is not None and np.isfinite(branch_scores).all():
            distinct, ranks = np.unique(-branch_scores, return_inverse=True)
            if len(distinct) == len(branch_scores):
                # Downcast because NumPy sorts small integer types in linear time.
                ranks = ranks.astype(np.min_scalar_type(len(ranks)))
                return iter(
                    np.lexsort(np.maximum.accumulate(ranks[self._paths])).tolist()
                )
        return self._walk(query)

    def _walk(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield leaves in `best_leaves` order, breaking ties by insertion order."""
        norm = np.linalg.norm(query)
        heap, counter = [(0.0, 0, self._root)], 0
        while heap:
            node = heapq.heappop(heap)[2]
            if isinstance(node, int):
                yield node
                continue
            branch_scores = node.centres @ query + norm * node.reach
            for score, child in zip(branch_scores.tolist(), node.children):
                counter += 1
                heapq.heappush(heap, (-score, counter, child))
