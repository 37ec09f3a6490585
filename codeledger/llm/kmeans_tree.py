"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LLOYD_STEPS = 12


class KMeansTree(NamedTuple):
    """Arrays indexed by node ID, with the root at 0. A node's children have consecutive IDs."""

    centroids: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    # Leaf IDs are assigned depth-first to preserve spatial locality. Internal nodes have -1.
    leaf: np.ndarray

    @property
    def n_leaves(self) -> int:
        return int(self.leaf.max()) + 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if self.leaf[node] >= 0:
                leaves[indices] = self.leaf[node]
                continue
            children = self._children(node)
            nearest = _nearest_centroids(vectors[indices], self.centroids[children])
            stack += [(children[i], indices[nearest == i]) for i in np.unique(nearest)]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, always expanding the queued node with the nearest centroid."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if self.leaf[node] >= 0:
                yield int(self.leaf[node])
                continue
            children = self._children(node)
            distances = np.square(self.centroids[children] - query).sum(axis=1)
            for entry in zip(distances.tolist(), children):
                heapq.heappush(heap, entry)

    def _children(self, node: int) -> range:
        return range(
            self.first_child[node], self.first_child[node] + self.n_children[node]
        )


def fit_tree(
    sample: np.ndarray, leaf_rows: int, branching: int, seed: int = 0
) -> KMeansTree:
    """Split the sample until each leaf has at most ``leaf_rows`` rows or only identical rows."""
    rng = np.random.default_rng(seed)
    centroids = [np.zeros(sample.shape[1])]
    child_spans = {}
    leaves = {}
    stack = [(0, sample)]
    while stack:
        node, vectors = stack.pop()
        k = min(branching, -(-len(vectors) // leaf_rows))
        clusters = _fit_kmeans(vectors, k, rng) if k > 1 else []
        if len(clusters) < 2:
            leaves[node] = len(leaves)
            continue
        child_spans[node] = len(centroids), len(clusters)
        stack += enumerate(clusters, len(centroids))
        centroids += [cluster.mean(axis=0) for cluster in clusters]
    nodes = range(len(centroids))
    first_child, n_children = np.array(
        [child_spans.get(node, (0, 0)) for node in nodes]
    ).T
    leaf = np.array([leaves.get(node, -1) for node in nodes])
    return KMeansTree(np.array(centroids), first_child, n_children, leaf)


def _fit_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm from up to ``k`` distinct random vectors and return the clusters."""
    _, unique_indices = np.unique(
        vectors @ rng.normal(size=vectors.shape[1]), return_index=True
    )
    centroids = vectors[rng.permutation(unique_indices)[:k]]
    for _ in range(LLOYD_STEPS):
        nearest = _nearest_centroids(vectors, centroids)
        clusters = [vectors[nearest == i] for i in np.unique(nearest)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)
