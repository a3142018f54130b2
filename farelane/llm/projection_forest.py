"""A forest of random-projection trees, searched with a single priority queue.

Each node splits its vectors at the median of their projections onto a random direction. Search is best-first across
all trees: it always expands the node whose region is closest to the query.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np

_CALIBRATION_QUERIES = 200


class ProjectionForest:
    """Complete binary trees in heap order: node 1 is the root, and node i has children 2i and 2i + 1."""

    def __init__(self, sample: np.ndarray, n_trees: int, leaf_rows: int, seed: int):
        self.n_trees = n_trees
        self.width = sample.shape[1]
        self._depth = int(math.log2(max(len(sample) / leaf_rows, 1)))
        self._n_leaves = 1 << self._depth
        self._normals = np.zeros((n_trees, self._n_leaves, self.width))
        self._cuts = np.zeros((n_trees, self._n_leaves))
        rng = np.random.default_rng(seed)
        for tree in range(n_trees):
            self._grow(tree, 1, sample, rng)
        self._sizes = np.bincount(
            self.leaves_of(sample).ravel(), minlength=n_trees * self._n_leaves
        ).tolist()

    def _grow(
        self, tree: int, node: int, vectors: np.ndarray, rng: np.random.Generator
    ) -> None:
        if node >= self._n_leaves or not len(vectors):
            return
        # A random linear combination of the node's centred vectors favours high-variance directions.
        normal = rng.standard_normal(len(vectors)) @ (vectors - vectors.mean(axis=0))
        normal /= np.linalg.norm(normal) or 1
        projections = vectors @ normal
        self._normals[tree, node], self._cuts[tree, node] = normal, np.median(
            projections
        )
        is_above = projections > self._cuts[tree, node]
        self._grow(tree, 2 * node, vectors[~is_above], rng)
        self._grow(tree, 2 * node + 1, vectors[is_above], rng)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf in each tree. Leaf ids are unique across the forest."""
        nodes = np.ones((self.n_trees, len(vectors)), np.int64)
        for normals, thresholds, node in zip(
            self._normals, self._cuts, nodes, strict=True
        ):
            for _ in range(self._depth):
                node[:] = 2 * node + (
                    np.einsum("ij,ij->i", vectors, normals[node]) > thresholds[node]
                )
        return nodes.T + (np.arange(self.n_trees) - 1) * self._n_leaves

    def leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by the sum of squared distances from the query to the hyperplanes it must cross."""
        queue = [(0.0, tree, 1) for tree in range(self.n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            normals = self._normals[tree]
            thresholds = self._cuts[tree]
            while node < self._n_leaves:
                margin = float(normals[node] @ query - thresholds[node])
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * self._n_leaves

    def leaves_to_search(self, query: np.ndarray, n_leaves: int, k: int) -> list[int]:
        """Return the top ``n_leaves`` leaves, plus any needed to guarantee ``k`` vectors other than the query."""
        leaves, n_entries = [], 0
        for leaf in self.leaves_by_promise(query):
            leaves.append(leaf)
            n_entries += self._sizes[leaf]
            if len(leaves) >= n_leaves and n_entries > k * self.n_trees:
                break
        return leaves

    def leaves_needed(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Estimate how many leaves to probe to reach ``recall``, measured against brute-force search on the sample."""
        leaves, probe_counts = self.leaves_of(sample), [1]
        sq_norms = np.einsum("ij,ij->i", sample, sample)
        for query in sample[:: math.ceil(len(sample) / _CALIBRATION_QUERIES)]:
            nearest = np.argsort(sq_norms - 2 * (sample @ query))[1 : k + 1]
            missing = [set(row) for row in leaves[nearest].tolist()]
            for n_probes, leaf in enumerate(self.leaves_by_promise(query), 1):
                probe_counts += [n_probes for leaf_set in missing if leaf in leaf_set]
                if not (
                    missing := [
                        leaf_set for leaf_set in missing if leaf not in leaf_set
                    ]
                ):
                    break
        return int(np.quantile(probe_counts, recall, method="higher"))
