"""A hierarchical k-means tree over unit vectors, with best-bin-first traversal.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count
from math import ceil
from typing import Self

import numpy as np

_ITERATIONS = 10


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length. Zero vectors are unchanged."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


@dataclass(frozen=True)
class KMeansTree:
    """A tree node. ``centres`` holds the unit-length centroids of its ``children``, each a subtree or a leaf id.

    Leaf ids are assigned depth-first, so leaves with nearby ids hold similar vectors.
    """

    centres: np.ndarray
    children: list[Self | int]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, max_leaf_size: float) -> Self:
        """Recursively cluster unit vectors until each cluster has at most ``max_leaf_size`` or cannot be split."""
        leaf_ids, rng = count(), np.random.default_rng(0)

        def build_subtree(points: np.ndarray) -> Self:
            centres, labels = _fit_spherical_kmeans(
                points, min(branching, ceil(len(points) / max_leaf_size)), rng
            )
            clusters = (points[labels == label] for label in range(len(centres)))
            children = [
                (
                    build_subtree(cluster)
                    if max_leaf_size < len(cluster) < len(points)
                    else next(leaf_ids)
                )
                for cluster in clusters
            ]
            return cls(centres, children)

        return build_subtree(sample)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by following the nearest centroid at every level."""
        labels = (vectors @ self.centres.T).argmax(axis=1)
        leaf_ids = np.empty(len(vectors), np.int32)
        for label in np.unique(labels):
            child = self.children[label]
            mask = labels == label
            leaf_ids[mask] = (
                child if isinstance(child, int) else child.leaves_of(vectors[mask])
            )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield every leaf id with its centroid's similarity to ``query``, in best-bin-first order."""
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self)]
        while queue:
            neg_similarity, _, node = heappop(queue)
            if isinstance(node, int):
                yield node, -neg_similarity
                continue
            for similarity, child in zip(
                (node.centres @ query).tolist(), node.children
            ):
                heappush(queue, (-similarity, next(tiebreaker), child))


def _fit_spherical_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the centroids of the non-empty clusters and each point's cluster label."""
    centres = points[rng.choice(len(points), num_clusters, replace=False)]
    for iters_left in reversed(range(_ITERATIONS)):
        # Rounding makes near-identical centroids tie, so their points all go to the first and no leaf ends up empty.
        non_empty, labels = np.unique(
            (points @ centres.T).round(9).argmax(axis=1), return_inverse=True
        )
        centres = (
            l2_normalise((labels == np.arange(len(non_empty))[:, None]) @ points)
            if iters_left
            else centres[non_empty]
        )
    return centres, labels
