"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2014)."""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered breadth-first from the root, 0. Leaves have no children.

    ``reach`` is the expected margin by which a node's best member outscores its centroid, for a
    unit-norm query. Adding it makes high-variance internal nodes and low-variance leaves comparable
    in a single priority queue.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split the sample's distinct vectors until no leaf has more than ``leaf_size``."""
        if not len(sample):
            return cls(np.zeros((1, sample.shape[1])), np.zeros(1), [range(0)])
        rng = np.random.default_rng(0)
        centroids, margins, children = [], [], []
        queue = deque([np.unique(sample, axis=0)])
        while queue:
            points = queue.popleft()
            centroids.append(points.mean(axis=0))
            margins.append(
                math.sqrt(points.var(axis=0).mean() * 2 * math.log(len(points)))
            )
            clusters = _fit_kmeans(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            clusters = clusters if len(clusters) > 1 else []
            first_child = len(centroids) + len(queue)
            children.append(range(first_child, first_child + len(clusters)))
            queue.extend(clusters)
        return cls(np.array(centroids), np.array(margins), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self.children[node]):
                nearest = children.start + _nearest_centroid(
                    vectors[rows], self.centres[children]
                )
                stack += [(child, rows[nearest == child]) for child in children]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, prioritised by estimated maximum inner product."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                rows = slice(children.start, children.stop)
                scores = self.centres[rows] @ query + query_norm * self.reach[rows]
                for entry in zip((-scores).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _fit_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Partition the points into at most ``k`` non-empty clusters using Lloyd's algorithm."""
    centroids, clusters = rng.choice(points, k, replace=False), [points]
    for _ in range(_LLOYD_STEPS if k > 1 else 0):
        assignments = _nearest_centroid(points, centroids)
        clusters = [
            points[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
