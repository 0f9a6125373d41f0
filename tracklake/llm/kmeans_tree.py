"""A hierarchical k-means tree over vectors (Muja and Lowe, 2009), built level by level in Spark.

Leaves that remain oversized are split further by a k-means subtree, which a task builds over its local vectors.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.batches import with_computed_columns, as_lists, lists_to_matrix
from tracklake.operators.ordering import top_per_group
from tracklake.session import repartition_across_cores

ROOT = 0
_LLOYD_ITERATIONS = 10
# Bins are ranked by an optimistic estimate of their best score: this many standard deviations above the centroid's.
_RADIUS_WEIGHT = 2.0
# Components are clipped to this magnitude for clustering, so that their squares do not overflow a double.
_MAX_MAGNITUDE = 1e100


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids * centroids).sum(axis=1) / 2).argmax(
        axis=1
    )


class KMeansTree:
    """A k-means tree stored in breadth-first order, with a parent index, centroid and cluster radius per node."""

    def __init__(self, parents: np.ndarray, centroids: np.ndarray, radii: np.ndarray):
        self.parents = parents
        self.centres = centroids
        self.radii = radii
        self._first_child = np.searchsorted(parents, np.arange(len(parents) + 1))
        self.is_leaf = np.diff(self._first_child) == 0
        subtree_radii = np.where(self.is_leaf, radii, 0.0)
        parent_distances = np.linalg.norm(centroids - centroids[parents], axis=1)
        for node in range(len(parents) - 1, ROOT, -1):
            subtree_radii[parents[node]] = max(
                subtree_radii[parents[node]],
                subtree_radii[node] + parent_distances[node],
            )
        self._bonus = _RADIUS_WEIGHT * subtree_radii / np.sqrt(centroids.shape[1])

    def to_bytes(self) -> bytes:
        return (
            np.column_stack([self.parents, self.radii, self.centres])
            .astype("<f8")
            .tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes, dimension: int) -> KMeansTree:
        nodes = np.frombuffer(data, "<f8").reshape(-1, dimension + 2)
        return cls(nodes[:, 0].astype(np.int64), nodes[:, 2:], nodes[:, 1])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf, found by descending to the nearest child at every level."""
        vectors, nodes = vectors.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE), np.full(
            len(vectors), ROOT
        )
        while len(internal_nodes := np.unique(nodes[~self.is_leaf[nodes]])):
            for node in internal_nodes:
                rows, (start, end) = (
                    np.flatnonzero(nodes == node),
                    self._first_child[node : node + 2],
                )
                nodes[rows] = start + _nearest_centroids(
                    vectors[rows], self.centres[start:end]
                )
        return nodes

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a heap of unexplored branches ranked by estimated inner product."""
        direction = query / np.abs(query).max()
        direction /= np.linalg.norm(direction)
        heap = [(0.0, ROOT)]
        while heap:
            _, node = heapq.heappop(heap)
            if self.is_leaf[node]:
                yield node
                continue
            start, end = self._first_child[node : node + 2].tolist()
            scores = self.centres[start:end] @ direction + self._bonus[start:end]
            for entry in zip((-scores).tolist(), range(start, end)):
                heapq.heappush(heap, entry)

    def best_bins(
        self,
        query: np.ndarray,
        num_probes: int,
        leaf_row_counts: np.ndarray,
        min_rows: int,
    ) -> np.ndarray:
        """Return the first ``num_probes`` leaves in best-bin-first order, plus more until they cover ``min_rows`` vectors."""
        leaves, row_count = [], 0
        for leaf in self.best_bins_first(query):
            leaves.append(leaf)
            row_count += leaf_row_counts[leaf]
            if len(leaves) >= num_probes and row_count >= min_rows:
                break
        return np.array(leaves)


def with_leaves(vectors: DataFrame, tree: KMeansTree) -> DataFrame:
    return with_computed_columns(
        vectors,
        F.col("vector"),
        lambda batch: [tree.leaves_of(lists_to_matrix(batch))],
        "leaf long",
    )


def build_tree(
    vectors: DataFrame,
    dimension: int,
    branching_factor: int,
    leaf_size: int,
    sample_size: int,
    max_nodes: int,
) -> KMeansTree:
    """Build a tree over the ``vector`` column, splitting leaves above ``leaf_size`` until none remain or the tree is full.

    Each split runs k-means in its own task, on a hash-based sample of at most ``sample_size`` of the leaf's vectors.
    """

    def split_leaf(sample: pa.Table) -> pa.Table:
        points = lists_to_matrix(sample.sort_by("place")["vector"]).clip(
            -_MAX_MAGNITUDE, _MAX_MAGNITUDE
        )
        centroids, radii = _kmeans(
            points, min(branching_factor, -(-len(points) // leaf_size))
        )
        children = {
            "parent": sample["leaf"][: len(radii)],
            "child": np.arange(len(radii)),
            "radius": radii,
        }
        return pa.table(children | {"centre": as_lists(centroids)})[
            : len(radii) if len(radii) > 1 else 0
        ]

    tree = KMeansTree(np.array([-1]), np.zeros((1, dimension)), np.zeros(1))
    level_start = ROOT
    for level in count():
        num_nodes = len(tree.parents)
        is_splittable = F.col("leaf").between(
            level_start, level_start + (max_nodes - num_nodes) // branching_factor - 1
        )
        candidates = (
            with_leaves(vectors, tree)
            .filter(is_splittable)
            .withColumn("draw", F.xxhash64("vector", F.lit(level)))
        )
        samples = repartition_across_cores(
            top_per_group(candidates, ["leaf"], ["draw"], sample_size), "leaf"
        ).groupBy("leaf")
        children = samples.applyInArrow(
            split_leaf, "parent long, child long, radius double, centre array<double>"
        ).toArrow()
        if not len(children):
            return tree
        children = children.sort_by([("parent", "ascending"), ("child", "ascending")])
        parents = np.concatenate([tree.parents, children["parent"].to_numpy()])
        centroids = np.concatenate([tree.centres, lists_to_matrix(children["centre"])])
        tree = KMeansTree(
            parents, centroids, np.append(tree.radii, children["radius"].to_numpy())
        )
        level_start = num_nodes


def build_subtree(
    vectors: np.ndarray, branching_factor: int, leaf_size: int
) -> KMeansTree:
    """Build an in-memory tree over randomly ordered ``vectors``, until no splittable leaf exceeds ``leaf_size``."""
    points = vectors.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE)
    nodes = [(-1, np.zeros(points.shape[1]), 0.0)]
    queue = deque([(ROOT, points)])
    while queue:
        node, node_points = queue.popleft()
        if len(node_points) <= leaf_size:
            continue
        centroids, radii = _kmeans(
            node_points, min(branching_factor, -(-len(node_points) // leaf_size))
        )
        labels = _nearest_centroids(node_points, centroids)
        if len(children := np.unique(labels)) > 1:
            for child in children:
                queue.append((len(nodes), node_points[labels == child]))
                nodes.append((node, centroids[child], radii[child]))
    return KMeansTree(*map(np.array, zip(*nodes)))


def _kmeans(points: np.ndarray, max_clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids and RMS radii of up to ``max_clusters`` clusters. ``points`` must be in random order."""
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:max_clusters]
    ]
    for _ in range(_LLOYD_ITERATIONS):
        _, labels, sizes = np.unique(
            _nearest_centroids(points, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = (labels == np.arange(len(sizes))[:, None]) @ points / sizes[:, None]
    return centroids, np.sqrt(
        np.bincount(labels, ((points - centroids[labels]) ** 2).sum(axis=1)) / sizes
    )
