"""Bisecting K-Means: top-down clustering by repeated binary splits."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shoal.functions.kernels import nearest_euclidean, squared_distances, sum_by_label
from shoal.operators.clustering.kmeans import (
    N_CLUSTERS,
    SEED,
    CONVERGENCE_TOLERANCE,
    iter_passes,
    build_sketch,
    weighted_kmeans,
)
from shoal.operators.clustering.passes import MicroClusters, compute_cluster_stats

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitTree:
    """Split ``i`` divides cluster ``parents[i]`` between the two centres in ``poles[i]``; the second is cluster i + 1."""

    parents: list[int]
    poles: list[np.ndarray]
    centres: np.ndarray

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cluster label of each point."""
        labels = np.zeros(len(points), dtype=np.int64)
        for child, (parent, split_centres) in enumerate(
            zip(self.parents, self.poles), start=1
        ):
            member_rows = np.flatnonzero(labels == parent)
            labels[
                member_rows[
                    nearest_euclidean(points[member_rows], split_centres)[0] == 1
                ]
            ] = child
        return labels

    @property
    def n_leaves(self) -> int:
        """The number of clusters after all splits."""
        return len(self.centres)

    def cut(self, k: int) -> np.ndarray:
        """Cut the tree at ``k`` clusters and return each leaf's ancestor at that level."""
        ancestors = np.arange(self.n_leaves)
        for child in range(k, self.n_leaves):
            ancestors[child] = ancestors[self.parents[child - 1]]
        return ancestors

    @classmethod
    def through(
        cls, parents: list[int], sizes: np.ndarray, means: np.ndarray
    ) -> "SplitTree":
        """Build a tree from leaf sizes and means, using the means of each split's two subtrees as its centres."""
        sizes = sizes.astype(float)
        pooled_means = means.copy()
        split_centres = []
        for child in range(len(parents), 0, -1):
            pair = [parents[child - 1], child]
            split_centres.append(pooled_means[pair])
            pooled_means[pair[0]], sizes[pair[0]] = (
                np.average(pooled_means[pair], 0, sizes[pair]),
                sizes[pair].sum(),
            )
        return cls(parents, split_centres[::-1], means)


def fit_bisecting(
    points: DataFrame,
    k: int = N_CLUSTERS,
    seed: int = SEED,
    max_passes: int | None = None,
) -> SplitTree:
    """Split the points into ``k`` clusters, or one per distinct vector if there are fewer.

    Splits are planned on micro-clusters, always bisecting the cluster with the largest squared error. Each full pass
    then updates the centres of all splits at once, instead of converging one split at a time. Passes run until
    convergence; stopping early for any reason, such as reaching ``max_passes``, logs a warning.
    """
    sketch = build_sketch(points, k, seed)
    if not len(sketch):
        return SplitTree([], [], sketch.centroids)
    tree = candidate = _plan_splits(sketch, k, seed)
    if sketch.is_exact:
        return tree
    seen = set()
    for _ in iter_passes(max_passes):
        [stats] = compute_cluster_stats(points, [candidate])
        if not stats.sizes.all() or (
            stats.sizes.tobytes() in seen and stats.drift > CONVERGENCE_TOLERANCE
        ):
            log.warning(
                "The splits cannot settle: moving them empties a cluster or repeats an earlier pass"
            )
            break
        seen.add(stats.sizes.tobytes())
        tree, candidate = candidate, SplitTree.through(
            tree.parents, stats.sizes, stats.means
        )
        if stats.drift <= CONVERGENCE_TOLERANCE:
            break
    return tree


def _plan_splits(sketch: MicroClusters, k: int, seed: int) -> SplitTree:
    vectors, weights = sketch.centroids, sketch.sizes
    labels = np.zeros(len(vectors), dtype=np.int64)
    parents = []
    while True:
        sizes = np.bincount(labels, weights)
        means = (
            sum_by_label(vectors * weights[:, None], labels, len(sizes))
            / sizes[:, None]
        )
        if len(sizes) >= min(k, len(vectors)):
            return SplitTree.through(parents, sizes, means)
        errors = np.bincount(
            labels, weights * squared_distances(vectors, means[labels])
        )
        parents.append(int(np.where(np.bincount(labels) > 1, errors, -1).argmax()))
        member_rows = np.flatnonzero(labels == parents[-1])
        split_centres = weighted_kmeans(
            vectors[member_rows], weights[member_rows], 2, seed
        )
        labels[
            member_rows[nearest_euclidean(vectors[member_rows], split_centres)[0] == 1]
        ] = len(parents)
