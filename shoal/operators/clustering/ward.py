"""Scalable Ward hierarchical clustering.

Exact Ward clustering compares all pairs of points. Here Spark first aggregates the points into a bounded number of
micro-clusters, and merging starts from those. Only the early, low-cost merges are approximated, and the result is
exact when the number of distinct vectors is below that bound.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shoal.operators.clustering.kmeans import SEED
from shoal.operators.clustering.merging import WardMerge, compute_ward_merges
from shoal.operators.clustering.passes import (
    NearestCentreAssigner,
    build_micro_clusters,
)
from shoal.operators.frames import create_small_df

log = logging.getLogger(__name__)

WARD_LEAVES = 1024


@dataclass(frozen=True)
class WardHierarchy:
    """A Ward dendrogram: a nearest-pivot assigner that maps points to leaves, and the sequence of merges."""

    leaves: NearestCentreAssigner
    merges: list[WardMerge]

    @property
    def n_leaves(self) -> int:
        """The number of leaves, which is the maximum number of clusters a cut can produce."""
        return len(self.leaves.centres)

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        return self.leaves.assign(points)

    def cut(self, k: int) -> np.ndarray:
        """Cut the hierarchy into ``k`` clusters and return each leaf's label, from 0 to ``k`` - 1."""
        roots = np.arange(self.n_leaves)
        for merge in reversed(self.merges[: self.n_leaves - k]):
            roots[merge.right] = roots[merge.left]
        return np.unique(roots, return_inverse=True)[1]


def fit_ward(
    points: DataFrame, seed: int = SEED, max_leaves: int = WARD_LEAVES
) -> WardHierarchy:
    """Build a hierarchy of at most ``max_leaves`` leaves in at most three passes, and log whether it is exact."""
    if max_leaves < 2:
        raise ValueError(
            f"A hierarchy needs room for at least two leaves, not {max_leaves}"
        )
    sketch = build_micro_clusters(points, seed, max_leaves // 2)
    mode = (
        "exact, on %d distinct vectors"
        if sketch.is_exact
        else "approximate, on %d micro-clusters"
    )
    log.info(f"Ward clustering of %d points is {mode}", sketch.sizes.sum(), len(sketch))
    return WardHierarchy(
        NearestCentreAssigner(sketch.pivots),
        compute_ward_merges(sketch.sizes, sketch.centroids),
    )


def build_merge_table(
    spark: SparkSession, merges: list[WardMerge], cluster_ids: Iterable[int]
) -> DataFrame:
    """Build a DataFrame with one row per merge, numbered from 1, mapping cluster indices to ``cluster_ids``."""
    cluster_ids = list(cluster_ids)
    return create_small_df(
        spark,
        "step int, left_id bigint, right_id bigint, cost double, n_points bigint",
        range(1, len(merges) + 1),
        [cluster_ids[merge.left] for merge in merges],
        [cluster_ids[merge.right] for merge in merges],
        [merge.cost for merge in merges],
        [merge.n_points for merge in merges],
    )
