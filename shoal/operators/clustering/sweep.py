"""Parameter sweeps for selecting the number of clusters, k."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.operators.clustering.bisecting import SplitTree
from shoal.operators.clustering.kmeans import SEED, fit_from_sketch, build_sketch
from shoal.operators.clustering.passes import NearestCentreAssigner, labels_column
from shoal.operators.clustering.quality import METRICS, compute_cluster_metrics
from shoal.operators.clustering.summaries import merge_summaries, summarize
from shoal.operators.clustering.ward import WardHierarchy

CLUSTER_COUNTS = range(8, 17)


@dataclass(frozen=True)
class Sweep:
    """Sweep result: points with a ``labels`` array holding one cluster id for each k in ``ks``."""

    points: DataFrame
    ks: list[int]

    def assignments(self) -> DataFrame:
        """Return one row per point and k, with ``track_id``, ``k`` and ``cluster_id``."""
        return self._per_count(self.points).select("track_id", "k", "cluster_id")

    def metrics(self) -> DataFrame:
        """Compute per-cluster metrics, plus their unweighted averages and the ``cost`` (squared error) per ``k``.

        Points are aggregated once by the full ``labels`` array, and those summaries are then merged for each k.
        """
        keys = ["k", "cluster_id"]
        summaries = merge_summaries(
            self._per_count(summarize(self.points, ["labels"])), keys
        )
        k_window = Window.partitionBy("k")
        return compute_cluster_metrics(summaries, keys).select(
            "*",
            *(
                F.avg(metric).over(k_window).alias(f"avg_{metric}")
                for metric in METRICS
            ),
            F.sum(F.expr("n_points * radius * radius")).over(k_window).alias("cost"),
        )

    def _per_count(self, df: DataFrame) -> DataFrame:
        counts = F.lit(self.ks).cast("array<int>")
        return df.select(
            "*", F.inline(F.arrays_zip(counts, "labels")).alias("k", "cluster_id")
        )


def run_hierarchy_sweep(
    points: DataFrame,
    hierarchy: WardHierarchy | SplitTree,
    ks: Sequence[int] = CLUSTER_COUNTS,
) -> Sweep:
    """Cut the hierarchy at each k, skipping values above its number of leaves."""
    ks = [k for k in ks if k <= hierarchy.n_leaves]
    leaf_labels = np.transpose([hierarchy.cut(k) for k in ks])
    return _build_sweep(
        points, ks, lambda matrix: leaf_labels[hierarchy.assign(matrix)]
    )


def run_kmeans_sweep(
    points: DataFrame, ks: Sequence[int] = CLUSTER_COUNTS, seed: int = SEED
) -> Sweep:
    """Fit K-Means for each k in shared passes over the data, skipping values above the number of distinct vectors."""
    sketch = build_sketch(points, max(ks), seed)
    ks = [k for k in ks if k <= len(sketch)]
    assigners = [
        NearestCentreAssigner(model.centres)
        for model in fit_from_sketch(points, sketch, ks, seed)
    ]
    return _build_sweep(
        points,
        ks,
        lambda matrix: np.column_stack(
            [assigner.assign(matrix) for assigner in assigners]
        ),
    )


def find_elbow(costs: Mapping[int, float]) -> int:
    """Return the k whose cost lies farthest below the straight line from the first cost to the last."""
    ks = sorted(costs)
    line = np.interp(ks, [ks[0], ks[-1]], [costs[ks[0]], costs[ks[-1]]])
    return ks[int(np.argmax(line - [costs[k] for k in ks]))]


def _build_sweep(
    points: DataFrame, ks: list[int], assign: Callable[[np.ndarray], np.ndarray]
) -> Sweep:
    labels = labels_column(assign) if ks else F.array().cast("array<int>")
    return Sweep(points.withColumn("labels", labels), ks)
