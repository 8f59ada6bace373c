"""Euclidean K-Means: initialized on micro-clusters, then refined by Lloyd passes over all points.

``pyspark.ml``'s K-Means is not used because its result depends on the partitioning, it does not accept initial
centres, it needs separate passes for every k, and it fails on the tiny or empty inputs that BFR produces.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.kernels import nearest_euclidean, squared_distances, sum_by_label
from shoal.functions.numbers import euclidean_distance
from shoal.operators.clustering.passes import (
    PIVOTS_PER_DRAW,
    MicroClusters,
    NearestCentreAssigner,
    label_column,
    build_micro_clusters,
    compute_cluster_stats,
)
from shoal.operators.clustering.summaries import MAX_CELLS, Summaries
from shoal.operators.frames import collect_at_most, create_empty_df, create_small_df

log = logging.getLogger(__name__)

N_CLUSTERS = 11
SEED = 42
# A fit has converged once the centres are within about 2% of a cluster radius of their means.
CONVERGENCE_TOLERANCE = 4e-4
RESTARTS = 5

_MODEL_SCHEMA = "cluster_id int, n_points bigint, centre array<double>"


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centres, indexed from 0, and the number of training points assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray

    def label(self) -> Column:
        """Return a column with the index of the centre nearest to ``features``, or null if there are no centres."""
        return (
            label_column(NearestCentreAssigner(self.centres).assign)
            if len(self.centres)
            else F.lit(None).cast("int")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to Parquet with one row per centre."""
        columns = range(len(self.sizes)), self.sizes, self.centres.tolist()
        create_small_df(spark, _MODEL_SCHEMA, *columns).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KMeansModel":
        """Read a saved model."""
        model_df = spark.read.schema(_MODEL_SCHEMA).parquet(path)
        rows = collect_at_most(model_df, MAX_CELLS, "centres").sort_by("cluster_id")
        return cls(np.array(rows["centre"].to_pylist()), rows["n_points"].to_numpy())


def build_sketch(points: DataFrame, k: int, seed: int) -> MicroClusters:
    """Build a sketch with enough micro-clusters to initialize up to ``k`` centres."""
    return build_micro_clusters(points, seed, max(PIVOTS_PER_DRAW, 2 * k))


def fit_kmeans(
    points: DataFrame,
    k: int = N_CLUSTERS,
    seed: int = SEED,
    max_passes: int | None = None,
) -> KMeansModel:
    """Fit ``k`` centres, or one per distinct vector if there are fewer.

    ``points`` is scanned repeatedly until the centres converge. Logs a warning if ``max_passes`` is reached first.
    """
    return fit_from_sketch(
        points, build_sketch(points, k, seed), [k], seed, max_passes=max_passes
    )[0]


def iter_passes(max_passes: int | None) -> Iterator[int]:
    """Yield pass numbers, indefinitely if ``max_passes`` is None. Logs a warning if the iterator is exhausted."""
    if max_passes is not None and max_passes < 1:
        raise ValueError(f"A fit needs at least one pass, not {max_passes}")
    yield from count() if max_passes is None else range(max_passes)
    log.warning("The clusters have not settled after %d passes", max_passes)


def fit_from_sketch(
    points: DataFrame,
    sketch: MicroClusters,
    k_values: Sequence[int],
    seed: int,
    tolerance: float = CONVERGENCE_TOLERANCE,
    max_passes: int | None = None,
) -> list[KMeansModel]:
    """Fit one model per k in ``k_values`` using shared passes. Each runs until it converges or stops improving."""
    if not len(sketch):
        return [KMeansModel(sketch.centroids, sketch.sizes) for _ in k_values]
    active_centres = {
        k: weighted_kmeans(sketch.centroids, sketch.sizes, k, seed) for k in k_values
    }
    if sketch.is_exact or not k_values:
        return [
            KMeansModel(
                active_centres[k],
                _compute_cluster_sizes(
                    sketch.centroids, sketch.sizes, active_centres[k]
                ),
            )
            for k in k_values
        ]

    models = {}
    errors = dict.fromkeys(k_values, np.inf)
    for _ in iter_passes(max_passes):
        for k, stats in zip(
            list(active_centres),
            compute_cluster_stats(
                points,
                [NearestCentreAssigner(centres) for centres in active_centres.values()],
            ),
        ):
            models[k] = KMeansModel(active_centres.pop(k), stats.sizes)
            if stats.error < errors[k] and (
                stats.drift > tolerance or not stats.sizes.all()
            ):
                active_centres[k], errors[k] = (
                    _relocate_empty_centres(stats.means, stats.sizes, sketch.pivots),
                    stats.error,
                )
        if not active_centres:
            break
    return [models[k] for k in k_values]


def refine_clusters(points: DataFrame, initial: Summaries, n_passes: int) -> DataFrame:
    """Run up to ``n_passes`` of K-Means from the ``initial`` centroids, preserving their ids.

    Returns each point's ``cluster_id`` from the last pass and its ``distance`` to that centre after the final update.
    """
    spark = points.sparkSession
    if not len(initial):
        return create_empty_df(
            spark, "track_id bigint, cluster_id bigint, distance double"
        )
    prev_centres = new_centres = initial.centroids
    for _ in range(n_passes):
        prev_centres = new_centres
        new_centres = compute_cluster_stats(
            points, [NearestCentreAssigner(new_centres)]
        )[0].means
        if np.array_equal(prev_centres, new_centres):
            break
    schema = "label int, cluster_id bigint, centre array<double>"
    centres_df = create_small_df(
        spark, schema, range(len(initial)), initial.ids, new_centres.tolist()
    )
    labelled = points.withColumn(
        "label", label_column(NearestCentreAssigner(prev_centres).assign)
    )
    distance = euclidean_distance("features", "centre").alias("distance")
    return labelled.join(F.broadcast(centres_df), "label").select(
        "track_id", "cluster_id", distance
    )


def weighted_kmeans(
    vectors: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centres from several K-Means++ runs on a few hundred distinct, weighted vectors."""
    if k < 1:
        raise ValueError(f"There must be at least one cluster, not {k}")
    if len(vectors) <= k:
        return vectors
    rng = np.random.default_rng(seed)
    runs = [
        _run_lloyd(vectors, weights, _init_centres(vectors, weights, k, rng))
        for _ in range(RESTARTS)
    ]
    return min(
        runs, key=lambda centres: weights @ nearest_euclidean(vectors, centres)[1]
    )


def _init_centres(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy K-Means++: at each step, sample candidates by weighted squared distance and keep the lowest-cost one."""
    centre_rows = [rng.choice(len(vectors), p=weights / weights.sum())]
    sq_distances = squared_distances(vectors, vectors[centre_rows[0]])
    while len(centre_rows) < k and sq_distances.any():
        candidates = rng.choice(
            len(vectors),
            2 + int(np.log(k)),
            p=weights * sq_distances / (weights @ sq_distances),
        )
        candidate_sq_distances = np.minimum(
            sq_distances, squared_distances(vectors, vectors[candidates, None])
        )
        best = (candidate_sq_distances @ weights).argmin()
        centre_rows.append(candidates[best])
        sq_distances = candidate_sq_distances[best]
    return vectors[centre_rows]


def _run_lloyd(
    vectors: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until a label assignment repeats."""
    seen = set()
    while (labels := nearest_euclidean(vectors, centres)[0]).tobytes() not in seen:
        seen.add(labels.tobytes())
        sizes = np.bincount(labels, weights, len(centres))
        means = sum_by_label(
            vectors * (weights / sizes[labels])[:, None], labels, len(centres)
        )
        centres = _relocate_empty_centres(means, sizes, vectors)
    return centres


def _relocate_empty_centres(
    centres: np.ndarray, sizes: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Move each empty cluster's centre to the vector farthest from all centres in use."""
    centres, in_use = centres.copy(), sizes > 0
    for row in np.flatnonzero(~in_use):
        centres[row] = vectors[nearest_euclidean(vectors, centres[in_use])[1].argmax()]
        in_use[row] = True
    return centres


def _compute_cluster_sizes(
    vectors: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    return np.bincount(
        nearest_euclidean(vectors, centres)[0], weights, len(centres)
    ).astype(np.int64)
