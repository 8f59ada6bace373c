"""Full passes over the data, shared by K-Means, bisecting K-Means and Ward clustering.

Each pass sends a small model to the tasks and collects aggregates whose size depends only on the model. Points are
never shuffled. Sampling is based on hashes of the vectors, so results do not depend on the file layout.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.kernels import (
    as_matrix,
    nearest_euclidean,
    squared_distances,
    sum_by_label,
)
from shoal.functions.numbers import hashed_uniform

PIVOTS_PER_DRAW = 256


class ClusterAssigner(Protocol):
    """Interface for assigning points to clusters, with one centre per cluster."""

    centres: np.ndarray

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return each point's cluster as an index into ``centres``."""


@dataclass(frozen=True)
class NearestCentreAssigner:
    """Assigns each point to the nearest centre by Euclidean distance."""

    centres: np.ndarray

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centre, breaking ties by lowest index."""
        return nearest_euclidean(points, self.centres)[0]


@dataclass(frozen=True)
class ClusterStats:
    """Cluster statistics from one pass. The mean of an empty cluster defaults to its centre."""

    sizes: np.ndarray
    means: np.ndarray
    error: float
    """The sum of squared distances from all points to their centres."""
    drift: float
    """The squared centre-to-mean distance divided by the cluster's mean squared error, averaged over points."""


@dataclass(frozen=True)
class MicroClusters:
    """A bounded-size sketch of the data that aggregates points by their nearest pivot."""

    pivots: np.ndarray
    sizes: np.ndarray
    centroids: np.ndarray
    is_exact: bool
    """Whether every distinct vector is a pivot, making the sketch lossless."""

    def __len__(self) -> int:
        return len(self.sizes)

    def only(self, mask: np.ndarray) -> "MicroClusters":
        """Return the micro-clusters selected by ``mask``."""
        return MicroClusters(
            self.pivots[mask], self.sizes[mask], self.centroids[mask], self.is_exact
        )


def label_column(assign: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Return a column of cluster labels computed by applying ``assign`` to ``features``."""

    @F.arrow_udf("int")
    def cluster_label(features: pa.Array) -> pa.Array:
        return pa.array(assign(as_matrix(features)), pa.int32())

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return cluster_label.asNondeterministic()("features")


def labels_column(assign: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Return an array column with one label per clustering, computed by applying ``assign`` to ``features``."""

    @F.arrow_udf("array<int>")
    def cluster_labels(features: pa.Array) -> pa.Array:
        return _to_list_array(assign(as_matrix(features)).astype(np.int32))

    return cluster_labels.asNondeterministic()("features")


def compute_cluster_stats(
    points: DataFrame, assigners: Sequence[ClusterAssigner]
) -> list[ClusterStats]:
    """Compute cluster statistics for each assigner in a single pass over the points."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (as_matrix(batch["features"]) for batch in batches)
        totals = sum(
            np.vstack(
                [_compute_offset_sums(matrix, assigner) for assigner in assigners]
            )
            for matrix in matrices
        )
        values = np.ravel(totals).astype(float)
        yield pa.record_batch([np.arange(len(values)), values], names=["slot", "value"])

    partial_sums = points.select("features").mapInArrow(
        compute_partial_sums, "slot bigint, value double"
    )
    slots, values = partial_sums.groupBy("slot").sum("value").toArrow().columns
    end_rows = np.cumsum([len(assigner.centres) for assigner in assigners])
    totals = np.zeros((end_rows[-1], assigners[0].centres.shape[1] + 2))
    totals.flat[slots.to_numpy()] = values.to_numpy()
    return [
        _sums_to_stats(sums, assigner.centres)
        for sums, assigner in zip(np.split(totals, end_rows[:-1]), assigners)
    ]


def build_micro_clusters(
    points: DataFrame, seed: int, pivots_per_draw: int = PIVOTS_PER_DRAW
) -> MicroClusters:
    """Build a micro-cluster sketch in at most three passes, similar to K-Means|| (Bahmani et al., 2012).

    The first sample of pivots is uniform and covers dense regions. The second is weighted by squared distance from
    the first sample, so it finds small, distant groups.
    """
    pivots, counts = _sample_pivots(points, pivots_per_draw, seed, None)
    if len(pivots) < pivots_per_draw:
        return MicroClusters(pivots, counts, pivots, is_exact=True)
    distant_pivots, distant_counts = _sample_pivots(
        points, pivots_per_draw, seed, pivots
    )
    pivots = np.vstack([pivots, distant_pivots.reshape(-1, pivots.shape[1])])
    if len(distant_pivots) < pivots_per_draw:
        return MicroClusters(
            pivots, np.concatenate([counts, distant_counts]), pivots, is_exact=True
        )
    [stats] = compute_cluster_stats(points, [NearestCentreAssigner(pivots)])
    return MicroClusters(pivots, stats.sizes, stats.means, is_exact=False).only(
        stats.sizes > 0
    )


def _compute_offset_sums(points: np.ndarray, assigner: ClusterAssigner) -> np.ndarray:
    """Return each cluster's point count, squared error and sum of offsets from its centre."""
    labels = assigner.assign(points)
    offsets = points - assigner.centres[labels]
    terms = np.column_stack(
        [np.ones(len(points)), squared_distances(offsets, 0), offsets]
    )
    return sum_by_label(terms, labels, len(assigner.centres))


def _sums_to_stats(sums: np.ndarray, centres: np.ndarray) -> ClusterStats:
    sizes, errors = sums[:, 0], sums[:, 1]
    shifts = sums[:, 2:] / np.maximum(sizes, 1)[:, None]
    drifts = sizes * squared_distances(shifts, 0) / np.where(errors > 0, errors, 1)
    return ClusterStats(
        sizes.astype(np.int64),
        centres + shifts,
        errors.sum(),
        float(drifts @ sizes / max(sizes.sum(), 1)),
    )


def _sample_pivots(
    points: DataFrame, n: int, seed: int, existing_pivots: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``n`` distinct vectors and count the occurrences of each.

    Each vector gets an exponentially distributed sampling key (``ticket``), divided by its squared distance to the
    nearest of ``existing_pivots`` if given, and the ``n`` smallest keys are selected. A key in the global bottom ``n``
    is also in the bottom ``n`` of every partition that contains it, so each task emits at most ``n`` rows.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoir = None
        for batch in batches:
            vectors = as_matrix(batch["features"])
            keys = batch["ticket"].to_numpy()
            if existing_pivots is not None:
                sq_distances = nearest_euclidean(vectors, existing_pivots)[1]
                vectors = vectors[sq_distances > 0]
                keys = keys[sq_distances > 0] / sq_distances[sq_distances > 0]
            entries = keys, vectors, np.ones(len(keys))
            keys, vectors, counts = (
                entries
                if reservoir is None
                else map(np.concatenate, zip(reservoir, entries))
            )
            keys, first_indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            reservoir = (
                keys[:n],
                vectors[first_indices[:n]],
                np.bincount(inverse, counts)[:n],
            )
        if reservoir is not None and len(reservoir[0]):
            yield pa.record_batch(
                [reservoir[0], _to_list_array(reservoir[1]), reservoir[2]],
                names=["ticket", "features", "copies"],
            )

    uniform = hashed_uniform(
        "features", seed, "dense pivots" if existing_pivots is None else "remote pivots"
    )
    sampled = (
        points.select("features", (-F.log(uniform)).alias("ticket"))
        .mapInArrow(
            sample_partition, "ticket double, features array<double>, copies double"
        )
        .groupBy("ticket", "features")
        .agg(F.sum("copies").alias("copies"))
        .orderBy("ticket", "features")
        .limit(n)
        .toArrow()
    )
    vectors = (
        as_matrix(sampled["features"].combine_chunks())
        if sampled.num_rows
        else np.empty((0, 0))
    )
    return vectors, sampled["copies"].to_numpy().astype(np.int64)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
