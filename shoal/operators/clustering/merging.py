"""Cluster merging. These algorithms are sequential, so they run on the driver over bounded-size summaries."""

from typing import NamedTuple

import numpy as np

from shoal.operators.clustering.nearest import Distance
from shoal.operators.clustering.summaries import Summaries


class MergeResult(NamedTuple):
    """The summaries after merging, and a mapping from each original cluster id to its final id."""

    summaries: Summaries
    targets: dict[int, int]


class WardMerge(NamedTuple):
    """One step of a dendrogram: the cluster in row ``right`` is merged into the one in row ``left``."""

    left: int
    right: int
    cost: float
    n_points: int


def merge_close_clusters(
    summaries: Summaries, distance: Distance = Distance()
) -> MergeResult:
    """Greedily merge close clusters into the lower id, in id order, updating the target's summary after each merge."""
    merged = summaries[:]
    threshold = distance.limit(merged.centroids.shape[1])
    target_rows = np.arange(len(merged))
    is_active = np.ones(len(merged), dtype=bool)
    for row in range(len(merged)):
        candidates = row + 1 + np.flatnonzero(is_active[row + 1 :])
        while is_active[row] and len(candidates):
            distances = distance.between(
                merged.centroids[row],
                merged.variances[row],
                merged.centroids[candidates],
                merged.variances[candidates],
            )
            if not len(close_rows := candidates[distances < threshold]):
                break
            merged.absorb(row, merged, close_rows[0])
            target_rows[close_rows[0]], is_active[close_rows[0]] = row, False
            candidates = candidates[candidates > close_rows[0]]
    return MergeResult(
        merged[is_active],
        dict(zip(merged.ids.tolist(), merged.ids[target_rows].tolist())),
    )


def merge_side_clusters(
    main: Summaries, side: Summaries, distance: Distance = Distance()
) -> MergeResult:
    """Merge each side cluster, in id order, into the nearest main cluster at any distance, updating it immediately."""
    merged = main[:]
    targets = dict(zip(main.ids.tolist(), main.ids.tolist()))
    for row in range(len(side) if len(main) else 0):
        distances = distance.between(
            side.centroids[row], side.variances[row], merged.centroids, merged.variances
        )
        merged.absorb(distances.argmin(), side, row)
        targets[int(side.ids[row])] = int(main.ids[distances.argmin()])
    return MergeResult(merged, targets)


def compute_ward_merges(counts: np.ndarray, centroids: np.ndarray) -> list[WardMerge]:
    """Merge the pair that adds the least squared error until one cluster remains, breaking ties by lowest row index.

    Each cluster caches its lowest-cost neighbour among the later rows, which avoids a pairwise cost matrix.
    """
    sizes, centroids = counts.astype(float), centroids.copy()
    is_active = np.ones(len(sizes), dtype=bool)
    neighbours = np.zeros(len(sizes), dtype=int)
    min_costs = np.full(len(sizes), np.inf)

    def update_nearest_neighbour(row: int) -> None:
        candidates = row + 1 + np.flatnonzero(is_active[row + 1 :])
        sq_distances = np.square(centroids[candidates] - centroids[row]).sum(axis=1)
        costs = (
            sizes[row]
            * sizes[candidates]
            / (sizes[row] + sizes[candidates])
            * sq_distances
        )
        neighbours[row], min_costs[row] = (
            (candidates[costs.argmin()], costs.min())
            if len(candidates)
            else (row, np.inf)
        )

    for row in range(len(sizes)):
        update_nearest_neighbour(row)
    merges = []
    for _ in range(len(sizes) - 1):
        left = int(min_costs.argmin())
        right = int(neighbours[left])
        # Merge costs are non-decreasing; max() only removes floating-point noise between equal costs.
        cost = max(float(min_costs[left]), merges[-1].cost if merges else 0.0)
        sizes[left] += sizes[right]
        centroids[left] += (
            (centroids[right] - centroids[left]) * sizes[right] / sizes[left]
        )
        is_active[right], min_costs[right] = False, np.inf
        merges.append(WardMerge(left, right, cost, int(sizes[left])))
        # A merged cluster is never a cheaper neighbour than the cheaper of its parts, so other cache entries stay valid.
        for row in np.flatnonzero(
            is_active & ((neighbours == left) | (neighbours == right))
        ):
            update_nearest_neighbour(row)
    return merges
