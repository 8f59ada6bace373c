"""Brute-force reference implementations for inputs that fit in memory."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd


def recommendations(
    friend_lists: list[tuple[str, list[str]]], n: int, shortest_first: bool = False
) -> list[tuple]:
    """Return each user's top ``n`` (user, rank, candidate, score) rows by enumerating all two-hop paths."""
    friends = defaultdict(list)
    for user, friend_ids in friend_lists:
        friends[user] += friend_ids
    scores_by_user = defaultdict(Counter)
    for candidate, neighbours in friends.items():
        for user in (
            user for neighbour in neighbours for user in friends.get(neighbour, [])
        ):
            if candidate != user and candidate not in friends.get(user, []):
                scores_by_user[user][candidate] += 1
    rows = []
    for user, scores in scores_by_user.items():
        tiebreak_order = (
            sorted(scores, key=lambda text: (len(text), text))
            if shortest_first
            else sorted(scores, reverse=True)
        )
        top_candidates = sorted(tiebreak_order, key=scores.get, reverse=True)[:n]
        rows += [
            (user, rank, candidate, scores[candidate])
            for rank, candidate in enumerate(top_candidates, start=1)
        ]
    return sorted(rows)


def supports(baskets: dict[str, set[int]], max_size: int) -> Counter:
    """Count the support of every observed itemset of up to ``max_size`` items, keyed by its sorted items."""
    sizes = range(1, max_size + 1)
    return Counter(
        itemset
        for items in baskets.values()
        for k in sizes
        for itemset in combinations(sorted(items), k)
    )


def read_points(data_dir: str) -> pd.DataFrame:
    """Read the finite mean feature vectors from ``data_dir``, indexed by track ID."""
    means = (
        pd.read_parquet(f"{data_dir}/track_features.parquet")
        .set_index("track_id")
        .filter(like="__mean__")
    )
    return means[np.isfinite(means).all(axis=1)].sort_index()


def read_clusters(data_dir: str) -> dict[int, pd.DataFrame]:
    """Read the points of each non-empty stored cluster, in ascending cluster ID order."""
    points = read_points(data_dir)
    members = pd.read_parquet(f"{data_dir}/cluster_members.parquet")
    clusters = {
        cluster_id: points[points.index.isin(rows.track_id)]
        for cluster_id, rows in members.groupby("cluster_id")
    }
    return {
        cluster_id: cluster for cluster_id, cluster in clusters.items() if len(cluster)
    }


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from every point to every centroid."""
    return np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1
    )


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squared errors (SSE)."""
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def cluster_distance(left: pd.DataFrame, right: pd.DataFrame) -> float:
    """Return the Mahalanobis distance between two clusters, using the mean of their variances."""
    variance = ((left.var(ddof=0) + right.var(ddof=0)) / 2).clip(lower=1e-10)
    return float(np.sqrt(((left.mean() - right.mean()) ** 2 / variance).sum()))


def point_distances(
    points: pd.DataFrame, clusters: dict[int, pd.DataFrame]
) -> pd.DataFrame:
    """Return the Mahalanobis distance from every point to every cluster."""
    distances = {
        cluster_id: np.sqrt(
            (
                (points - cluster.mean()) ** 2 / cluster.var(ddof=0).clip(lower=1e-10)
            ).sum(axis=1)
        )
        for cluster_id, cluster in clusters.items()
    }
    return pd.DataFrame(distances)


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, n_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the last iteration's labels and updated centroids."""
    for _ in range(n_iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else c
                for k, c in enumerate(centroids)
            ]
        )
    return labels, centroids


def best_kmeans_error(points: np.ndarray, k: int, n_runs: int = 10) -> float:
    """Return the lowest SSE across ``n_runs`` K-Means++ runs."""
    rng, errors = np.random.default_rng(0), []
    for _ in range(n_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        errors.append(squared_error(points, run_lloyd(points, centroids, 20)[0]))
    return min(errors)


def ward_linkage(
    sizes: np.ndarray, centroids: np.ndarray
) -> list[tuple[int, int, float, int]]:
    """Return exact Ward merges as (left index, right index, cost, size), using the full cost matrix."""
    sizes = np.array(sizes, dtype=float)
    centroids = np.array(centroids, dtype=float)
    costs = squared_distances(centroids, centroids) * (
        np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
    )
    np.fill_diagonal(costs, np.inf)
    merges = []
    for _ in range(len(sizes) - 1):
        left, right = divmod(int(costs.argmin()), len(sizes))
        merges.append(
            (left, right, float(costs[left, right]), int(sizes[left] + sizes[right]))
        )
        centroids[left] = np.average(
            centroids[[left, right]], axis=0, weights=sizes[[left, right]]
        )
        sizes[left] += sizes[right]
        costs[right] = costs[:, right] = np.inf
        new_costs = np.square(centroids - centroids[left]).sum(axis=1) * (
            sizes * sizes[left] / (sizes + sizes[left])
        )
        costs[left] = costs[:, left] = np.where(
            np.isinf(costs[left]), np.inf, new_costs
        )
    return merges


def ward_errors(points: np.ndarray) -> dict[int, float]:
    """Return the SSE of exact Ward clustering, keyed by cluster count."""
    cumulative_costs = np.cumsum(
        [cost for _, _, cost, _ in ward_linkage(np.ones(len(points)), points)]
    )
    return {
        len(points) - step: sse for step, sse in enumerate(cumulative_costs, start=1)
    }
