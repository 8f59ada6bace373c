"""Cluster compactness metrics and exemplar selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.numbers import euclidean_distance
from shoal.operators.clustering.summaries import summarize
from shoal.operators.joins import hot_keys, salted_join
from shoal.operators.ranking import collect_list_by_rank, top_n_per_group
from shoal.storage.scratch import materialize

METRICS = ["radius", "diameter", "density_r", "density_d"]
# Round distances to this many decimals before ranking, so floating-point noise does not break ties.
RANKING_DECIMALS = 6


def compute_cluster_metrics(
    summaries: DataFrame, keys: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Compute each cluster's ``n_points``, ``radius``, ``diameter``, ``density_r`` and ``density_d`` from its summary.

    The radius is the root mean square (RMS) distance to the centroid, and the diameter is the RMS distance between
    distinct members. The squared diameter is 2n / (n - 1) times the squared radius, so no self-join is needed. Each
    density is the point count divided by the squared radius or diameter, or 0 if the denominator is 0.
    """
    return (
        summaries.groupBy(*keys)
        .agg(F.max("n_points").alias("n_points"), F.sum("variance").alias("r2"))
        .selectExpr(
            "*", "if(n_points > 1, 2 * r2 * n_points / (n_points - 1), 0D) AS d2"
        )
        .selectExpr(
            *keys,
            "n_points",
            "sqrt(r2) AS radius",
            "sqrt(d2) AS diameter",
            "if(r2 > 0, n_points / r2, 0D) AS density_r",
            "if(d2 > 0, n_points / d2, 0D) AS density_d",
        )
    )


def average_metrics(metrics: DataFrame, by: str) -> DataFrame:
    """Return ``n_clusters`` and the unweighted mean of each metric, as ``avg_<metric>``, for each value of ``by``."""
    averages = (F.avg(metric).alias(f"avg_{metric}") for metric in METRICS)
    return metrics.groupBy(by).agg(F.count("*").alias("n_clusters"), *averages)


def select_exemplars(members: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` members nearest to and farthest from each centroid, with ``side``, ``rank`` and ``distance``."""
    centroids = summarize(members).groupBy("cluster_id", "n_points")
    centroids = materialize(
        centroids.agg(collect_list_by_rank("centroid", "position").alias("centroid")),
        "centroids",
    )
    skewed_keys = hot_keys(centroids, "cluster_id", F.col("n_points"))
    candidates = (
        salted_join(members, centroids, ["cluster_id"], skewed_keys)
        .select(
            "cluster_id",
            "track_id",
            euclidean_distance("features", "centroid").alias("distance"),
        )
        .selectExpr("*", f"round(distance, {RANKING_DECIMALS}) AS rounded")
        .selectExpr(
            "* EXCEPT (rounded)",
            "stack(2, 'nearest', rounded, 'farthest', -rounded) AS (side, score)",
        )
    )
    return top_n_per_group(
        candidates, ["cluster_id", "side"], ["score", "track_id"], n
    ).drop("score")
