"""Compare cluster counts on a subset of the catalog."""

import logging
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from shoal.operators.clustering.preparation import filter_by_subset
from shoal.operators.clustering.quality import METRICS
from shoal.operators.clustering.sweep import CLUSTER_COUNTS, Sweep, run_hierarchy_sweep
from shoal.operators.clustering.ward import WARD_LEAVES, fit_ward
from shoal.session import run_concurrently
from shoal.sources.features import read_features
from shoal.sources.tracks import read_tracks
from shoal.storage.files import check_paths
from shoal.storage.scratch import materialize

log = logging.getLogger(__name__)

SUBSET = "small"


def sweep_cluster_counts(
    spark: SparkSession,
    features_path: str,
    tracks_path: str,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    subset: str = SUBSET,
    max_leaves: int = WARD_LEAVES,
) -> DataFrame:
    """Fit one Ward hierarchy on the subset, cut it at each cluster count, and report per-cluster metrics."""
    check_paths(spark, [features_path, tracks_path])
    features, tracks = run_concurrently(
        spark,
        lambda: read_features(spark, features_path),
        lambda: read_tracks(spark, tracks_path, ["set__subset"]),
    )
    return sweep_subset(features.points, tracks, cluster_counts, subset, max_leaves)


def sweep_subset(
    points: DataFrame,
    tracks: DataFrame,
    cluster_counts: Sequence[int],
    subset: str,
    max_leaves: int = WARD_LEAVES,
) -> DataFrame:
    """Run the same sweep as ``sweep_cluster_counts`` on DataFrames that are already loaded."""
    subset_points = materialize(filter_by_subset(points, tracks, subset), "subset")
    return report_sweep(
        run_hierarchy_sweep(
            subset_points,
            fit_ward(subset_points, max_leaves=max_leaves),
            cluster_counts,
        )
    )


def report_sweep(sweep: Sweep) -> DataFrame:
    """Compute and log a sweep's metrics (k rows per cluster count), and warn about singleton clusters."""
    metrics = sweep.metrics()
    sorted_metrics = metrics.toArrow().sort_by(
        [("k", "ascending"), ("cluster_id", "ascending")]
    )
    for k, group in groupby(sorted_metrics.to_pylist(), key=lambda row: row["k"]):
        clusters = list(group)
        log.info(
            "k=%d: %s",
            k,
            _format_metrics(
                clusters[0], ["cost", *(f"avg_{metric}" for metric in METRICS)]
            ),
        )
        for cluster in clusters:
            log.info(
                "  cluster %d: %s",
                cluster["cluster_id"],
                _format_metrics(cluster, ["n_points", *METRICS]),
            )
        if singleton_ids := [
            cluster["cluster_id"] for cluster in clusters if cluster["n_points"] == 1
        ]:
            log.warning(
                "At k=%d these clusters hold only one point: %s", k, singleton_ids
            )
    return metrics.sparkSession.createDataFrame(sorted_metrics, metrics.schema)


def _format_metrics(row: dict, columns: Sequence[str]) -> str:
    return ", ".join(f"{column} {row[column]:.6g}" for column in columns)
