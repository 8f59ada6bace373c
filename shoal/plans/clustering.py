"""Plans that cluster the full catalog from scratch on its mean features."""

from pyspark.sql import DataFrame, SparkSession

from shoal.jobs.cluster_tracks import cluster_tracks, run_bfr_rounds
from shoal.jobs.describe_clusters import cluster_and_describe, run_study
from shoal.jobs.sweep_cluster_counts import report_sweep
from shoal.operators.clustering.bfr import BfrSettings, initialize_clusters, set_name
from shoal.operators.clustering.bisecting import fit_bisecting
from shoal.operators.clustering.kmeans import (
    N_CLUSTERS,
    KMeansModel,
    fit_kmeans,
    build_sketch,
)
from shoal.operators.clustering.passes import label_column
from shoal.operators.clustering.quality import METRICS
from shoal.operators.clustering.summaries import with_feature_names, summarize
from shoal.operators.clustering.sweep import (
    CLUSTER_COUNTS,
    run_hierarchy_sweep,
    run_kmeans_sweep,
)
from shoal.operators.clustering.ward import WARD_LEAVES, fit_ward, build_merge_table
from shoal.operators.ranking import get_latest_records
from shoal.session import run_concurrently
from shoal.sources.features import parse_feature_vectors, read_stored_features
from shoal.sources.lines import filter_accepted, filter_rejected
from shoal.sources.tables import read_table, table_path
from shoal.storage.scratch import materialize, publish_table, new_scratch_path


def _materialize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(read_stored_features(spark, data_dir).points, "points")


def _catalog_paths(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, name) for name in ("track_features", "tracks", "genres")
    ]


def kmeans_labels(
    spark: SparkSession, data_dir: str, k: int = N_CLUSTERS, output: str | None = None
) -> DataFrame:
    """Fit K-Means on all tracks, save the centroids, and label each track."""
    points = _materialize_points(spark, data_dir)
    model = fit_kmeans(points, k)
    model.save(spark, output or new_scratch_path(spark, "kmeans"))
    return points.select("track_id", model.label().alias("cluster_id"))


def kmeans_delivery_scoring(
    spark: SparkSession, data_dir: str, k: int = N_CLUSTERS, output: str | None = None
) -> DataFrame:
    """Fit K-Means on the stored tracks, save and reload the model, then label both stored and incoming tracks."""
    output = output or new_scratch_path(spark, "kmeans")
    points, feature_names = read_stored_features(spark, data_dir)
    parsed, _ = run_concurrently(
        spark,
        lambda: materialize(
            parse_feature_vectors(
                read_table(spark, data_dir, "feature_lines"), feature_names
            ),
            "delivered",
        ),
        lambda: fit_kmeans(materialize(points, "points"), k).save(
            spark, f"{output}/model"
        ),
    )
    filter_rejected(parsed).drop("features").write.parquet(f"{output}/quarantine")
    incoming_points = get_latest_records(
        filter_accepted(parsed), ["track_id"], ["file_id", "line_no"]
    )
    all_points = points.selectExpr("'stored' AS origin", "track_id", "features").union(
        incoming_points.selectExpr("'delivered'", "track_id", "features")
    )
    return all_points.select(
        "origin",
        "track_id",
        KMeansModel.load(spark, f"{output}/model").label().alias("cluster_id"),
    )


def kmeans_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run K-Means on all tracks for k from 8 to 16 and return the cluster metrics and cost for each k."""
    metrics = report_sweep(run_kmeans_sweep(_materialize_points(spark, data_dir)))
    return metrics.select("k", "cluster_id", "n_points", *METRICS, "cost")


def bisecting_cluster_labels(
    spark: SparkSession, data_dir: str, k: int = N_CLUSTERS
) -> DataFrame:
    """Label each track using bisecting K-Means, the top-down alternative to Ward clustering."""
    points = _materialize_points(spark, data_dir)
    return points.select(
        "track_id", label_column(fit_bisecting(points, k).assign).alias("cluster_id")
    )


def bisecting_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster metrics, their averages and the cost for k from 8 to 16, using one bisecting K-Means tree."""
    points = _materialize_points(spark, data_dir)
    return report_sweep(
        run_hierarchy_sweep(points, fit_bisecting(points, max(CLUSTER_COUNTS)))
    )


def ward_cluster_labels(
    spark: SparkSession,
    data_dir: str,
    max_leaves: int = WARD_LEAVES,
    output: str | None = None,
) -> DataFrame:
    """Build one Ward hierarchy, write its merges, and label each track for every k from 8 to 16."""
    points = _materialize_points(spark, data_dir)
    hierarchy = fit_ward(points, max_leaves=max_leaves)
    merges = build_merge_table(spark, hierarchy.merges, range(hierarchy.n_leaves))
    merges.write.parquet(output or new_scratch_path(spark, "merges"))
    return run_hierarchy_sweep(points, hierarchy).assignments()


def bfr_initial_sets(
    spark: SparkSession,
    data_dir: str,
    settings: BfrSettings = BfrSettings(),
    output: str | None = None,
) -> DataFrame:
    """Separate outliers from inliers and save BFR's initial discard, compression and retained sets."""
    output = output or new_scratch_path(spark, "bfr-start")
    points = _materialize_points(spark, data_dir)
    sketch = build_sketch(points, settings.n_groups, settings.seed)
    assigned = materialize(
        initialize_clusters(points, sketch, settings).withColumn(
            "set_name", set_name(settings)
        ),
        "placed",
    )
    summaries = summarize(
        assigned.filter("cluster_id IS NOT NULL"), ["set_name", "cluster_id"]
    )
    retained = assigned.filter("cluster_id IS NULL").select(points.columns)
    run_concurrently(
        spark,
        lambda: summaries.write.parquet(f"{output}/summaries"),
        lambda: retained.write.parquet(f"{output}/retained"),
    )
    return assigned.select("track_id", "first_group", "set_name", "cluster_id")


def bfr_final_summaries(
    spark: SparkSession,
    data_dir: str,
    settings: BfrSettings = BfrSettings(),
    output: str | None = None,
) -> DataFrame:
    """Cluster all tracks with BFR, write the cluster summaries and assignments, and return the summaries."""
    output = output or new_scratch_path(spark, "bfr")
    points, feature_names = read_stored_features(spark, data_dir)
    clustering = run_bfr_rounds(points, f"{output}/state", settings).finish()
    summaries, _ = run_concurrently(
        spark,
        lambda: publish_table(
            with_feature_names(clustering.summaries, feature_names),
            f"{output}/summaries",
        ),
        lambda: publish_table(clustering.assignments, f"{output}/assignments"),
    )
    return summaries


def bfr_resumable_job(
    spark: SparkSession,
    data_dir: str,
    n_rounds: int = 5,
    stop_after: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Run BFR for ``stop_after`` rounds, then resume from the saved state and finish in a second run."""
    output = output or new_scratch_path(spark, "bfr")
    points = read_stored_features(spark, data_dir).points
    run_bfr_rounds(points, f"{output}/state", n_rounds=n_rounds, stop_after=stop_after)
    resumed = run_bfr_rounds(points, f"{output}/state", n_rounds=n_rounds)
    return publish_table(resumed.finish().assignments, f"{output}/assignments")


def bfr_round_report(
    spark: SparkSession,
    data_dir: str,
    round_size: int = 1000,
    output: str | None = None,
) -> DataFrame:
    """Run BFR and report the sizes of its three sets per round and the final cost, for tuning ``round_size``."""
    features_path = table_path(data_dir, "track_features")
    members_path = output or new_scratch_path(spark, "members")
    clustering = cluster_tracks(
        spark, features_path, members_path, BfrSettings(round_size=round_size)
    )
    cost = clustering.summaries.selectExpr("sum(n_points * variance)").scalar()
    return clustering.progress.filter("n_read > 0").withColumn("final_cost", cost)


def cluster_and_describe_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each track's BFR cluster and that cluster's ten most common genres."""
    return cluster_and_describe(
        spark, *_catalog_paths(data_dir), output or new_scratch_path(spark, "members")
    ).per_track()


def choose_k_and_cluster_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select k, cluster the tracks, and return one row per cluster with the chosen k, metrics and genres."""
    return run_study(
        spark, *_catalog_paths(data_dir), output or new_scratch_path(spark, "members")
    ).per_cluster()
