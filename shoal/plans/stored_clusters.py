"""Evaluate, update and merge the clusters defined by the ``cluster_members`` table.

Each cluster consists of its distinct member tracks with valid features. Clusters may overlap; empty ones are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.jobs.catalog_store import CatalogStore
from shoal.jobs.track_store import SummaryStore
from shoal.operators.clustering.bfr import (
    MAX_OUTLIER_GROUP_SIZE,
    BfrModel,
    finalize_clusters,
    route_points,
)
from shoal.operators.clustering.kmeans import refine_clusters
from shoal.operators.clustering.merging import merge_close_clusters, compute_ward_merges
from shoal.operators.clustering.nearest import (
    Distance,
    assign_if_close,
    compute_pairwise_distances,
)
from shoal.operators.clustering.quality import (
    average_metrics,
    compute_cluster_metrics,
    select_exemplars,
)
from shoal.operators.clustering.summaries import (
    Summaries,
    member_points,
    with_feature_names,
    summarize,
    get_unassigned_points,
)
from shoal.operators.clustering.validity import (
    compute_label_agreement,
    compute_silhouettes,
)
from shoal.operators.clustering.ward import build_merge_table
from shoal.operators.frames import create_small_df
from shoal.operators.joins import lookup_join
from shoal.sources.features import read_stored_features
from shoal.sources.tables import read_table, read_tables
from shoal.storage.scratch import (
    materialize,
    materialize_with_count,
    save_table,
    new_scratch_path,
)


class StoredClusters:
    """The points, cluster memberships and derived cluster summaries for a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.points, self.names = read_stored_features(spark, data_dir)
        self.members = read_table(spark, data_dir, "cluster_members")
        self.member_points = member_points(self.points, self.members)
        self.unlisted = get_unassigned_points(self.points, self.members)
        self.summaries = summarize(self.member_points)


def cluster_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each cluster's count, sums, centroid and variance per feature."""
    clusters = StoredClusters(spark, data_dir)
    return save_table(
        with_feature_names(clusters.summaries, clusters.names),
        output or new_scratch_path(spark, "summaries"),
    )


def cluster_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's radius, diameter and densities."""
    return compute_cluster_metrics(StoredClusters(spark, data_dir).summaries)


def subset_quality_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the cluster quality metrics per catalog subset, to check whether a subset is representative."""
    subsets = (
        read_table(spark, data_dir, "tracks")
        .selectExpr("track_id", "set__subset AS subset")
        .dropna()
    )
    subset_points = StoredClusters(spark, data_dir).member_points.join(
        subsets, "track_id"
    )
    keys = ["subset", "cluster_id"]
    return average_metrics(
        compute_cluster_metrics(summarize(subset_points, keys), keys), by="subset"
    )


def cluster_exemplar_tracks(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` tracks nearest to and farthest from each cluster's centroid, for manual review."""
    titles = read_table(spark, data_dir, "tracks").selectExpr(
        "track_id", "track__title AS title"
    )
    exemplars = materialize(
        select_exemplars(StoredClusters(spark, data_dir).member_points, n), "exemplars"
    )
    with_titles = exemplars.join(
        titles.join(exemplars, "track_id", "left_semi"), "track_id", "left"
    )
    return with_titles.select(
        "cluster_id", "side", "rank", "track_id", "title", "distance"
    )


def track_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's silhouette score, to find misassigned tracks and overlapping clusters."""
    return compute_silhouettes(StoredClusters(spark, data_dir).member_points)


def cluster_genre_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the clusters against the editorial top-genre labels by purity, mutual information and Rand index."""
    members, tracks = read_tables(spark, data_dir, "cluster_members", "tracks")
    labels = tracks.selectExpr("track_id", "track__genre_top AS label").dropna()
    return compute_label_agreement(members.distinct().join(labels, "track_id"))


def catalog_delivery_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign incoming tracks to the stored clusters, rewrite the membership file and recompute genre rankings."""
    tracks, members, genres = read_tables(
        spark, data_dir, "tracks", "cluster_members", "genres"
    )
    features = read_stored_features(spark, data_dir)
    store = CatalogStore(
        spark, output or new_scratch_path(spark, "catalog"), features, tracks, members
    )
    store.deliver(*read_tables(spark, data_dir, "feature_lines", "track_lines"))
    return store.describe(genres)


def nearest_summary_assignment(
    spark: SparkSession, data_dir: str, distance: Distance = Distance()
) -> DataFrame:
    """Find each unassigned track's nearest cluster by Mahalanobis distance, and assign it if within the threshold."""
    clusters = StoredClusters(spark, data_dir)
    return assign_if_close(
        clusters.unlisted, clusters.summaries, len(clusters.names), distance
    ).drop("features")


def nearest_summary_variance_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``nearest_summary_assignment`` with variance-scaled differences, for comparability with earlier runs."""
    return nearest_summary_assignment(spark, data_dir, Distance(by_variance=True))


def bfr_point_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route unassigned tracks as in one BFR iteration, and write them partitioned by destination.

    Clusters of two or three points form the compression set. Tracks in singleton clusters are treated as unassigned.
    """
    clusters = StoredClusters(spark, data_dir)
    non_singletons = materialize(clusters.summaries.filter("n_points > 1"), "summaries")
    ids_with_count = materialize_with_count(
        non_singletons.filter("position = 0").select("cluster_id"), "cluster-ids"
    )
    assigned = lookup_join(
        clusters.members, *ids_with_count, ["cluster_id"], "left_semi"
    )
    is_main = F.col("n_points") > MAX_OUTLIER_GROUP_SIZE
    discard_set = Summaries.pages(non_singletons.filter(is_main))
    compression_set = Summaries.pages(non_singletons.filter(~is_main))
    routed = route_points(
        get_unassigned_points(clusters.points, assigned),
        discard_set,
        compression_set,
        len(clusters.names),
        Distance(),
    )
    saved = save_table(
        routed, output or new_scratch_path(spark, "routed"), partition_by="destination"
    )
    return saved.select("track_id", "destination", "cluster_id")


def cluster_summary_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the summaries and incrementally add nearby unassigned tracks, without rescanning existing members."""
    clusters = StoredClusters(spark, data_dir)
    store = SummaryStore(
        spark, output or new_scratch_path(spark, "summaries"), len(clusters.names)
    )
    store.load(clusters.summaries)
    store.absorb(clusters.unlisted)
    updated = with_feature_names(store.growth_since_load(), clusters.names)
    return updated.select(
        "cluster_id", "feature", "n_added", "n_points", "value_sum", "square_sum"
    )


def summary_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cluster distances and flag the pairs that are close enough to merge."""
    return compute_pairwise_distances(
        materialize(StoredClusters(spark, data_dir).summaries, "summaries")
    )


def greedy_summary_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge close clusters in one ordered pass, write the merged summaries, and map old ids to new ones."""
    merged, id_mapping = merge_close_clusters(
        Summaries.collect(StoredClusters(spark, data_dir).summaries)
    )
    save_table(
        merged.to_table(spark), output or new_scratch_path(spark, "merged-summaries")
    )
    sizes = dict(zip(merged.ids.tolist(), merged.counts.tolist()))
    schema = "cluster_id bigint, merged_id bigint, merged_points bigint"
    return create_small_df(
        spark,
        schema,
        id_mapping,
        id_mapping.values(),
        [sizes[merged_id] for merged_id in id_mapping.values()],
    )


def leftover_fold_in(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge small clusters and unassigned tracks into their nearest main cluster, and write the assignments."""
    clusters = StoredClusters(spark, data_dir)
    summaries = Summaries.collect(clusters.summaries)
    is_main = summaries.counts > MAX_OUTLIER_GROUP_SIZE
    members = clusters.member_points.drop("features")
    remapped, newly_assigned, _ = finalize_clusters(
        members, clusters.unlisted, BfrModel(summaries[is_main], summaries[~is_main])
    )
    deduplicated = remapped.groupBy("track_id", "cluster_id").agg(
        F.expr("if(every(was_side), 'side', 'main') AS origin")
    )
    assignments = deduplicated.union(
        newly_assigned.selectExpr("track_id", "cluster_id", "'retained'")
    )
    return save_table(assignments, output or new_scratch_path(spark, "assignments"))


def kmeans_refinement(
    spark: SparkSession, data_dir: str, n_passes: int = 10
) -> DataFrame:
    """Refine the stored clusters with K-Means iterations over all tracks, preserving the cluster ids."""
    clusters = StoredClusters(spark, data_dir)
    return refine_clusters(
        materialize(clusters.points, "points"),
        Summaries.collect(clusters.summaries),
        n_passes,
    )


def ward_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Ward dendrogram of the clusters, with the order and cost of each merge."""
    summaries = Summaries.collect(StoredClusters(spark, data_dir).summaries)
    return build_merge_table(
        spark, compute_ward_merges(summaries.counts, summaries.centroids), summaries.ids
    )
