"""Profile clusters by genre, as a standalone job or as the last stage of the clustering pipeline."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.jobs.bfr_run import Clustering
from shoal.jobs.cluster_tracks import cluster_points
from shoal.jobs.sweep_cluster_counts import SUBSET, sweep_subset
from shoal.operators.clustering.bfr import BfrSettings
from shoal.operators.clustering.quality import compute_cluster_metrics
from shoal.operators.clustering.sweep import CLUSTER_COUNTS, find_elbow
from shoal.operators.clustering.ward import WARD_LEAVES
from shoal.operators.genres import TOP_N, build_genre_profiles
from shoal.session import run_concurrently
from shoal.sources.features import read_features
from shoal.sources.members import read_members
from shoal.sources.tracks import read_genres, read_tracks
from shoal.storage.files import check_paths
from shoal.storage.scratch import materialize

log = logging.getLogger(__name__)


class _Catalog(NamedTuple):
    points: DataFrame
    tracks: DataFrame
    genres: DataFrame


@dataclass(frozen=True)
class DescribedClustering:
    """A clustering into at most ``k`` clusters, with a genre profile for each cluster that has genre data."""

    k: int
    clustering: Clustering
    profiles: DataFrame

    def per_track(self) -> DataFrame:
        """Return each track with its ``cluster_id`` and that cluster's ``top_genres``."""
        return self._with_profile(
            self.clustering.assignments.select("track_id", "cluster_id")
        )

    def per_cluster(self) -> DataFrame:
        """Return each cluster with ``k``, its size, its quality metrics and its ``top_genres``."""
        return self._with_profile(
            compute_cluster_metrics(self.clustering.summaries).select(
                F.lit(self.k).alias("k"), "*"
            )
        )

    def _with_profile(self, df: DataFrame) -> DataFrame:
        # The profiles table has at most k rows, so it is safe to broadcast.
        joined = df.join(F.broadcast(self.profiles), "cluster_id", "left")
        return joined.select(
            *df.columns, F.coalesce("top_genres", F.array()).alias("top_genres")
        )


def rank_genres(
    spark: SparkSession,
    members_path: str,
    tracks_path: str,
    genres_path: str,
    top_n: int = TOP_N,
    distinct_members: bool = False,
) -> DataFrame:
    """Log each cluster's most common genres, untruncated and ordered by cluster id, and return them.

    Duplicate tracks within a cluster count once per occurrence unless ``distinct_members`` is set.
    """
    check_paths(spark, [members_path, tracks_path, genres_path])
    members, tracks, genres = run_concurrently(
        spark,
        lambda: read_members(spark, members_path),
        lambda: read_tracks(spark, tracks_path, ["track__genres"]),
        lambda: read_genres(spark, genres_path),
    )
    return _report_genres(
        members.distinct() if distinct_members else members, tracks, genres, top_n
    )


def cluster_and_describe(
    spark: SparkSession,
    features_path: str,
    tracks_path: str,
    genres_path: str,
    members_path: str,
    settings: BfrSettings = BfrSettings(),
) -> DescribedClustering:
    """Cluster the catalog, write the membership file, and rank the genres of the clusters in that file."""
    check_paths(spark, [features_path, tracks_path, genres_path], [members_path])
    return _cluster_and_describe(
        _read_catalog(spark, features_path, tracks_path, genres_path),
        members_path,
        settings,
    )


def run_study(
    spark: SparkSession,
    features_path: str,
    tracks_path: str,
    genres_path: str,
    members_path: str,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    subset: str = SUBSET,
    max_leaves: int = WARD_LEAVES,
    settings: BfrSettings = BfrSettings(),
) -> DescribedClustering:
    """Select the cluster count with the elbow method on the subset, then cluster and profile all tracks."""
    check_paths(spark, [features_path, tracks_path, genres_path], [members_path])
    catalog = _read_catalog(spark, features_path, tracks_path, genres_path)
    metrics = sweep_subset(
        catalog.points, catalog.tracks, cluster_counts, subset, max_leaves
    )
    if costs := dict(metrics.select("k", "cost").collect()):
        settings = replace(settings, k=find_elbow(costs))
        log.info("The elbow is at k=%d", settings.k)
    else:
        log.warning(
            "Subset %r has too few distinct tracks for a sweep; using k=%d",
            subset,
            settings.k,
        )
    return _cluster_and_describe(catalog, members_path, settings)


def _read_catalog(
    spark: SparkSession, features_path: str, tracks_path: str, genres_path: str
) -> _Catalog:
    tables = run_concurrently(
        spark,
        lambda: read_features(spark, features_path).points,
        lambda: read_tracks(spark, tracks_path, ["set__subset", "track__genres"]),
        lambda: read_genres(spark, genres_path),
    )
    return _Catalog(*tables)


def _cluster_and_describe(
    catalog: _Catalog, members_path: str, settings: BfrSettings
) -> DescribedClustering:
    clustering = cluster_points(catalog.points, members_path, settings)
    members = read_members(catalog.points.sparkSession, members_path)
    return DescribedClustering(
        settings.k,
        clustering,
        _report_genres(members, catalog.tracks, catalog.genres, TOP_N),
    )


def _report_genres(
    members: DataFrame, tracks: DataFrame, genres: DataFrame, top_n: int
) -> DataFrame:
    profiles = materialize(
        build_genre_profiles(members, tracks, genres, top_n), "profiles"
    )
    for cluster_id, top_genres in profiles.orderBy("cluster_id").toLocalIterator():
        log.info(
            "Cluster %d: %s",
            cluster_id,
            ", ".join(f"{title} ({count})" for title, count in top_genres),
        )
    return profiles
