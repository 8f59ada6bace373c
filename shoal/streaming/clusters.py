"""Streaming jobs for cluster assignments, cluster summaries, genre rankings and BFR clustering."""

from pyspark.sql import DataFrame, SparkSession

from shoal.jobs.bfr_run import BfrRun
from shoal.operators.clustering.bfr import BfrSettings
from shoal.operators.clustering.nearest import Distance, assign_if_close
from shoal.operators.clustering.summaries import (
    STATISTICS_SCHEMA,
    merge_summaries,
    summarize,
)
from shoal.operators.genres import TOP_N, title_counts, top_titles
from shoal.session import run_concurrently
from shoal.sources.features import extract_mean_features
from shoal.storage.scratch import materialize
from shoal.storage.versioned import RunningTotals, VersionedTable
from shoal.streaming.base import StreamingJob

# Minimum number of points needed to initialize the main clusters of a streaming BFR run.
FIRST_ROUND_POINTS = 1000

_SUMMARIES_SCHEMA = f"cluster_id bigint, {STATISTICS_SCHEMA}"


class AssignmentStream(StreamingJob):
    """Assigns tracks to clusters using fixed ``summaries``, appending them to ``assigned`` or ``outliers``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        summaries: DataFrame,
        distance: Distance = Distance(),
    ):
        super().__init__(spark, path)
        self.distance = distance
        self.summaries = VersionedTable(spark, f"{path}/summaries", _SUMMARIES_SCHEMA)
        self.summaries.replace(summaries, version=0)
        self.assigned = VersionedTable(
            spark,
            f"{path}/assigned",
            "track_id bigint, cluster_id bigint, distance double",
        )
        self.outliers = VersionedTable(
            spark, f"{path}/outliers", "track_id bigint, distance double"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        """Assign the batch's valid tracks to clusters. Tracks too far from every cluster are outliers."""
        points, feature_names = extract_mean_features(batch)
        assignments = assign_if_close(
            points, self.summaries.read(), len(feature_names), self.distance
        )
        assignments = materialize(assignments.drop("features"), "batch")
        run_concurrently(
            self.spark,
            lambda: self.assigned.append(
                assignments.filter("cluster_id IS NOT NULL"), version
            ),
            lambda: self.outliers.append(
                assignments.filter("cluster_id IS NULL"), version
            ),
        )


class SummaryStream(StreamingJob):
    """Maintains cluster ``summaries`` by joining a stream of member rows to the static ``points``."""

    def __init__(self, spark: SparkSession, path: str, points: DataFrame):
        super().__init__(spark, path)
        self.points = points
        self.summaries = VersionedTable(spark, f"{path}/summaries", _SUMMARIES_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate members across batches, keeping the first occurrence."""
        return stream.dropDuplicates(["cluster_id", "track_id"])

    def process(self, batch: DataFrame, version: int) -> None:
        """Merge the summaries of the new members into the table."""
        batch_summaries = summarize(
            self.points.join(materialize(batch, "batch"), "track_id")
        )
        self.summaries.replace(
            merge_summaries(self.summaries.read().unionByName(batch_summaries)), version
        )


class TopGenreStream(StreamingJob):
    """Maintains the ``ranking`` of each cluster's most common genres from a stream of member rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tracks: DataFrame,
        genres: DataFrame,
        top_n: int = TOP_N,
    ):
        super().__init__(spark, path)
        self.tracks = tracks
        self.genres = genres
        self.top_n = top_n
        self.counts = RunningTotals(
            spark, f"{path}/counts", "cluster_id bigint, title string", ["n_entries"]
        )
        self.ranking = VersionedTable(
            spark,
            f"{path}/ranking",
            "cluster_id bigint, rank int, title string, n_entries bigint",
        )

    def process(self, batch: DataFrame, version: int) -> None:
        """Add the batch's genre entries to the counts and publish the ranking."""
        self.counts.add(title_counts(batch, self.tracks, self.genres), version)
        self.ranking.replace(top_titles(self.counts.read(), self.top_n), version)


class BfrStream(StreamingJob):
    """Clusters tracks by their features in one pass. ``run.finish()`` returns the clustering of all tracks so far."""

    def __init__(
        self, spark: SparkSession, path: str, settings: BfrSettings = BfrSettings()
    ):
        super().__init__(spark, path)
        self.run = BfrRun(
            spark, f"{path}/rounds", settings, min_points=FIRST_ROUND_POINTS
        )

    def process(self, batch: DataFrame, version: int) -> None:
        """Process the batch as one BFR round. Only summaries and retained points carry over to the next round."""
        self.run.read_round(version - 1, extract_mean_features(batch).points)
