"""Incrementally updated stores for track feature vectors and cluster summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoal.operators.clustering.nearest import Distance, assign_if_close
from shoal.operators.clustering.summaries import (
    STATISTICS_SCHEMA,
    merge_summaries,
    summarize,
)
from shoal.sources.features import parse_feature_vectors
from shoal.sources.tables import FILE_LINES_SCHEMA
from shoal.storage.upsert import UpsertTable
from shoal.storage.versioned import VersionedTable

POINTS_SCHEMA = "track_id bigint, features array<double>"


class VectorStore:
    """Manages the ``points`` and ``quarantine`` tables under one base path. ``names`` lists the features in order."""

    def __init__(self, spark: SparkSession, path: str, names: Sequence[str]):
        self.names = names
        self.points = UpsertTable(
            spark,
            f"{path}/points",
            POINTS_SCHEMA,
            ["track_id"],
            "file_id bigint, line_no int",
        )
        self.quarantine = VersionedTable(
            spark,
            f"{path}/quarantine",
            f"{FILE_LINES_SCHEMA}, status string",
            ["file_id", "line_no"],
        )

    def deliver(self, lines: DataFrame) -> None:
        """Upsert each track's latest valid record from the feature files and quarantine invalid records."""
        self.points.merge_or_quarantine(
            parse_feature_vectors(lines, self.names), self.quarantine
        )


class SummaryStore:
    """Manages incrementally updated cluster ``summaries`` and a log of per-point assignment ``decisions``.

    Each point is processed once, even if left unassigned. ``summaries`` is committed with its source ``decisions``
    version, so no point is lost or double-counted after a failure between the two writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimensions: int,
        distance: Distance = Distance(),
    ):
        self.dimensions = dimensions
        self.distance = distance
        self.summaries = VersionedTable(
            spark, f"{path}/summaries", f"cluster_id bigint, {STATISTICS_SCHEMA}"
        )
        self.decisions = VersionedTable(
            spark, f"{path}/decisions", f"{POINTS_SCHEMA}, cluster_id bigint"
        )

    def load(self, summaries: DataFrame) -> None:
        """Initialize the store from a summary table. Does nothing if it is already initialized."""
        self.summaries.replace(summaries, version=0)

    def absorb(self, points: DataFrame) -> DataFrame:
        """Assign each new point to its nearest cluster if within the distance threshold. Return the assigned points."""
        processed_version = self.summaries.version
        summaries = self.summaries.read()
        next_version = max(processed_version, self.decisions.version) + 1
        new_points = points.join(self.decisions.read(), "track_id", "left_anti")
        self.decisions.append(
            assign_if_close(new_points, summaries, self.dimensions, self.distance),
            next_version,
        )
        assigned = self.decisions.changes(after=processed_version).filter(
            "cluster_id IS NOT NULL"
        )
        self.summaries.replace(
            merge_summaries(summaries.unionByName(summarize(assigned))), next_version
        )
        return assigned

    def growth_since_load(self) -> DataFrame:
        """Return the current summaries with ``n_added``, each cluster's count of new points since the initial load."""
        initial_counts = self.summaries.read(0).selectExpr(
            "cluster_id", "position", "n_points AS n_loaded"
        )
        joined = self.summaries.read().join(initial_counts, ["cluster_id", "position"])
        return joined.selectExpr(
            "* EXCEPT (n_loaded)", "n_points - n_loaded AS n_added"
        )
