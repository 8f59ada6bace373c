"""A clustered music catalog that incrementally ingests feature and track files without reclustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import integer_list
from shoal.jobs.track_store import VectorStore
from shoal.operators.clustering.bfr import MAX_OUTLIER_GROUP_SIZE
from shoal.operators.clustering.nearest import assign_nearest
from shoal.operators.clustering.summaries import (
    STATISTICS_SCHEMA,
    member_points,
    summarize,
)
from shoal.operators.genres import build_genre_profiles
from shoal.session import run_concurrently
from shoal.sources.features import Features
from shoal.sources.lines import OK
from shoal.sources.tables import FILE_LINES_SCHEMA, SCHEMAS
from shoal.sources.tracks import parse_track_lines
from shoal.storage.commits import CommitLog
from shoal.storage.member_file import MemberFile
from shoal.storage.upsert import UpsertTable
from shoal.storage.versioned import VersionedTable

_TRACKS = "track_id bigint, track__genres string"


class CatalogStore:
    """Storage for vectors, genre lists, cluster members and both quarantine tables under one path.

    Cluster summaries are fixed at the initial load, so a track's assignment never depends on earlier batches.
    The members table records the vector version it reflects, so an interrupted ingestion is completed by the next one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        features: Features,
        tracks: DataFrame,
        members: DataFrame,
    ):
        """Open the store, initializing it from the given tables if it is not already initialized."""
        self.vectors = VectorStore(spark, f"{path}/vectors", features.names)
        self.tracks = UpsertTable(
            spark,
            f"{path}/tracks",
            _TRACKS,
            ["track_id"],
            "file_id bigint, line_no int",
        )
        self.track_quarantine = VersionedTable(
            spark,
            f"{path}/track_quarantine",
            f"{FILE_LINES_SCHEMA}, status string",
            ["file_id", "line_no"],
        )
        self.summaries = VersionedTable(
            spark, f"{path}/summaries", f"cluster_id bigint, {STATISTICS_SCHEMA}"
        )
        self.members = VersionedTable(
            spark,
            f"{path}/members",
            f"{SCHEMAS['cluster_members']}, is_placed boolean",
            ["track_id"],
        )
        self._member_files = CommitLog(spark, f"{path}/member_files")
        run_concurrently(
            spark,
            lambda: self.vectors.points.load(features.points),
            lambda: self.tracks.load(tracks),
            lambda: self.summaries.replace(
                summarize(member_points(features.points, members)), version=0
            ),
            lambda: self.members.replace(
                members.withColumn("is_placed", F.lit(False)), version=0
            ),
        )

    @property
    def member_file(self) -> str:
        """The path of the member file as of the latest ingested batch."""
        return self._member_files.finished()[-1].folder

    def deliver(self, feature_lines: DataFrame, track_lines: DataFrame) -> None:
        """Upsert features and tracks, assign each new vector to its nearest main cluster, and write the member file."""
        run_concurrently(
            self.members.spark,
            lambda: self.vectors.deliver(feature_lines),
            lambda: self._deliver_tracks(track_lines),
        )
        changed_points = self.vectors.points.newest_of(
            self.vectors.points.changes(after=self.members.version)
        )
        if not changed_points.isEmpty():
            nearest = assign_nearest(
                changed_points,
                self.summaries.read().filter(
                    F.col("n_points") > MAX_OUTLIER_GROUP_SIZE
                ),
            )
            assignments = nearest.selectExpr(
                "nearest_id AS cluster_id", "track_id", "true AS is_placed"
            ).dropna()
            self.members.upsert(assignments, self.vectors.points.version)
        if self.members.version not in (
            commit.number for commit in self._member_files.finished()
        ):
            with self._member_files.commit(
                self.members.version, "members"
            ) as commit_dir:
                MemberFile(self.members.read()).write(commit_dir)

    def describe(self, genres: DataFrame) -> DataFrame:
        """Return each initial cluster's current ``n_members``, ``n_placed`` (assigned since the load) and ``top_genres``."""
        members = self.members.read()
        with_empty_clusters = members.unionByName(
            self.members.read(0).select("cluster_id"), allowMissingColumns=True
        )
        sizes = with_empty_clusters.groupBy("cluster_id").agg(
            F.count("track_id").alias("n_members"),
            F.count_if("is_placed").alias("n_placed"),
        )
        profiles = sizes.join(
            build_genre_profiles(members, self.tracks.read(), genres),
            "cluster_id",
            "left",
        )
        return profiles.withColumn("top_genres", F.coalesce("top_genres", F.array()))

    def _deliver_tracks(self, lines: DataFrame) -> None:
        """Upsert valid track records and quarantine the rest.

        A file with an unclosed quote is rejected entirely, because there is no way to tell where the corruption starts.
        """
        parsed = parse_track_lines(lines, ["track__genres"]).withColumns(
            {
                "track__genres": F.to_json(integer_list(F.col("track__genres"), "int")),
                "status": F.expr(
                    f"if(file_is_cut AND status = '{OK}', 'rejected_file', status)"
                ),
                "line": F.col("record"),
            }
        )
        self.tracks.merge_or_quarantine(parsed, self.track_quarantine)
