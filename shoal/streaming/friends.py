"""Streaming jobs that maintain friend lists and recommendations from adjacency lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.jobs.friend_store import FriendStore
from shoal.session import run_concurrently
from shoal.sources.adjacency import parse_adjacency_lines
from shoal.sources.lines import filter_accepted, filter_rejected
from shoal.storage.scratch import materialize
from shoal.streaming.base import StreamingJob


class FriendListStream(StreamingJob):
    """Maintains each user's latest friend list in ``store.lists``, tolerating late and duplicate lines."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.store = FriendStore(spark, path)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the latest friend list for each user in the stream, along with the malformed lines."""
        parsed_df = parse_adjacency_lines(stream_df)
        latest = F.max(F.struct("sent_at", "line_id", "friends", "status")).alias(
            "latest"
        )
        lists_df = (
            filter_accepted(parsed_df)
            .groupBy("user_id")
            .agg(latest)
            .select("user_id", "latest.*")
        )
        return lists_df.unionByName(
            filter_rejected(parsed_df), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        """Upsert the friend lists and quarantine the malformed lines."""
        batch_df, lists, quarantine = (
            materialize(batch_df, "batch"),
            self.store.lists,
            self.store.quarantine,
        )
        run_concurrently(
            self.spark,
            lambda: lists.upsert(
                filter_accepted(batch_df).withColumn("origin", F.lit("inserted")),
                version,
            ),
            lambda: quarantine.upsert(
                filter_rejected(batch_df).select(quarantine.columns).distinct(), version
            ),
        )


class RecommendationStream(StreamingJob):
    """Publishes recommendations for ``initial_lists_df`` and keeps ``store.recommendations`` up to date.

    Unlike the other jobs, it reads all friend lists in every batch, since a changed edge can affect any nearby user.
    """

    def __init__(self, spark: SparkSession, path: str, initial_lists_df: DataFrame):
        super().__init__(spark, path)
        self.store = FriendStore(spark, path)
        self.store.lists.load(initial_lists_df)
        self.store.publish()

    def process(self, batch_df: DataFrame, version: int) -> None:
        """Apply the batch, then upsert users whose candidates changed and delete users with no candidates left."""
        self.store.deliver(batch_df, version)
        self.store.refresh()
