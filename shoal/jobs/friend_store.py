"""Incrementally updated store for friend lists and published recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.graph.links import FriendGraph, find_changed_links
from shoal.operators.graph.recommend import (
    TOP_N,
    find_affected_users,
    format_candidate_lists,
    recommend,
)
from shoal.operators.joins import split_by_bloom_filter
from shoal.session import run_concurrently
from shoal.sources.adjacency import parse_adjacency_lines
from shoal.sources.tables import LINE_RECENCY_SCHEMA, QUARANTINED_LINES_SCHEMA
from shoal.storage.scratch import materialize, materialize_with_count
from shoal.storage.upsert import UpsertTable
from shoal.storage.versioned import VersionedTable

# Above this many changed links per id, so many users are affected that an incremental refresh saves no work.
MAX_CHANGES_PER_ID = 0.25


class FriendStore:
    """Manages the ``lists``, ``quarantine`` and ``recommendations`` tables under one base path.

    ``recommendations`` is committed with its source ``lists`` version, so a refresh picks up all unprocessed
    batches, even after a failure between the two writes.
    """

    def __init__(self, spark: SparkSession, path: str, top_n: int = TOP_N):
        self.top_n = top_n
        self.lists = UpsertTable(
            spark,
            f"{path}/lists",
            "user_id string, friends array<string>",
            ["user_id"],
            LINE_RECENCY_SCHEMA,
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", QUARANTINED_LINES_SCHEMA, ["line_id"]
        )
        self.recommendations = VersionedTable(
            spark,
            f"{path}/recommendations",
            "user_id string, candidates string",
            ["user_id"],
        )

    def deliver(self, lines: DataFrame, version: int | None = None) -> None:
        """Upsert each user's latest friend list and quarantine malformed lines."""
        self.lists.merge_or_quarantine(
            parse_adjacency_lines(lines), self.quarantine, version
        )

    def whole_lists(self) -> DataFrame:
        """Return one row per user with the sorted ``friends`` from all their rows and the source ``line_id``."""
        list_counts = self.lists.read().groupBy("user_id", "line_id", "friends").count()
        repeated_friends = F.flatten(
            F.array_repeat("friends", F.col("count").cast("int"))
        )
        friends = F.sort_array(F.flatten(F.collect_list(repeated_friends)))
        return (
            list_counts.groupBy("user_id", "line_id")
            .agg(friends.alias("friends"))
            .select("user_id", "friends", "line_id")
        )

    def publish(self) -> None:
        """Compute and publish recommendations for all users, unless a version is already published."""
        if self.recommendations.version < 0:
            recommendations = recommend(
                FriendGraph.as_listed(self.lists.read()), self.top_n
            )
            self.recommendations.replace(
                format_candidate_lists(recommendations), self.lists.version
            )

    def refresh(self) -> DataFrame:
        """Update recommendations from the latest lists, recomputing only affected users if few links changed.

        Returns the ``old_list`` and ``new_list`` of every user whose recommendations changed.
        """
        self.publish()
        processed_version = self.recommendations.version
        updates = self.lists.changes(after=processed_version)
        possible_matches, _ = split_by_bloom_filter(
            self.lists.read(processed_version), updates, ["user_id"]
        )
        replaced_lists = possible_matches.join(updates, "user_id", "left_semi")
        graph, (changed_links, n_changed) = run_concurrently(
            self.lists.spark,
            lambda: FriendGraph.as_listed(self.lists.read()),
            lambda: materialize_with_count(
                find_changed_links(replaced_lists, self.lists.newest_of(updates)),
                "changed",
            ),
        )
        previous = self.recommendations.read()
        affected_users = None
        if n_changed <= MAX_CHANGES_PER_ID * graph.n_ids:
            affected_users = materialize(
                find_affected_users(graph, changed_links), "affected"
            )
            previous = previous.join(affected_users, "user_id", "left_semi")
        changes = materialize(
            _diff_friend_lists(
                previous,
                format_candidate_lists(
                    recommend(graph, self.top_n, users=affected_users)
                ),
            ),
            "changes",
        )
        self.recommendations.upsert(
            changes.withColumnRenamed("new_list", "candidates"),
            self.lists.version,
            remove_if=F.col("candidates").isNull(),
        )
        return changes

    def changes_since(self, version: int) -> DataFrame:
        """Return the ``old_list`` and ``new_list`` of every user whose recommendations differ from ``version``."""
        return _diff_friend_lists(
            self.recommendations.read(version), self.recommendations.read()
        )


def _diff_friend_lists(previous: DataFrame, current: DataFrame) -> DataFrame:
    joined = previous.toDF("user_id", "old_list").join(
        current.toDF("user_id", "new_list"), "user_id", "full"
    )
    return joined.filter("old_list IS DISTINCT FROM new_list")
