"""Analyses of the friend graph, based on the ``friend_lists`` and ``adjacency_lines`` tables."""

from pyspark.sql import DataFrame, SparkSession

from shoal.jobs.friend_store import FriendStore
from shoal.jobs.ingest import ingest_adjacency
from shoal.operators.graph.components import connected_components
from shoal.operators.graph.links import (
    FriendGraph,
    audit_lists,
    estimate_reach,
    links_with_reverse,
)
from shoal.operators.graph.paths import score_candidates, with_intermediaries
from shoal.operators.graph.recommend import compute_hit_rates, recommend
from shoal.operators.graph.scoring import Ties
from shoal.operators.graph.triangles import count_mutual_friends
from shoal.operators.ranking import get_latest_records
from shoal.sources.adjacency import parse_adjacency_lines, parse_stored_lists
from shoal.sources.lines import filter_accepted
from shoal.sources.tables import read_table
from shoal.storage.scratch import materialize, save_table, new_scratch_path


def _read_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_stored_lists(read_table(spark, data_dir, "friend_lists"))


def _load_store(spark: SparkSession, data_dir: str, output: str | None) -> FriendStore:
    store = FriendStore(spark, output or new_scratch_path(spark, "friends"))
    store.lists.load(_read_friend_lists(spark, data_dir))
    return store


def adjacency_text_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the incoming adjacency lines and return the status and parsed fields of each line."""
    output = output or new_scratch_path(spark, "adjacency")
    lines = read_table(spark, data_dir, "adjacency_lines")
    ingested = ingest_adjacency(lines, f"{output}/lists", f"{output}/quarantine")
    return ingested.all_rows().select("line_id", "status", "user_id", "friends")


def friend_list_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest incoming friend lists and return each user's sorted friends."""
    store = _load_store(spark, data_dir, output)
    store.deliver(read_table(spark, data_dir, "adjacency_lines"))
    return store.whole_lists()


def friend_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edge table, with occurrence counts for each edge and its reverse."""
    return save_table(
        links_with_reverse(_read_friend_lists(spark, data_dir)),
        output or new_scratch_path(spark, "edges"),
    )


def friend_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per user id, the data quality issues that distort mutual-friend counts."""
    return audit_lists(_read_friend_lists(spark, data_dir))


def candidate_mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every two-hop candidate not already on the user's friend list, as input for downstream ranking."""
    return score_candidates(FriendGraph.as_listed(_read_friend_lists(spark, data_dir)))


def friendship_mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mutual friends of each reciprocal friendship as a measure of its strength."""
    return count_mutual_friends(
        FriendGraph.confirmed(_read_friend_lists(spark, data_dir))
    )


def explained_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten candidates with the mutual friends that explain each recommendation."""
    graph = FriendGraph.as_listed(_read_friend_lists(spark, data_dir))
    return with_intermediaries(graph, recommend(graph))


def confirmed_friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten candidates using only reciprocal edges, breaking ties by ascending numeric id."""
    return recommend(
        FriendGraph.confirmed(_read_friend_lists(spark, data_dir)),
        ties=Ties.NUMBER_ASCENDING,
    )


def hub_limited_recommendations(
    spark: SparkSession, data_dir: str, hub_limit: int = 50
) -> DataFrame:
    """Return each user's top ten candidates, ignoring high-degree mutual friends because they are a weak signal."""
    return recommend(
        FriendGraph.as_listed(_read_friend_lists(spark, data_dir)), hub_limit=hub_limit
    )


def recommendation_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish recommendations, upsert the incoming friend lists, and return users whose recommendations changed."""
    store = _load_store(spark, data_dir, output)
    store.publish()
    store.deliver(read_table(spark, data_dir, "adjacency_lines"))
    store.refresh()
    return store.changes_since(0)


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate per rank: how often users who sent a new friend list included the recommended person."""
    incoming_lists = filter_accepted(
        parse_adjacency_lines(read_table(spark, data_dir, "adjacency_lines"))
    )
    latest_lists = get_latest_records(
        incoming_lists, ["user_id"], ["sent_at", "line_id"]
    )
    holdout_lists = materialize(latest_lists.select("user_id", "friends"), "later")
    recommendations = recommend(
        FriendGraph.as_listed(_read_friend_lists(spark, data_dir)), users=holdout_lists
    )
    return compute_hit_rates(recommendations, holdout_lists)


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friend graph. Recommendations never cross components."""
    return connected_components(_read_friend_lists(spark, data_dir))


def candidate_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each user's two-hop candidate pool."""
    return estimate_reach(FriendGraph.as_listed(_read_friend_lists(spark, data_dir)))
