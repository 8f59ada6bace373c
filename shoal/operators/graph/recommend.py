"""Friend recommendations: each user's non-friends with the most mutual friends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.text import join_array
from shoal.operators.graph.hubs import ShortlistSettings, rank_with_shortlists
from shoal.operators.graph.links import FriendGraph
from shoal.operators.graph.paths import PAIR_KEYS, get_second_hops
from shoal.operators.graph.scoring import Ties, get_top_candidates
from shoal.operators.ranking import collect_list_by_rank

TOP_N = 10


def recommend(
    graph: FriendGraph,
    top_n: int = TOP_N,
    ties: Ties = Ties.TEXT_DESCENDING,
    users: DataFrame | None = None,
    hub_limit: int | None = None,
    shortlisting: ShortlistSettings = ShortlistSettings(),
) -> DataFrame:
    """Return each user's ``top_n`` candidates as rows of ``user_id``, ``rank``, ``candidate`` and ``mutual``.

    ``users`` restricts the computation to the given ``user_id`` values. If ``hub_limit`` is set, accounts with a
    higher in- or out-degree are excluded as intermediaries. Users without candidates have no rows.
    """
    second_hops = get_second_hops(graph)
    if users is not None:
        second_hops = graph.join(
            second_hops, users.select("user_id"), "user_id", how="left_semi"
        )
    if hub_limit is not None:
        hubs = graph.degrees.filter(F.greatest("n_lists", "n_listed_by") > hub_limit)
        second_hops = graph.join(
            second_hops,
            hubs.select(F.col("user_id").alias("middle")),
            "middle",
            how="left_anti",
        )

    may_have_hubs = (
        min(graph.max_degree, hub_limit or graph.max_degree) > shortlisting.min_listers
    )
    if not may_have_hubs or graph.n_paths < shortlisting.min_saving:
        return get_top_candidates(graph, second_hops, top_n, ties)
    return rank_with_shortlists(graph, second_hops, top_n, ties, shortlisting)


def format_candidate_lists(recommendations: DataFrame) -> DataFrame:
    """Format each user's ``candidates`` as a comma-separated string in rank order."""
    return recommendations.groupBy("user_id").agg(
        join_array(collect_list_by_rank("candidate")).alias("candidates")
    )


def compute_hit_rates(
    recommendations: DataFrame, later_friend_lists: DataFrame
) -> DataFrame:
    """Compute the hit rate per rank, where a hit is a recommendation found in the user's later friend list."""
    later_links = later_friend_lists.select(
        "user_id",
        F.explode(F.array_distinct("friends")).alias("candidate"),
        F.lit(True).alias("is_hit"),
    )
    return (
        recommendations.join(later_links, PAIR_KEYS, "left")
        .groupBy("rank")
        .agg(F.count("*").alias("n_shown"), F.count("is_hit").alias("n_hits"))
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_shown"))
    )


def find_affected_users(graph: FriendGraph, changed_links: DataFrame) -> DataFrame:
    """Find users whose candidates may be affected by inserted, updated or deleted links.

    A link affects its source (as an existing friendship), its target (as a second hop) and the target's out-neighbors
    (as a first hop).
    """
    targets = changed_links.select(F.col("friend_id").alias("user_id")).distinct()
    target_neighbors = graph.join(
        graph.links, targets, "user_id", how="left_semi"
    ).select("friend_id")
    return (
        changed_links.selectExpr("explode(array(user_id, friend_id)) AS user_id")
        .union(target_neighbors)
        .distinct()
    )
