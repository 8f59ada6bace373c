"""Mutual friend counts for existing friendships, computed by triangle counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.operators.graph.links import FriendGraph
from shoal.storage.scratch import materialize


def count_mutual_friends(graph: FriendGraph) -> DataFrame:
    """Count the ``mutual`` friends of each friendship ``user_a`` < ``user_b`` in a confirmed (symmetric) graph.

    Each friendship is oriented from the lower-degree user to the higher-degree one. With m friendships, this bounds
    the out-degree by sqrt(2m) and leaves hubs with very few outgoing links. Each triangle is found exactly once, by
    intersecting two of these short adjacency lists.
    """
    oriented = materialize(_orient_by_degree(graph), "upward")
    adjacency = oriented.groupBy("user_id").agg(
        F.collect_list("friend_id").alias("above_user")
    )
    joined = graph.join(
        oriented.join(adjacency, "user_id"),
        adjacency.toDF("friend_id", "above_friend"),
        "friend_id",
        how="left",
    )
    common_neighbors = F.coalesce(
        F.array_intersect("above_user", "above_friend"), F.array()
    )
    triangles = joined.select(
        "user_id", "friend_id", F.explode_outer(common_neighbors).alias("apex")
    )

    edges = triangles.selectExpr(
        "stack(3, user_id, friend_id, user_id, apex, friend_id, apex) AS (one, other)",
        "apex",
    ).filter(F.col("other").isNotNull())
    pair_keys = F.least("one", "other").alias("user_a"), F.greatest(
        "one", "other"
    ).alias("user_b")
    return edges.groupBy(*pair_keys).agg(F.count("apex").alias("mutual"))


def _orient_by_degree(graph: FriendGraph) -> DataFrame:
    degrees = graph.degrees.select("user_id", "n_lists")
    with_degrees = graph.join(
        graph.links, degrees.toDF("user_id", "user_degree"), "user_id"
    )
    with_degrees = graph.join(
        with_degrees, degrees.toDF("friend_id", "friend_degree"), "friend_id"
    )
    return with_degrees.filter(
        "(user_degree, user_id) < (friend_degree, friend_id)"
    ).select("user_id", "friend_id")
