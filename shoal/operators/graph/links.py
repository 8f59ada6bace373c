"""The friend graph as a table of directed links, with basic link queries and statistics."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.numbers import estimate_distinct_count, distinct_sketch
from shoal.operators import joins
from shoal.storage.scratch import materialize, materialize_with_metrics


def explode_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """Explode friend lists into (``user_id``, ``friend_id``) rows, keeping duplicates."""
    return friend_lists.select("user_id", F.explode("friends").alias("friend_id"))


def count_links(links: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct link as ``times_listed``."""
    return links.groupBy("user_id", "friend_id").agg(F.count("*").alias("times_listed"))


def get_distinct_links(friend_lists: DataFrame) -> DataFrame:
    """Return the deduplicated links in the friend lists, with their occurrence count ``times_listed``.

    Only users with multiple rows or repeated entries can have duplicate links, so the other lists skip the shuffle.
    """
    has_duplicates = F.size(F.array_distinct("friends")) < F.size("friends")
    users = friend_lists.groupBy("user_id").agg(
        ((F.count("*") > 1) | F.bool_or(has_duplicates)).alias("may_repeat")
    )
    lists_to_dedupe, unique_lists = joins.split_by_bloom_filter(
        friend_lists, users.filter("may_repeat"), ["user_id"]
    )
    return count_links(explode_friend_lists(lists_to_dedupe)).union(
        explode_friend_lists(unique_lists).withColumn("times_listed", F.lit(1))
    )


def find_changed_links(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the (``user_id``, ``friend_id``) links whose occurrence counts differ between two snapshots."""
    signed_links = (
        explode_friend_lists(before)
        .withColumn("sign", F.lit(-1))
        .union(explode_friend_lists(after).withColumn("sign", F.lit(1)))
    )
    deltas = signed_links.groupBy("user_id", "friend_id").agg(
        F.sum("sign").alias("balance")
    )
    return deltas.filter("balance <> 0").drop("balance")


def get_linked_pairs(friend_lists: DataFrame) -> DataFrame:
    """Return one row per linked pair, ``user_a`` <= ``user_b``, with the link counts ``a_to_b`` and ``b_to_a``.

    Both directions are counted in a single aggregation to avoid a self-join.
    """
    user = F.col("user_id")
    friend = F.col("friend_id")
    return (
        explode_friend_lists(friend_lists)
        .groupBy(
            F.least(user, friend).alias("user_a"),
            F.greatest(user, friend).alias("user_b"),
        )
        .agg(
            F.count_if(user <= friend).alias("a_to_b"),
            F.count_if(user >= friend).alias("b_to_a"),
        )
    )


def get_reciprocal_pairs(friend_lists: DataFrame) -> DataFrame:
    """Return the pairs ``user_a`` < ``user_b`` that are linked in both directions."""
    return (
        get_linked_pairs(friend_lists)
        .filter("user_a < user_b AND a_to_b > 0 AND b_to_a > 0")
        .select("user_a", "user_b")
    )


def _symmetrize_pairs(friend_lists: DataFrame) -> DataFrame:
    """Return a row for each direction of every linked pair, even if the link is one-way. Self-links appear once."""
    columns = ("user_id", "friend_id", "times_listed", "times_listed_back")
    directions = [
        ("user_a", "user_b", "a_to_b", "b_to_a"),
        ("user_b", "user_a", "b_to_a", "a_to_b"),
    ]
    directed_pairs = F.array(
        *(
            F.struct(*(F.col(old).alias(new) for old, new in zip(direction, columns)))
            for direction in directions
        )
    )
    n_directions = F.when(F.col("user_a") == F.col("user_b"), 1).otherwise(2)
    return get_linked_pairs(friend_lists).select(
        F.inline(F.slice(directed_pairs, 1, n_directions))
    )


def links_with_reverse(friend_lists: DataFrame) -> DataFrame:
    """Return each distinct link with its count, ``times_listed``, and its reverse count, ``times_listed_back``."""
    return _symmetrize_pairs(friend_lists).filter("times_listed > 0")


def audit_lists(friend_lists: DataFrame) -> DataFrame:
    """Report per id what distorts mutual-friend counts: degree, one-way links, duplicates, self-links, missing rows."""
    is_not_self = F.col("user_id") != F.col("friend_id")
    has_outgoing = F.col("times_listed") > 0
    has_incoming = F.col("times_listed_back") > 0
    audit_rows = _symmetrize_pairs(friend_lists).unionByName(
        friend_lists.select("user_id"), allowMissingColumns=True
    )
    return audit_rows.groupBy("user_id").agg(
        F.count_if(F.col("friend_id").isNull()).alias("n_rows"),
        F.count_if(is_not_self & has_outgoing).alias("n_friends"),
        F.count_if(is_not_self & has_incoming).alias("n_listed_by"),
        F.count_if(has_outgoing & ~has_incoming).alias("n_one_way"),
        F.sum(F.when(has_outgoing, F.col("times_listed") - 1).otherwise(0)).alias(
            "n_repeats"
        ),
        (F.count_if(~is_not_self) > 0).alias("lists_self"),
    )


@dataclass(frozen=True)
class FriendGraph:
    """Materialized links, with the degree statistics used to detect join skew."""

    links: DataFrame
    """``user_id``, ``friend_id``, ``times_listed``: one row per distinct link."""
    degrees: DataFrame
    """``user_id``, ``n_lists``, ``n_listed_by``: out-degree and in-degree of each linked id, over distinct links."""
    n_ids: int
    n_links: int
    n_paths: float
    """The number of two-hop paths."""
    max_degree: int

    @classmethod
    def from_links(cls, links: DataFrame) -> "FriendGraph":
        """Build a graph from deduplicated links."""
        links = materialize(links, "links")
        endpoints = links.select("user_id", F.lit(True).alias("is_source")).union(
            links.select("friend_id", F.lit(False))
        )
        out_degree = F.col("n_lists")
        in_degree = F.col("n_listed_by")
        degrees, metrics = materialize_with_metrics(
            endpoints.groupBy("user_id").agg(
                F.count_if("is_source").alias("n_lists"),
                F.count_if(~F.col("is_source")).alias("n_listed_by"),
            ),
            "degrees",
            n_ids=F.count("*"),
            n_links=F.sum(out_degree),
            n_paths=F.sum(out_degree.cast("double") * in_degree),
            max_degree=F.max(F.greatest(out_degree, in_degree)),
        )
        return cls(
            links, degrees, **{name: value or 0 for name, value in metrics.items()}
        )

    @classmethod
    def as_listed(cls, friend_lists: DataFrame) -> "FriendGraph":
        """Build a directed graph from the friend lists, preserving duplicate counts and self-links."""
        return cls.from_links(get_distinct_links(friend_lists))

    @classmethod
    def confirmed(cls, friend_lists: DataFrame) -> "FriendGraph":
        """Build a graph of reciprocal friendships, each counted once per direction."""
        both_directions = F.stack(
            F.lit(2), "user_a", "user_b", "user_b", "user_a"
        ).alias("user_id", "friend_id")
        return cls.from_links(
            get_reciprocal_pairs(friend_lists).select(
                both_directions, F.lit(1).cast("bigint").alias("times_listed")
            )
        )

    @cached_property
    def hot_ids(self) -> DataFrame | None:
        """The hot keys, if any: ids with too many links for a single task."""
        if self.max_degree <= joins.HOT_ROWS:
            return None
        return joins.hot_keys(
            self.degrees, "user_id", F.col("n_lists") + F.col("n_listed_by")
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
    ) -> DataFrame:
        """Join on ``join_keys``, salting hot ids to reduce skew. The first key must contain ids from this graph."""
        return joins.salted_join(df, lookup_df, join_keys, self.hot_ids, how)


def estimate_reach(graph: FriendGraph) -> DataFrame:
    """Estimate each user's ``reach``: the number of distinct ids with a two-hop path to that user.

    One HyperLogLog sketch of each account's in-neighbours is propagated along its links instead of the full id set.
    """
    sketches = graph.links.groupBy(F.col("friend_id").alias("middle")).agg(
        distinct_sketch("user_id").alias("listers")
    )
    second_hops = graph.links.select(
        F.col("user_id").alias("middle"), F.col("friend_id").alias("user_id")
    )
    return (
        graph.join(second_hops, sketches, "middle")
        .groupBy("user_id")
        .agg(estimate_distinct_count(F.hll_union_agg("listers")).alias("reach"))
    )
