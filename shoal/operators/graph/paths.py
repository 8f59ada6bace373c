"""Two-hop paths: a ``candidate`` links to an intermediary (``middle``), which links to the user.

A path's score is the product of its two link weights (``times_listed``), and a candidate's ``mutual`` score is the
sum over its paths. In a symmetric graph with unit weights, this equals the number of mutual friends.
"""

from math import ceil, isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.text import escape_commas, join_array, unescape_commas
from shoal.operators import joins
from shoal.operators.graph.links import FriendGraph
from shoal.operators.joins import Tiling, lookup_join, split_by_bloom_filter
from shoal.session import get_shuffle_partitions
from shoal.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

PAIR_KEYS = ["user_id", "candidate"]
SOURCES_PER_BATCH = 500
# Target number of paths and links per partition when partitioning by user.
LOAD_PER_PART = 1_000_000


def get_first_hops(graph: FriendGraph) -> DataFrame:
    """Return all links as first hops: ``candidate``, ``middle``, ``first_weight``."""
    return graph.links.selectExpr(
        "user_id AS candidate", "friend_id AS middle", "times_listed AS first_weight"
    )


def get_second_hops(graph: FriendGraph) -> DataFrame:
    """Return all links as second hops: ``middle``, ``user_id``, ``second_weight``."""
    return graph.links.selectExpr(
        "user_id AS middle", "friend_id AS user_id", "times_listed AS second_weight"
    )


def get_in_degrees(graph: FriendGraph) -> DataFrame:
    """Return each ``middle`` account's in-degree (``n_listed_by``), which is its path count per outgoing link."""
    return graph.degrees.selectExpr("user_id AS middle", "n_listed_by")


def filter_ends_near_hubs(
    graph: FriendGraph, second_hops: DataFrame, degree_threshold: int
) -> DataFrame:
    """Keep all second hops of hubs and of the users that hubs link to.

    A hub has an in- or out-degree above ``degree_threshold``. Bloom filters avoid shuffling the links, so the result
    may also include all second hops of some false-positive users.
    """
    hubs = graph.degrees.filter(
        F.greatest("n_lists", "n_listed_by") > degree_threshold
    ).select("user_id")
    hops_from_hubs, _ = split_by_bloom_filter(
        second_hops, hubs.toDF("middle"), ["middle"]
    )
    return split_by_bloom_filter(
        second_hops, hubs.union(hops_from_hubs.select("user_id")), ["user_id"]
    )[0]


def find_users_over_limit(
    graph: FriendGraph, second_hops: DataFrame, limit: int
) -> DataFrame | None:
    """Return users whose path count over ``second_hops`` plus out-degree exceeds ``limit``, or None if none do."""
    if graph.max_degree * (graph.max_degree + 1) <= limit:
        return None
    # With in- and out-degrees of at most d, a user has at most d * d paths and d outgoing links.
    second_hops = filter_ends_near_hubs(graph, second_hops, isqrt(limit) - 1)
    path_counts = graph.join(second_hops, get_in_degrees(graph), "middle").selectExpr(
        "user_id", "n_listed_by AS load"
    )
    loads = path_counts.union(graph.degrees.select("user_id", "n_lists"))
    totals = loads.groupBy("user_id").agg(F.sum("load").alias("load"))
    skewed_users, metrics = materialize_with_metrics(
        totals.filter(F.col("load") > limit), "heavy", n=F.count("*")
    )
    return skewed_users if metrics["n"] else None


def plan_path_tiling(graph: FriendGraph, second_hops: DataFrame) -> Tiling:
    """Plan the tiled join between all first hops and the given subset of second hops."""
    if graph.max_degree <= joins.TILE_SIDE:
        return Tiling("middle")
    return Tiling.plan(
        get_in_degrees(graph)
        .join(second_hops.groupBy("middle").count(), "middle", "left")
        .fillna(0)
    )


def bundle_listers(links: DataFrame, size: int = SOURCES_PER_BATCH) -> DataFrame:
    """Batch first hops that differ only by candidate into comma-separated ``candidates`` of at most ``size`` ids.

    Paths are shuffled in this form, since an array would spend more bytes on offsets and padding than on short ids.
    """
    group_cols = [name for name in links.columns if name != "candidate"]
    return (
        links.filter(F.col("candidate").isNotNull())
        .groupBy(group_cols)
        .agg(F.collect_list(escape_commas("candidate")).alias("listers"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("listers"), F.lit(size)))
        )
        .select(
            *group_cols,
            join_array(F.slice("listers", "start", size)).alias("candidates"),
        )
    )


def enumerate_paths(
    graph: FriendGraph, second_hops: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Return one row per path that ends with a link in ``second_hops``.

    If ``n_partitions`` is set, paths are shuffled in batches to their user's partition (``_part``) and exploded there.
    """
    tiling = plan_path_tiling(graph, second_hops)
    first_hops = get_first_hops(graph)
    if n_partitions is None:
        return tiling.join(
            split_by_bloom_filter(first_hops, second_hops, ["middle"])[0], second_hops
        )
    batches = _repartition_by_user(
        tiling.join(first_hops, second_hops, condense=bundle_listers), n_partitions
    )
    paths = batches.withColumn("candidate", F.explode(F.split("candidates", ","))).drop(
        "candidates"
    )
    return paths.withColumn("candidate", unescape_commas("candidate"))


def _repartition_by_user(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Hash-partition by user, adding ``_part``. Aggregations and joins whose keys include it need no extra shuffle."""
    return rows.withColumn(
        "_part", F.pmod(F.hash("user_id"), F.lit(n_partitions))
    ).repartitionById(n_partitions, "_part")


def sum_path_scores(paths: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum path scores into a ``mutual`` score per user and candidate."""
    return paths.groupBy(*PAIR_KEYS, *extra_keys).agg(
        F.sum(F.col("first_weight") * F.col("second_weight")).alias("mutual")
    )


def exclude_self_and_friends(
    graph: FriendGraph,
    pairs: DataFrame,
    *extra_keys: str,
    links: DataFrame | None = None,
) -> DataFrame:
    """Drop pairs whose candidate is the user or an existing friend in ``links`` (default: the graph's links)."""
    friends = (graph.links if links is None else links).selectExpr(
        "user_id", "friend_id AS candidate", *extra_keys
    )
    return pairs.filter(F.col("user_id") != F.col("candidate")).join(
        friends, [*PAIR_KEYS, *extra_keys], "left_anti"
    )


def score_candidates(graph: FriendGraph) -> DataFrame:
    """Compute the ``mutual`` score of every user's candidates. The cost is proportional to the number of paths.

    Each user is scored in a single task, except for skewed users, whose paths are shuffled by user and candidate.
    """
    second_hops = get_second_hops(graph)
    skewed_users = find_users_over_limit(graph, second_hops, LOAD_PER_PART)
    if skewed_users is None:
        return _score_by_partition(graph, second_hops, graph.links)
    regular_hops, regular_links = (
        graph.join(df, skewed_users, "user_id", how="left_anti")
        for df in (second_hops, graph.links)
    )
    skewed_paths = enumerate_paths(
        graph, graph.join(second_hops, skewed_users, "user_id", how="left_semi")
    )
    return _score_by_partition(graph, regular_hops, regular_links).unionByName(
        exclude_self_and_friends(graph, sum_path_scores(skewed_paths))
    )


def _score_by_partition(
    graph: FriendGraph, second_hops: DataFrame, links: DataFrame
) -> DataFrame:
    n_partitions = max(
        get_shuffle_partitions(second_hops.sparkSession),
        ceil((graph.n_paths + graph.n_links) / LOAD_PER_PART),
    )
    scores = sum_path_scores(enumerate_paths(graph, second_hops, n_partitions), "_part")
    # Links per partition are bounded, and a shuffled hash join avoids sorting the much larger set of pairs.
    links = _repartition_by_user(links, n_partitions).hint("shuffle_hash")
    return exclude_self_and_friends(graph, scores, "_part", links=links).drop("_part")


def with_intermediaries(graph: FriendGraph, pairs: DataFrame) -> DataFrame:
    """Add ``via``, the sorted array of intermediaries, to distinct pairs. Pairs without a path are dropped.

    Intermediaries are both out-neighbors of the candidate and in-neighbors of the user. If both sets fit in one tile,
    they are intersected as arrays, keeping one row per pair. Other pairs fall back to joins on individual links.
    """
    out_neighbors = _group_low_degree_links(
        graph, get_first_hops(graph), "candidate", "n_lists"
    ).toDF("candidate", "_list")
    in_neighbors = _group_low_degree_links(
        graph, get_second_hops(graph), "user_id", "n_listed_by"
    ).toDF("user_id", "_listers")
    # Shuffle the in-neighbors with the pairs: a user has few candidates, but a candidate may have any number of users.
    joined = graph.join(
        graph.join(pairs, in_neighbors, "user_id", how="left"),
        out_neighbors,
        "candidate",
        how="left",
    )
    with_via = joined.select(
        *pairs.columns,
        F.sort_array(F.array_intersect("_list", "_listers")).alias("via"),
    )
    if graph.max_degree > joins.TILE_SIDE:
        with_via = materialize(with_via, "explained")
        with_via = with_via.unionByName(
            _search_intermediaries(graph, with_via.filter("via IS NULL").drop("via"))
        )
    return with_via.filter(F.array_size("via") > 0)


def _group_low_degree_links(
    graph: FriendGraph, links: DataFrame, key: str, degree_col: str
) -> DataFrame:
    """Collect intermediaries into one array per ``key``, skipping ids whose ``degree_col`` exceeds the tile size."""
    if graph.max_degree > joins.TILE_SIDE:
        hubs = graph.degrees.filter(F.col(degree_col) > joins.TILE_SIDE).select(
            F.col("user_id").alias(key)
        )
        links = lookup_join(
            links, *materialize_with_count(hubs, "large"), [key], "left_anti"
        )
    return materialize(
        links.groupBy(key).agg(F.collect_list("middle").alias("middles")), "middles"
    )


def _search_intermediaries(graph: FriendGraph, pairs: DataFrame) -> DataFrame:
    """Add ``via`` without collecting an adjacency list into a single row.

    The search expands the smaller of the candidate's out-neighbors and the user's in-neighbors, then looks up the
    other hop. This avoids expanding a hub's adjacency list for every user it is recommended to.
    """
    user = F.col("user_id")
    candidate = F.col("candidate")
    with_degrees = graph.join(
        pairs, graph.degrees.select("user_id", "n_listed_by"), "user_id"
    )
    with_degrees = graph.join(
        with_degrees,
        graph.degrees.select(user.alias("candidate"), "n_lists"),
        "candidate",
    )
    is_forward = F.col("n_lists") <= F.col("n_listed_by")
    start = F.when(is_forward, candidate).otherwise(user)
    searches = materialize(
        with_degrees.select(
            *pairs.columns, start.alias("start"), is_forward.alias("forward")
        ),
        "searches",
    )

    hops = graph.links.selectExpr(
        "stack(2, user_id, true, friend_id, friend_id, false, user_id) AS (start, forward, middle)"
    )
    hops, _ = split_by_bloom_filter(
        hops,
        searches.selectExpr("explode(array(user_id, candidate)) AS start"),
        ["start"],
    )
    partial_paths = (
        _plan_search_tiling(graph, searches)
        .join(hops, searches, "forward")
        .withColumns(
            {
                "start": F.when(F.col("forward"), user).otherwise(candidate),
                "forward": ~F.col("forward"),
            }
        )
    )
    complete_paths = partial_paths.join(
        hops, ["start", "forward", "middle"], "left_semi"
    )
    return complete_paths.groupBy(pairs.columns).agg(
        F.sort_array(F.collect_list("middle")).alias("via")
    )


def _plan_search_tiling(graph: FriendGraph, searches: DataFrame) -> Tiling:
    """Plan the tiled join between each id's links and the searches that start there. Either side may be skewed."""
    if graph.max_degree <= joins.TILE_SIDE:
        return Tiling("start")
    link_counts = graph.degrees.selectExpr(
        "user_id AS start", "greatest(n_lists, n_listed_by) AS n_links"
    )
    return Tiling.plan(link_counts.join(searches.groupBy("start").count(), "start"))
