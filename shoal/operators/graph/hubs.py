"""Compute exact recommendations without enumerating all pairs of a hub's neighbours.

An account with a million incoming and outgoing links lies on a trillion paths, but every user it links to ranks its
in-neighbours in the same order. Each user's largest hubs therefore form a *chain* whose links are not traversed. For
each distinct chain prefix, the in-neighbours of its last hub are ranked once, and all users with that prefix share
the resulting *shortlist*.

The result is exact. A candidate with a path outside the chain is found by traversal, and its paths through the chain
are looked up. Any other candidate gets its full score under the prefix ending with the last hub it links to. Any
candidate that outranks it there also outranks it overall, so it can only reach the top N from the head of that
shortlist. If a user already links to too many shortlisted candidates to guarantee this, the chain is truncated and
the removed links fall back to traversal.

A chain only reduces cost if many users share it and it covers most of a user's paths. Paths are therefore counted
first, and each user keeps the chain prefix with the highest estimated saving, which may be empty.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.operators.frames import union_all
from shoal.operators.graph.links import FriendGraph
from shoal.operators.graph.paths import (
    PAIR_KEYS,
    sum_path_scores,
    filter_ends_near_hubs,
    get_first_hops,
    get_in_degrees,
    exclude_self_and_friends,
    enumerate_paths,
)
from shoal.operators.graph.scoring import Ties, get_top_candidates
from shoal.operators.joins import hot_keys, salted_join
from shoal.operators.ranking import collect_list_by_rank, top_n_per_group
from shoal.storage.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class ShortlistSettings:
    """Tuning options for hub shortlists. These affect performance only, never the result."""

    min_saving: float = 50e6
    """Minimum total saving, in paths, required to use chains instead of a full traversal."""
    row_cost: float = 8
    """Cost of processing one path as a row, relative to counting one path in an array."""
    min_listers: int = 1000
    """In-degree above which an account is treated as a hub."""
    chain_length: int = 32
    """Maximum chain length. Cost grows quadratically with length, so much shorter chains are usually selected."""
    spare: int = 22
    """Extra shortlist entries beyond the top N, to allow for excluding the user and their existing friends."""


def rank_with_shortlists(
    graph: FriendGraph, ends: DataFrame, n: int, ties: Ties, settings: ShortlistSettings
) -> DataFrame:
    """Return the same rows as ``get_top_candidates`` by merging traversal, chain and shortlist scores.

    Each score is a lower bound, and at least one is exact for every top candidate.
    """
    chains, plan_metrics = _plan_chains(graph, ends, settings)
    if not plan_metrics["longest"] or plan_metrics["saving"] < settings.min_saving:
        return get_top_candidates(graph, ends, n, ties)

    hubs = chains.selectExpr("explode(chain.hub) AS middle").distinct()
    hub_links = materialize(
        graph.join(get_first_hops(graph), hubs, "middle", how="left_semi"), "hub-links"
    )
    prefixes = _build_chain_prefixes(chains)
    shortlists = _shortlists(
        graph, prefixes, hub_links, n + settings.spare, ties, plan_metrics["longest"]
    )
    user_shortlists = _get_user_shortlists(graph, prefixes, shortlists)
    traversal_links = _get_links_to_traverse(
        graph,
        ends,
        chains,
        exhausted=user_shortlists.filter(F.size("listed") >= settings.spare),
    )

    chain_scores = _score_with_chain_hubs(
        graph,
        enumerate_paths(graph, traversal_links.filter("size(chain) > 0")),
        hub_links,
        plan_metrics["longest"],
    )
    scores = [
        get_top_candidates(graph, traversal_links.drop("chain"), n, ties),
        ties.top(exclude_self_and_friends(graph, chain_scores), n),
        _take_new_candidates(user_shortlists, n),
    ]
    return _merge_top_candidates(scores, n, ties)


def _plan_chains(
    graph: FriendGraph, ends: DataFrame, settings: ShortlistSettings
) -> tuple[DataFrame, dict]:
    """Select the best ``chain`` for each user who benefits from one.

    Return the chains and their metrics: the total ``saving`` in paths and the ``longest`` chain length.

    A chain avoids enumerating the paths through its hubs. In exchange, the user shares the cost of ranking each
    prefix, and each of the user's remaining paths requires one lookup per hub.
    """
    ends_with_degrees = graph.join(
        filter_ends_near_hubs(graph, ends, settings.min_listers),
        get_in_degrees(graph),
        "middle",
    )
    hub_ends = ends_with_degrees.filter(F.col("n_listed_by") > settings.min_listers)
    link = F.struct(
        F.col("middle").alias("hub"), F.col("second_weight").alias("hub_weight")
    )
    longest_chains = (
        top_n_per_group(
            hub_ends,
            ["user_id"],
            [F.desc("n_listed_by"), "middle"],
            settings.chain_length,
        )
        .groupBy("user_id")
        .agg(
            collect_list_by_rank(link).alias("chain"),
            collect_list_by_rank("n_listed_by").alias("listers"),
        )
        .join(
            ends_with_degrees.groupBy("user_id").agg(
                F.sum("n_listed_by").alias("n_paths")
            ),
            "user_id",
        )
    )
    extra_exprs = (
        "slice(chain, 1, depth + 1) AS option",
        "listers[depth] AS n_listers",
        "n_paths",
    )
    options = materialize(
        _build_chain_prefixes(longest_chains, *extra_exprs), "chain-options"
    )
    options_with_counts = salted_join(
        options,
        options.groupBy("prefix").count(),
        ["prefix"],
        hot_keys(options, "prefix"),
    )

    cumulative_window = Window.partitionBy("user_id").orderBy("depth")
    length = F.col("depth") + 1
    skipped_paths, ranking_cost = (
        F.sum(cost).over(cumulative_window)
        for cost in ("n_listers", length * F.col("n_listers") / F.col("count"))
    )
    options_with_savings = options_with_counts.withColumn(
        "saving",
        skipped_paths
        - settings.row_cost
        * (ranking_cost + length * (F.col("n_paths") - skipped_paths)),
    )
    best_options = top_n_per_group(
        options_with_savings.filter("saving > 0"),
        ["user_id"],
        [F.desc("saving"), "depth"],
        1,
    )
    chains = best_options.selectExpr("user_id", "option AS chain", "saving")
    return materialize_with_metrics(
        chains, "chains", saving=F.sum("saving"), longest=F.max(F.size("chain"))
    )


def _build_chain_prefixes(chains: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per user and hub, with the ``prefix`` ending there and the ``chain`` of ``depth`` preceding hubs.

    In a single-hub prefix, the weight does not affect the ranking of in-neighbours, so it is factored out as ``scale``.
    """
    links = chains.selectExpr("*", "posexplode(chain) AS (depth, link)").selectExpr(
        "user_id",
        "depth",
        *extra_exprs,
        "link.hub AS middle",
        "if(depth = 0, 1, link.hub_weight) AS second_weight",
        "if(depth = 0, link.hub_weight, 1) AS scale",
        "slice(chain, 1, depth) AS chain",
    )
    return links.withColumn(
        "prefix", F.to_json(F.struct("chain", "middle", "second_weight"))
    )


def _shortlists(
    graph: FriendGraph,
    prefixes: DataFrame,
    hub_links: DataFrame,
    length: int,
    ties: Ties,
    chain_length: int,
) -> DataFrame:
    """Build each prefix's ``shortlist``: the top in-neighbours of its last hub, scored as if the prefix were a user."""
    prefix_ends = prefixes.selectExpr(
        "prefix AS user_id", "middle", "second_weight", "chain"
    ).distinct()
    paths = enumerate_paths(graph, materialize(prefix_ends, "prefixes"))
    scores = [
        sum_path_scores(paths),
        _score_with_chain_hubs(graph, paths, hub_links, chain_length),
    ]
    top_candidates = _merge_top_candidates(
        [ties.top(df, length) for df in scores], length, ties
    )
    shortlist = collect_list_by_rank(F.struct("candidate", "mutual")).alias("shortlist")
    return materialize(
        top_candidates.groupBy(F.col("user_id").alias("prefix")).agg(shortlist),
        "shortlists",
    )


def _get_user_shortlists(
    graph: FriendGraph, prefixes: DataFrame, shortlists: DataFrame
) -> DataFrame:
    """Return each user's shortlists, with ``listed`` holding the candidates the user already links to."""
    user_prefixes = prefixes.select("prefix", "user_id", "depth", "scale")
    user_shortlists = salted_join(
        user_prefixes, shortlists, ["prefix"], hot_keys(user_prefixes, "prefix")
    ).drop("prefix")
    shortlisted = shortlists.selectExpr(
        "explode(shortlist.candidate) AS candidate"
    ).distinct()
    links = graph.join(
        graph.links.selectExpr("user_id", "friend_id AS candidate"),
        shortlisted,
        "candidate",
    )
    existing_friends = (
        user_shortlists.selectExpr(
            "user_id", "depth", "explode(shortlist.candidate) AS candidate"
        )
        .join(materialize(links, "shortlisted-links"), PAIR_KEYS, "left_semi")
        .groupBy("user_id", "depth")
        .agg(F.collect_list("candidate").alias("listed"))
    )
    shortlists_with_friends = user_shortlists.join(
        materialize(existing_friends, "listed"), ["user_id", "depth"], "left"
    )
    return shortlists_with_friends.withColumn("listed", F.coalesce("listed", F.array()))


def _take_new_candidates(user_shortlists: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` scored candidates from each shortlist, excluding the user and their existing friends."""
    is_new = "entry -> entry.candidate <> user_id AND NOT array_contains(listed, entry.candidate)"
    top_candidates = user_shortlists.selectExpr(
        "user_id", "scale", f"inline(slice(filter(shortlist, {is_new}), 1, {n}))"
    )
    return top_candidates.selectExpr(*PAIR_KEYS, "mutual * scale AS mutual")


def _get_links_to_traverse(
    graph: FriendGraph, ends: DataFrame, chains: DataFrame, exhausted: DataFrame
) -> DataFrame:
    """Truncate each user's ``chain`` before their first exhausted shortlist and return the links outside it."""
    cutoff_depths = exhausted.groupBy("user_id").agg(F.min("depth").alias("kept"))
    truncated_chain_expr = "slice(chain, 1, coalesce(kept, size(chain))) AS chain"
    chains = chains.join(cutoff_depths, "user_id", "left").selectExpr(
        "user_id", truncated_chain_expr
    )
    ends_with_chain = graph.join(ends, chains, "user_id", how="left")
    return materialize(
        ends_with_chain.filter(
            "chain IS NULL OR NOT array_contains(chain.hub, middle)"
        ),
        "walked",
    )


def _score_with_chain_hubs(
    graph: FriendGraph, paths: DataFrame, hub_links: DataFrame, chain_length: int
) -> DataFrame:
    """Compute full scores for candidates in ``paths`` that also link to a hub in the user's chain.

    The join repeats a pair's paths for each matching hub, so they are summed per chain position to avoid double counting.
    """
    probes = paths.selectExpr(
        *PAIR_KEYS,
        "first_weight * second_weight AS walked",
        "posexplode(chain) AS (place, link)",
    )
    matches = graph.join(
        probes.withColumn("middle", F.col("link.hub")), hub_links, "candidate", "middle"
    )
    positions = range(chain_length)
    traversal_scores_sql = ", ".join(
        f"sum(if(place = {position}, walked, 0))" for position in positions
    )
    hub_score_sql = " + ".join(
        f"max(if(place = {position}, first_weight * link.hub_weight, 0))"
        for position in positions
    )
    return matches.groupBy(PAIR_KEYS).agg(
        F.expr(f"greatest(0, {traversal_scores_sql}) + {hub_score_sql} AS mutual")
    )


def _merge_top_candidates(score_dfs: list[DataFrame], n: int, ties: Ties) -> DataFrame:
    """Return each user's top ``n`` candidates, ranked by their maximum score across ``score_dfs``."""
    scores = union_all(df.select(*PAIR_KEYS, "mutual") for df in score_dfs)
    return ties.top(scores.groupBy(PAIR_KEYS).agg(F.max("mutual").alias("mutual")), n)
