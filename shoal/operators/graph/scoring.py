"""Rank each user's candidates over a given set of paths.

Paths far outnumber links, so they are not exploded into rows. An intermediary's in-neighbors are shuffled as
comma-separated strings to each user it links to, and that user's task counts and ranks them in one sort. Users with
too many paths for one task fall back to a regular aggregation, which is distributed across all tasks and can spill.
"""

from collections.abc import Iterator
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.kernels import (
    buffer_batches,
    top_n_by_total_weight,
    rebatch_by_key,
)
from shoal.functions.text import escape_commas
from shoal.operators.graph.links import FriendGraph
from shoal.operators.graph.paths import (
    sum_path_scores,
    bundle_listers,
    get_first_hops,
    exclude_self_and_friends,
    plan_path_tiling,
    find_users_over_limit,
    enumerate_paths,
)
from shoal.operators.ranking import top_n_per_group

LISTERS_PER_ARRAY = 500
MAX_PATHS_PER_USER = 1_000_000

_RANKED_COLUMN_TYPES = {
    "user_id": "string",
    "rank": "int",
    "candidate": "string",
    "mutual": "bigint",
}


class Ties(Enum):
    """Sort order for candidates with equal scores."""

    TEXT_DESCENDING = "text-descending"
    NUMBER_ASCENDING = "number-ascending"

    def top(self, scores: DataFrame, n: int) -> DataFrame:
        """Return the top ``n`` rows of ``scores`` per user."""
        tie_order = (
            [F.desc("candidate")]
            if self is Ties.TEXT_DESCENDING
            else [F.length("candidate"), "candidate"]
        )
        return top_n_per_group(
            scores, ["user_id"], [F.desc("mutual"), *tie_order], n
        ).select(*_RANKED_COLUMN_TYPES)


def get_top_candidates(
    graph: FriendGraph, second_hops: DataFrame, n: int, ties: Ties
) -> DataFrame:
    """Return each user's top ``n`` non-friends, scored over the paths that end with a link in ``second_hops``."""
    skewed_users = _find_skewed_users(graph, second_hops)
    if skewed_users is None:
        return _rank_in_tasks(graph, second_hops, graph.links, n, ties)
    regular_hops, regular_links = (
        df.join(skewed_users, "user_id", "left_anti")
        for df in (second_hops, graph.links)
    )
    skewed_scores = exclude_self_and_friends(
        graph,
        sum_path_scores(
            enumerate_paths(
                graph, second_hops.join(skewed_users, "user_id", "left_semi")
            )
        ),
    )
    return _rank_in_tasks(graph, regular_hops, regular_links, n, ties).union(
        ties.top(skewed_scores, n)
    )


def _find_skewed_users(graph: FriendGraph, second_hops: DataFrame) -> DataFrame | None:
    """Return users with too many paths and outgoing links for one task, or None if there are none."""
    return find_users_over_limit(graph, second_hops, MAX_PATHS_PER_USER)


def _group_link_sources(links: DataFrame) -> DataFrame:
    """Batch link sources by intermediary and weight into ``candidates`` strings that split into bounded arrays."""
    return bundle_listers(links, LISTERS_PER_ARRAY)


def _rank_in_tasks(
    graph: FriendGraph,
    second_hops: DataFrame,
    existing_links: DataFrame,
    n: int,
    ties: Ties,
) -> DataFrame:
    path_batches = plan_path_tiling(graph, second_hops).join(
        get_first_hops(graph), second_hops, condense=_group_link_sources
    )
    candidates = path_batches.selectExpr(
        "user_id", "candidates", "first_weight * second_weight AS weight"
    )
    # A weight of zero marks a candidate as excluded.
    exclusions = existing_links.select(
        "user_id",
        escape_commas("friend_id").alias("candidates"),
        F.lit(0).alias("weight"),
    )
    shortest_first = ties is Ties.NUMBER_ASCENDING

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return buffer_batches(
            _rank_users(batch, n, shortest_first)
            for batch in rebatch_by_key(batches, "user_id")
        )

    by_user = (
        candidates.unionByName(exclusions)
        .repartition("user_id")
        .sortWithinPartitions("user_id")
    )
    return by_user.mapInArrow(
        rank_partition, ", ".join(map(" ".join, _RANKED_COLUMN_TYPES.items()))
    )


def _split_candidates(comma_lists: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return each entry's row index and unescaped id. Dictionary encoding keeps only distinct strings in memory."""
    entries = pc.split_pattern(comma_lists, ",")
    row_idx = np.arange(len(entries), dtype=np.int32).repeat(
        entries.value_lengths().to_numpy()
    )
    escaped = entries.flatten().dictionary_encode()
    ids = pc.replace_substring(
        pc.replace_substring(escaped.dictionary, "%2C", ","), "%25", "%"
    )
    return row_idx, pa.DictionaryArray.from_arrays(escaped.indices, ids)


def _rank_users(batch: pa.RecordBatch, n: int, shortest_first: bool) -> pa.RecordBatch:
    """Rank candidates in a batch that contains all rows for its users. Candidates are indexed in tie-break order."""
    users = batch["user_id"].dictionary_encode()
    row_idx, candidates = _split_candidates(batch["candidates"])
    sort_keys = pa.table(
        {"text": candidates.dictionary, "length": pc.utf8_length(candidates.dictionary)}
    )
    tie_order = (
        [("length", "ascending"), ("text", "ascending")]
        if shortest_first
        else [("text", "descending")]
    )
    sort_idx = pc.sort_indices(sort_keys, tie_order).to_numpy()
    sorted_ids = candidates.dictionary.take(sort_idx)

    user_idx = users.indices.to_numpy()[row_idx]
    candidate_idx = np.argsort(sort_idx)[candidates.indices.to_numpy()]
    weights = batch["weight"].to_numpy()[row_idx]
    self_idx = pc.index_in(users.dictionary, sorted_ids).fill_null(-1).to_numpy()
    weights[candidate_idx == self_idx[user_idx]] = 0

    user_idx, ranks, candidate_idx, scores = top_n_by_total_weight(
        user_idx, candidate_idx, weights, n
    )
    columns = [
        users.dictionary.take(user_idx),
        ranks.astype(np.int32),
        sorted_ids.take(candidate_idx),
        scores,
    ]
    return pa.record_batch(columns, names=list(_RANKED_COLUMN_TYPES))
