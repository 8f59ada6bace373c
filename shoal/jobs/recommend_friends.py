"""Read adjacency lists and write friend recommendations as text files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoal.operators.graph.links import FriendGraph
from shoal.operators.graph.recommend import TOP_N, format_candidate_lists, recommend
from shoal.operators.graph.scoring import Ties
from shoal.sources.adjacency import read_adjacency
from shoal.sources.lines import filter_accepted, filter_rejected
from shoal.storage.files import check_paths

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecommendationRun:
    """Counts of users written and input lines rejected by a recommendation job."""

    n_users: int
    n_rejected_lines: int


def format_recommendation_lines(recommendations: DataFrame) -> DataFrame:
    """Format one ``line`` per user: the user id, a tab and the comma-separated candidates in rank order."""
    line = F.concat_ws("\t", "user_id", "candidates")
    return format_candidate_lists(recommendations).select("user_id", line.alias("line"))


def recommend_friends(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    top_n: int = TOP_N,
    tie_breaker: Ties = Ties.TEXT_DESCENDING,
    hub_limit: int | None = None,
) -> RecommendationRun:
    """Recommend the non-friends with the most mutual friends, writing one line per user who has candidates.

    Lines without a user or without exactly one tab are rejected and counted.
    """
    check_paths(spark, [input_path], [output_path])
    parsed = read_adjacency(spark, input_path)
    if n_rejected := filter_rejected(parsed).count():
        log.warning("Rejected %d malformed lines of %s", n_rejected, input_path)

    recommendations = recommend(
        FriendGraph.as_listed(filter_accepted(parsed)),
        top_n,
        tie_breaker,
        hub_limit=hub_limit,
    )
    observation = Observation()
    lines = (
        format_recommendation_lines(recommendations)
        .select("line")
        .observe(observation, F.count("*").alias("n_users"))
    )
    lines.write.text(output_path)
    log.info(
        "Wrote recommendations for %d users to %s",
        observation.get["n_users"],
        output_path,
    )
    return RecommendationRun(observation.get["n_users"], n_rejected)
