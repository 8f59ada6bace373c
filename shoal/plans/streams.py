"""Run streaming jobs over the tables in a data directory, returning each result once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from shoal.operators.clustering.summaries import with_feature_names
from shoal.plans.stored_clusters import StoredClusters
from shoal.sources.adjacency import parse_stored_lists
from shoal.sources.features import read_stored_features, build_wide_schema
from shoal.sources.tables import SCHEMAS, read_table, read_tables, table_path
from shoal.storage.scratch import new_scratch_path
from shoal.streaming.base import read_parquet_stream
from shoal.streaming.clusters import AssignmentStream, SummaryStream, TopGenreStream
from shoal.streaming.conditions import (
    ConditionFrequencyStream,
    ConditionIngestStream,
    FrequentPairStream,
)
from shoal.streaming.friends import FriendListStream, RecommendationStream


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_friend_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the adjacency lines and return each user's latest friend list."""
    job = FriendListStream(spark, output or new_scratch_path(spark, "friend-lists"))
    job.catch_up(_read_stream(spark, data_dir, "adjacency_lines"))
    return job.store.lists.read().select("user_id", "line_id", "friends")


def stream_friend_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed adjacency lines into the stored friend lists and return the published recommendations."""
    initial_lists = parse_stored_lists(read_table(spark, data_dir, "friend_lists"))
    job = RecommendationStream(
        spark, output or new_scratch_path(spark, "recommendations"), initial_lists
    )
    job.catch_up(_read_stream(spark, data_dir, "adjacency_lines"))
    return job.store.recommendations.read()


def stream_condition_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the CSV lines into a typed table and return daily counts of valid, header and rejected lines."""
    job = ConditionIngestStream(
        spark, output or new_scratch_path(spark, "condition-ingest")
    )
    job.catch_up(_read_stream(spark, data_dir, "condition_lines"))
    return job.daily_counts.read()


def stream_condition_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the diagnoses and return each condition's distinct patient count and record count."""
    job = ConditionFrequencyStream(
        spark, output or new_scratch_path(spark, "frequencies")
    )
    job.catch_up(_read_stream(spark, data_dir, "conditions"))
    return job.frequencies.read()


def stream_frequent_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the diagnoses and return the frequent condition pairs with their confidence values."""
    job = FrequentPairStream(spark, output or new_scratch_path(spark, "pairs"))
    job.catch_up(_read_stream(spark, data_dir, "conditions"))
    return job.pairs.read()


def stream_cluster_assignment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each streamed track's distance to the nearest stored cluster, assigning it if within the threshold."""
    clusters = StoredClusters(spark, data_dir)
    job = AssignmentStream(
        spark, output or new_scratch_path(spark, "assignment"), clusters.summaries
    )
    job.catch_up(
        read_parquet_stream(
            spark,
            table_path(data_dir, "track_features"),
            build_wide_schema(clusters.names),
        )
    )
    return job.assigned.read().unionByName(
        job.outliers.read(), allowMissingColumns=True
    )


def stream_cluster_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the membership rows and return each cluster's count, centroid and variance per feature."""
    points, feature_names = read_stored_features(spark, data_dir)
    job = SummaryStream(spark, output or new_scratch_path(spark, "summaries"), points)
    job.catch_up(_read_stream(spark, data_dir, "cluster_members"))
    return with_feature_names(job.summaries.read(), feature_names).drop(
        "value_sum", "square_sum"
    )


def stream_top_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the membership rows and return each cluster's ten most common genres."""
    tracks, genres = read_tables(spark, data_dir, "tracks", "genres")
    job = TopGenreStream(
        spark, output or new_scratch_path(spark, "top-genres"), tracks, genres
    )
    job.catch_up(_read_stream(spark, data_dir, "cluster_members"))
    return job.ranking.read()
