"""Music catalog preparation and genre analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import join_array
from shoal.jobs.ingest import ingest_features, ingest_tracks, ingest_vectors
from shoal.jobs.track_store import VectorStore
from shoal.operators.baskets.itemsets import RULE_SUPPORT
from shoal.operators.baskets.rules import mine_rules, filter_strong_rules
from shoal.operators.clustering.bfr import MAX_OUTLIER_GROUP_SIZE
from shoal.operators.clustering.kmeans import SEED
from shoal.operators.clustering.nearest import assign_nearest
from shoal.operators.clustering.preparation import (
    POINTS_PER_ROUND,
    count_rounds,
    assign_rounds,
    filter_by_subset,
    sample_points,
    save_rounds,
    scale_to_unit_range,
)
from shoal.operators.clustering.quality import METRICS, compute_cluster_metrics
from shoal.operators.clustering.summaries import with_feature_names, summarize
from shoal.operators.genres import (
    find_distinctive_genres,
    explode_genres,
    parse_genre_lists,
    count_titles_and_tracks,
    with_titles,
)
from shoal.sources.features import read_stored_features
from shoal.sources.tables import read_table, read_tables
from shoal.storage.member_file import MemberFile
from shoal.storage.scratch import save_table, new_scratch_path


def feature_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw feature CSV files, producing one row per record and mean column."""
    output = output or new_scratch_path(spark, "features")
    lines = read_table(spark, data_dir, "feature_lines")
    return ingest_features(lines, f"{output}/values", f"{output}/quarantine").table


def track_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw track CSV files, which may contain multiline quoted fields."""
    output = output or new_scratch_path(spark, "tracks")
    lines = read_table(spark, data_dir, "track_lines")
    return ingest_tracks(lines, f"{output}/tracks", f"{output}/quarantine").table


def feature_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and re-analysed tracks into the vector store and return the updated table."""
    points, feature_names = read_stored_features(spark, data_dir)
    store = VectorStore(
        spark, output or new_scratch_path(spark, "vectors"), feature_names
    )
    store.points.load(points)
    store.deliver(read_table(spark, data_dir, "feature_lines"))
    return store.points.read().select("track_id", "features", "origin")


def member_file_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored cluster assignments to a member file and return its lines."""
    member_file = MemberFile(read_table(spark, data_dir, "cluster_members"))
    member_file.write(output or new_scratch_path(spark, "members"))
    return member_file.lines()


def mean_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each track's mean feature vector, or the count of invalid values that exclude it from clustering."""
    output = output or new_scratch_path(spark, "vectors")
    wide_features = read_table(spark, data_dir, "track_features")
    ingested = ingest_vectors(
        wide_features, f"{output}/vectors", f"{output}/quarantine"
    )
    return ingested.all_rows().select("track_id", "n_bad", "features")


def small_subset_vectors(
    spark: SparkSession, data_dir: str, subset: str = "small"
) -> DataFrame:
    """Return the feature vectors of the tracks in the given catalog subset."""
    return filter_by_subset(
        read_stored_features(spark, data_dir).points,
        read_table(spark, data_dir, "tracks"),
        subset,
    )


def min_max_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each mean feature to [0, 1] so that features with wide ranges do not dominate distances."""
    points, feature_names = read_stored_features(spark, data_dir)
    return with_feature_names(scale_to_unit_range(points), feature_names)


def point_sample(
    spark: SparkSession, data_dir: str, size: int = POINTS_PER_ROUND, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of tracks for initializing clustering."""
    return sample_points(read_stored_features(spark, data_dir).points, size, seed)


def point_rounds(
    spark: SparkSession, data_dir: str, seed: int = SEED, output: str | None = None
) -> DataFrame:
    """Randomly partition tracks into rounds of about 8000 and write them so each round can be read independently."""
    points = read_stored_features(spark, data_dir).points
    assigned = assign_rounds(points, count_rounds(points.count()), seed)
    saved = save_rounds(assigned, output or new_scratch_path(spark, "rounds"))
    return saved.select("track_id", "round_no")


def track_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's genre ids and titles, and whether its genre string is a valid list."""
    tracks, genres = read_tables(spark, data_dir, "tracks", "genres")
    return with_titles(parse_genre_lists(tracks, "int"), genres)


def cluster_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct tracks per cluster and genre, to show where duplicates inflate the counts."""
    return count_titles_and_tracks(
        *read_tables(spark, data_dir, "cluster_members", "tracks", "genres")
    )


def distinctive_cluster_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's most distinctive genres, since raw counts favor the same popular genres everywhere."""
    members, tracks, genres = read_tables(
        spark, data_dir, "cluster_members", "tracks", "genres"
    )
    distinctive_genres = find_distinctive_genres(members, tracks).join(
        genres, "genre_id", "left"
    )
    return distinctive_genres.select(
        "cluster_id", "rank", "genre_id", "title", "n_tracks", "lift"
    )


def genre_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the strongest association rules between genres, treating each track as a basket."""
    basket_items = explode_genres(read_table(spark, data_dir, "tracks")).toDF(
        "basket_id", "item"
    )
    metric_cols = ["support", "confidence", "interest", "lift", "scaled_lift"]
    rules = filter_strong_rules(mine_rules(basket_items, RULE_SUPPORT).rules)
    return rules.select(
        join_array("antecedent").alias("antecedent"), "consequent", "k", *metric_cols
    )


def genre_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster quality metrics per genre to measure how similar its tracks' audio features are."""
    tracks, genres = read_tables(spark, data_dir, "tracks", "genres")
    tagged_points = read_stored_features(spark, data_dir).points.join(
        parse_genre_lists(tracks), "track_id"
    )
    members = tagged_points.selectExpr(
        "explode(array_distinct(genre_ids)) AS genre_id", "features"
    )
    metrics = compute_cluster_metrics(summarize(members, ["genre_id"]), ["genre_id"])
    return metrics.join(genres, "genre_id", "left").select(
        "genre_id", "title", "n_points", *METRICS
    )


def genre_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a feature summary per editor-assigned genre and predict the nearest genre for each unlabelled track."""
    points = read_stored_features(spark, data_dir).points
    labels = (
        read_table(spark, data_dir, "tracks")
        .selectExpr("track_id", "track__genre_top AS genre")
        .dropna()
    )
    summaries = summarize(points.join(labels, "track_id"), ["genre"]).filter(
        F.col("n_points") > MAX_OUTLIER_GROUP_SIZE
    )
    saved = save_table(summaries, output or new_scratch_path(spark, "genre-summaries"))
    predictions = assign_nearest(
        points.join(labels, "track_id", "left_anti"), saved, key="genre"
    )
    return predictions.selectExpr("track_id", "nearest_id AS genre", "distance")
