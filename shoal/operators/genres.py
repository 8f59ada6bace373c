"""Parsing of track genre lists and per-cluster genre statistics.

Ids with the same title are aggregated together. Unknown ids and untitled genres are grouped under a null title.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.numbers import fraction_sort_key
from shoal.functions.text import integer_list
from shoal.operators.ranking import collect_list_by_rank, top_n_per_group
from shoal.storage.scratch import materialize

TOP_N = 10
# Genre tables with at most this many rows use an inline map lookup; larger ones are joined.
MAX_INLINE_GENRES = 1000


def parse_genre_lists(tracks: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Parse each track's ``genre_ids``. An invalid integer list yields an empty array with ``is_list`` set to false."""
    parsed = tracks.select(
        "track_id", integer_list(F.col("track__genres"), id_type).alias("ids")
    )
    return parsed.selectExpr(
        "track_id", "ids IS NOT NULL AS is_list", "coalesce(ids, array()) AS genre_ids"
    )


def explode_genres(tracks: DataFrame) -> DataFrame:
    """Explode genre lists into (``track_id``, ``genre_id``) rows, keeping duplicates."""
    return tracks.select(
        "track_id", F.explode(integer_list(F.col("track__genres"))).alias("genre_id")
    )


def with_titles(genre_lists: DataFrame, genres: DataFrame) -> DataFrame:
    """Add a ``titles`` array with the title of each entry in ``genre_ids``, or null for an unknown id."""
    if genres.count() <= MAX_INLINE_GENRES:
        title_by_id = genres.agg(
            F.expr("map_from_entries(collect_list(struct(genre_id, title)))")
        ).scalar()
        return genre_lists.withColumn("title_of", title_by_id).selectExpr(
            *genre_lists.columns,
            "transform(genre_ids, id -> try_element_at(title_of, bigint(id))) AS titles"
        )
    titles = (
        genre_lists.selectExpr("track_id", "posexplode(genre_ids) AS (rank, genre_id)")
        .join(genres, "genre_id", "left")
        .groupBy("track_id")
        .agg(collect_list_by_rank("title").alias("titles"))
    )
    return genre_lists.join(titles, "track_id", "left").withColumn(
        "titles", F.coalesce("titles", F.array())
    )


def title_counts(members: DataFrame, tracks: DataFrame, genres: DataFrame) -> DataFrame:
    """Count genre entries (``n_entries``) per cluster and ``title``, including duplicate member rows and entries."""
    genre_counts = (
        _get_member_genres(members, tracks)
        .groupBy("cluster_id", "genre_id")
        .agg(F.sum("copies").alias("copies"))
    )
    joined = genre_counts.join(genres, "genre_id", "left")
    return joined.groupBy("cluster_id", "title").agg(F.sum("copies").alias("n_entries"))


def count_titles_and_tracks(
    members: DataFrame, tracks: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return the same counts as ``title_counts``, plus the distinct track count ``n_tracks``."""
    joined = _get_member_genres(members, tracks).join(genres, "genre_id", "left")
    return joined.groupBy("cluster_id", "title").agg(
        F.sum("copies").alias("n_entries"),
        F.count_distinct("track_id").alias("n_tracks"),
    )


def top_titles(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each cluster's ``n`` most common titles with their ``rank``, breaking ties by title with nulls last."""
    return top_n_per_group(
        counts, ["cluster_id"], [F.desc("n_entries"), F.asc_nulls_last("title")], n
    )


def build_genre_profiles(
    members: DataFrame, tracks: DataFrame, genres: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Build each cluster's ``top_genres``, a ranked array of (title, count). Clusters without entries are omitted."""
    entry = F.struct("title", F.col("n_entries").alias("count"))
    ranked = top_titles(title_counts(members, tracks, genres), n)
    return ranked.groupBy("cluster_id").agg(
        collect_list_by_rank(entry).alias("top_genres")
    )


def find_distinctive_genres(
    members: DataFrame, tracks: DataFrame, n: int = TOP_N, min_tracks: int = 3
) -> DataFrame:
    """Return each cluster's top ``n`` genres by ``lift``, the ratio of in-cluster share to overall share.

    Tracks are deduplicated per cluster and genre. Genres with fewer than ``min_tracks`` in a cluster are not ranked.
    """
    track_genres = parse_genre_lists(tracks).selectExpr(
        "track_id", "explode(array_distinct(genre_ids)) AS genre_id"
    )
    member_genres = (
        members.select("cluster_id", "track_id")
        .distinct()
        .join(track_genres, "track_id")
    )
    counts = materialize(
        member_genres.groupBy("cluster_id", "genre_id").agg(
            F.count("*").alias("n_tracks")
        ),
        "counts",
    )
    with_totals = counts.withColumns(
        {
            "in_genre": F.sum("n_tracks").over(Window.partitionBy("genre_id")),
            "in_cluster": F.sum("n_tracks").over(Window.partitionBy("cluster_id")),
            "in_all": counts.agg(F.sum("n_tracks")).scalar(),
        }
    )
    # Within a cluster, lift is proportional to this fraction, so both sort the same way.
    sort_keys = [
        fraction_sort_key(F.col("n_tracks"), F.col("in_genre")).desc(),
        "genre_id",
    ]
    ranked = top_n_per_group(
        with_totals.filter(F.col("n_tracks") >= min_tracks),
        ["cluster_id"],
        sort_keys,
        n,
    )
    lift = "(double(n_tracks) * in_all) / (double(in_cluster) * in_genre) AS lift"
    return ranked.selectExpr("cluster_id", "rank", "genre_id", "n_tracks", lift)


def _get_member_genres(members: DataFrame, tracks: DataFrame) -> DataFrame:
    """Explode the genres of each cluster's tracks. Duplicate member rows are counted as ``copies`` before the join."""
    member_counts = members.groupBy("cluster_id", "track_id").agg(
        F.count("*").alias("copies")
    )
    genre_id = F.explode(integer_list(F.col("track__genres"))).alias("genre_id")
    return member_counts.join(tracks, "track_id").select(
        "cluster_id", "track_id", "copies", genre_id
    )
