"""Preprocessing for clustering: subset filtering, scaling, sampling and round assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.numbers import hashed_uniform, min_max_scale

POINTS_PER_ROUND = 8000
# Size ratio between consecutive rounds when rounds grow geometrically.
ROUND_GROWTH = 4
_ROWS_PER_PAGE = 1000


def filter_by_subset(points: DataFrame, tracks: DataFrame, subset: str) -> DataFrame:
    """Return the points whose track's catalog subset exactly matches ``subset``."""
    return points.join(
        tracks.filter(F.col("set__subset") == subset), "track_id", "left_semi"
    )


def scale_to_unit_range(points: DataFrame) -> DataFrame:
    """Min-max scale each dimension to [0, 1], returning one row per point and ``position`` with its ``scaled`` value."""
    values = points.selectExpr("track_id", "posexplode(features) AS (position, value)")
    # One row per dimension, so the broadcast size is bounded.
    ranges = F.broadcast(
        values.groupBy("position").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    scaled = min_max_scale(F.col("value"), F.col("low"), F.col("high"))
    return values.join(ranges, "position").select(
        "track_id", "position", scaled.alias("scaled")
    )


def sample_points(points: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a Bernoulli sample of about ``size`` points, or all points if there are at most ``size``."""
    return points.filter(
        hashed_uniform("track_id", seed, "point sample") * points.count() < size
    )


def count_rounds(n_points: int, points_per_round: int = POINTS_PER_ROUND) -> int:
    """Return the number of full rounds, with a minimum of one."""
    return max(n_points // points_per_round, 1)


def assign_rounds(points: DataFrame, n_rounds: int, seed: int) -> DataFrame:
    """Add a zero-based, pseudorandom ``round_no`` that depends only on the track id and the seed."""
    return points.withColumn(
        "round_no",
        F.floor(hashed_uniform("track_id", seed, "round") * n_rounds).cast("int"),
    )


def compute_round_boundaries(n_points: int, first_size: int) -> list[int]:
    """Return the cumulative point count after each round. Fewer than ``2 * first_size`` points use a single round."""
    if first_size < 1:
        raise ValueError(f"A round holds at least one point, not {first_size}")
    boundaries, end = [], first_size
    while end + first_size <= n_points:
        boundaries.append(end)
        end += first_size * ROUND_GROWTH ** len(boundaries)
    if boundaries and end < n_points:
        boundaries.append(end)
    return [*boundaries, n_points]


def assign_growing_rounds(
    points: DataFrame, boundaries: Sequence[int], seed: int
) -> DataFrame:
    """Add a pseudorandom ``round_no`` such that rounds 0 through r contain about ``boundaries[r]`` points in total."""
    position = hashed_uniform("track_id", seed, "round") * boundaries[-1]
    return points.withColumn(
        "round_no",
        sum(((position >= end).cast("int") for end in boundaries[:-1]), F.lit(0)),
    )


def save_rounds(points: DataFrame, path: str) -> DataFrame:
    """Write the points to Parquet, laid out for predicate pushdown on ``round_no``, and return the saved table.

    Partitioning by round would create too many small files. Instead, the points are sorted by round and written in
    small pages, so readers can use Parquet statistics to skip the other rounds.
    """
    points.orderBy("round_no", "track_id").write.option(
        "parquet.page.row.count.limit", _ROWS_PER_PAGE
    ).parquet(path)
    return points.sparkSession.read.schema(points.schema).parquet(path)
