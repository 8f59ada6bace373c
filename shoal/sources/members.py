"""Reader for member files: one line of comma-separated track ids per cluster, with the line index as cluster id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import count_character, integer
from shoal.operators.ranking import running_total
from shoal.sources.lines import read_in_order
from shoal.sources.tables import is_parquet, read_parquet
from shoal.storage.scratch import materialize


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """Read a member file or Parquet table as one (``cluster_id``, ``track_id``) row per listed id.

    Cluster ids are zero-based line numbers, and the files in a directory are concatenated in path order. The text is
    split on commas rather than newlines, so even a single very long line is read in parallel. A blank line is an
    empty cluster and the trailing newline is optional. Any other non-integer token fails the read, since guessing
    could shift every subsequent cluster id.
    """
    if is_parquet(path):
        return read_parquet(spark, path, "cluster_members")
    segments = read_in_order(spark, path, ",").withColumn(
        "line_ends", count_character(F.col("line"), "\n")
    )
    tokens = (
        running_total(
            materialize(segments, "members"),
            "line_ends",
            [],
            ["file_id", "block"],
            "line_no",
        )
        .selectExpr(
            "running_total - line_ends AS first_line",
            r"posexplode(split(line, '\n')) AS (later, token)",
        )
        .selectExpr("first_line + later AS cluster_id", r"btrim(token, ' \r') AS token")
        .filter("token <> ''")
    )
    parse_error = F.raise_error(
        F.format_string("Line %d of the member file lists '%s'", "cluster_id", "token")
    )
    return tokens.select(
        "cluster_id", F.coalesce(integer(F.col("token")), parse_error).alias("track_id")
    )
