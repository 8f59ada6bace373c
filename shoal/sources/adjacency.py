"""Parse adjacency lists, one ``user<TAB>friend,friend,...`` per line. Ids are exact, untrimmed strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import split_on_commas
from shoal.sources.lines import OK, read_text


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``status``, ``user_id`` and ``friends``.

    The status is 'bad_tabs' unless the line has exactly one tab, 'no_user' if the user id is empty, and otherwise
    'ok'. ``user_id`` and ``friends`` are null for rejected lines.
    """
    parts = F.split("line", "\t")
    status = (
        F.when(F.size(parts) != 2, "bad_tabs")
        .when(F.get(parts, 0) == "", "no_user")
        .otherwise(OK)
    )
    is_ok = F.col("status") == OK
    return lines.withColumn("status", status).withColumns(
        {
            "user_id": F.when(is_ok, F.get(parts, 0)),
            "friends": F.when(is_ok, split_on_commas(F.get(parts, 1))),
        }
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse adjacency list files, keeping rejected lines."""
    return parse_adjacency_lines(read_text(spark, path))


def parse_stored_lists(friend_lists: DataFrame) -> DataFrame:
    """Drop rows with a null or empty ``user_id`` and split ``friends`` into an array."""
    valid_lists = friend_lists.filter(F.col("user_id") != "")
    return valid_lists.select(
        "user_id", split_on_commas(F.col("friends")).alias("friends")
    )
