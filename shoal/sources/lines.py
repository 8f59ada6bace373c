"""Read text files as DataFrames of lines, and filter parsed rows by validation status."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

OK = "ok"
# CSV files with a multi-line header have an extra line containing only this name for the first column.
ID_LABEL = "track_id"


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows whose status is 'ok'."""
    return parsed.filter(F.col("status") == OK)


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows whose status is not 'ok'."""
    return parsed.filter(F.col("status") != OK)


def materialize_accepted(parsed: DataFrame, source: str) -> DataFrame:
    """Materialize to avoid reparsing and return the accepted rows. Warn if ``source`` had rejected rows."""
    materialized, metrics = materialize_with_metrics(
        parsed, "parsed", n_rejected=F.count_if(F.col("status") != OK)
    )
    if metrics["n_rejected"]:
        log.warning("Left out %d unusable records of %s", metrics["n_rejected"], source)
    return filter_accepted(materialized).drop("status")


def read_text(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read a text file, or all files under a directory recursively, into a single ``line`` column."""
    return spark.read.schema("line string").text(
        path, lineSep=separator, recursiveFileLookup=True
    )


def read_in_order(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read text split on ``separator``, with ``file_id``, ``block`` and ``line_no`` as sort keys for file order.

    Files are read in parallel blocks, and ``line_no`` is monotonic only within a block. Spark may split the same files
    differently on a later scan, so materialize the result before joining or comparing DataFrames derived from it.
    """
    return read_text(spark, path, separator).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "line",
    )
