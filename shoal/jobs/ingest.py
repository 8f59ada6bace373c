"""Ingest raw lines into typed tables, quarantining invalid records instead of failing."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import integer_list
from shoal.session import run_concurrently
from shoal.sources.adjacency import parse_adjacency_lines
from shoal.sources.conditions import RECORD_COLUMNS, parse_condition_lines, drop_headers
from shoal.sources.features import validate_vectors, parse_feature_values
from shoal.sources.lines import OK, filter_accepted, filter_rejected
from shoal.sources.members import read_members
from shoal.sources.tracks import parse_track_lines
from shoal.storage.files import check_paths
from shoal.storage.scratch import save_with_count, save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The output and quarantine tables, with the accepted row count and the rejected row counts by status."""

    table: DataFrame
    quarantine: DataFrame
    n_accepted: int
    faults: dict[str, int]

    def all_rows(self) -> DataFrame:
        """Return the union of accepted and quarantined rows, distinguished by ``status``."""
        return self.table.withColumn("status", F.lit(OK)).unionByName(
            self.quarantine, allowMissingColumns=True
        )


def ingest_adjacency(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> IngestResult:
    """Deduplicate the input, write the friend lists, and quarantine malformed lines with their status."""
    parsed = parse_adjacency_lines(lines.distinct())
    friend_lists = filter_accepted(parsed).select(
        "line_id", "sent_at", "user_id", "friends"
    )
    return _write(
        friend_lists,
        table_path,
        filter_rejected(parsed).select(*lines.columns, "status"),
        quarantine_path,
    )


def ingest_conditions(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> IngestResult:
    """Write deduplicated condition records and quarantine invalid lines with their status. Headers are dropped."""
    parsed = parse_condition_lines(drop_headers(lines))
    records = (
        filter_accepted(parsed).select("line_id", "sent_at", *RECORD_COLUMNS).distinct()
    )
    return _write(
        records,
        table_path,
        filter_rejected(parsed).select(*lines.columns, "status").distinct(),
        quarantine_path,
    )


def ingest_features(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> IngestResult:
    """Write every mean value from the feature files, storing unparseable values as null.

    The quarantine table holds the rejected lines, plus each unparseable value with its column name.
    """
    parsed = parse_feature_values(lines)
    values = parsed.filter("feature IS NOT NULL").select(
        "file_id", "line_no", "feature", "track_id", "value"
    )
    return _write(
        values, table_path, filter_rejected(parsed).drop("value"), quarantine_path
    )


def ingest_tracks(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> IngestResult:
    """Write valid records from the track files and quarantine rejected records with their status."""
    columns = ["set__subset", "track__title", "track__information", "track__genres"]
    parsed = parse_track_lines(lines, columns)
    tracks = filter_accepted(parsed).select(
        "file_id",
        "track_id",
        F.col("set__subset").alias("subset"),
        F.col("track__title").alias("title"),
        F.col("track__information").alias("information"),
        F.coalesce(integer_list(F.col("track__genres"), "int"), F.array()).alias(
            "genre_ids"
        ),
    )
    rejected = filter_rejected(parsed).select("file_id", "line_no", "record", "status")
    return _write(tracks, table_path, rejected, quarantine_path)


def ingest_vectors(
    wide_features: DataFrame, table_path: str, quarantine_path: str
) -> IngestResult:
    """Write each valid track's vector of feature means, and quarantine the rest with their invalid value counts."""
    vectors = validate_vectors(wide_features)
    rejected = vectors.filter("n_bad > 0").selectExpr(
        "track_id", "n_bad", "'bad_value' AS status"
    )
    return _write(vectors.filter("n_bad = 0"), table_path, rejected, quarantine_path)


def ingest_members(
    spark: SparkSession, members_path: str, table_path: str
) -> DataFrame:
    """Load a membership file into a table of ``cluster_id``, ``track_id`` and ``times_listed``."""
    check_paths(spark, [members_path], [table_path])
    grouped = read_members(spark, members_path).groupBy("cluster_id", "track_id")
    return save_table(grouped.agg(F.count("*").alias("times_listed")), table_path)


def _write(
    accepted: DataFrame, table_path: str, rejected: DataFrame, quarantine_path: str
) -> IngestResult:
    spark = accepted.sparkSession
    check_paths(spark, outputs=[table_path, quarantine_path])

    def write_quarantine() -> tuple[DataFrame, dict[str, int]]:
        saved = save_table(rejected, quarantine_path)
        return saved, dict(saved.groupBy("status").count().collect())

    (table, n_rows), (quarantine, status_counts) = run_concurrently(
        spark, lambda: save_with_count(accepted, table_path), write_quarantine
    )
    log.info("Wrote %d rows to %s", n_rows, table_path)
    for status, count in sorted(status_counts.items()):
        log.warning("Set %d rows aside in %s as %s", count, quarantine_path, status)
    return IngestResult(table, quarantine, n_rows, status_counts)
