"""Schemas and readers for the Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

DELIVERED_LINES_SCHEMA = "line_id bigint, sent_at timestamp, line string"
QUARANTINED_LINES_SCHEMA = f"{DELIVERED_LINES_SCHEMA}, status string"
FILE_LINES_SCHEMA = "file_id bigint, line_no int, line string"
# Ordering columns that determine which of two delivered lines is newer.
LINE_RECENCY_SCHEMA = "sent_at timestamp, line_id bigint"

# track_features is omitted because its schema depends on which features were extracted.
SCHEMAS = {
    "friend_lists": "user_id string, friends string",
    "adjacency_lines": DELIVERED_LINES_SCHEMA,
    "conditions": (
        "start_date date, stop_date date, patient string, encounter string, code bigint, description string"
    ),
    "condition_lines": DELIVERED_LINES_SCHEMA,
    "tracks": (
        "track_id bigint, set__subset string, track__date_created timestamp, track__genre_top string, "
        "track__genres string, track__information string, track__title string"
    ),
    "genres": "genre_id bigint, title string",
    "cluster_members": "cluster_id bigint, track_id bigint",
    "feature_lines": FILE_LINES_SCHEMA,
    "track_lines": FILE_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether an input path refers to a Parquet table rather than text."""
    return path.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of table ``name``, if one is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]
