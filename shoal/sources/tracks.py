"""Readers for the track catalog and its genres, stored as Parquet tables or CSV files with quoted fields.

A track file has two header records, group and field, which combine into column names of the form ``group__field``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoal.functions.text import (
    evaluate_once,
    split_csv_fields,
    identifier,
    integer,
    null_if_empty,
    unquote,
)
from shoal.operators.joins import lookup_join
from shoal.operators.ranking import collect_list_by_rank
from shoal.sources.csv_records import CsvRecords
from shoal.sources.features import LEVEL_SEPARATOR
from shoal.sources.lines import ID_LABEL, OK, read_in_order, materialize_accepted
from shoal.sources.tables import SCHEMAS, is_parquet, read_parquet
from shoal.storage.scratch import materialize_with_count

HEADER_RECORDS = 2
# Numbered lines are sorted in blocks of this size, so no single task has to sort a whole file.
LINES_PER_BLOCK = 20_000


def parse_track_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse numbered lines into data records with ``track_id``, ``columns`` and a ``status``.

    Column positions are resolved from each file's own headers; for duplicate headers, the first is used. Empty and
    missing fields are null. The status is 'ok', or 'no_track_id' if the record has no valid id. If a quote is never
    closed, every line from there on gets the status 'unclosed_quote', and all rows of the file are flagged
    ``file_is_cut``.
    """
    blocks = lines.withColumn("block", F.floor(F.col("line_no") / LINES_PER_BLOCK))
    records = CsvRecords(
        blocks.repartition("file_id", "block").sortWithinPartitions(
            "file_id", "line_no"
        )
    )
    parsed = _parse_records(records, columns, identifier)
    if not records.has_unclosed:
        return parsed
    unclosed_exprs = [
        "file_id",
        "line_no",
        "line AS record",
        "true AS file_is_cut",
        "'unclosed_quote' AS status",
    ]
    return parsed.unionByName(
        records.unclosed().selectExpr(unclosed_exprs), allowMissingColumns=True
    )


def read_tracks(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``track_id`` and the requested columns from the track table, using their declared types.

    An unclosed quote fails the read, since all subsequent tracks in that file would be lost.
    """
    if is_parquet(path):
        return read_parquet(spark, path, "tracks").select("track_id", *columns)
    records = CsvRecords(read_in_order(spark, path, "\n"))
    if records.has_unclosed:
        first = records.unclosed().orderBy("file_id", "position").first()
        raise ValueError(
            f"A quote in the record at line {first.position + 1} of {first.file_id} never closes"
        )
    tracks = materialize_accepted(
        _parse_records(records, columns, integer).select(
            "track_id", *columns, "status"
        ),
        path,
    )
    return _cast_to_schema(tracks, "tracks", tracks.columns)


def read_genres(spark: SparkSession, path: str) -> DataFrame:
    """Read ``genre_id`` and ``title`` from the genre table. A CSV file may have extra columns, in any order."""
    if is_parquet(path):
        return read_parquet(spark, path, "genres")
    # An explicit null marker keeps a quoted empty title as an empty string, while a missing title is null.
    raw_df = spark.read.csv(
        path,
        header=True,
        multiLine=True,
        escape='"',
        nullValue="\\N",
        enforceSchema=False,
    )
    return _cast_to_schema(raw_df, "genres", ["genre_id", "title"]).filter(
        "genre_id IS NOT NULL"
    )


def _cast_to_schema(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return df.select(
        *(F.col(name).try_cast(schema[name].dataType).alias(name) for name in columns)
    )


def _parse_records(
    records: CsvRecords, columns: Sequence[str], parse_id: Callable[[Column], Column]
) -> DataFrame:
    complete_df = records.closed()
    data_df = complete_df.filter(
        f"record_no >= {HEADER_RECORDS} AND NOT startswith(record, '{ID_LABEL},')"
    )
    data_df = lookup_join(data_df, *_parse_layouts(complete_df, columns), ["file_id"])
    fields = [
        null_if_empty(unquote(F.get("fields", f"at_{index}"))).alias(name)
        for index, name in enumerate(columns)
    ]
    track_id = parse_id(unquote(F.get("fields", 0))).alias("track_id")
    return (
        data_df.withColumn("fields", evaluate_once(split_csv_fields(F.col("record"))))
        .select("file_id", "line_no", "record", "file_is_cut", track_id, *fields)
        .withColumn("status", F.expr(f"if(track_id IS NULL, 'no_track_id', '{OK}')"))
    )


def _parse_layouts(records: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the per-file position ``at_<i>`` of each requested column, along with the file count."""
    headers = (
        records.filter(F.col("record_no") < HEADER_RECORDS)
        .groupBy("file_id")
        .agg(
            collect_list_by_rank(
                F.transform(split_csv_fields(F.col("record")), unquote), "record_no"
            ).alias("levels")
        )
        .selectExpr(
            "file_id",
            "zip_with(levels[0], get(levels, 1), (g, f) -> array(g, f)) AS names",
        )
    )
    positions = [
        (F.array_position("names", F.lit(name.split(LEVEL_SEPARATOR, 1))) - 1)
        .cast("int")
        .alias(f"at_{index}")
        for index, name in enumerate(columns)
    ]
    return materialize_with_count(headers.select("file_id", *positions), "layouts")
