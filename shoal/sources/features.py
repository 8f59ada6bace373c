"""Read audio features from a wide table, or from CSV files with a three-line header (feature, statistic, number).

Columns are named ``feature__statistic__number``. Clustering uses the columns whose statistic is the mean.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.numbers import if_finite
from shoal.functions.text import (
    evaluate_once,
    parse_decimal,
    identifier,
    integer,
    quote_identifier,
)
from shoal.operators.joins import lookup_join
from shoal.operators.ranking import top_n_per_group
from shoal.sources.lines import ID_LABEL, OK, read_in_order, materialize_accepted
from shoal.sources.tables import is_parquet, read_table
from shoal.storage.scratch import materialize_with_metrics

LEVEL_SEPARATOR = "__"
HEADER_LINES = 3
MEAN = "mean"


class Features(NamedTuple):
    """Feature vectors and the source column name for each vector position."""

    points: DataFrame
    names: list[str]


def get_statistic_columns(columns: Sequence[str], statistic: str = MEAN) -> list[str]:
    """Return the column names whose middle level is ``statistic``, preserving their order."""
    names = [
        name for name in columns if name.split(LEVEL_SEPARATOR)[1:-1] == [statistic]
    ]
    if not names:
        raise ValueError(f"No feature column has the statistic {statistic!r}")
    return names


def build_wide_schema(names: Sequence[str]) -> str:
    """Build the DDL schema for a wide table with ``track_id`` and the given feature columns."""
    return ", ".join(
        ["track_id bigint", *(f"{quote_identifier(name)} double" for name in names)]
    )


def validate_vectors(wide_df: DataFrame) -> DataFrame:
    """Count each track's null, NaN or infinite means as ``n_bad``. ``features`` is null if there are any."""
    names = get_statistic_columns(wide_df.columns)
    invalid_count_sql = " + ".join(
        f"if({_is_finite_sql(name)}, 0, 1)" for name in names
    )
    vectors = wide_df.selectExpr(
        "track_id", f"{invalid_count_sql} AS n_bad", f"{_vector_sql(names)} AS features"
    )
    return vectors.withColumn("features", F.expr("if(n_bad = 0, features, NULL)"))


def extract_mean_features(wide_df: DataFrame) -> Features:
    """Build feature vectors for the tracks whose means are all finite. Other statistics are not read."""
    names = get_statistic_columns(wide_df.columns)
    valid_df = wide_df.filter(" AND ".join(map(_is_finite_sql, names)))
    return Features(
        valid_df.selectExpr("track_id", f"{_vector_sql(names)} AS features"), names
    )


def read_stored_features(spark: SparkSession, data_dir: str) -> Features:
    """Read the valid feature vectors from a data directory."""
    return extract_mean_features(read_table(spark, data_dir, "track_features"))


def parse_feature_values(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines into long format: one ``feature`` and ``value`` row per record and mean column.

    The ``status`` is 'bad_value' if the value is not a finite number. A line without a valid id ('no_track_id')
    or from a file without mean columns ('no_columns') produces one row with a null feature.
    """
    records = _with_layout(_get_data_lines(lines), *_parse_layouts(lines))
    return (
        records.selectExpr("*", "inline_outer(if(track_id IS NULL, NULL, columns))")
        .select(
            *lines.columns,
            "track_id",
            "feature",
            parse_decimal(F.get("fields", "position")).alias("value"),
        )
        .withColumn("value", if_finite(F.col("value")))
        .selectExpr(
            "*",
            f"""CASE WHEN track_id IS NULL THEN 'no_track_id' WHEN feature IS NULL THEN 'no_columns'
                     WHEN value IS NULL THEN 'bad_value' ELSE '{OK}' END AS status""",
        )
    )


def parse_feature_vectors(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``track_id``, ``features`` in the order of ``names``, and ``status`` to numbered CSV lines.

    A line is 'ok' if its id is valid and every requested feature is finite, otherwise 'no_track_id' or 'bad_value'.
    """
    return _parse_vectors(_get_data_lines(lines), *_parse_layouts(lines), names)


def read_features(spark: SparkSession, path: str) -> Features:
    """Read the valid feature vectors from a wide Parquet table or from CSV files.

    For CSV, the first file with mean columns defines the features, and lines starting with an integer id are records.
    """
    if is_parquet(path):
        return extract_mean_features(spark.read.parquet(path))
    lines = read_in_order(spark, path).withColumn(
        "track_id", integer(F.substring_index("line", ",", 1))
    )
    # Search only the few non-record lines for headers to avoid sorting entire files.
    is_record = F.col("track_id").isNotNull()
    headers = top_n_per_group(
        lines.filter(~is_record), ["file_id"], ["block", "line_no"], HEADER_LINES
    )
    layouts, layouts_size = _parse_layouts(
        headers.withColumn("line_no", F.col("rank") - 1)
    )
    first_layout = (
        layouts.filter("size(columns) > 0")
        .orderBy("file_id")
        .select("columns.feature")
        .first()
    )
    if first_layout is None:
        raise ValueError(
            f"No file in {path} has three header lines with the statistic {MEAN!r}"
        )

    vectors = _parse_vectors(
        lines.filter(is_record).drop("block", "line_no"),
        layouts,
        layouts_size,
        first_layout.feature,
    )
    return Features(
        materialize_accepted(vectors.drop("file_id", "line"), path),
        first_layout.feature,
    )


def _is_finite_sql(name: str) -> str:
    return f"abs({quote_identifier(name)}) <= {sys.float_info.max}D"


def _vector_sql(names: Sequence[str]) -> str:
    return f"array({', '.join(f'double({quote_identifier(name)})' for name in names)})"


def _get_data_lines(lines: DataFrame) -> DataFrame:
    data_lines = lines.filter(
        (F.col("line_no") >= HEADER_LINES) & ~F.col("line").startswith(f"{ID_LABEL},")
    )
    return data_lines.withColumn(
        "track_id", identifier(F.substring_index("line", ",", 1))
    )


def _parse_layouts(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return each file's mean ``columns`` as (position, feature), and the table's size as files plus columns.

    Columns missing any of the three header cells are skipped. For duplicate names, only the first column is kept.
    """
    levels = [
        F.expr(f"split(max(if(line_no = {n}, line, NULL)), ',') AS level_{n}")
        for n in range(HEADER_LINES)
    ]
    layouts = (
        lines.filter(F.col("line_no") < HEADER_LINES)
        .groupBy("file_id")
        .agg(*levels)
        .selectExpr(
            "file_id",
            "level_1 AS statistics",
            f"""transform(arrays_zip(level_0, level_1, level_2),
                    cells -> concat(cells.level_0, '{LEVEL_SEPARATOR}', cells.level_1, '{LEVEL_SEPARATOR}',
                                    cells.level_2)) AS names""",
        )
        .selectExpr(
            "file_id",
            f"""filter(transform(names, (name, i) -> struct(i AS position, name AS feature)),
                    (c, i) -> i > 0 AND get(statistics, i) = '{MEAN}' AND array_position(names, c.feature) = i + 1)
                AS columns""",
        )
    )
    materialized, metrics = materialize_with_metrics(
        layouts, "layouts", files=F.count("*"), columns=F.sum(F.size("columns"))
    )
    return materialized, metrics["files"] + (metrics["columns"] or 0)


def _with_layout(
    data_lines: DataFrame, layouts: DataFrame, layouts_size: int
) -> DataFrame:
    return lookup_join(
        data_lines, layouts, layouts_size, ["file_id"], "left"
    ).withColumn("fields", F.split("line", ","))


def _parse_vectors(
    data_lines: DataFrame, layouts: DataFrame, layouts_size: int, names: Sequence[str]
) -> DataFrame:
    position_by_name = F.map_from_arrays("columns.feature", "columns.position")
    feature_positions = layouts.select(
        "file_id",
        F.transform(F.lit(list(names)), lambda name: position_by_name[name]).alias(
            "at"
        ),
    )
    values = F.transform(
        F.transform("at", lambda position: parse_decimal(F.get("fields", position))),
        if_finite,
    )
    parsed = _with_layout(data_lines, feature_positions, layouts_size).select(
        *data_lines.columns, evaluate_once(values).alias("features")
    )
    return parsed.selectExpr(
        "*",
        f"""CASE WHEN track_id IS NULL THEN 'no_track_id' WHEN forall(features, x -> x IS NOT NULL) THEN '{OK}'
                 ELSE 'bad_value' END AS status""",
    )
