"""Shared test helpers for building small tables and comparing DataFrames with SQL results."""

import math
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shoal.operators.frames import create_empty_df, create_small_df
from shoal.sources.tables import DELIVERED_LINES_SCHEMA


def table(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from the given tuples."""
    rows = list(rows)
    return (
        create_small_df(spark, schema, *zip(*rows))
        if rows
        else create_empty_df(spark, schema)
    )


def make_delivery_df(spark, lines: dict[int, str]) -> DataFrame:
    """Create a DataFrame of delivered lines from an ID-to-line mapping, with timestamps increasing by ID."""
    rows = [
        (line_id, datetime(2025, 1, 1, tzinfo=UTC) + timedelta(line_id), line)
        for line_id, line in lines.items()
    ]
    return table(spark, DELIVERED_LINES_SCHEMA, rows)


def make_points_df(spark, vectors) -> DataFrame:
    """Create a DataFrame of feature vectors, using the row index as ``track_id``."""
    return table(
        spark,
        "track_id bigint, features array<double>",
        enumerate(np.asarray(vectors, float).tolist()),
    )


def write_parquet(path: Path, schema: str, rows) -> None:
    """Write the given tuples as one Parquet file."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def read_part_files(directory: Path) -> str:
    """Return the concatenated text of all part files under a directory, in path order."""
    return "".join(part.read_text() for part in sorted(Path(directory).rglob("part-*")))


def _to_python_value(value):
    if isinstance(value, dict):
        return tuple(map(_to_python_value, value.values()))
    if isinstance(value, list):
        return list(map(_to_python_value, value))
    return value


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as plain tuples, sorted with nulls last."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(map(_to_python_value, arrow_table.to_pylist()), key=_nulls_last)


def _nulls_last(value):
    if isinstance(value, (tuple, list)):
        return False, [_nulls_last(item) for item in value]
    return value is None, value


def get_aligned_labels(
    labels_df: DataFrame, points: pd.DataFrame, column: str = "cluster_id"
) -> np.ndarray:
    """Return the labels in the order of ``points``, asserting that every point has exactly one label."""
    ids, labels = zip(*to_sorted_tuples(labels_df.select("track_id", column)))
    assert list(ids) == list(points.index)
    return np.array(labels)


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Return the number of rows Spark reads from files while ``action`` runs."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


def count_rows_shuffled(spark, action: Callable[[], object]) -> int:
    """Return the number of shuffle records Spark writes while ``action`` runs."""
    return sum(stage.shuffleWriteRecords() for stage in _capture_stages(spark, action))


def count_bytes_shuffled(spark, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes Spark writes while ``action`` runs."""
    return sum(stage.shuffleWriteBytes() for stage in _capture_stages(spark, action))


def _capture_stages(spark, action: Callable[[], object]) -> Iterator:
    context = spark.sparkContext._jsc.sc()

    def iter_recent_stages() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_recent_stages()), -1)
    action()
    return takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_recent_stages()
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point values only."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        for value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(value, float) and isinstance(expected_value, float):
                assert math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)
            else:
                assert value == expected_value, (actual_row, expected_row)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the SQL query result."""
    expected = run_sql(sql, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(to_sorted_tuples(result), to_sorted_tuples(expected))
