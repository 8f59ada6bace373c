"""Helpers for creating, combining and collecting DataFrames."""

from collections.abc import Collection, Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer can identify as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(null_columns).where(F.lit(False))


def create_small_df(
    spark: SparkSession, schema: str, *columns: Collection
) -> DataFrame:
    """Create a small DataFrame from in-memory columns. Reading it does not require a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    if not len(columns[0]):
        return create_empty_df(spark, schema)
    table = pa.table(list(map(list, columns)), schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def collect_if_small(df: DataFrame, limit: int) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return None if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    return table if table.num_rows <= limit else None


def collect_at_most(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table, or raise ValueError if it has more than ``limit`` rows."""
    if (table := collect_if_small(df, limit)) is None:
        raise ValueError(
            f"There are more than {limit} {description}, too many to hold in memory"
        )
    return table
