"""Ranks and running totals that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.storage.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark applies the limit on both sides of the shuffle (for ``n`` up to 1000), so a skewed group receives at
    most ``n`` rows from each upstream task.
    """
    if n < 1:
        raise ValueError(f"A ranking keeps at least one row, not {n}")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def rank_all(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, using a distributed sort."""
    helper_cols = {
        "_block": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
        "_one": F.lit(1),
    }
    sorted_df = materialize(
        df.orderBy(key, *order_by).withColumns(helper_cols), "ordered"
    )
    ranked_df = running_total(sorted_df, "_one", [key], ["_block"], "_place")
    return ranked_df.select(
        *df.columns, F.col("running_total").cast("int").alias("rank")
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key: the one with the greatest values in ``recency_cols``."""
    return top_n_per_group(df, keys, [F.desc(name) for name in recency_cols], 1).drop(
        "rank"
    )


def collect_list_by_rank(value: Column | str, rank_col: str = "rank") -> Column:
    """Aggregate a group's values into an array ordered by ``rank_col``. Intended for small groups."""
    column = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(rank_col, column.alias("value"))))[
        "value"
    ]


def running_total(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Add each group's ``running_total`` of ``value_col`` (including the current row) and its ``group_total``.

    Rows are ordered by ``block_cols``, then ``order_col``. Blocks are summed independently, and the caller must keep
    their size bounded. The cumulative sum across blocks uses only one row per block.
    """
    block_keys = [*group_cols, *block_cols]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        df.groupBy(block_keys)
        .agg(F.sum(value_col).alias("total"))
        .select(
            *block_keys,
            (
                F.sum("total").over(group_window.orderBy(*block_cols)) - F.col("total")
            ).alias("_offset"),
            F.sum("total").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(offsets, block_keys)
        .withColumn(
            "running_total", F.col("_offset") + F.sum(value_col).over(running_window)
        )
        .drop("_offset")
    )
