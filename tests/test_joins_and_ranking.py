"""Tests that skew-safe operators match their standard equivalents and distribute hot keys across partitions."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shoal.functions.numbers import fraction_sort_key, hashed_uniform
from shoal.operators import joins
from shoal.operators.frames import collect_at_most
from shoal.operators.ranking import running_total, top_n_per_group
from tests.support import table, to_sorted_tuples


def max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in to_sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, no_broadcast, how):
    df = spark.range(300).selectExpr("if(id < 200, id % 2, id) AS key", "id")
    lookup_df = table(
        spark, "key bigint, name string", [(0, "hot"), (250, "cold"), (999, "unused")]
    )
    hot_keys_df = joins.hot_keys(df, "key", limit=50)
    assert to_sorted_tuples(
        joins.salted_join(df, lookup_df, ["key"], hot_keys_df, how)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "extra", ["map('n', id)", "struct(map('n', id))", "parse_json(string(id))"]
)
def test_salted_join_supports_map_and_variant_columns(spark, no_broadcast, extra):
    df = spark.range(100).selectExpr("0 AS key", f"{extra} AS extra")
    hot_keys_df = joins.hot_keys(df, "key", limit=10)
    assert (
        joins.salted_join(df, df.select("key").distinct(), ["key"], hot_keys_df).count()
        == 100
    )


def test_hot_key_is_detected_and_distributed_across_partitions(
    spark, no_broadcast, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(120_000).selectExpr("if(id % 2 = 0, -1, id) AS key", "id")
    hot_keys_df = joins.hot_keys(df, "key")
    assert to_sorted_tuples(hot_keys_df.select("key")) == [(-1,)]
    assert (
        max_partition_fraction(
            joins.salted_join(df, df.select("key").distinct(), ["key"], hot_keys_df)
        )
        < 0.3
    )


def test_thousands_of_hot_keys_are_all_salted(spark):
    hot_keys_df = joins.hot_keys(
        spark.range(15_000).selectExpr("id % 3000 AS key"), "key", limit=4
    )
    assert hot_keys_df.filter("_parts > 1").count() == 3000


def test_hot_keys_stay_within_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(1000).selectExpr("if(id < 500, -1, id % 100) AS key")
    assert to_sorted_tuples(joins.hot_keys(df, "key", limit=2).select("key")) == [(-1,)]


@pytest.mark.parametrize("max_rows", [1, 1000], ids=["salted", "broadcast"])
def test_lookup_join_matches_regular_join_with_either_strategy(
    spark, no_broadcast, monkeypatch, max_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(joins, "HOT_ROWS", 20)
    df = spark.range(100).selectExpr("if(id < 60, 0, id) AS key", "id")
    lookup_df = table(spark, "key bigint, name string", [(0, "hot"), (70, "cold")])
    assert to_sorted_tuples(
        joins.lookup_join(df, lookup_df, 2, ["key"], "left")
    ) == to_sorted_tuples(df.join(lookup_df, "key", "left"))


def test_tiled_join_distributes_many_to_many_key_and_emits_each_pair_once(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_SIDE", 10)
    left_df, right_df = (
        spark.range(100).selectExpr("if(id < 90, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    key_counts_df = table(
        spark, "key bigint, n_left bigint, n_right bigint", [(0, 90, 90), (95, 1, 1)]
    )
    joined_df = joins.Tiling.plan(key_counts_df).join(left_df, right_df)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_running_totals_accumulate_across_blocks(spark):
    df = spark.range(20).selectExpr("id % 2 AS side", "id div 6 AS block", "id")
    totals_df = running_total(df, "id", ["side"], ["block"], "id").select(
        "id", "running_total", "group_total"
    )
    assert to_sorted_tuples(totals_df) == [
        (n, sum(range(n % 2, n + 1, 2)), sum(range(n % 2, 20, 2))) for n in range(20)
    ]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    large_int = 10**17
    fractions = [
        (large_int - 2, large_int - 1),
        (large_int - 1, large_int),
        (1, 3),
        (large_int - 3, large_int - 2),
        (large_int, large_int),
        (0, 5),
    ]
    sorted_df = table(spark, "a bigint, b bigint", fractions).orderBy(
        fraction_sort_key(F.col("a"), F.col("b"))
    )
    assert list(map(tuple, sorted_df.collect())) == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )


def test_hashed_samples_are_uniform_and_uncorrelated_across_purposes(spark):
    samples_df = spark.range(40_000).select(
        *(hashed_uniform("id", 42, purpose).alias(purpose) for purpose in "ab")
    )
    mean, correlation = samples_df.agg(F.avg("a"), F.corr("a", "b")).first()
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.02)


def test_exceeded_or_invalid_limits_raise_instead_of_dropping_rows(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")
    with pytest.raises(ValueError, match="at least one row"):
        top_n_per_group(spark.range(4), ["id"], ["id"], 0)
