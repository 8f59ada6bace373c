"""Tests for exact deduplication, including salting and forced hash collisions."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shoal.llm import exact_dedup, plans, plans_sql
from shoal.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shoal.operators import joins
from shoal.storage.scratch import materialize
from tests.llm.corpus import make_documents_df, get_physical_plan
from tests.support import assert_matches_sql, to_sorted_tuples

LONG_TEXT = "long text " * 200_000
EDGE_CASE_ROWS = [
    (1, "Café"),
    (2, "cAFé"),
    (3, "CAFÉ"),
    (4, None),
    (5, ""),
    (6, "twice"),
    (6, "twice"),
    (None, "TWICE"),
    (None, "no id"),
    (7, LONG_TEXT),
    (8, LONG_TEXT.upper()),
    (9, LONG_TEXT + "!"),
]


def test_plan_matches_sql(spark, small_dir):
    assert_matches_sql(
        plans.exact_copy_groups(spark, small_dir),
        plans_sql.EXACT_COPY_GROUPS,
        small_dir,
    )


def test_groups_edge_case_rows(spark):
    groups_df = find_exact_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))
    assert to_sorted_tuples(groups_df.drop("text_sha256")) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 3, True),
        (6, 6, 3, True),
        (7, 8, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (None, 6, 3, False),
        (None, None, 1, True),
    ]
    assert (
        groups_df.where("doc_id = 3").first().text_sha256
        == sha256("cafÉ".encode()).hexdigest()
    )


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        EDGE_CASE_ROWS[i] for i in (1, 2, 4, 5, 10, 11, 8)
    ]


@pytest.mark.parametrize("max_rows", [1, 1000], ids=["salted", "broadcast"])
def test_rows_with_same_id_are_deduplicated_by_text(
    spark, monkeypatch, no_broadcast, max_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(joins, "HOT_ROWS", 5)
    rows = [
        (1, "wins"),
        (1, "loses"),
        (1, "also wins"),
        (2, "loses"),
        (2, "LOSES"),
        (3, "Loses"),
        *[(None, "x")] * 20,
    ]
    deduped_df = drop_exact_duplicates(
        make_documents_df(spark, rows).withColumn(
            "tags", F.create_map(F.lit("id"), "doc_id")
        )
    )
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        (1, "also wins"),
        (1, "wins"),
        (3, "Loses"),
        (None, "x"),
    ]


def test_dropping_few_duplicates_does_not_shuffle_documents(
    spark, no_broadcast, capsys
):
    deduped_df = drop_exact_duplicates(
        spark.range(100).selectExpr("id AS doc_id", "string(id % 90) AS text")
    )
    assert to_sorted_tuples(deduped_df.select("doc_id")) == [
        (n,) for n in range(10, 100)
    ]
    assert not re.search(
        "hashpartitioning|Sort|sha2", get_physical_plan(deduped_df, capsys)
    )


@pytest.mark.parametrize("bytes_per_salt", [100, 10**9], ids=["salted", "unsalted"])
def test_hash_collisions_do_not_merge_distinct_texts(spark, bytes_per_salt):
    docs_df = spark.range(300, numPartitions=6).selectExpr(
        "id AS doc_id", "string(id % 3) AS text"
    )
    groups_df = find_exact_duplicates(
        docs_df, digest=F.length, bytes_per_salt=bytes_per_salt
    )
    assert to_sorted_tuples(groups_df.select("doc_id", "keep_id", "group_size")) == [
        (n, 297 + n % 3, 100) for n in range(300)
    ]


def test_hot_key_is_preaggregated_per_partition_and_salted_without_python_udfs(
    spark, monkeypatch, capsys
):
    stages = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df, label: stages.append(df) or materialize(df, label),
    )
    docs_df = spark.range(9000, numPartitions=6).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    groups_df = find_exact_duplicates(docs_df, bytes_per_salt=1000)
    assert to_sorted_tuples(
        groups_df.where("group_size > 1").groupBy("keep_id", "group_size").count()
    ) == [(8997, 3000, 3000)]
    assert to_sorted_tuples(
        stages[0].where("salt IS NOT NULL").select("salt", "group_size")
    ) == [(n, 500) for n in range(6)]
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(stages[0], capsys) + get_physical_plan(groups_df, capsys),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
        and drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    )
