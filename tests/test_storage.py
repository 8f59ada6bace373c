"""Tests for versioned tables, upserts and the scratch directory. All patients and diagnoses are synthetic."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoal.jobs.condition_store import ConditionStore
from shoal.jobs.friend_store import FriendStore
from shoal.jobs.track_store import VectorStore
from shoal.operators import joins
from shoal.session import run_concurrently
from shoal.sources.conditions import HEADER_LINE
from shoal.sources.tables import FILE_LINES_SCHEMA, SCHEMAS
from shoal.storage import scratch, versioned
from shoal.storage.files import exists
from shoal.storage.versioned import RunningTotals, VersionedTable
from tests.support import (
    make_delivery_df,
    make_points_df,
    count_rows_shuffled,
    table,
    to_sorted_tuples,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def keyed(spark, tmp_path) -> VersionedTable:
    target = VersionedTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"])
    target.replace(
        table(
            spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 1), ("b", 1), (None, 1)]
        )
    )
    return target


def test_upsert_replaces_all_rows_for_key_and_preserves_earlier_versions(spark, keyed):
    original_rows = to_sorted_tuples(keyed.read())
    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [("a", 3), ("c", 3), (None, 3)]))
    keyed.upsert(
        table(spark, KEY_VALUE_SCHEMA, [("a", 4), ("c", None)]),
        remove_if=F.col("value").isNull(),
    )
    assert to_sorted_tuples(keyed.read()) == [("a", 4), ("b", 1), ("b", 1), (None, 3)]
    assert to_sorted_tuples(keyed.read(version=0)) == original_rows
    assert to_sorted_tuples(keyed.changes(after=1)) == [("a", 4), ("c", None)]


def test_failed_write_leaves_table_unchanged(spark, keyed):
    original_rows = to_sorted_tuples(keyed.read())
    with pytest.raises((PySparkException, Py4JJavaError)):
        keyed.upsert(
            spark.range(8).selectExpr(
                "string(id) AS key", "if(id = 7, raise_error('lost'), 1) AS value"
            )
        )
    assert (keyed.version, to_sorted_tuples(keyed.read())) == (0, original_rows)


def test_compaction_preserves_rows_and_change_history(spark, keyed, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    for value in (5, 6):
        keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [("a", value)]))
    assert all("snapshot" in path for path in keyed.read().inputFiles())
    assert to_sorted_tuples(keyed.read()) == [("a", 6), ("b", 1), ("b", 1), (None, 1)]
    assert to_sorted_tuples(keyed.changes(after=0)) == [("a", 5), ("a", 6)]


def test_running_totals_apply_each_version_only_once(spark, tmp_path):
    totals = RunningTotals(spark, str(tmp_path), "key string", ["value"])
    for version in (1, 1, 2, 1):
        totals.add(
            table(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), (None, 5)]), version
        )
    assert to_sorted_tuples(totals.read()) == [("a", 6), (None, 10)]


def test_late_arriving_list_does_not_overwrite_newer_list(spark, tmp_path):
    store = FriendStore(spark, str(tmp_path))
    store.deliver(make_delivery_df(spark, {5: "a\tnew", 6: "b\told"}))
    store.deliver(make_delivery_df(spark, {4: "a\told", 7: "b\tnew"}))
    expected = [("a", ["new"], "inserted"), ("b", ["new"], "inserted")]
    assert (
        to_sorted_tuples(store.lists.read().select("user_id", "friends", "origin"))
        == expected
    )


def test_condition_upsert_is_idempotent(spark, tmp_path):
    store = ConditionStore(spark, str(tmp_path))
    store.records.load(
        table(
            spark,
            SCHEMAS["conditions"],
            [(None, None, "p", None, code, None) for code in (1, 1, 2)],
        )
    )
    for _ in range(2):
        store.deliver(
            make_delivery_df(
                spark,
                {1: HEADER_LINE, 2: ",2025-01-02,p,,1", 3: ",,p,e,1", 4: "cut,line"},
            )
        )
        expected = [("e", 1, "inserted"), (None, 1, "updated"), (None, 2, "stored")]
        assert (
            to_sorted_tuples(store.records.read().select("encounter", "code", "origin"))
            == expected
        )
        assert to_sorted_tuples(store.quarantine.read().select("line", "status")) == [
            ("cut,line", "short")
        ]
    assert store.records.changes(after=1).isEmpty()


def test_upsert_does_not_shuffle_unaffected_records(spark, tmp_path, no_broadcast):
    store = ConditionStore(spark, str(tmp_path))
    store.records.load(
        table(
            spark,
            SCHEMAS["conditions"],
            [(None, None, f"p{i}", None, 1, None) for i in range(5000)],
        )
    )
    assert (
        count_rows_shuffled(
            spark,
            lambda: store.deliver(
                make_delivery_df(spark, {1: ",,p7,,1", 2: ",,p7,e,1"})
            ),
        )
        < 50
    )
    assert count_rows_shuffled(spark, store.records.read().toArrow) < 50
    assert to_sorted_tuples(store.records.read().groupBy("origin").count()) == [
        ("inserted", 1),
        ("stored", 4999),
        ("updated", 1),
    ]


def test_upsert_is_correct_when_key_filter_is_saturated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    store = ConditionStore(spark, str(tmp_path))
    store.records.load(
        table(
            spark,
            SCHEMAS["conditions"],
            [(None, None, "p", None, i // 2, None) for i in range(400)],
        )
    )
    store.deliver(
        make_delivery_df(spark, {code: f",,p,,{code}" for code in range(170, 220)})
    )
    unchanged_rows = [(i // 2, "stored") for i in range(340)]
    upserted_rows = [
        (code, "updated" if code < 200 else "inserted") for code in range(170, 220)
    ]
    assert (
        to_sorted_tuples(store.records.read().select("code", "origin"))
        == unchanged_rows + upserted_rows
    )


def test_feature_upsert_is_idempotent(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), ["zcr__mean__01"])
    store.points.load(make_points_df(spark, [[1.0], [2.0]]))
    lines = [
        "feature,zcr",
        "statistics,mean",
        "number,01",
        "0,5",
        "0,6",
        "0,nan",
        "9,7",
    ]
    for _ in range(2):
        store.deliver(
            table(spark, FILE_LINES_SCHEMA, [(1, *line) for line in enumerate(lines)])
        )
        expected = [(0, [6.0], "updated"), (1, [2.0], "stored"), (9, [7.0], "inserted")]
        assert (
            to_sorted_tuples(
                store.points.read().select("track_id", "features", "origin")
            )
            == expected
        )
        assert to_sorted_tuples(store.quarantine.read()) == [
            (1, 5, "0,nan", "bad_value")
        ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [path] = scratch.materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in path


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    unscoped_df = scratch.materialize(spark.range(1), "lasting")
    with scratch.scratch_scope(spark):
        [scoped_df] = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(1), "passing")
        )
    assert not any(exists(spark, path) for path in scoped_df.inputFiles())
    assert unscoped_df.count() == 1


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
