"""Check that each stream converges to the batch result despite out-of-order input and a mid-batch failure."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoal.operators.baskets.itemsets import SupportRule
from shoal.operators.clustering.summaries import with_feature_names
from shoal.plans import catalog_sql, conditions_sql, friends_sql, stored_clusters_sql
from shoal.plans.stored_clusters import StoredClusters
from shoal.sources.adjacency import parse_stored_lists
from shoal.sources.tables import SCHEMAS, read_table, read_tables, table_path
from shoal.storage import commits
from shoal.storage.files import create_file
from shoal.streaming.base import read_parquet_stream
from shoal.streaming.clusters import (
    AssignmentStream,
    BfrStream,
    SummaryStream,
    TopGenreStream,
)
from shoal.streaming.conditions import (
    ConditionFrequencyStream,
    ConditionIngestStream,
    FrequentPairStream,
)
from shoal.streaming.friends import FriendListStream, RecommendationStream
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    get_aligned_labels,
    make_points_df,
    count_rows_read,
    run_sql,
    to_sorted_tuples,
    write_parquet,
)


@pytest.fixture
def stream_with_a_stop(spark, tmp_path, monkeypatch):
    """Stream a table in random order, fail the second micro-batch just before it commits to ``failing_table``, and restart."""

    def run(
        job_class,
        *job_args,
        data_dir: str,
        source: str,
        failing_table: str,
        n_batches: int = 2,
    ):
        rows = pq.read_table(table_path(data_dir, source))
        input_dir = tmp_path / "inbox"
        first_batch, *remaining_batches = np.array_split(
            np.random.default_rng(0).permutation(len(rows)), n_batches
        )

        def catch_up():
            job = job_class(spark, str(tmp_path / "job"), *job_args)
            job.catch_up(
                read_parquet_stream(
                    spark, str(input_dir), read_table(spark, data_dir, source).schema, 1
                )
            )
            return job

        def inject_commit_failure(session, path: str) -> None:
            if Path(path).parts[-3:-1] == (failing_table, "_commits"):
                raise OSError("made-up outage")
            create_file(session, path)

        input_dir.mkdir()
        pq.write_table(rows.take(first_batch), input_dir / "0.parquet")
        catch_up()
        for batch_id, row_indices in enumerate(remaining_batches, start=1):
            pq.write_table(rows.take(row_indices), input_dir / f"{batch_id}.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up outage"
        ):
            patch.setattr(commits, "create_file", inject_commit_failure)
            catch_up()
        return catch_up()

    return run


def test_friend_lists(stream_with_a_stop, small_dir):
    job = stream_with_a_stop(
        FriendListStream,
        data_dir=small_dir,
        source="adjacency_lines",
        failing_table="lists",
    )
    lists = job.store.lists.read().select("user_id", "line_id", "friends")
    assert_matches_sql(lists, friends_sql.NEWEST_DELIVERED_LISTS, small_dir)
    rejected_sql = f"SELECT line_id, status FROM ({friends_sql.ADJACENCY_TEXT_INGEST}) WHERE status <> 'ok'"
    assert_matches_sql(
        job.store.quarantine.read().select("line_id", "status"), rejected_sql, small_dir
    )


def test_recommendations(spark, stream_with_a_stop, small_dir):
    stored_lists = parse_stored_lists(read_table(spark, small_dir, "friend_lists"))
    job = stream_with_a_stop(
        RecommendationStream,
        stored_lists,
        data_dir=small_dir,
        source="adjacency_lines",
        failing_table="recommendations",
    )
    assert_matches_sql(
        job.store.recommendations.read(), friends_sql.CURRENT_CANDIDATE_LISTS, small_dir
    )


def test_condition_ingest(stream_with_a_stop, awkward_dir):
    job = stream_with_a_stop(
        ConditionIngestStream,
        data_dir=awkward_dir,
        source="condition_lines",
        failing_table="records",
    )
    assert_matches_sql(
        job.daily_counts.read(), conditions_sql.DAILY_LINE_COUNTS, awkward_dir
    )
    line_statuses = (
        job.quarantine.read()
        .select("line_id", "status")
        .union(job.records.read().selectExpr("line_id", "'ok'"))
    )
    assert to_sorted_tuples(line_statuses) == [
        row[:2]
        for row in to_sorted_tuples(
            run_sql(conditions_sql.CONDITION_CSV_INGEST, awkward_dir)
        )
    ]


def test_condition_frequencies(stream_with_a_stop, small_dir):
    job = stream_with_a_stop(
        ConditionFrequencyStream,
        data_dir=small_dir,
        source="conditions",
        failing_table="frequencies",
    )
    assert_matches_sql(
        job.frequencies.read(), conditions_sql.CONDITION_COUNTS, small_dir
    )


def test_frequent_pairs(stream_with_a_stop, small_dir):
    job = stream_with_a_stop(
        FrequentPairStream,
        data_dir=small_dir,
        source="conditions",
        failing_table="supports",
    )
    assert_matches_sql(job.pairs.read(), conditions_sql.PAIR_CONFIDENCES, small_dir)


def test_pair_stream_keeps_fewer_state_rows_than_patients(spark, tmp_path):
    # The patient data is synthetic.
    rows = [
        (None, None, f"p{i}", None, code, None)
        for i in range(10_000)
        for code in (1, 2)
    ]
    write_parquet(tmp_path / "in" / "0.parquet", SCHEMAS["conditions"], rows)
    job = FrequentPairStream(spark, str(tmp_path / "job"))
    query = job.start(
        read_parquet_stream(spark, str(tmp_path / "in"), SCHEMAS["conditions"])
    )
    query.awaitTermination()
    assert (
        sum(state.numRowsTotal for state in query.lastProgress.stateOperators) < 10_000
    )
    assert to_sorted_tuples(job.pairs.read()) == [(1, 2, 10_000, 1.0, 1.0)]


def test_baskets_in_same_shard_deduplicate_items_across_restarts(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 2)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    # The patient data is synthetic. The second batch duplicates the first.
    first_batch = {"a": [5, 5, -1], "A": [2**63 - 1], "": [5], "wide": range(260)}
    baskets = {}
    for batch_id, batch in enumerate(
        [
            first_batch,
            first_batch,
            {"a": [5, 0], "A": [-1, 5], "é": [0, 5], "wide": [-1, 7]},
        ]
    ):
        rows = [
            (None, None, patient, None, code, None)
            for patient, codes in batch.items()
            for code in codes
        ]
        write_parquet(
            tmp_path / "in" / f"{batch_id}.parquet", SCHEMAS["conditions"], rows
        )
        job = FrequentPairStream(
            spark, str(tmp_path / "job"), SupportRule.fixed(1), n_shards=1
        )
        job.catch_up(
            read_parquet_stream(spark, str(tmp_path / "in"), SCHEMAS["conditions"])
        )
        baskets |= {
            patient: {*baskets.get(patient, ()), *codes}
            for patient, codes in batch.items()
        }
    supports = {
        tuple(items): support
        for items, support in to_sorted_tuples(job.supports.read())
    }
    assert supports == {(): 5, **brute_force.supports(baskets, 2)}
    with pytest.raises(ValueError, match="n_shards=1"):
        FrequentPairStream(spark, str(tmp_path / "job"), n_shards=2)


def test_cluster_assignment(spark, stream_with_a_stop, awkward_dir):
    summaries = StoredClusters(spark, awkward_dir).summaries
    job = stream_with_a_stop(
        AssignmentStream,
        summaries,
        data_dir=awkward_dir,
        source="track_features",
        failing_table="outliers",
    )
    assignments = job.assigned.read().unionByName(
        job.outliers.read(), allowMissingColumns=True
    )
    assert_matches_sql(
        assignments, stored_clusters_sql.ALL_POINT_ASSIGNMENTS, awkward_dir
    )


def test_cluster_summaries(spark, stream_with_a_stop, small_dir):
    clusters = StoredClusters(spark, small_dir)
    job = stream_with_a_stop(
        SummaryStream,
        clusters.points,
        data_dir=small_dir,
        source="cluster_members",
        failing_table="summaries",
    )
    moments = with_feature_names(job.summaries.read(), clusters.names).drop(
        "value_sum", "square_sum"
    )
    assert_matches_sql(moments, stored_clusters_sql.CLUSTER_MOMENTS, small_dir)


def test_top_genres(spark, stream_with_a_stop, small_dir):
    catalog = read_tables(spark, small_dir, "tracks", "genres")
    job = stream_with_a_stop(
        TopGenreStream,
        *catalog,
        data_dir=small_dir,
        source="cluster_members",
        failing_table="ranking",
    )
    assert_matches_sql(job.ranking.read(), catalog_sql.RANKED_GENRES, small_dir)


def test_bfr_waits_for_enough_points_and_clusters_each_once(
    stream_with_a_stop, small_dir, best_error
):
    job = stream_with_a_stop(
        BfrStream,
        data_dir=small_dir,
        source="track_features",
        failing_table="rounds",
        n_batches=3,
    )
    points = brute_force.read_points(small_dir)
    labels = get_aligned_labels(job.run.finish().assignments, points)
    assert set(labels) == set(range(11))
    assert brute_force.squared_error(points.to_numpy(), labels) <= 1.5 * best_error


@pytest.mark.parametrize(
    ("job_class", "source", "row"),
    [
        (
            FriendListStream,
            "adjacency_lines",
            lambda n: (n, datetime(2025, 1, 1, tzinfo=UTC), f"{n}\t1"),
        ),
        (
            ConditionFrequencyStream,
            "conditions",
            lambda n: (None, None, str(n // 2), None, n % 4, None),
        ),
        (
            FrequentPairStream,
            "conditions",
            lambda n: (None, None, str(n // 2), None, n, None),
        ),
        (SummaryStream, "cluster_members", lambda n: (n % 2, n)),
    ],
    ids=["lists", "frequencies", "pairs", "summaries"],
)
def test_micro_batch_does_not_rescan_history(
    spark, tmp_path, set_conf, job_class, source, row
):
    set_conf("spark.sql.shuffle.partitions", 1)
    for batch_id in range(20):
        rows = map(row, range(50 * batch_id, 50 * batch_id + 50))
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", SCHEMAS[source], rows)
    static_dfs = (
        [make_points_df(spark, np.ones((1000, 1)))]
        if job_class is SummaryStream
        else []
    )
    job = job_class(spark, str(tmp_path / "job"), *static_dfs)
    original_process, rows_read = job.process, []
    job.process = lambda *args, **kwargs: rows_read.append(
        count_rows_read(spark, lambda: original_process(*args, **kwargs))
    )
    job.catch_up(
        read_parquet_stream(
            spark, str(tmp_path / "in"), SCHEMAS[source], files_per_batch=1
        )
    )
    assert (
        len(rows_read) == 20
        and 0 < rows_read[-1] <= rows_read[1]
        and np.median(rows_read) <= rows_read[1]
    )
