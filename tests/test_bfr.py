"""Tests that BFR assigns each point exactly once, maintains correct summaries, and resumes to the same result."""

import numpy as np
import pandas as pd
import pytest

from shoal.jobs.bfr_run import BfrRun
from shoal.jobs.cluster_tracks import cluster_tracks, run_bfr_rounds
from shoal.operators.clustering.bfr import BfrSettings
from shoal.operators.clustering.preparation import compute_round_boundaries
from shoal.operators.clustering.summaries import summarize
from shoal.plans import clustering
from shoal.storage import commits
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_part_files,
    get_aligned_labels,
    make_points_df,
    to_sorted_tuples,
)

K3_SETTINGS = BfrSettings(k=3)


def make_blobs(size: int, centres=(0, 10, -10), seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.vstack([rng.normal(centre, 0.5, (size, 4)) for centre in centres])


def assert_summaries_match_assignments(result, points):
    assert_same_rows(
        to_sorted_tuples(result.summaries),
        to_sorted_tuples(summarize(points.join(result.assignments, "track_id"))),
    )


def test_resume_after_failed_commit_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    vectors = np.vstack([make_blobs(200), 100 * np.eye(4) + 100, [[300] * 4]])
    points = make_points_df(spark, vectors)
    uninterrupted = run_bfr_rounds(
        points, str(tmp_path / "unbroken"), K3_SETTINGS, n_rounds=3
    ).finish()

    run_bfr_rounds(
        points, str(tmp_path / "broken"), K3_SETTINGS, n_rounds=3, stop_after=1
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(commits, "create_file", lambda *_: 1 / 0)
        run_bfr_rounds(points, str(tmp_path / "broken"), K3_SETTINGS)
    resumed = run_bfr_rounds(points, str(tmp_path / "broken"), K3_SETTINGS).finish()

    assert to_sorted_tuples(resumed.assignments) == to_sorted_tuples(
        uninterrupted.assignments
    )
    labels_by_blob = get_aligned_labels(resumed.assignments, pd.DataFrame(vectors))[
        :600
    ].reshape(3, 200)
    assert sorted(map(tuple, map(set, labels_by_blob))) == [(0,), (1,), (2,)]
    assert_summaries_match_assignments(resumed, points)


def test_compression_set_merges_into_main_clusters_and_inactive_clusters_are_preserved(
    spark, tmp_path
):
    batches = [
        make_blobs(60),
        make_blobs(90, [40], seed=1),
        make_blobs(90, [40, -60], seed=2),
    ]
    points = make_points_df(spark, np.vstack(batches))
    offsets = np.cumsum([0, *map(len, batches)])
    for round_no in range(3):
        run = BfrRun(spark, str(tmp_path), K3_SETTINGS)
        run.read_round(
            round_no,
            points.where(
                f"track_id >= {offsets[round_no]} AND track_id < {offsets[round_no + 1]}"
            ),
        )
    result = run.finish()

    assert not spark.read.parquet(str(tmp_path / "*-round-*" / "merges")).isEmpty()
    labels = get_aligned_labels(result.assignments, pd.DataFrame(np.vstack(batches)))
    # The blob at 40 merges into the cluster at 10, raising its variance enough to make it nearest to the -60 blob too.
    assert [set(blob) for blob in np.split(labels, [60, 120, 180])] == [
        {labels[n]} for n in (0, 60, 120, 60)
    ]
    assert set(labels) == {0, 1, 2}
    assert_summaries_match_assignments(result, points)


@pytest.mark.parametrize(
    ("vectors", "n_clusters"),
    [
        ([[1.0, 2.0]] * 30, 1),
        ([[0, 0], [1, 1]], 2),
        ([[0, 0]] * 30 + [[5, 5], [9, 0]], 3),
        (np.eye(7), 3),
    ],
    ids=["all equal", "fewer than k", "rare distinct vectors", "only outliers"],
)
def test_degenerate_input_yields_as_many_clusters_as_possible(
    spark, tmp_path, vectors, n_clusters
):
    result = run_bfr_rounds(
        make_points_df(spark, vectors), str(tmp_path), K3_SETTINGS, n_rounds=2
    ).finish()
    assert set(get_aligned_labels(result.assignments, pd.DataFrame(vectors))) == set(
        range(n_clusters)
    )


def test_resume_rejects_mismatched_settings(spark, tmp_path):
    points = make_points_df(spark, np.eye(2))
    run_bfr_rounds(points, str(tmp_path), K3_SETTINGS, n_rounds=2, stop_after=0)
    with pytest.raises(ValueError, match="k=3"):
        run_bfr_rounds(points, str(tmp_path), BfrSettings(k=4))
    with pytest.raises(ValueError, match="2 rounds"):
        run_bfr_rounds(points, str(tmp_path), K3_SETTINGS, n_rounds=5)


def test_initial_sets_are_assigned_by_group_size_and_saved(spark, data_dir, tmp_path):
    points = brute_force.read_points(data_dir)
    sets = clustering.bfr_initial_sets(spark, data_dir, output=str(tmp_path)).toPandas()
    sets = sets.set_index("track_id").sort_index()
    discard_set, compression_set, retained_set = (
        sets.cluster_id[sets.set_name == name] for name in ("DS", "CS", "RS")
    )
    assert sets.index.equals(points.index)
    assert set(sets.first_group) == set(range(44))
    assert (sets.set_name == "DS").equals(
        sets.groupby("first_group").set_name.transform("size") > 3
    )
    assert set(discard_set) == set(
        range(min(11, len(points.loc[discard_set.index].drop_duplicates())))
    )
    assert (
        (compression_set >= 11).all()
        and (compression_set.value_counts() >= 2).all()
        and retained_set.isna().all()
    )
    assert len(points.join(sets).drop_duplicates()) == len(points.drop_duplicates())
    saved = pd.read_parquet(tmp_path / "summaries").pivot(
        index="cluster_id", columns="position", values="value_sum"
    )
    assert np.allclose(saved, points.groupby(sets.cluster_id).sum())
    assert sorted(pd.read_parquet(tmp_path / "retained").track_id) == list(
        retained_set.index
    )


def test_final_summaries_match_input_totals(spark, small_dir, best_error):
    points = brute_force.read_points(small_dir)
    summaries = clustering.bfr_final_summaries(spark, small_dir).toPandas()
    totals = summaries.groupby("feature").sum().loc[points.columns]
    assert (totals.n_points == len(points)).all()
    assert np.allclose(totals.value_sum, points.sum()) and np.allclose(
        totals.square_sum, (points**2).sum()
    )
    assert (summaries.n_points * summaries.variance).sum() <= 1.5 * best_error


def test_resumed_five_round_job_has_low_squared_error(spark, small_dir, best_error):
    points = brute_force.read_points(small_dir)
    assignments = clustering.bfr_resumable_job(spark, small_dir)
    labels = get_aligned_labels(assignments, points)
    assert set(labels) == set(range(11))
    assert np.bincount(
        get_aligned_labels(assignments, points, "round_no")
    ) == pytest.approx([len(points) / 5] * 5, rel=0.15)
    assert brute_force.squared_error(points.to_numpy(), labels) <= 1.5 * best_error


@pytest.mark.parametrize("n_points", [0, 999, 1999, 2000, 5400, 21_001, 10**11])
def test_first_round_is_bounded_and_later_rounds_grow_at_most_fourfold(n_points):
    sizes = np.diff([0, *compute_round_boundaries(n_points, 1000)])
    assert sizes.sum() == n_points and sizes[0] == (
        n_points if n_points < 2000 else 1000
    )
    assert (sizes[1:] <= 4 * sizes[:-1]).all() and len(sizes) <= 15


def test_round_report_accounts_for_every_point(spark, small_dir, best_error, tmp_path):
    n_points = len(brute_force.read_points(small_dir))
    report = clustering.bfr_round_report(
        spark, small_dir, 300, str(tmp_path / "members")
    ).toPandas()
    report = report.sort_values("round_no")
    assert list(report.round_no) == [0, 1, 2] and report.n_read.sum() == n_points
    assert list(report.n_read[:2]) == pytest.approx([300, 1200], rel=0.15)
    assert (report.n_main + report.n_side + report.n_retained).equals(
        report.n_read.cumsum()
    )
    assert report.n_main.is_monotonic_increasing and (report.n_retained <= 44).all()
    assert (report.n_side >= 2 * report.side_clusters).all() and (
        report.final_cost <= 2 * best_error
    ).all()
    assert (
        len(set(read_part_files(tmp_path / "members").replace(",", "\n").split()))
        == n_points
    )


def test_points_retained_before_cluster_initialization_are_written_once(
    spark, tmp_path
):
    points = make_points_df(spark, [[1.0] * 4] * 150 + make_blobs(17).tolist())
    for round_no in range(4):
        run = BfrRun(spark, str(tmp_path), K3_SETTINGS)
        run.read_round(
            round_no, points.where(f"least(track_id div 50, 3) = {round_no}")
        )
    assert spark.read.parquet(str(tmp_path / "*-waiting-*" / "retained")).count() == 150
    result = run.finish()
    assert to_sorted_tuples(result.progress.select("round_no", "n_read")) == [
        (0, 50),
        (1, 50),
        (2, 50),
        (3, 51),
    ]
    assert_summaries_match_assignments(result, points)
    assert result.assignments.count() == 201


def test_resume_after_interrupted_final_write_is_idempotent(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "assignments" / "_temporary" / "0").mkdir(parents=True)
    resumed, rerun = (
        clustering.bfr_resumable_job(spark, awkward_dir, 2, 1, str(tmp_path))
        for _ in range(2)
    )
    assert to_sorted_tuples(resumed) == to_sorted_tuples(rerun)
    assert set(
        get_aligned_labels(resumed, brute_force.read_points(awkward_dir))
    ) == set(range(11))


def test_stateful_job_accepts_only_its_own_existing_output(
    spark, awkward_dir, tmp_path
):
    def run_clustering(output_name: str) -> list[tuple]:
        paths = f"{awkward_dir}/track_features.parquet", str(tmp_path / output_name)
        return to_sorted_tuples(
            cluster_tracks(
                spark, *paths, K3_SETTINGS, str(tmp_path / "state")
            ).assignments
        )

    assert run_clustering("members") == run_clustering("members")
    with pytest.raises(FileExistsError):
        run_clustering("state")
