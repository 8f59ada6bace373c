"""Tests for K-Means, bisecting K-Means and Ward: quality against exact methods, determinism, and very small inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.operators.clustering.bisecting import fit_bisecting
from shoal.operators.clustering.kmeans import KMeansModel, fit_kmeans
from shoal.operators.clustering.passes import label_column
from shoal.operators.clustering.preparation import (
    assign_rounds,
    save_rounds,
    scale_to_unit_range,
)
from shoal.operators.clustering.sweep import run_hierarchy_sweep, run_kmeans_sweep
from shoal.operators.clustering.ward import fit_ward
from shoal.plans import catalog, catalog_sql, clustering
from shoal.sources.features import read_stored_features
from shoal.storage.scratch import materialize
from tests import brute_force
from tests.support import (
    get_aligned_labels,
    make_points_df,
    count_rows_read,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def points(small_dir):
    return brute_force.read_points(small_dir)


def fraction_assigned_to_nearest_centroid(
    vectors: np.ndarray, labels: np.ndarray, centroids: np.ndarray
) -> float:
    return (
        brute_force.squared_distances(vectors, centroids).argmin(axis=1) == labels
    ).mean()


def test_kmeans_converges_with_low_squared_error(spark, small_dir, points, best_error):
    labels = get_aligned_labels(clustering.kmeans_labels(spark, small_dir), points)
    assert set(labels) == set(range(11))
    assert brute_force.squared_error(points.to_numpy(), labels) <= 1.1 * best_error
    assert (
        fraction_assigned_to_nearest_centroid(
            points.to_numpy(), labels, points.groupby(labels).mean().to_numpy()
        )
        >= 0.98
    )


def test_kmeans_is_independent_of_partitioning_and_row_order(spark, small_dir):
    stored = read_stored_features(spark, small_dir).points
    repartitioned = materialize(
        stored.repartition(7).sortWithinPartitions(F.desc("track_id")), "scattered"
    )
    assert np.allclose(
        fit_kmeans(stored).centres, fit_kmeans(repartitioned).centres, rtol=1e-12
    )


def test_kmeans_finds_small_outlier_cluster_despite_many_duplicates(spark):
    inliers = np.random.default_rng(0).normal(size=(20_000, 2))
    model = fit_kmeans(
        make_points_df(spark, [*inliers, *[(50, 50)] * 10_000, (1e5, 0), (1e5, 1)]), k=3
    )
    assert sorted(model.sizes) == [2, 10_000, 20_000]


def test_kmeans_model_save_load_round_trip(spark, tmp_path):
    model = KMeansModel(np.array([[0.1, 2.0], [3.0, -4.5]]), np.array([7, 1]))
    model.save(spark, str(tmp_path / "model"))
    loaded = KMeansModel.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded.centres, model.centres) and np.array_equal(
        loaded.sizes, model.sizes
    )


def test_incoming_tracks_are_assigned_to_existing_clusters(
    spark, small_dir, points, tmp_path
):
    scored = materialize(
        clustering.kmeans_delivery_scoring(spark, small_dir, output=str(tmp_path)),
        "scored",
    )
    invalid_lines_sql = f"SELECT DISTINCT file_id, line_no FROM ({catalog_sql.FEATURE_CSV_INGEST}) WHERE value IS NULL"
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).where(
        "status = 'bad_value'"
    )
    assert (
        to_sorted_tuples(quarantined.select("file_id", "line_no"))
        == to_sorted_tuples(run_sql(invalid_lines_sql, small_dir))
        != []
    )
    upserted = (
        run_sql(catalog_sql.FEATURE_UPSERT, small_dir)
        .to_pandas()
        .set_index("track_id")
        .sort_index()
    )
    incoming = upserted[upserted.origin != "stored"]
    centroids = (
        points.groupby(get_aligned_labels(scored.where("origin = 'stored'"), points))
        .mean()
        .to_numpy()
    )
    labels = get_aligned_labels(scored.where("origin = 'delivered'"), incoming)
    assert (
        fraction_assigned_to_nearest_centroid(
            np.stack(incoming.features), labels, centroids
        )
        >= 0.95
    )


def test_kmeans_sweep_covers_all_points_for_each_k(
    spark, small_dir, points, best_error
):
    metrics = clustering.kmeans_count_sweep(spark, small_dir).toPandas()
    per_k = metrics.assign(error=metrics.n_points * metrics.radius**2).groupby("k")
    assert per_k.size().to_dict() == {k: k for k in range(8, 17)}
    assert (per_k.n_points.sum() == len(points)).all()
    assert np.allclose(per_k.error.sum(), per_k.cost.first())
    assert per_k.cost.first()[11] <= 1.1 * best_error


def test_bisecting_uses_all_clusters_with_bounded_squared_error(
    spark, small_dir, points, best_error
):
    labels = get_aligned_labels(
        clustering.bisecting_cluster_labels(spark, small_dir), points
    )
    assert set(labels) == set(range(11))
    assert brute_force.squared_error(points.to_numpy(), labels) <= 1.3 * best_error


def test_bisecting_cost_decreases_monotonically_with_k(
    spark, small_dir, points, best_error
):
    per_k = clustering.bisecting_count_sweep(spark, small_dir).toPandas().groupby("k")
    assert per_k.size().to_dict() == {k: k for k in range(8, 17)}
    assert (per_k.n_points.sum() == len(points)).all()
    assert (
        per_k.cost.first().is_monotonic_decreasing
        and per_k.cost.first()[11] <= 1.3 * best_error
    )
    assert np.allclose(per_k.radius.mean(), per_k.avg_radius.first())


def test_ward_cuts_are_nested_and_approximate_exact_ward(
    spark, small_dir, points, tmp_path
):
    cuts = clustering.ward_cluster_labels(
        spark, small_dir, output=str(tmp_path / "merges")
    ).toPandas()
    cuts = cuts.pivot(index="track_id", columns="k", values="cluster_id")
    exact_errors = brute_force.ward_errors(points.to_numpy())
    assert cuts.index.equals(points.index)
    *_, merge_costs, n_points = zip(
        *to_sorted_tuples(spark.read.parquet(str(tmp_path / "merges")))
    )
    error_k8, error_k9 = (
        brute_force.squared_error(points.to_numpy(), cuts[k].to_numpy()) for k in (8, 9)
    )
    assert merge_costs[-8] == pytest.approx(error_k8 - error_k9) and n_points[
        -1
    ] == len(points)
    for k in range(8, 17):
        assert set(cuts[k]) == set(range(k))
        assert len(cuts.loc[:, :k].drop_duplicates()) == k
        assert brute_force.squared_error(
            points.to_numpy(), cuts[k].to_numpy()
        ) == pytest.approx(exact_errors[k], rel=0.1)


def test_ward_is_exact_on_small_input(spark):
    vectors = np.random.default_rng(1).normal(size=(40, 3)).repeat([1, 3] * 20, axis=0)
    points_df = make_points_df(spark, vectors)
    costs = dict(
        to_sorted_tuples(
            run_hierarchy_sweep(points_df, fit_ward(points_df), [2, 9, 40, 41])
            .metrics()
            .select("k", "cost")
        )
    )
    assert costs == pytest.approx(
        {k: brute_force.ward_errors(vectors)[k] for k in (2, 9, 40)}
    )


def test_fewer_than_k_distinct_vectors_yields_one_cluster_per_vector(spark):
    points_df = make_points_df(spark, [(0.0, 1), (-0.0, 1), (5, 5), (5, 5), (9, 0)])
    for column in (
        fit_kmeans(points_df).label(),
        label_column(fit_bisecting(points_df).assign),
    ):
        first, second, third, fourth, fifth = (
            label for _, label in to_sorted_tuples(points_df.select("track_id", column))
        )
        assert (first, third) == (second, fourth) and {first, third, fifth} == {0, 1, 2}
    assert run_kmeans_sweep(points_df).metrics().isEmpty()


def test_point_sample_is_near_target_size_and_unbiased(spark, large_dir):
    all_points = brute_force.read_points(large_dir)
    ids, vectors = zip(*to_sorted_tuples(catalog.point_sample(spark, large_dir)))
    assert len(set(ids)) == len(ids) == pytest.approx(8000, abs=450)
    assert np.mean(np.array(ids) < np.median(all_points.index)) == pytest.approx(
        0.5, abs=0.05
    )
    assert np.array_equal(vectors, all_points.loc[list(ids)])


def test_rounds_contain_each_point_once_and_are_balanced(spark, large_dir):
    all_points = brute_force.read_points(large_dir)
    rounds = get_aligned_labels(
        catalog.point_rounds(spark, large_dir), all_points, "round_no"
    )
    n_rounds = len(all_points) // 8000
    assert np.bincount(rounds) == pytest.approx(
        [len(all_points) / n_rounds] * n_rounds, rel=0.1
    )
    assert np.bincount(rounds[: len(rounds) // 2]) / np.bincount(
        rounds
    ) == pytest.approx([0.5] * n_rounds, abs=0.05)


@pytest.mark.parametrize("n_rounds", [10, 500])
def test_saved_rounds_use_few_files_and_support_data_skipping(
    spark, tmp_path, n_rounds
):
    assigned = assign_rounds(
        spark.range(100_000).selectExpr("id AS track_id", "array(0D) AS features"),
        n_rounds,
        seed=1,
    )
    saved = save_rounds(assigned, str(tmp_path / "rounds"))
    assert len(saved.inputFiles()) <= 8
    round_df = saved.where("round_no = 7")
    expected = to_sorted_tuples(assigned.where("round_no = 7"))
    assert to_sorted_tuples(round_df) == expected
    assert (
        len(expected)
        <= count_rows_read(spark, round_df.collect)
        <= len(expected) + 2000
    )


@pytest.mark.parametrize("fit", [fit_kmeans, fit_bisecting])
def test_fit_warns_only_when_explicit_max_passes_prevents_convergence(
    spark, caplog, fit
):
    points_df = materialize(
        make_points_df(spark, np.random.default_rng(0).normal(size=(6000, 12))),
        "points",
    )
    fit(points_df, k=3)
    assert not caplog.messages
    fit(points_df, k=3, max_passes=1)
    assert caplog.messages == ["The clusters have not settled after 1 passes"]


@pytest.mark.parametrize(
    ("max_leaves", "mode"),
    [(64, "exact, on 40 distinct"), (16, "approximate, on 16 micro")],
)
def test_ward_logs_exact_or_approximate_mode(spark, caplog, max_leaves, mode):
    with caplog.at_level("INFO", "shoal"):
        fit_ward(
            make_points_df(spark, np.random.default_rng(1).normal(size=(40, 3))),
            max_leaves=max_leaves,
        )
    assert mode in caplog.text


def test_extreme_double_values_are_clustered_and_scaled(spark):
    extremes = [(1e160, 0), (1e308, 0), (-1e308, 0)]
    points_df = make_points_df(
        spark, [*extremes, *np.random.default_rng(0).normal(size=(2000, 2))]
    )
    model = fit_kmeans(points_df, k=5)
    labels = [
        label
        for _, label in to_sorted_tuples(points_df.select("track_id", model.label()))
    ]
    assert np.bincount(labels)[labels[:3]].tolist() == [1, 1, 1] and set(labels) == set(
        range(5)
    )
    scaled = scale_to_unit_range(points_df).where("position = 0 AND track_id < 3")
    assert to_sorted_tuples(scaled) == [(0, 0, 0.5), (1, 0, 1), (2, 0, 0)]
