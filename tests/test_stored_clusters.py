"""Check summaries, distances and iterative merges not expressible in SQL against brute-force references."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from shoal.jobs.track_store import SummaryStore
from shoal.operators.clustering import summaries
from shoal.operators.clustering.nearest import Distance, assign_if_close
from shoal.operators.clustering.quality import compute_cluster_metrics
from shoal.operators.clustering.summaries import merge_summaries, summarize
from shoal.operators.clustering.validity import (
    compute_label_agreement,
    compute_silhouettes,
)
from shoal.plans import stored_clusters, stored_clusters_sql
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_points_df,
    table,
    to_sorted_tuples,
)

SQUARE = [(0, 0), (4, 0), (0, 4), (4, 4)]


def summarize_single_cluster(spark, vectors):
    return summarize(
        make_points_df(spark, vectors).selectExpr("7L AS cluster_id", "features")
    )


def test_quality_metrics_match_brute_force(spark, awkward_dir):
    expected = []
    for cluster_id, cluster in brute_force.read_clusters(awkward_dir).items():
        vectors, n = cluster.to_numpy(), len(cluster)
        d2 = np.mean(
            [np.square(a - b).sum() for a, b in combinations(vectors, 2)] or [0.0]
        )
        r2 = np.square(vectors - vectors.mean(axis=0)).sum(axis=1).mean()
        expected.append(
            (cluster_id, n, r2**0.5, d2**0.5, *((n / r2, n / d2) if d2 else (0.0, 0.0)))
        )
    assert_same_rows(
        to_sorted_tuples(stored_clusters.cluster_quality_metrics(spark, awkward_dir)),
        expected,
    )


def test_merged_summaries_of_identical_points_have_exactly_zero_variance(spark):
    df = spark.range(1000, numPartitions=7)
    points = df.selectExpr(
        "0 AS cluster_id", "id % 3 AS part", "array(0.1D) AS features"
    )
    assert to_sorted_tuples(
        compute_cluster_metrics(
            merge_summaries(summarize(points, ["cluster_id", "part"]))
        )
    ) == [(0, 1000, 0.0, 0.0, 0.0, 0.0)]


def test_merged_variance_is_numerically_stable_with_large_offset(spark):
    values = 1e9 + np.random.default_rng(0).normal(size=(200, 1))
    points = make_points_df(spark, values).selectExpr(
        "0 AS cluster_id", "track_id % 3 AS part", "features"
    )
    assert merge_summaries(
        summarize(points, ["cluster_id", "part"])
    ).first().variance == pytest.approx(values.var(), rel=1e-5)


@pytest.mark.parametrize(
    ("distance", "expected"),
    [
        (Distance(), [(2.0, 7), (3.0, None)]),
        (Distance(by_variance=True), [(1.0, 7), (1.5, 7)]),
    ],
)
def test_distance_variants_differ_in_scaling_and_cutoff(spark, distance, expected):
    assigned = assign_if_close(
        make_points_df(spark, [(2, 6), (2, 8)]),
        summarize_single_cluster(spark, SQUARE),
        2,
        distance,
    )
    assert to_sorted_tuples(assigned.select("distance", "cluster_id")) == expected


def test_point_exactly_at_threshold_is_not_assigned(spark):
    assigned = assign_if_close(
        make_points_df(spark, [[3]]),
        summarize_single_cluster(spark, [[0], [2]]),
        1,
        Distance(alpha=2),
    )
    assert to_sorted_tuples(
        assigned.select("nearest_id", "distance", "cluster_id")
    ) == [(7, 2.0, None)]


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (
            stored_clusters.nearest_summary_assignment,
            stored_clusters_sql.NEAREST_SUMMARY_ASSIGNMENT,
        ),
        (
            stored_clusters.summary_pair_distances,
            stored_clusters_sql.SUMMARY_PAIR_DISTANCES,
        ),
        (stored_clusters.bfr_point_routing, stored_clusters_sql.BFR_POINT_ROUTING),
    ],
    ids=["nearest", "pairs", "routing"],
)
def test_summaries_exceeding_max_cells_are_paged(
    spark, awkward_dir, monkeypatch, plan, sql
):
    monkeypatch.setattr(summaries, "MAX_CELLS", 70)
    assert_matches_sql(plan(spark, awkward_dir), sql, awkward_dir)


def test_greedy_merge_uses_updated_cluster_and_saves_result(spark, data_dir, tmp_path):
    clusters = brute_force.read_clusters(data_dir)
    merged_into = {}
    for cluster_id in clusters:
        if merged_into.setdefault(cluster_id, cluster_id) == cluster_id:
            for other_id in [
                other_id for other_id in clusters if other_id not in merged_into
            ]:
                if (
                    brute_force.cluster_distance(
                        clusters[cluster_id], clusters[other_id]
                    )
                    < 7.84
                ):
                    clusters[cluster_id], merged_into[other_id] = (
                        pd.concat([clusters[cluster_id], clusters[other_id]]),
                        cluster_id,
                    )
    expected = sorted(
        (cluster_id, target_id, len(clusters[target_id]))
        for cluster_id, target_id in merged_into.items()
    )
    assert (
        to_sorted_tuples(
            stored_clusters.greedy_summary_merge(
                spark, data_dir, str(tmp_path / "merged")
            )
        )
        == expected
    )
    saved_centroids = pd.read_parquet(tmp_path / "merged").pivot(
        index="cluster_id", columns="position", values="centroid"
    )
    assert np.allclose(
        saved_centroids,
        [clusters[target_id].mean() for target_id in sorted(set(merged_into.values()))],
    )


def test_leftovers_merge_into_nearest_updated_main_cluster(spark, data_dir):
    points = brute_force.read_points(data_dir)
    clusters = brute_force.read_clusters(data_dir)
    main_clusters = {
        cluster_id: cluster
        for cluster_id, cluster in clusters.items()
        if len(cluster) > 3
    }
    origins = {
        (track_id, cluster_id): "main"
        for cluster_id, cluster in main_clusters.items()
        for track_id in cluster.index
    }
    for side_cluster in (
        cluster
        for cluster_id, cluster in clusters.items()
        if cluster_id not in main_clusters
    ):
        nearest_id = min(
            main_clusters,
            key=lambda cluster_id: brute_force.cluster_distance(
                main_clusters[cluster_id], side_cluster
            ),
        )
        main_clusters[nearest_id] = pd.concat([main_clusters[nearest_id], side_cluster])
        origins = {
            (track_id, nearest_id): "side" for track_id in side_cluster.index
        } | origins
    unassigned = points.drop(list({track_id for track_id, _ in origins}))
    origins |= dict.fromkeys(
        brute_force.point_distances(unassigned, main_clusters).idxmin(axis=1).items(),
        "retained",
    )
    assert to_sorted_tuples(
        stored_clusters.leftover_fold_in(spark, data_dir)
    ) == sorted((*key, origin) for key, origin in origins.items())


def test_kmeans_refinement_runs_ten_iterations_from_stored_centroids(spark, data_dir):
    points = brute_force.read_points(data_dir)
    clusters = brute_force.read_clusters(data_dir)
    labels, centroids = brute_force.run_lloyd(
        points.to_numpy(), np.array([c.mean() for c in clusters.values()]), 10
    )
    distances = np.linalg.norm(points.to_numpy() - centroids[labels], axis=1)
    expected = zip(
        points.index, np.array(list(clusters))[labels].tolist(), distances.tolist()
    )
    assert_same_rows(
        to_sorted_tuples(stored_clusters.kmeans_refinement(spark, data_dir)),
        list(expected),
    )


def test_merge_tree_matches_exact_ward_linkage(spark, data_dir):
    ids, clusters = zip(*brute_force.read_clusters(data_dir).items())
    merges = brute_force.ward_linkage(
        [len(cluster) for cluster in clusters], [cluster.mean() for cluster in clusters]
    )
    expected = [
        (step, ids[left], ids[right], *rest)
        for step, (left, right, *rest) in enumerate(merges, start=1)
    ]
    assert_same_rows(
        to_sorted_tuples(stored_clusters.ward_merge_tree(spark, data_dir)), expected
    )


def test_absorb_is_idempotent(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path), dimensions=2)
    store.load(summarize_single_cluster(spark, SQUARE))
    # The second point starts outside the distance threshold, but would be within it once the first is absorbed.
    points = make_points_df(spark, [(2, 7), (2, 8)])
    assert to_sorted_tuples(store.absorb(points).select("track_id")) == [(0,)]
    updated_summaries = to_sorted_tuples(store.summaries.read())
    assert [row[:5] for row in updated_summaries] == [
        (7, 0, 5, 10.0, 36.0),
        (7, 1, 5, 15.0, 81.0),
    ]
    assert store.absorb(points).isEmpty()
    assert_same_rows(to_sorted_tuples(store.summaries.read()), updated_summaries)


@pytest.mark.parametrize("max_cells", [summaries.MAX_CELLS, 70], ids=["whole", "paged"])
def test_silhouettes_match_brute_force(spark, awkward_dir, monkeypatch, max_cells):
    monkeypatch.setattr(summaries, "MAX_CELLS", max_cells)
    clusters = brute_force.read_clusters(awkward_dir)
    expected = []
    for cluster_id, cluster in clusters.items():
        for track_id, point in cluster.iterrows():
            sq_dist_sums = {
                other_id: np.square(members - point).to_numpy().sum()
                for other_id, members in clusters.items()
            }
            intra_dist = sq_dist_sums.pop(cluster_id) / max(len(cluster) - 1, 1)
            inter_dist, neighbour_id = min(
                (total / len(clusters[other_id]), other_id)
                for other_id, total in sq_dist_sums.items()
            )
            expected.append(
                (
                    cluster_id,
                    track_id,
                    neighbour_id,
                    (inter_dist - intra_dist)
                    / max(intra_dist, inter_dist)
                    * (len(cluster) > 1),
                )
            )
    assert_same_rows(
        to_sorted_tuples(stored_clusters.track_silhouettes(spark, awkward_dir)),
        expected,
    )


@pytest.mark.parametrize(("n_clusters", "expected"), [(1, {None}), (2, {0.0})])
def test_silhouettes_of_identical_points(spark, n_clusters, expected):
    members = make_points_df(spark, [[0.1]] * 4).selectExpr(
        "*", f"track_id % {n_clusters} AS cluster_id"
    )
    assert {
        row.silhouette for row in compute_silhouettes(members).collect()
    } == expected


def test_genre_agreement_matches_brute_force(spark, data_dir):
    members, tracks = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("cluster_members", "tracks")
    )
    entries = (
        members.drop_duplicates()
        .merge(tracks)[["cluster_id", "track__genre_top"]]
        .dropna()
    )
    clusters, labels = (entries[name].factorize()[0] for name in entries)

    def entropy(*columns: str) -> float:
        probabilities = entries.value_counts(list(columns), normalize=True)
        return -(probabilities @ np.log(probabilities))

    entropy_sum = sum(map(entropy, entries))
    pair_matches = [
        np.equal.outer(codes, codes)[np.triu_indices(len(codes), 1)]
        for codes in (clusters, labels)
    ]
    chance_agreement = pair_matches[0].mean() * pair_matches[1].mean()
    expected = (
        *(len(entries), clusters.max() + 1, labels.max() + 1),
        pd.crosstab(clusters, labels).max(axis=1).sum() / len(entries),
        2 * (entropy_sum - entropy(*entries)) / entropy_sum,
        (np.all(pair_matches, axis=0).mean() - chance_agreement)
        / (np.mean(pair_matches) - chance_agreement),
    )
    assert to_sorted_tuples(
        stored_clusters.cluster_genre_agreement(spark, data_dir)
    ) == [pytest.approx(expected)]


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        ([], (0, 0, 0, None, None, None)),
        ([(1, "a")], (1, 1, 1, 1.0, 1.0, 1.0)),
        ([(1, "a"), (1, "b")], (2, 1, 2, 0.5, 0.0, 0.0)),
        ([(1, "a"), (2, "b")], (2, 2, 2, 1.0, 1.0, 1.0)),
    ],
)
def test_label_agreement_handles_degenerate_inputs(spark, entries, expected):
    assert to_sorted_tuples(
        compute_label_agreement(
            table(spark, "cluster_id bigint, label string", entries)
        )
    ) == [expected]
