"""Tests for the NumPy kernels and cluster summary merging against brute-force results."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoal.functions import kernels
from shoal.operators.clustering.kmeans import weighted_kmeans
from shoal.operators.clustering.merging import compute_ward_merges
from shoal.operators.clustering.sweep import find_elbow
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
small_codes = st.integers(0, 11)


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_nearest_centroid_is_exact_with_ties_and_large_offsets(offset):
    rng = np.random.default_rng(0)
    points, centroids = (rng.integers(0, 4, (n, 3)) / 3 for n in (3000, 40))
    points[::2] += offset
    centroids[::3] += offset
    distances = brute_force.squared_distances(points, centroids)
    nearest_indices, min_squared_distances = kernels.nearest_euclidean(
        points, centroids
    )
    assert np.array_equal(nearest_indices, distances.argmin(axis=1))
    assert np.array_equal(min_squared_distances, distances.min(axis=1))


@deterministic_settings
@given(st.lists(small_codes, min_size=1), st.integers(1, 5))
def test_rebatching_preserves_rows_without_splitting_groups(keys, batch_size):
    keys.sort()
    batches = kernels.rebatch_by_key(
        pa.table({"key": keys}).to_batches(batch_size), "key"
    )
    rebatched_keys = [
        batch["key"].to_pylist()
        for batch in kernels.buffer_batches(batches, max_bytes=40)
    ]
    assert sum(rebatched_keys, []) == keys
    assert sum(len(set(batch)) for batch in rebatched_keys) == len(set(keys))


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 2), small_codes, st.integers(0, 5)), min_size=1)
)
def test_top_n_ranks_by_total_weight_and_excludes_members_with_any_zero_weight(entries):
    totals = Counter()
    for group, member, weight in entries:
        totals[group, member] += weight or -np.inf
    expected = [
        (group, rank, member, -negated_total)
        for group in range(3)
        for rank, (negated_total, member) in enumerate(
            sorted(
                (-total, member)
                for (g, member), total in totals.items()
                if g == group and total > 0
            )[:3],
            start=1,
        )
    ]
    assert (
        list(zip(*kernels.top_n_by_total_weight(*np.array(entries).T, n=3))) == expected
    )


@deterministic_settings
@given(st.lists(st.sets(small_codes), min_size=1), st.integers(1, 40))
def test_itemset_support_counts_match_brute_force(baskets, n_copies):
    vocabulary = np.array([1, 2, 5, 7, 8])
    itemsets = np.array(list(combinations(range(5), 2)))
    basket_array = pa.array(
        [sorted(basket) for basket in baskets] * n_copies, pa.list_(pa.int64())
    )
    expected = [
        n_copies * sum(basket >= set(items) for basket in baskets)
        for items in vocabulary[itemsets]
    ]
    assert (
        kernels.count_itemset_support(basket_array, vocabulary, itemsets).tolist()
        == expected
    )


@deterministic_settings
@given(st.lists(st.tuples(small_codes, small_codes), min_size=1))
def test_component_root_is_minimum_node_id(edges):
    expected = list(range(12))
    for src, dst in edges * 12:
        expected[src] = expected[dst] = min(expected[src], expected[dst])
    assert kernels.find_component_roots(*np.array(edges).T, 12).tolist() == expected


@pytest.mark.parametrize("seed", range(5))
def test_ward_merges_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 50, 120)
    centroids = rng.normal(size=(120, 4))
    assert np.allclose(
        compute_ward_merges(sizes, centroids),
        brute_force.ward_linkage(sizes, centroids),
    )


def test_ward_merges_break_ties_by_lowest_row_index():
    corners = np.array([[0.0, 0], [2, 2], [2, 0], [0, 2]])
    assert compute_ward_merges(np.ones(4), corners) == [
        (0, 2, 2.0, 2),
        (1, 3, 2.0, 2),
        (0, 1, 4.0, 4),
    ]


def test_kmeans_centroids_are_weighted_means():
    centroids = weighted_kmeans(
        np.array([[0.0], [1], [10], [12]]), np.array([3, 1, 1, 1]), k=2, seed=0
    )
    assert sorted(centroids.ravel()) == [0.25, 11]


def test_find_elbow_returns_k_where_cost_curve_flattens():
    assert find_elbow({8: 100, 9: 80, 10: 60, 11: 40, 12: 38, 13: 36, 14: 35}) == 11
    assert find_elbow({8: 5.0}) == 8
