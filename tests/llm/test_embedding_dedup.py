"""Tests for HNSW search and embedding deduplication against a brute-force reference."""

import numpy as np
import pytest

from shoal.llm import plans, plans_sql
from shoal.llm.embedding_dedup import RecallTuning, find_embedding_duplicates
from shoal.llm.hnsw import Hnsw, rescale_vectors, normalize_vectors
from tests.llm.corpus import connected_components, with_conflicting_columns
from tests.support import assert_matches_sql, table, to_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vectors_with_duplicates(n_vectors: int, seed: int = 0) -> np.ndarray:
    """Generate random vectors plus near-duplicates around the threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n_vectors, 48))
    near_duplicates = base[:150] + rng.normal(0, 0.19, (150, 48))
    cluster = base[-1] + rng.normal(0, 0.13, (200, 48))
    return rng.permutation(
        np.vstack(
            [base, near_duplicates, cluster, near_duplicates[:10], cluster[[0] * 30]]
        )
    )


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    ) & ~np.eye(len(vectors), dtype=bool)


@pytest.fixture(scope="module")
def graph() -> Hnsw:
    return Hnsw.build(rescale_vectors(np.random.default_rng(1).normal(size=(4000, 48))))


def test_layers_shrink_and_edges_stay_within_layer(graph):
    assert [len(neighbours) for neighbours in graph.layers] == [4000, 250, 15]
    for neighbours in graph.layers:
        assert neighbours.max() < len(neighbours) and (neighbours[:, 0] >= 0).all()
        assert not (neighbours == np.arange(len(neighbours))[:, None]).any()


def test_tuning_widens_beam_when_recall_is_low(graph):
    queries = graph.vectors[2000:2250] + np.random.default_rng(2).normal(
        0, 0.02, (250, 48)
    )
    beam_width, recall = RecallTuning(first_beam=1).choose_beam(graph, queries, 0.98)
    assert 1 < beam_width < 200 and recall >= 0.99
    initial_recall, tuned_recall = (
        graph.within(queries, 0.98, width).sum() / len(queries)
        for width in (1, beam_width)
    )
    assert initial_recall < 0.98 <= tuned_recall


@pytest.mark.parametrize("shard_size", [5000, 500], ids=["one shard", "several shards"])
def test_degrees_and_components_match_brute_force(spark, shard_size):
    vectors = make_vectors_with_duplicates(1200)
    df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [(vec_id, vector, 7) for vec_id, vector in enumerate(vectors.tolist())],
    )
    _, degrees, components, _ = map(
        np.array,
        zip(*to_sorted_tuples(find_embedding_duplicates(df, shard_size=shard_size))),
    )
    adjacency = brute_force_adjacency(vectors)
    assert (degrees <= adjacency.sum(axis=1)).all() and degrees.sum() % 2 == 0
    assert (degrees == adjacency.sum(axis=1)).mean() >= 0.995
    expected = list(
        connected_components(
            range(len(vectors)), np.argwhere(adjacency).tolist()
        ).values()
    )
    assert (components == expected).mean() >= 0.995


def test_plan_matches_sql(spark, small_dir):
    assert_matches_sql(
        plans.near_vector_groups(spark, small_dir),
        plans_sql.NEAR_VECTOR_GROUPS,
        small_dir,
    )


def test_groups_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (1, [1.0, 2.0], 0),
        (2, [1e200, 2e200], 0),
        (3, [1e-200, 2e-200], 0),
        (4, [1.0, 2.0], 1),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], None),
        (7, [1.0, 2.0, 0.0], 0),
        (8, [5.0], 0),
        (8, [5.0], 0),
        (None, [1.0, 2.0], 0),
        *((10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)),
    ]
    assert to_sorted_tuples(
        find_embedding_duplicates(
            with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, rows))
        )
    ) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((n, 0, n, True) for n in range(4, 8)),
        (8, 1, 8, True),
        (8, 1, 8, True),
        *((n, 0, n, True) for n in range(10, 22)),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
