"""Tests for HyperMinHash sketches and near-duplicate detection, checked against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.llm import near_dedup, plans, plans_sql
from shoal.llm.hyperminhash import (
    Banding,
    SimilarityConfig,
    estimate_jaccard,
    expected_collisions,
    compute_registers,
)
from shoal.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from shoal.operators import joins
from tests.llm.corpus import make_documents_df, random_text, connected_components
from tests.support import assert_matches_sql, to_sorted_tuples


def make_sketch_pair(rng, n_shared: int, n_own: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = rng.integers(1 << 64, size=n_shared + 2 * n_own, dtype=np.uint64)
    return compute_registers(np.sort(hashes[n_own:])), compute_registers(
        np.sort(hashes[: n_shared + n_own])
    )


def brute_force_components(texts: list[str]) -> list[tuple]:
    shingles = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(str.split, texts)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    return sorted(connected_components(range(len(texts)), edges).items())


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    bucket_three_hash = (3 << 56) | (0b0001_1000000001 << 42)
    registers = compute_registers(
        np.array([bucket_three_hash, bucket_three_hash | 1 << 55], np.uint64)
    )
    assert (
        np.flatnonzero(registers).tolist() == [3]
        and registers[3] == 4 << 10 | 0b1000000001
    )


@pytest.mark.parametrize(
    ("n_shared", "n_own"), [(18, 1), (160, 20), (5000, 2500), (0, 3000)]
)
def test_jaccard_estimates_are_unbiased(n_shared, n_own):
    rng = np.random.default_rng(0)
    size = np.array([n_shared + n_own])
    pairs = (make_sketch_pair(rng, n_shared, n_own) for _ in range(300))
    estimates = [
        estimate_jaccard(left[None], size, right[None], size).item()
        for left, right in pairs
    ]
    assert np.mean(estimates) == pytest.approx(
        n_shared / (n_shared + 2 * n_own), abs=0.005
    )


@pytest.mark.parametrize("size", [300, 5000])
def test_expected_collisions_match_observed_for_disjoint_sets(size):
    rng = np.random.default_rng(0)
    left, right = map(
        np.array, zip(*(make_sketch_pair(rng, 0, size) for _ in range(300)))
    )
    collisions = ((left[:, None] == right) & (right > 0)).sum(axis=2).mean()
    assert collisions == pytest.approx(expected_collisions(size, size), rel=0.12)


@pytest.mark.parametrize(("n_shared", "n_own"), [(8, 1), (80, 10), (1600, 200)])
def test_pairs_at_threshold_share_a_band_and_disjoint_pairs_do_not(n_shared, n_own):
    rng = np.random.default_rng(0)
    banding = Banding(SimilarityConfig().band_width)
    assert all(
        np.equal(*map(banding.keys, make_sketch_pair(rng, n_shared, n_own))).any()
        for _ in range(500)
    )
    assert not any(
        np.equal(*map(banding.keys, make_sketch_pair(rng, 0, n_shared))).any()
        for _ in range(500)
    )


def test_plan_matches_sql(spark, small_dir):
    assert_matches_sql(
        plans.near_copy_groups(spark, small_dir), plans_sql.NEAR_COPY_GROUPS, small_dir
    )


def test_tiling_many_similar_documents_preserves_components(
    spark, monkeypatch, no_broadcast, set_conf
):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(near_dedup, "_TILES_PER_TASK", 10)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 20)
    monkeypatch.setattr(joins, "HOT_ROWS", 30)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)

    def mutate_text(text: str, n_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = str(rng.random())
        return " ".join(words)

    variants = [mutate_text(random_text(120, 1), rng.randint(1, 4)) for _ in range(150)]
    texts = (
        variants
        + [mutate_text(text, 2) for text in rng.choices(variants, k=80)]
        + variants[:20]
    )
    groups = find_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert to_sorted_tuples(
        groups.select("doc_id", "component_id")
    ) == brute_force_components(texts)


@pytest.mark.parametrize(
    ("n_probes", "n_tiles"), [(1, 16), (200, 3 + 2 * 16)], ids=["star", "crowd"]
)
def test_hot_cell_tiles_are_balanced_across_partitions_without_splitting(
    spark, monkeypatch, n_probes, n_tiles
):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 100)
    members = spark.range(n_probes + 1600).selectExpr(
        "id AS doc_id", "id AS component", "0L AS pivot", "1L AS weight"
    )
    cell = members.withColumn("is_probe", F.col("doc_id") < n_probes)
    tiles = near_dedup._partition_tiles(cell, members.select("doc_id"))
    assignments = (
        tiles.select("tile", F.spark_partition_id().alias("task"))
        .toPandas()
        .drop_duplicates()
    )
    assert assignments.tile.is_unique and len(assignments) == n_tiles
    assert (
        assignments.task.nunique() == 8 and np.ptp(assignments.task.value_counts()) <= 1
    )


def test_shared_boilerplate_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    probe_counts = []
    original_compare = near_dedup._compare

    def count_probes(cells, *args):
        probe_counts.append(cells.where("is_probe").select("doc_id").distinct().count())
        return original_compare(cells, *args)

    monkeypatch.setattr(near_dedup, "_compare", count_probes)
    texts = [f"{random_text(70, 0)} {random_text(30, seed)}" for seed in range(1, 2000)]
    groups = find_near_duplicates(
        make_documents_df(spark, enumerate([*texts, texts[-1] + " more"]))
    )
    assert to_sorted_tuples(
        groups.where("NOT kept").select("doc_id", "component_id")
    ) == [(1999, 1998)]
    assert sum(probe_counts[1:]) <= 2


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = random_text(150_000, 0)
    words = random_text(14, 1).split()
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Two words"),
        (5, "two\nWORDS "),
        (6, long_text),
        (7, long_text + " more"),
        (8, " ".join(words)),
        (9, " ".join(words[:12])),
        (10, " ".join(words[3:])),
        (11, "again"),
        (11, "again"),
        (None, "two words"),
    ]
    docs = make_documents_df(spark, rows)
    assert to_sorted_tuples(find_near_duplicates(docs)) == [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 149_996, 6, True),
        (7, 149_997, 6, False),
        (8, 10, 8, True),
        (9, 8, 8, False),
        (10, 7, 10, True),
        (11, 1, 11, True),
        (11, 1, 11, True),
        (None, 1, None, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[0] for row in to_sorted_tuples(deduplicated.select("doc_id"))] == [
        1,
        2,
        3,
        4,
        6,
        8,
        10,
        11,
        11,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
