"""Check plans against hand-computed results on small tables. All people, diagnoses and tracks are synthetic."""

from datetime import UTC, datetime

import pytest

from shoal.plans import catalog, conditions, friends, stored_clusters
from shoal.sources.features import build_wide_schema
from shoal.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    read_part_files,
    to_sorted_tuples,
    write_parquet,
)

SENT_AT = datetime(2025, 1, 1, tzinfo=UTC)
FEATURE_FILE = [
    "feature,zcr",
    "statistics,mean",
    "number,01",
    "20,3",
    "1,19",
    "10,21",
    "21,nan",
]
TRACK_FILES = [
    [",track,track", ",title,genres", '20,12" mix,[2]', "2,Untagged,"],
    [",track", ",genres", "3,[2]", '4,"['],
]

TABLES = {
    "friend_lists": [("a", "b,c"), ("b", "a,c,d"), ("c", "a,b,b"), ("d", "d")],
    "adjacency_lines": [(1, SENT_AT, "d\tc")],
    "conditions": [
        *((None, None, patient, None, 1, "Ache") for patient in "lmnopqrs"),
        *(
            (None, None, patient, None, 2, description)
            for patient, description in zip("mnopqr", ["Itch", "itch", "Itch"] * 2)
        ),
    ],
    "condition_lines": [
        (n, SENT_AT, line)
        for n, line in enumerate([",,x,,1,", ",,x,,2,", ",,y,,1,", ",,s,,2,"])
    ],
    "track_features": list(
        enumerate([0.0, 0.0, 4.0, 4.0, 16.0, 16.0, 24.0, 24.0, 6.0, 32.0], start=1)
    ),
    "tracks": [
        *((n, "small", None, "Rock", "[1]", None, f"T{n}") for n in (1, 2, 3, 4)),
        *((n, "small", None, "Jazz", "[2]", None, f"T{n}") for n in (5, 7)),
        *((n, "large", None, "Jazz", "[2, 1]", None, f"T{n}") for n in (6, 8)),
    ],
    "genres": [(1, "Rock"), (2, "Jazz")],
    "cluster_members": [
        (0, 1),
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 4),
        (1, 5),
        (1, 6),
        (1, 7),
        (1, 8),
        (2, 10),
    ],
    "feature_lines": [(1, *line) for line in enumerate(FEATURE_FILE)],
    "track_lines": [
        (file_id, *line)
        for file_id, lines in enumerate(TRACK_FILES)
        for line in enumerate(lines)
    ],
}

EXPECTED_RESULTS = {
    friends.friend_edges: [
        ("a", "b", 1, 1),
        ("a", "c", 1, 1),
        ("b", "a", 1, 1),
        ("b", "c", 1, 2),
        ("b", "d", 1, 0),
        ("c", "a", 1, 1),
        ("c", "b", 2, 1),
        ("d", "d", 1, 1),
    ],
    friends.friend_list_audit: [
        ("a", 1, 2, 2, 0, 0, False),
        ("b", 1, 3, 2, 1, 0, False),
        ("c", 1, 2, 2, 0, 1, False),
        ("d", 1, 0, 1, 0, 0, True),
    ],
    friends.friendship_mutual_counts: [("a", "b", 1), ("a", "c", 1), ("b", "c", 1)],
    friends.hub_limited_recommendations: [
        ("d", 1, "c", 2),
        ("d", 2, "b", 1),
        ("d", 3, "a", 1),
    ],
    friends.recommendation_hit_rate: [(1, 1, 1, 1.0), (2, 1, 0, 0.0), (3, 1, 0, 0.0)],
    conditions.closed_itemsets: [("1", 1, 8, False), ("1,2", 2, 6, True)],
    conditions.described_rules: [
        (1, 1, 2, "Ache", "Itch", 0.75),
        (2, 1, 1, "Itch", "Ache", 1.0),
    ],
    conditions.rule_holdout_check: [
        ("1", 2, 2, 0.75, 2, 1, 0.5),
        ("2", 1, 2, 1.0, 1, 1, 1.0),
    ],
    catalog.min_max_scaled_features: [
        (track_id, "zcr__mean__01", value / 32)
        for track_id, value in TABLES["track_features"]
    ],
    catalog.distinctive_cluster_genres: [
        (0, 1, 1, "Rock", 4, 10 / 6),
        (1, 1, 2, "Jazz", 4, 10 / 6),
    ],
    catalog.genre_prediction: [(9, "Rock", 2.0), (10, "Jazz", 3.0)],
    stored_clusters.bfr_point_routing: [(9, "RS", None), (10, "RS", None)],
    stored_clusters.subset_quality_averages: [
        ("large", 1, 4.0, 8.0, 2 / 16, 2 / 64),
        (
            "small",
            2,
            3.0,
            ((32 / 3) ** 0.5 + 8) / 2,
            (1 + 2 / 16) / 2,
            (3 / 8 + 2 / 64) / 2,
        ),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("tiny")
    schemas = SCHEMAS | {"track_features": build_wide_schema(["zcr__mean__01"])}
    for name, rows in TABLES.items():
        write_parquet(base_dir / f"{name}.parquet", schemas[name], rows)
    return str(base_dir)


@pytest.mark.parametrize("plan", EXPECTED_RESULTS)
def test_plan_matches_expected_result(plan_result, tiny_dir, plan):
    assert_same_rows(to_sorted_tuples(plan_result(tiny_dir)), EXPECTED_RESULTS[plan])


def test_hub_is_not_counted_as_mutual_friend(spark, tiny_dir):
    assert to_sorted_tuples(
        friends.hub_limited_recommendations(spark, tiny_dir, hub_limit=2)
    ) == [("d", 1, "b", 1)]


def test_exemplars_break_distance_ties_by_track_id(spark, tiny_dir):
    exemplars = [(0, 1, "T1", 2.0), (1, 5, "T5", 4.0), (2, 10, None, 0.0)]
    expected = [
        (cluster_id, side, 1, *track)
        for cluster_id, *track in exemplars
        for side in ("farthest", "nearest")
    ]
    assert (
        to_sorted_tuples(stored_clusters.cluster_exemplar_tracks(spark, tiny_dir, n=1))
        == expected
    )


def test_catalog_delivery_reassigns_tracks_and_is_idempotent(spark, tiny_dir, tmp_path):
    for _ in range(2):
        assert to_sorted_tuples(
            stored_clusters.catalog_delivery_job(spark, tiny_dir, str(tmp_path))
        ) == [
            (0, 4, 1, [("Rock", 2), ("Jazz", 1)]),
            (1, 6, 2, [("Jazz", 4), ("Rock", 3)]),
            (2, 0, 0, []),
        ]
        assert read_part_files(tmp_path / "member_files") == "2,3,4,20\n1,5,6,7,8,10\n"
    quarantined = spark.read.parquet(
        *(
            f"{tmp_path}/{name}/0*"
            for name in ("track_quarantine", "vectors/quarantine")
        )
    )
    expected = [(1, 2, "rejected_file"), (1, 3, "unclosed_quote"), (1, 6, "bad_value")]
    assert (
        to_sorted_tuples(quarantined.select("file_id", "line_no", "status").distinct())
        == expected
    )
