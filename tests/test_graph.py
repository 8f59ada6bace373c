"""Tests for recommendations, connected components and reach, using small graphs and lowered skew thresholds."""

import random

import pytest

from shoal.jobs import friend_store
from shoal.operators import joins
from shoal.operators.graph import hubs, paths, scoring
from shoal.operators.graph.components import connected_components
from shoal.operators.graph.hubs import ShortlistSettings
from shoal.operators.graph.links import FriendGraph
from shoal.operators.graph.paths import (
    score_candidates,
    get_second_hops,
    with_intermediaries,
)
from shoal.operators.graph.recommend import recommend
from shoal.operators.graph.scoring import Ties
from shoal.plans import friends, friends_sql, streams
from shoal.sources.tables import SCHEMAS
from shoal.storage.scratch import materialize
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    count_bytes_shuffled,
    make_delivery_df,
    count_rows_shuffled,
    run_sql,
    table,
    to_sorted_tuples,
)

FRIEND_LISTS_SCHEMA = "user_id string, friends array<string>"


def make_graph(spark, friend_lists) -> FriendGraph:
    return FriendGraph.as_listed(table(spark, FRIEND_LISTS_SCHEMA, friend_lists))


def make_bidirectional_lists(friendships: str) -> list[tuple]:
    pairs = [pair.split("-") for pair in friendships.split()]
    return [(src, [dst]) for pair in pairs for src, dst in (pair, pair[::-1])]


def make_lists_with_hubs(seed: int) -> list[tuple]:
    """Generate lists with overlapping hubs, a clique, duplicate and one-way edges, and a user linked to most others."""
    rng = random.Random(seed)
    users = [str(i) for i in range(150)]
    friend_lists = [(user, rng.choices(users, k=rng.randint(0, 3))) for user in users]
    for hub, size in zip(users, (110, 80, 50, 30, 20)):
        friend_lists += [
            (hub, rng.choices(users, k=size)),
            *((user, [hub]) for user in rng.choices(users, k=size)),
        ]
    return [
        *friend_lists,
        *((user, users[88:100]) for user in users[88:100]),
        ("149", users[8:]),
    ]


def make_lists_with_edge_case_ids() -> list[tuple]:
    """Generate lists with IDs resembling delimiters or escapes, duplicate rows and entries, and empty lists."""
    rng = random.Random(0)
    ids = [
        "a",
        "b",
        "a,b",
        "a%2Cb",
        "a%252Cb",
        ",",
        "%",
        "%25",
        "&",
        " a",
        "",
        "\t",
        "é",
    ]
    friend_lists = [(user, rng.choices(ids, k=3)) for user in ids]
    return [*friend_lists, *friend_lists[:3], ("a", []), ("alone", [])]


def make_random_lists(n_users: int, friends_per_user: int) -> list[tuple]:
    rng = random.Random(0)
    users = list(map(str, rng.sample(range(100_000), n_users)))
    return [(user, rng.sample(users, friends_per_user)) for user in users]


@pytest.fixture(scope="module")
def odd_ids_dir(spark, tmp_path_factory) -> str:
    """Write friend lists with edge-case IDs, nulls and empty values, plus a synthetic delivery of updates."""
    data_dir = tmp_path_factory.mktemp("odd-ids")
    stored_rows = [
        (user, ",".join(friend_ids))
        for user, friend_ids in make_lists_with_edge_case_ids()
    ]
    stored_rows += [(None, "a,b"), (None, None), ("b", None), ("alone", ",,")]
    table(spark, SCHEMAS["friend_lists"], stored_rows).write.parquet(
        f"{data_dir}/friend_lists.parquet"
    )
    lines = {1: "a,b\ta,a,%", 2: "%25\t", 3: "x,%2C\tb,é,a%2Cb", 4: "\ta", 5: ""}
    make_delivery_df(spark, lines).write.parquet(f"{data_dir}/adjacency_lines.parquet")
    return str(data_dir)


@pytest.fixture
def low_limits(monkeypatch, no_broadcast, set_conf):
    monkeypatch.setattr(joins, "HOT_ROWS", 40)
    monkeypatch.setattr(joins, "TILE_SIDE", 25)
    monkeypatch.setattr(scoring, "LISTERS_PER_ARRAY", 7)
    monkeypatch.setattr(scoring, "MAX_PATHS_PER_USER", 70)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)


def test_lists_without_duplicates_avoid_per_edge_shuffle(spark):
    friend_lists = make_random_lists(200, 100)
    lists_df = materialize(
        table(spark, FRIEND_LISTS_SCHEMA, [*friend_lists, friend_lists[0]]), "lists"
    )
    assert count_rows_shuffled(
        spark, lambda: FriendGraph.as_listed(lists_df)
    ) < 10 * len(friend_lists)


def test_edge_counts_include_duplicates_and_nulls(spark):
    lists_with_duplicates = [
        ("a", ["b", "c"]),
        ("a", ["b"]),
        ("a", None),
        ("b", ["a", "c", "a"]),
        (None, ["a"]),
        (None, ["a"]),
    ]
    graph = make_graph(
        spark,
        [
            *lists_with_duplicates,
            ("c", ["c", None]),
            ("d", [None, None]),
            ("e", []),
            ("f", None),
        ],
    )
    assert dict(graph.links.dtypes)["times_listed"] == "bigint"
    assert to_sorted_tuples(graph.links) == [
        ("a", "b", 2),
        ("a", "c", 1),
        ("b", "a", 2),
        ("b", "c", 1),
        ("c", "c", 1),
        ("c", None, 1),
        ("d", None, 2),
        (None, "a", 2),
    ]


def test_candidates_are_ranked_by_mutual_friends(spark):
    graph = make_graph(spark, make_bidirectional_lists("A-B A-C B-C B-D C-D D-E"))
    assert to_sorted_tuples(recommend(graph)) == [
        ("A", 1, "D", 2),
        ("B", 1, "E", 1),
        ("C", 1, "E", 1),
        ("D", 1, "A", 2),
        ("E", 1, "C", 1),
        ("E", 2, "B", 1),
    ]


@pytest.mark.parametrize(
    ("ties", "expected"),
    [
        (Ties.TEXT_DESCENDING, ["9", "100", "10"]),
        (Ties.NUMBER_ASCENDING, ["9", "10", "100"]),
    ],
)
def test_tie_breaker_orders_tied_candidates(spark, ties, expected):
    recommendations_df = recommend(
        make_graph(spark, make_bidirectional_lists("1-9 1-10 1-100 1-5")), ties=ties
    )
    assert [
        candidate
        for user, _, candidate, _ in to_sorted_tuples(recommendations_df)
        if user == "5"
    ] == expected


def test_directed_path_recommends_source_to_destination(spark):
    assert to_sorted_tuples(
        recommend(make_graph(spark, [("w", ["m", "m"]), ("m", ["u", "u", "u"])]))
    ) == [("u", 1, "w", 6)]


@pytest.mark.parametrize("ties", Ties)
def test_ranking_matches_brute_force_with_edge_case_ids_and_duplicates(spark, ties):
    friend_lists = make_lists_with_edge_case_ids()
    expected = brute_force.recommendations(
        friend_lists, 10, shortest_first=ties is Ties.NUMBER_ASCENDING
    )
    assert (
        to_sorted_tuples(recommend(make_graph(spark, friend_lists), ties=ties))
        == expected
    )


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (friends.recommendation_refresh, friends_sql.RECOMMENDATION_REFRESH),
        (streams.stream_friend_recommendations, friends_sql.CURRENT_CANDIDATE_LISTS),
        (friends.candidate_mutual_counts, friends_sql.CANDIDATE_MUTUAL_COUNTS),
    ],
    ids=["refresh", "stream", "candidates"],
)
def test_plans_match_sql_with_edge_case_ids_and_nulls(spark, odd_ids_dir, plan, sql):
    assert_matches_sql(plan(spark, odd_ids_dir), sql, odd_ids_dir)


def test_ranking_shuffles_few_bytes_per_path(spark, no_broadcast):
    graph = make_graph(spark, make_random_lists(3000, 10))
    assert (
        count_bytes_shuffled(spark, lambda: to_sorted_tuples(recommend(graph)))
        < 9 * graph.n_paths
    )


def test_skewed_users_are_detected_without_shuffling_all_edges(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(scoring, "MAX_PATHS_PER_USER", 2500)
    base_lists = make_random_lists(2000, 25)
    followers = [f"fan{i}" for i in range(2501)]
    popular_user_lists = [(user, ["popular"]) for user, _ in base_lists[:120]]
    hub_lists = [
        *((follower, ["hub"]) for follower in followers),
        ("hub", ["behind hub"]),
    ]
    graph = make_graph(
        spark, [*base_lists, *popular_user_lists, *hub_lists, ("long list", followers)]
    )
    skewed_users = []
    n_shuffled = count_rows_shuffled(
        spark,
        lambda: skewed_users.extend(
            to_sorted_tuples(scoring._find_skewed_users(graph, get_second_hops(graph)))
        ),
    )
    assert [user for user, _ in skewed_users] == [
        "behind hub",
        "hub",
        "long list",
        "popular",
    ]
    assert n_shuffled < graph.links.count() / 2


def test_recommendations_match_brute_force_with_hot_keys_and_skewed_users(
    spark, low_limits
):
    friend_lists = make_lists_with_hubs(seed=0)
    assert to_sorted_tuples(
        recommend(make_graph(spark, friend_lists))
    ) == brute_force.recommendations(friend_lists, 10)


@pytest.mark.parametrize(
    ("seed", "ties", "shortlisting"),
    [
        (
            1,
            Ties.TEXT_DESCENDING,
            ShortlistSettings(0, row_cost=0, min_listers=8, chain_length=3, spare=2),
        ),
        (
            2,
            Ties.NUMBER_ASCENDING,
            ShortlistSettings(0, row_cost=0, min_listers=2, chain_length=4, spare=1),
        ),
        (3, Ties.TEXT_DESCENDING, ShortlistSettings(0, row_cost=1, min_listers=8)),
    ],
)
def test_hub_shortlisting_preserves_recommendations(
    spark, low_limits, seed, ties, shortlisting
):
    friend_lists = make_lists_with_hubs(seed)
    recommendations_df = recommend(
        make_graph(spark, friend_lists), 4, ties, shortlisting=shortlisting
    )
    assert to_sorted_tuples(recommendations_df) == brute_force.recommendations(
        friend_lists, 4, shortest_first=ties is Ties.NUMBER_ASCENDING
    )


@pytest.mark.parametrize(
    ("n_hubs", "is_shortlisted"),
    [(24, False), (6, True)],
    ids=["own chains", "shared chain"],
)
def test_hubs_are_shortlisted_only_when_shared_by_users(
    spark, monkeypatch, n_hubs, is_shortlisted
):
    rng = random.Random(0)
    chain_lengths = []
    original_shortlists = hubs._shortlists
    monkeypatch.setattr(
        hubs,
        "_shortlists",
        lambda *args: chain_lengths.append(args[-1]) or original_shortlists(*args),
    )
    friend_lists = make_bidirectional_lists(
        " ".join(
            f"u{user}-h{hub}"
            for user in range(200)
            for hub in rng.sample(range(n_hubs), 6)
        )
    )
    recommendations_df = recommend(
        make_graph(spark, friend_lists),
        shortlisting=ShortlistSettings(min_saving=1, min_listers=20),
    )
    assert to_sorted_tuples(recommendations_df) == brute_force.recommendations(
        friend_lists, 10
    )
    assert chain_lengths == ([6] if is_shortlisted else [])


def test_hub_with_billions_of_paths_avoids_full_traversal(spark):
    followers = [f"{i:05d}" for i in range(60_000)]
    recommendations_df = recommend(
        make_graph(
            spark,
            [("hub", followers), *((follower, ["hub"]) for follower in followers)],
        ),
        top_n=2,
    )
    assert to_sorted_tuples(
        recommendations_df.groupBy("rank", "candidate").count()
    ) == [
        (1, "59998", 1),
        (1, "59999", 59_999),
        (2, "59997", 2),
        (2, "59998", 59_998),
    ]


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (friends.candidate_mutual_counts, friends_sql.CANDIDATE_MUTUAL_COUNTS),
        (friends.friendship_mutual_counts, friends_sql.FRIENDSHIP_MUTUAL_COUNTS),
        (friends.explained_recommendations, friends_sql.EXPLAINED_RECOMMENDATIONS),
    ],
    ids=["candidates", "friendships", "explanations"],
)
def test_salted_and_tiled_plans_match_sql(spark, awkward_dir, low_limits, plan, sql):
    assert_matches_sql(plan(spark, awkward_dir), sql, awkward_dir)


def test_candidate_scoring_avoids_per_path_shuffle(spark, no_broadcast):
    graph = make_graph(spark, make_random_lists(1000, 20))
    assert (
        count_rows_shuffled(spark, lambda: score_candidates(graph).toArrow())
        < graph.n_paths / 4
    )


def test_candidate_scores_are_exact_for_skewed_and_non_skewed_users(
    spark, low_limits, monkeypatch
):
    monkeypatch.setattr(paths, "LOAD_PER_PART", 200)
    friend_lists = [*make_lists_with_hubs(seed=5), *make_lists_with_edge_case_ids()]
    graph = make_graph(
        spark, [*friend_lists, (None, ["0", "alone"]), ("0", [None]), ("1", None)]
    )
    assert (
        0
        < paths.find_users_over_limit(
            graph, get_second_hops(graph), paths.LOAD_PER_PART
        ).count()
        < graph.n_ids / 2
    )
    all_recommendations = brute_force.recommendations(friend_lists, graph.n_ids)
    assert to_sorted_tuples(score_candidates(graph)) == sorted(
        (user, candidate, score) for user, _, candidate, score in all_recommendations
    )


def test_with_intermediaries_avoids_per_friend_shuffle(spark, no_broadcast):
    users = [f"u{i:02d}" for i in range(40)]
    intermediaries = [f"m{i:02d}" for i in range(30)]
    graph = make_graph(
        spark,
        [
            *((user, intermediaries) for user in users),
            *((intermediary, users) for intermediary in intermediaries),
        ],
    )
    pairs = [
        (user, candidate) for user in users for candidate in users if user != candidate
    ]
    actual = []
    pairs_df = table(
        spark,
        "user_id string, candidate string",
        [*pairs, ("u00", "m00"), ("u00", "unknown")],
    )
    assert count_rows_shuffled(
        spark,
        lambda: actual.extend(to_sorted_tuples(with_intermediaries(graph, pairs_df))),
    ) < 5 * len(pairs)
    assert actual == [(*pair, intermediaries) for pair in pairs]


def test_finds_all_intermediaries_for_long_and_short_lists(spark, low_limits):
    friend_lists = make_lists_with_hubs(seed=4)
    friends_by_user = {}
    for user, friend_ids in friend_lists:
        friends_by_user.setdefault(user, set()).update(friend_ids)
    ids = sorted(map(str, [*range(8), *range(95, 100), 149]))
    pairs = [(user, candidate) for user in ids for candidate in ids]
    expected = [
        (
            user,
            candidate,
            sorted(
                friend
                for friend in friends_by_user[candidate]
                if user in friends_by_user[friend]
            ),
        )
        for user, candidate in pairs
    ]
    result_df = with_intermediaries(
        make_graph(spark, friend_lists),
        table(spark, "user_id string, candidate string", pairs),
    )
    assert to_sorted_tuples(result_df) == [row for row in expected if row[2]]


def test_connected_components_contracts_long_chain(spark):
    chain = [(f"c{i:03d}", [f"c{i + 1:03d}"]) for i in range(199)]
    lists_df = table(
        spark,
        FRIEND_LISTS_SCHEMA,
        [*chain, ("x", ["y"]), ("alone", []), ("self", ["self"])],
    )
    components_df = (
        connected_components(lists_df, remainder_edges=20)
        .groupBy("component", "component_size")
        .count()
    )
    assert to_sorted_tuples(components_df) == [
        ("alone", 1, 1),
        ("c000", 200, 200),
        ("self", 1, 1),
        ("x", 2, 2),
    ]


def test_reach_estimates_are_within_tolerance(spark, large_dir):
    exact = dict(to_sorted_tuples(run_sql(friends_sql.EXACT_REACH, large_dir)))
    estimates = dict(
        to_sorted_tuples(friends.candidate_reach_estimate(spark, large_dir))
    )
    assert estimates == pytest.approx(exact, rel=0.1, abs=2)


@pytest.mark.parametrize(
    "changes_per_id", [0, 100], ids=["everybody", "affected users"]
)
def test_refresh_after_multiple_deliveries_matches_full_rebuild(
    spark, tmp_path, monkeypatch, changes_per_id
):
    monkeypatch.setattr(friend_store, "MAX_CHANGES_PER_ID", changes_per_id)
    store = friend_store.FriendStore(spark, str(tmp_path))
    store.lists.load(
        table(
            spark,
            FRIEND_LISTS_SCHEMA,
            make_bidirectional_lists("a-b b-c c-d p-q q-r x-y y-z"),
        )
    )
    store.publish()
    store.deliver(make_delivery_df(spark, {1: "a\tb,d", 2: "q\t", 3: "no tab"}))
    store.deliver(make_delivery_df(spark, {1: "a\tb,d", 4: "a\tb,c", 5: "e\td"}))

    changes = to_sorted_tuples(store.refresh())
    final_lists = to_sorted_tuples(store.lists.read().select("user_id", "friends"))
    expected_by_user = {}
    for user, _, candidate, _ in brute_force.recommendations(final_lists, 10):
        expected_by_user.setdefault(user, []).append(candidate)
    assert to_sorted_tuples(store.recommendations.read()) == [
        (user, ",".join(candidates)) for user, candidates in expected_by_user.items()
    ]
    assert changes == [
        ("a", "c", None),
        ("c", "a", "e,a"),
        ("d", "b", "b,a"),
        ("p", "r", None),
        ("r", "p", None),
    ]
