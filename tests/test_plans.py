"""Tests that plans match their reference SQL in schema and rows, handle empty tables, and execute as intended."""

import re

import pytest

from shoal.cli import get_plans
from shoal.operators.genres import build_genre_profiles
from shoal.plans import (
    catalog,
    catalog_sql,
    conditions,
    conditions_sql,
    friends,
    friends_sql,
    stored_clusters,
    stored_clusters_sql,
    streams,
)
from shoal.sources.tables import read_tables
from tests.support import assert_matches_sql

PLANS_AND_SQL = [
    (friends.adjacency_text_ingest, friends_sql.ADJACENCY_TEXT_INGEST),
    (friends.friend_list_upsert, friends_sql.FRIEND_LIST_UPSERT),
    (friends.friend_edges, friends_sql.FRIEND_EDGES),
    (friends.friend_list_audit, friends_sql.FRIEND_LIST_AUDIT),
    (friends.candidate_mutual_counts, friends_sql.CANDIDATE_MUTUAL_COUNTS),
    (friends.friendship_mutual_counts, friends_sql.FRIENDSHIP_MUTUAL_COUNTS),
    (friends.explained_recommendations, friends_sql.EXPLAINED_RECOMMENDATIONS),
    (
        friends.confirmed_friend_recommendations,
        friends_sql.CONFIRMED_FRIEND_RECOMMENDATIONS,
    ),
    (friends.hub_limited_recommendations, friends_sql.HUB_LIMITED_RECOMMENDATIONS),
    (friends.recommendation_refresh, friends_sql.RECOMMENDATION_REFRESH),
    (friends.recommendation_hit_rate, friends_sql.RECOMMENDATION_HIT_RATE),
    (friends.friend_components, friends_sql.FRIEND_COMPONENTS),
    (conditions.condition_csv_ingest, conditions_sql.CONDITION_CSV_INGEST),
    (conditions.condition_upsert, conditions_sql.CONDITION_UPSERT),
    (conditions.patient_baskets, conditions_sql.PATIENT_BASKETS),
    (conditions.condition_frequencies, conditions_sql.CONDITION_FREQUENCIES),
    (conditions.frequent_pairs, conditions_sql.FREQUENT_PAIRS),
    (conditions.frequent_triples, conditions_sql.FREQUENT_TRIPLES),
    (conditions.top_itemsets_report, conditions_sql.TOP_ITEMSETS_REPORT),
    (conditions.frequent_itemsets_any_size, conditions_sql.FREQUENT_ITEMSETS_ANY_SIZE),
    (conditions.closed_itemsets, conditions_sql.CLOSED_ITEMSETS),
    (conditions.itemset_support_refresh, conditions_sql.ITEMSET_SUPPORT_REFRESH),
    (
        conditions.association_rules_unfiltered,
        conditions_sql.ASSOCIATION_RULES_UNFILTERED,
    ),
    (
        conditions.association_rules_patient_prior,
        conditions_sql.ASSOCIATION_RULES_PATIENT_PRIOR,
    ),
    (conditions.described_rules, conditions_sql.DESCRIBED_RULES),
    (conditions.rule_based_suggestions, conditions_sql.RULE_BASED_SUGGESTIONS),
    (conditions.rule_holdout_check, conditions_sql.RULE_HOLDOUT_CHECK),
    (catalog.feature_csv_ingest, catalog_sql.FEATURE_CSV_INGEST),
    (catalog.track_csv_ingest, catalog_sql.TRACK_CSV_INGEST),
    (catalog.feature_upsert, catalog_sql.FEATURE_UPSERT),
    (catalog.member_file_export, catalog_sql.MEMBER_FILE_EXPORT),
    (catalog.mean_feature_vectors, catalog_sql.MEAN_FEATURE_VECTORS),
    (catalog.small_subset_vectors, catalog_sql.SMALL_SUBSET_VECTORS),
    (catalog.min_max_scaled_features, catalog_sql.MIN_MAX_SCALED_FEATURES),
    (catalog.track_genre_lists, catalog_sql.TRACK_GENRE_LISTS),
    (catalog.cluster_genre_counts, catalog_sql.CLUSTER_GENRE_COUNTS),
    (catalog.distinctive_cluster_genres, catalog_sql.DISTINCTIVE_CLUSTER_GENRES),
    (catalog.genre_association_rules, catalog_sql.GENRE_ASSOCIATION_RULES),
    (catalog.genre_quality_metrics, catalog_sql.GENRE_QUALITY_METRICS),
    (catalog.genre_prediction, catalog_sql.GENRE_PREDICTION),
    (stored_clusters.cluster_summaries, stored_clusters_sql.CLUSTER_SUMMARIES),
    (
        stored_clusters.cluster_quality_metrics,
        stored_clusters_sql.CLUSTER_QUALITY_METRICS,
    ),
    (
        stored_clusters.subset_quality_averages,
        stored_clusters_sql.SUBSET_QUALITY_AVERAGES,
    ),
    (
        stored_clusters.cluster_exemplar_tracks,
        stored_clusters_sql.CLUSTER_EXEMPLAR_TRACKS,
    ),
    (
        stored_clusters.nearest_summary_assignment,
        stored_clusters_sql.NEAREST_SUMMARY_ASSIGNMENT,
    ),
    (
        stored_clusters.nearest_summary_variance_scaled,
        stored_clusters_sql.NEAREST_SUMMARY_VARIANCE_SCALED,
    ),
    (stored_clusters.bfr_point_routing, stored_clusters_sql.BFR_POINT_ROUTING),
    (
        stored_clusters.cluster_summary_update,
        stored_clusters_sql.CLUSTER_SUMMARY_UPDATE,
    ),
    (
        stored_clusters.summary_pair_distances,
        stored_clusters_sql.SUMMARY_PAIR_DISTANCES,
    ),
    (streams.stream_friend_lists, friends_sql.NEWEST_DELIVERED_LISTS),
    (streams.stream_friend_recommendations, friends_sql.CURRENT_CANDIDATE_LISTS),
    (streams.stream_condition_ingest, conditions_sql.DAILY_LINE_COUNTS),
    (streams.stream_condition_frequencies, conditions_sql.CONDITION_COUNTS),
    (streams.stream_frequent_pairs, conditions_sql.PAIR_CONFIDENCES),
    (streams.stream_cluster_assignment, stored_clusters_sql.ALL_POINT_ASSIGNMENTS),
    (streams.stream_cluster_summaries, stored_clusters_sql.CLUSTER_MOMENTS),
    (streams.stream_top_genres, catalog_sql.RANKED_GENRES),
]


@pytest.mark.parametrize(
    ("plan", "sql"), PLANS_AND_SQL, ids=[plan.__name__ for plan, _ in PLANS_AND_SQL]
)
def test_plan_matches_sql(plan_result, data_dir, plan, sql):
    assert_matches_sql(plan_result(data_dir), sql, data_dir)


@pytest.mark.parametrize("plan", [plan for plan, _ in PLANS_AND_SQL])
def test_plan_has_no_cross_joins_or_row_at_a_time_udfs(
    plan_result, small_dir, capsys, plan
):
    plan_result(small_dir).explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "plan",
    [plan for name, plan in get_plans().items() if name != "cluster_genre_agreement"],
)
def test_empty_tables_produce_empty_result(plan_result, empty_dir, plan):
    assert plan_result(empty_dir).isEmpty()


@pytest.mark.parametrize(
    "plan",
    [
        friends.recommendation_refresh,
        conditions.itemset_support_refresh,
        stored_clusters.cluster_summary_update,
    ],
)
def test_refresh_is_idempotent(spark, awkward_dir, tmp_path, plan):
    for _ in range(2):
        assert_matches_sql(
            plan(spark, awkward_dir, str(tmp_path)),
            dict(PLANS_AND_SQL)[plan],
            awkward_dir,
        )


def test_subset_vectors_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, capsys
):
    catalog.small_subset_vectors(spark, small_dir).explain("formatted")
    physical_plan = capsys.readouterr().out
    assert "EqualTo(set__subset,small)" in physical_plan
    assert "__std__" not in physical_plan and "track__title" not in physical_plan


def test_rank_limit_is_applied_before_shuffle(spark, small_dir, capsys):
    build_genre_profiles(
        *read_tables(spark, small_dir, "cluster_members", "tracks", "genres")
    ).explain()
    assert re.search(r"WindowGroupLimit .*, 10, Partial", capsys.readouterr().out)
