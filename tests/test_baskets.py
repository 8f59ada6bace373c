"""Tests for frequent itemsets, association rules and support estimates, with bitmap and join-based counting."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoal.functions import kernels
from shoal.jobs.condition_store import SupportStore
from shoal.operators import joins
from shoal.operators.baskets import baskets as basket_operators
from shoal.operators.baskets import counting
from shoal.operators.baskets import rules as rule_operators
from shoal.operators.baskets.baskets import Baskets
from shoal.operators.baskets.frequencies import estimate_supports, sketch_supports
from shoal.operators.baskets.itemsets import (
    RULE_SUPPORT,
    SupportRule,
    count_itemsets,
    frequent_itemsets,
)
from shoal.operators.baskets.rules import (
    generate_association_rules,
    compute_basket_priors,
    mine_rules,
    suggest_items,
    with_lift,
)
from shoal.plans import conditions, conditions_sql
from shoal.sources.tables import SCHEMAS
from shoal.storage.reports import format_rule_line
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_part_files,
    run_sql,
    table,
    to_sorted_tuples,
    write_parquet,
)


def make_basket_items_df(spark, baskets: dict):
    return table(
        spark,
        "basket_id string, item bigint",
        [(key, item) for key in baskets for item in baskets[key]],
    )


def make_skewed_baskets(seed: int) -> dict[str, set[int]]:
    """Generate many small baskets and six wide ones that also contain items unique to them."""
    rng = random.Random(seed)
    small = {f"s{n}": set(rng.sample(range(16), rng.randint(1, 5))) for n in range(60)}
    return small | {
        f"w{n}": {*rng.sample(range(16), 9 + n), *range(100 * n + 50, 100 * n + 55)}
        for n in range(6)
    }


def index_by_items(itemsets, *columns: str) -> dict:
    return {
        tuple(items): values
        for items, *values in to_sorted_tuples(itemsets.select("items", *columns))
    }


@pytest.fixture(params=["bitmaps", "joins"])
def either_way(request, monkeypatch, set_conf):
    monkeypatch.setattr(basket_operators, "WIDE_BASKET", 8)
    if request.param == "joins":
        monkeypatch.setattr(counting, "MAX_LISTED_SETS", 3)
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize(
    ("n_baskets", "expected"),
    [(0, 3), (3000, 3), (3001, 4), (10**6, 1000), (10**9, 1000)],
)
def test_support_threshold_is_rounded_up_and_clamped(n_baskets, expected):
    assert RULE_SUPPORT.threshold(n_baskets) == expected


def test_frequent_itemsets_match_brute_force_with_wide_baskets(spark, either_way):
    baskets = make_skewed_baskets(seed=0)
    itemsets = frequent_itemsets(
        Baskets.from_records(make_basket_items_df(spark, baskets)),
        SupportRule.fixed(4),
        max_size=4,
    )
    expected = {
        items: [support]
        for items, support in brute_force.supports(baskets, 4).items()
        if support >= 4
    }
    assert index_by_items(itemsets, "support") == expected


def test_count_itemsets_returns_exact_candidate_supports(spark, either_way):
    baskets = make_skewed_baskets(seed=1)
    expected = {
        items: [support]
        for items, support in list(brute_force.supports(baskets, 3).items())[::7]
    }
    candidates = table(
        spark,
        "items array<bigint>",
        [(list(items),) for items in [*expected, (50, 150), (999,)]],
    )
    assert (
        index_by_items(
            count_itemsets(
                Baskets.from_records(make_basket_items_df(spark, baskets)),
                candidates,
                3,
            ),
            "support",
        )
        == expected
    )


def test_rule_metrics_use_record_priors_and_scale_lift_per_itemset_size(spark):
    records = make_basket_items_df(
        spark, {"p1": [1, 2, 3, 2], "p2": [1, 2], "p3": [1, 2, 3], "p4": [3]}
    )
    rules = mine_rules(records, SupportRule.fixed(2)).rules
    two_thirds = 2 / 3
    expected = [
        ([2], 1, 1.0, 0.7, 10 / 3, 1.0),
        ([1], 2, 1.0, 0.6, 2.5, 0.5),
        *(
            ([a], c, two_thirds, two_thirds - 0.3, 20 / 9, 1 / 3)
            for a, c in [(1, 3), (2, 3), (3, 1)]
        ),
        ([3], 2, two_thirds, two_thirds - 0.4, 5 / 3, 0.0),
        ([2, 3], 1, 1.0, 0.7, 10 / 3, 1.0),
        ([1, 3], 2, 1.0, 0.6, 2.5, 0.25),
        ([1, 2], 3, two_thirds, two_thirds - 0.3, 20 / 9, 0.0),
    ]
    columns = [
        "antecedent",
        "consequent",
        "confidence",
        "interest",
        "lift",
        "scaled_lift",
    ]
    assert_same_rows(to_sorted_tuples(rules.select(columns)), expected)


def test_equal_lifts_all_scale_to_one(spark):
    itemsets = table(
        spark,
        "k int, items array<bigint>, support bigint",
        [(1, [1], 7), (1, [2], 11), (2, [1, 2], 3)],
    )
    rules = with_lift(
        generate_association_rules(itemsets),
        compute_basket_priors(itemsets, n_baskets=23),
    )
    assert to_sorted_tuples(rules.select("scaled_lift")) == [(1.0,), (1.0,)]


def test_suggestions_exclude_items_already_in_wide_basket(spark, monkeypatch):
    monkeypatch.setattr(basket_operators, "WIDE_BASKET", 2)
    baskets = Baskets.from_records(
        make_basket_items_df(spark, {"wide": [1, 2, 3, 50, 60], "narrow": [1]})
    )
    schema = "antecedent array<bigint>, consequent bigint, confidence double"
    rules = table(
        spark,
        schema,
        [([1], 3, 0.9), ([1], 4, 0.5), ([1, 2], 4, 0.8), ([2, 9], 5, 1.0)],
    )
    expected = [("narrow", 3, 0.9, 1), ("narrow", 4, 0.5, 2), ("wide", 4, 0.8, 1)]
    assert to_sorted_tuples(suggest_items(baskets, rules, 3)) == expected


def test_rule_join_avoids_shuffling_basket_arrays_and_salts_hot_keys(
    spark, monkeypatch, no_broadcast, capsys
):
    monkeypatch.setattr(joins, "HOT_ROWS", 20)
    baskets = Baskets.from_records(
        make_basket_items_df(spark, {f"p{n}": [1, 2 + n % 10] for n in range(100)})
    )
    rules = table(
        spark,
        "antecedent array<bigint>, consequent bigint, confidence double",
        [([1], 2, 0.5)],
    )
    suggestions = suggest_items(baskets, rules, 3, max_antecedent=1)
    suggestions.explain("formatted")
    shuffles = re.findall(r"\) Exchange\n(Input.*)\n(.*)", capsys.readouterr().out)
    assert not any(
        "items#" in columns or "_rest#" in columns for columns, _ in shuffles
    )
    assert [
        bool(re.search(r"item_1#\w+, _parts#", keys))
        for _, keys in shuffles
        if "item_1" in keys
    ] == [True, True]
    assert (
        to_sorted_tuples(baskets.hot_items.select("item")) == [(1,)]
        and suggestions.count() == 90
    )


def test_patients_are_scored_from_saved_rules_without_shuffle(spark, tmp_path, capsys):
    # The patient data is synthetic.
    rows = [
        (None, None, key, None, code, None)
        for key, codes in make_skewed_baskets(seed=3).items()
        for code in codes
    ]
    write_parquet(tmp_path / "conditions.parquet", SCHEMAS["conditions"], rows)
    suggestions = conditions.rule_based_suggestions(spark, str(tmp_path))
    suggestions.explain()
    assert "Exchange" not in capsys.readouterr().out and not suggestions.isEmpty()
    assert_matches_sql(
        suggestions, conditions_sql.RULE_BASED_SUGGESTIONS, str(tmp_path)
    )


def test_suggestions_are_unchanged_when_rules_exceed_broadcast_limit(
    spark, monkeypatch
):
    rng = random.Random(0)
    baskets = Baskets.from_records(
        make_basket_items_df(spark, make_skewed_baskets(seed=4))
    )
    itemsets = [rng.sample(range(20), rng.randint(2, 4)) for _ in range(200)]
    rows = [
        (sorted(antecedent), consequent, rng.randint(5, 10) / 10)
        for consequent, *antecedent in itemsets
    ]
    rules = table(
        spark, "antecedent array<bigint>, consequent bigint, confidence double", rows
    )
    broadcast_result = to_sorted_tuples(suggest_items(baskets, rules, 3, n_rules=200))
    monkeypatch.setattr(rule_operators, "MAX_LISTED_RULES", 199)
    assert (
        broadcast_result
        and to_sorted_tuples(suggest_items(baskets, rules, 3, n_rules=200))
        == broadcast_result
    )


def test_suggestions_are_deduplicated_across_rule_blocks(monkeypatch):
    monkeypatch.setattr(kernels, "_BLOCK_CELLS", 14)
    rng = random.Random(1)
    baskets = [[], *map(sorted, make_skewed_baskets(seed=5).values())]
    rules = [rng.sample(range(16), 3) for _ in range(300)]
    expected = []
    for basket_idx, items in enumerate(baskets):
        first_rule_by_item = {}
        for rule_idx, (consequent, *antecedent) in enumerate(rules):
            if consequent not in items and set(antecedent) <= set(items):
                first_rule_by_item.setdefault(consequent, rule_idx)
        expected += [
            (basket_idx, rule_idx, rank)
            for rank, rule_idx in zip(range(1, 5), first_rule_by_item.values())
        ]
    assert (
        sorted(
            zip(
                *kernels.suggest_top_n_items(
                    pa.array(baskets), np.arange(16), np.array(rules), 4
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("scaled", "lift", "confidence", "interest"),
    [
        (0.8433124538205939, 3183.362443778111, Fraction(1), 0.9996858667469818),
        (
            0.28205867352975716,
            1064.9786179801638,
            Fraction(1633, 3035),
            0.5375507861223373,
        ),
    ],
)
def test_rule_metrics_match_reference_report(spark, scaled, lift, confidence, interest):
    # Values from an earlier report: the prior of its top rule and the minimum lift implied by its scaled lifts.
    top_prior = 1 - 0.9997350825265027
    min_lift = (3183.362443778111 - 0.8433124538205939 * 3774.7604444444446) / (
        1 - 0.8433124538205939
    )
    rule_rows = [(1, 1, 1, top_prior), (2, 1, 10, 0.1 / min_lift)]
    rule_rows.append((3, *confidence.as_integer_ratio(), confidence - interest))
    rules = table(
        spark,
        "consequent bigint, support bigint, antecedent_support bigint, share double",
        rule_rows,
    )
    priors = rules.selectExpr(
        "consequent AS item", "share AS prior_count", "1 AS prior_total"
    )
    scored_rules = with_lift(
        rules.selectExpr("*", "2 AS k", "support / antecedent_support AS confidence"),
        priors,
    )
    [row] = to_sorted_tuples(
        scored_rules.where("consequent = 3").select("scaled_lift", "lift", "interest")
    )
    assert row == pytest.approx((scaled, lift, interest), rel=1e-9)


def test_rule_line_uses_shortest_float_representation(spark):
    metric_schema = (
        "scaled_lift double, lift double, confidence double, interest double"
    )
    rows = [
        (2, [4], 9, 0.0, 2e23, 0.0001, -1.25e-07),
        (3, [4, 17], 9, 1.0, 12345678.9, 5e-05, 1e16),
    ]
    rules = table(
        spark,
        f"k int, antecedent array<bigint>, consequent bigint, {metric_schema}",
        rows,
    )
    assert to_sorted_tuples(rules.select("k", format_rule_line())) == [
        (2, "(4,)->9\t0.0\t2e+23\t0.0001\t-1.25e-07"),
        (3, "(4, 17)->9\t1.0\t12345678.9\t5e-05\t1e+16"),
    ]


def test_rule_report_lists_all_rules_in_rank_order_at_full_precision(
    spark, data_dir, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked = to_sorted_tuples(
        conditions.association_rules_report(
            spark, data_dir, output=str(tmp_path / "report")
        )
    )
    rules = (
        run_sql(conditions_sql.ASSOCIATION_RULES_UNFILTERED, data_dir)
        .to_pandas()
        .eval("lift = confidence / prior")
    )
    sections = []
    for k, group in rules.groupby("k"):
        group["scaled"] = (group.lift - group.lift.min()) / (
            group.lift.max() - group.lift.min()
        )
        expected = {
            f"{tuple(map(int, rule.antecedent.split(',')))}->{rule.consequent}\t"
            f"{rule.scaled}\t{rule.lift}\t{rule.confidence}\t{rule.interest}"
            for rule in group.itertuples()
        }
        _, ranks, _, lines = zip(*(row for row in ranked if row[0] == k))
        assert set(lines) == expected and ranks == tuple(range(1, len(group) + 1))
        assert list(lines) == sorted(
            lines, key=lambda line: -float(line.split("\t")[1])
        )
        sections.append(
            "".join(f"{line}\n" for line in (f"Association rules for K={k}:", *lines))
        )
    assert read_part_files(tmp_path / "report") == "\n".join(sections)


def test_incremental_support_update_matches_full_recount_and_is_idempotent(
    spark, tmp_path, either_way
):
    stored = make_skewed_baskets(seed=2)
    incoming = {key: {1, 2, 77} for key in ("s1", "s2", "w0", "w1", "new1")} | {
        "new2": {*range(12), 77}
    }
    merged = {
        key: stored.get(key, set()) | incoming.get(key, set())
        for key in stored | incoming
    }
    old_supports = brute_force.supports(stored, 3)
    new_supports = brute_force.supports(merged, 3)
    frequent = [items for items in new_supports if new_supports[items] >= 6]

    store = SupportStore(spark, str(tmp_path), min_support=6)
    store.load(Baskets.from_records(make_basket_items_df(spark, stored)))
    for _ in range(2):
        refreshed = index_by_items(
            store.deliver(make_basket_items_df(spark, incoming)),
            "old_support",
            "new_support",
        )
        assert refreshed == {
            items: [old_supports[items], new_supports[items]] for items in frequent
        }
    assert index_by_items(store.supports.read(), "support") == {
        items: [new_supports[items]] for items in frequent
    }


def test_support_store_rejects_mismatched_min_support(spark, tmp_path):
    SupportStore(spark, str(tmp_path), min_support=6)
    with pytest.raises(ValueError, match="min_support=6"):
        SupportStore(spark, str(tmp_path), min_support=5)


def test_sampled_itemset_supports_are_within_error_bound(spark, large_dir):
    exact = run_sql(
        f"SELECT * FROM ({conditions_sql.EXACT_SUPPORTS}) WHERE support > 100",
        large_dir,
    ).to_pylist()
    estimates = dict(
        to_sorted_tuples(
            conditions.sampled_frequent_itemsets(spark, large_dir).drop("k")
        )
    )
    threshold = Fraction(2, 100) * exact[0]["n_patients"]
    assert min(estimates.values()) >= threshold
    assert estimates.keys() <= {row["itemset"] for row in exact}
    for row in exact:
        error_bound = 20 + 10 * row["support"] ** 0.5
        if row["itemset"] in estimates:
            assert abs(estimates[row["itemset"]] - row["support"]) <= error_bound
        else:
            assert row["support"] <= threshold + error_bound


def test_sketch_supports_are_within_tolerance_and_record_counts_are_exact(
    spark, large_dir
):
    exact = to_sorted_tuples(run_sql(conditions_sql.EXACT_YEARLY_SUPPORTS, large_dir))
    estimated = to_sorted_tuples(
        conditions.condition_support_estimate(spark, large_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.1, abs=2
    )


def test_sketch_supports_ignore_duplicates_and_row_order(spark):
    records = spark.range(9000, numPartitions=1).selectExpr(
        "if(id = 0, '', string(id)) AS basket_id",
        "least(id, 1) AS item",
        "string(id % 2) AS period",
    )
    shuffled = (
        records.union(records).repartition(5).sortWithinPartitions(F.desc("basket_id"))
    )
    sketches = map(sketch_supports, (records, shuffled))
    baseline, with_duplicates = (
        to_sorted_tuples(estimate_supports(df).drop("n_records")) for df in sketches
    )
    assert baseline == with_duplicates
    assert baseline[0] == (0, "0", 1)
