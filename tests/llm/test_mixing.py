"""Tests that source mixes meet their targets, are nested across budgets and match sort-based sampling."""

import numpy as np
import pytest

from shoal.llm import mixing, plans
from shoal.llm.mixing import fixed_weights, plan_mix, cyclic_weights
from tests.llm.corpus import make_documents_df, get_physical_plan
from tests.support import to_sorted_tuples


def test_redistributes_capped_source_excess_by_weight(spark):
    sizes = {"B": 10, "a": 40, "é": 200, None: 150}
    rows = [
        (1000 * size + n, "word", None, source)
        for source, size in sizes.items()
        for n in range(size)
    ]
    allocations_df = plan_mix(
        make_documents_df(spark, rows), cyclic_weights([5, 2, 1]), [1.5], max_epochs=2
    ).allotments(1.5)
    per_source = to_sorted_tuples(
        allocations_df.groupBy("source", "target").sum("copies")
    )
    assert per_source == [
        ("B", 20, 20),
        ("a", 80, 80),
        ("é", 200, 200),
        (None, 300, 300),
    ]


def test_refined_thresholds_match_sorting_and_give_nested_samples(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 3)
    docs_df = make_documents_df(
        spark, [(n, "w " * (n % 17), None, str(n % 2)) for n in range(3000)]
    )
    mix = plan_mix(docs_df, fixed_weights({"0": 3, "1": 1}), budgets=[0.1, 0.4, 1.0])
    sampling_keys = mix.sizes.select("doc_id", "draw").toPandas()
    previous_copies = 0
    for budget in mix.budgets:
        allocations = (
            mix.allotments(budget)
            .toPandas()
            .merge(sampling_keys)
            .sort_values("draw", ignore_index=True)
        )
        for (source, target), rows in allocations.groupby(["source", "target"]):
            assert target == pytest.approx(
                budget * allocations["size"].sum() * {"0": 0.75, "1": 0.25}[source]
            )
            min_error = np.abs(
                np.cumsum([0, *rows["size"]]) - target % rows["size"].sum()
            ).min()
            assert abs(rows["size"] @ rows.copies - target) == pytest.approx(
                min_error, abs=1e-6
            )
            assert rows.copies.is_monotonic_decreasing and np.ptp(rows.copies) == 1
        assert (allocations.copies >= previous_copies).all()
        previous_copies = allocations.copies

    mixed_df = mix.apply(docs_df, 1.0)
    assert [
        doc_id for [doc_id] in to_sorted_tuples(mixed_df.select("doc_id"))
    ] == sorted(allocations.doc_id.repeat(allocations.copies))
    physical_plan = get_physical_plan(mixed_df, capsys)
    assert "Sort" not in physical_plan and "hashpartitioning" not in physical_plan


def test_plan_meets_each_target_within_half_a_document(spark, small_dir):
    mixed = plans.source_mix(spark, small_dir).toPandas()
    per_source = mixed.groupby(["source_size", "target"], as_index=False).agg(
        {"taken": "sum", "size": "max"}
    )
    assert per_source.target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert (per_source.target <= 2 * per_source.source_size).all() and (
        mixed.taken <= 2 * mixed["size"]
    ).all()
    assert (
        (per_source.taken - per_source.target).abs() <= per_source["size"] / 2
    ).all()


def test_mixes_edge_case_rows(spark):
    rows = [
        (1, None, None, "void"),
        (2, "", None, "void"),
        (3, "a b c", None, None),
        (3, "a b c", None, None),
        (None, "long " * 100_000, None, "big"),
        (4, "not wanted", None, "unnamed"),
    ]
    docs_df = make_documents_df(spark, rows)
    mix = plan_mix(
        docs_df, fixed_weights({"void": 1, None: 1, "big": 1}), [9], max_epochs=2
    )
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 2),
        (3, 2, 2),
        (4, 2, 0),
        (None, 100_000, 2),
    ]
    assert (
        to_sorted_tuples(mix.allotments(9).select("doc_id", "size", "copies"))
        == expected
    )
    assert mix.apply(docs_df, 9).dtypes == docs_df.dtypes
    assert (
        to_sorted_tuples(mix.apply(docs_df, 9).select("doc_id"))
        == [(3,)] * 4 + [(None,)] * 2
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        plans.plan_standard_mix(make_documents_df(spark, []))
        .allotments(plans.MIX_BUDGET)
        .isEmpty()
    )
