"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import pandas as pd
import pytest

import corpus_pipeline
from shoal.storage.scratch import save_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents_df, random_text
from tests.support import to_sorted_tuples, write_parquet

EDGE_CASE_ROWS = [
    (1, None, "front", None),
    (2, "", None, "web"),
    *[(3, random_text(20, 0, "abcdefghijklm"), "front", "web")] * 2,
    (4, random_text(50_000, 1, "abcdefghijklm"), None, "web"),
    (None, random_text(20, 2, "nopqrstuvwxyz"), "back", None),
]


def test_drops_bad_rows_at_expected_stages_and_packs_the_rest(
    spark, tmp_path, monkeypatch
):
    alphabets = {"front": "abcdefghijklm", "back": "nopqrstuvwxyz"}
    valid_rows = [
        (n, random_text(150, n, alphabets[lang]), lang, f"s{n % 3}")
        for n, lang in enumerate([*alphabets] * 60)
    ]
    bad_rows = [
        (200, None, "front", "s0"),
        (201, "12 34", None, None),
        (202, valid_rows[0][1].upper(), "front", "s0"),
        (203, valid_rows[1][1] + " more", "back", "s1"),
        valid_rows[2],
    ]
    write_parquet(
        tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, valid_rows + bad_rows
    )
    stage_outputs: list[pd.DataFrame] = []

    def record_stage(df, path):
        saved = save_table(df, path)
        stage_outputs.append(saved.toPandas())
        return saved

    monkeypatch.setattr(corpus_pipeline, "save_table", record_stage)
    corpus_pipeline.run(spark, str(tmp_path))
    *filtered, pieces = stage_outputs
    language_filtered, exact_deduplicated, near_deduplicated, mixed = filtered

    assert all(
        list(docs.columns) == ["doc_id", "text", "lang", "source"] for docs in filtered
    )
    assert sorted(language_filtered.doc_id) == sorted([*range(120), 2, 202, 203])
    assert sorted(exact_deduplicated.doc_id) == [*range(1, 120), 202, 203]
    assert sorted(near_deduplicated.doc_id) == [*range(1, 120), 202]
    assert mixed.source.value_counts().to_dict() == pytest.approx(
        {"s0": 80, "s1": 200 / 3, "s2": 100 / 3}, abs=0.5
    )
    assert sorted(pieces.doc_id[pieces.start == 0]) == sorted(mixed.doc_id)
    assert (
        pieces.length.sum()
        == pieces.doc_tokens[pieces.start == 0].sum()
        == pieces.token_ids.map(len).sum() / 4
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [2, 3, 4, 5]),
        ("exact_dedup", [1, 2, 4, 5]),
        ("near_dedup", range(6)),
    ],
)
def test_filter_stage_retains_expected_edge_case_rows(spark, name, kept):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert to_sorted_tuples(result.select("doc_id", "text", "lang", "source")) == [
        EDGE_CASE_ROWS[i] for i in kept
    ]


def test_mix_sources_handles_edge_case_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    counts = dict(to_sorted_tuples(mixed.groupBy("doc_id").count()))
    assert mixed.dtypes == docs.dtypes
    assert counts[1] == counts[None] == 2 and {counts[2], counts[3] / 2, counts[4]} <= {
        1,
        2,
    }


def test_packs_edge_case_rows_without_losing_tokens(spark):
    pieces = corpus_pipeline.pack(spark, make_documents_df(spark, EDGE_CASE_ROWS), "")
    token_counts = to_sorted_tuples(
        pieces.where("start = 0").select("doc_id", "doc_tokens")
    )
    assert [doc_id for doc_id, _ in token_counts] == [
        1,
        2,
        3,
        3,
        4,
        None,
    ] and token_counts[:2] == [(1, 1), (2, 1)]
    assert pieces.groupBy().sum("length").first()[0] == sum(
        n_tokens for _, n_tokens in token_counts
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
