"""Tests for Gear chunking and substring deduplication, checked against a sequential reference."""

from itertools import groupby, pairwise

import numpy as np
import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from shoal.llm import plans
from shoal.llm.chunking import GEAR, Chunker, gear_hashes
from shoal.llm.substring_dedup import MIN_PASSAGE_BYTES, remove_repeated_passages
from tests.llm.corpus import make_documents_df, random_text
from tests.support import to_sorted_tuples


def chunk_text(text: str) -> list[bytes]:
    data = text.encode()
    return [data[start:end] for start, end in pairwise(Chunker().bounds(data))]


def deduplicate_sequentially(texts: list[tuple[int, str]]) -> list[tuple[int, str]]:
    seen, cleaned = set(), []
    for doc_id, text in sorted(texts):
        flagged = [
            (chunk in seen or bool(seen.add(chunk)), chunk)
            for chunk in chunk_text(text)
        ]
        runs = [
            (is_dup, b"".join(chunk for _, chunk in run))
            for is_dup, run in groupby(flagged, lambda pair: pair[0])
        ]
        cleaned.append(
            (
                doc_id,
                b"".join(
                    run
                    for is_dup, run in runs
                    if not is_dup or len(run) < MIN_PASSAGE_BYTES
                ).decode(),
            )
        )
    return cleaned


@given(st.binary(max_size=60))
def test_gear_hashes_match_rolling_hash_formula(data):
    rolling_hash = 0
    expected = [
        rolling_hash := (2 * rolling_hash + int(GEAR[byte])) % 65536 for byte in data
    ]
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.text(max_size=30), st.integers(1, 300))
def test_chunking_is_lossless_and_respects_size_limit_and_utf8_boundaries(
    fragment, n_repeats
):
    chunks = chunk_text(fragment * n_repeats)
    assert "".join(chunk.decode() for chunk in chunks) == fragment * n_repeats
    assert all(0 < len(chunk) < Chunker().max_bytes + 4 for chunk in chunks)


def test_insertion_changes_only_adjacent_chunks():
    text = random_text(2000, 0)
    for offset in range(0, len(text), 500):
        assert (
            len(
                set(chunk_text(text))
                - set(chunk_text(text[:offset] + "inserted" + text[offset:]))
            )
            <= 4
        )


def test_removes_repeated_passages_over_fifty_words_and_keeps_short_phrases(spark):
    passages = [random_text(51, -seed - 1000) for seed in range(300)]
    phrase = random_text(9, 999)
    texts = [
        f"{random_text(n % 40, n)} {passages[n % 300]} {random_text(30, 5000 + n)} {phrase}"
        for n in range(600)
    ]
    cleaned = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts)).repartition(3)
    )
    assert [
        size > 0
        for _, size in to_sorted_tuples(cleaned.select("doc_id", "removed_bytes"))
    ] == [False] * 300 + [True] * 300


def test_plan_matches_sequential_reference(spark, small_dir, set_conf, no_broadcast):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 150)
    texts = pd.read_parquet(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    cleaned = plans.texts_without_repeats(spark, small_dir)
    assert to_sorted_tuples(
        cleaned.select("doc_id", "text")
    ) == deduplicate_sequentially(list(texts.itertuples(index=False, name=None)))


def test_deduplicates_edge_case_rows(spark):
    long_text = random_text(200_000, 0)
    dup_text = random_text(80, 1, "αβγδ中文字")
    null_id_text = random_text(80, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, dup_text),
        (5, dup_text),
        (6, dup_text),
        (6, "other"),
        (7, null_id_text),
    ]
    cleaned = remove_repeated_passages(
        make_documents_df(spark, [*rows, (None, null_id_text)]).repartition(4)
    )
    assert to_sorted_tuples(cleaned.select("doc_id", "text")) == [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, ""),
        (5, dup_text),
        (5, dup_text),
        (6, ""),
        (6, "other"),
        (7, ""),
        (None, null_id_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
