"""Tests that encoding matches the reference tokenizer and that sequence packing round-trips losslessly."""

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoal.llm import plans
from shoal.llm.packing import (
    Piece,
    compute_piece_lengths,
    pack_bins,
    pack_sequences,
    explode_pieces,
)
from shoal.llm.tokens import TextEncoder, read_tokenizer
from tests.llm.corpus import make_documents_df, get_physical_plan, random_text
from tests.support import to_sorted_tuples

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    " ",
    "word",
    "é",
    "中",
    "'s",
    "'",
    ".",
    "!?",
    "42",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text, *suffix: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix], "<u4"
    )


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer())


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    assert encoder.encode([text.encode() for text in texts]) == [
        ids_of(text).tobytes() for text in texts
    ]


def test_encoder_matches_tokenizer_on_basic_multilingual_plane(encoder, ids_of):
    text = "".join(
        f" a{chr(code)}1{chr(code)}. {chr(code)}s " for code in range(0xD800)
    )
    assert encoder.encode([text.encode()]) == [ids_of(text).tobytes()]


@given(st.integers(1, 9000), st.integers(1, 2048))
def test_piece_lengths_preserve_token_count_and_limit_padding(n_tokens, capacity):
    lengths = list(compute_piece_lengths(n_tokens, capacity, slack=0.03))
    assert sum(lengths) == n_tokens and min(lengths) >= 1 and max(lengths) <= capacity
    assert (
        sum(capacity // (capacity // length) - length for length in lengths)
        <= 0.03 * n_tokens
    )
    assert len(list(compute_piece_lengths(n_tokens, capacity, slack=1))) == -(
        -n_tokens // capacity
    )


def test_bin_of_size_class_k_closes_after_k_pieces():
    pieces = (
        Piece(0, 0, 0, 0, length, b"") for length in [4, 7, 3, 5, 3, 6, 3, 3, 4, 2]
    )
    assert [[piece.length for piece in bin_] for bin_ in pack_bins(pieces, 12)] == [
        [7],
        [5, 6],
        [3] * 4,
        [4, 4, 2],
    ]


def test_packing_round_trips_edge_case_rows(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(20_000, 0)),
        (4, "twice told"),
        (4, "twice told"),
        (None, "no id"),
    ]
    rows += [(10 + n, random_text(n, n)) for n in range(60)]
    unpacked = defaultdict(bytes)
    for piece in (
        explode_pieces(pack_sequences(make_documents_df(spark, rows), 7, capacity=64))
        .orderBy("start")
        .collect()
    ):
        assert (
            piece.start * 4 == len(unpacked[piece.doc_id, piece["copy"]])
            and piece.offset + piece.length <= 64
        )
        unpacked[piece.doc_id, piece["copy"]] += piece.token_ids
    expected = {(doc_id, 0): ids_of(text, 7).tobytes() for doc_id, text in rows}
    assert unpacked == expected | {(4, 1): expected[4, 0]}


def test_packing_avoids_shuffle_and_is_independent_of_row_order(spark, capsys):
    docs = spark.range(400, numPartitions=4).selectExpr(
        "id AS doc_id", "repeat('a ', int(id % 50)) AS text"
    )
    packed = pack_sequences(docs, 1, capacity=32)
    assert "Exchange" not in get_physical_plan(packed, capsys)
    sequences = to_sorted_tuples(packed)
    assert len({row[0] for row in sequences}) == len(sequences)
    assert sequences == to_sorted_tuples(
        pack_sequences(docs.sortWithinPartitions(F.desc("doc_id")), 1, capacity=32)
    )


def test_plan_packs_every_token_once_into_nearly_full_sequences(
    spark, small_dir, ids_of
):
    pieces = plans.packed_pieces(spark, small_dir).toPandas()
    texts = pd.read_parquet(f"{small_dir}/documents.parquet").set_index("doc_id").text
    assert set(pieces.doc_id) == set(texts.index)
    for doc_id, group in pieces.sort_values("start").groupby("doc_id"):
        ids = ids_of(texts[doc_id], 1)
        assert [*group.start, *set(group.doc_tokens)] == [
            0,
            *group.length.cumsum(),
        ] and group.length.sum() == len(ids)
        assert list(group.ids_crc32) == [
            zlib.crc32(part) for part in np.split(ids, group.start.tolist()[1:])
        ]
    by_sequence = pieces.sort_values("offset").groupby("sequence_id").length
    assert ((by_sequence.cumsum() - pieces.length - pieces.offset) == 0).all()
    assert by_sequence.sum().max() <= 2048 and by_sequence.sum().mean() >= 0.98 * 2048


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(make_documents_df(spark, []), 1).isEmpty()
