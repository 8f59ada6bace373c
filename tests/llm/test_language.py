"""Tests for the byte-level CNN's gradients, input windows and accuracy on held-out documents."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoal.llm import plans
from shoal.llm.byte_cnn import PADDING, CnnConfig, ByteCnn
from shoal.llm.language import extract_windows, fit_language_model, filter_by_language
from tests.llm.corpus import make_documents_df, random_text
from tests.support import to_sorted_tuples

ALPHABETS = {"front": "abcdefghijklm", "back": "nopqrstuvwxyz", "greek": "αβγδεζηθικλμ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(40, n, alphabet), lang)
        for n, (lang, alphabet) in enumerate([*ALPHABETS.items()] * 30)
    ]
    rows += [
        (100, None, "void"),
        (101, "123", "digits"),
        (102, random_text(40, 0), None),
        (None, "abc def", "front"),
    ]
    return fit_language_model(
        make_documents_df(spark, rows), max_documents=60, shape=CnnConfig(steps=150)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(0, 0.5, size) for size in [(2, 256, 3), (3, 256, 3), (6, 2), 2]
    ]
    network = ByteCnn(weights[:2], *weights[2:])
    windows = rng.integers(4, size=(5, 10))
    labels = np.array([0, 1, 1, 0, 1])
    for weight, gradient in zip(weights, network.gradients(windows, labels)):
        direction = rng.normal(0, 1e-7, weight.shape)
        losses = []
        for step in (1, -2, 1):
            weight += step * direction
            losses.append(
                -np.log(network.probabilities(windows)[range(5), labels]).mean()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )


def test_windows_cover_each_text_with_overlap_for_widest_filter():
    texts = [random_text(n, n)[: 3 * n] for n in range(40)]
    windows, offsets = extract_windows(pa.array(texts), CnnConfig(window=16))
    for text, text_windows in zip(texts, np.split(windows, offsets[1:])):
        reconstructed = bytes(text_windows[0]) + b"".join(
            bytes(window[3:]) for window in text_windows[1:]
        )
        assert reconstructed.rstrip(bytes([PADDING])) == text.encode()


def test_identifies_language_of_held_out_documents(spark, small_dir):
    predictions = plans.document_languages(spark, small_dir).toPandas()
    predictions = predictions.merge(
        pd.read_parquet(f"{small_dir}/documents.parquet"), how="right"
    )
    assert predictions.score.between(
        0, 1
    ).all() and predictions.held_out.mean() == pytest.approx(0.2, abs=0.05)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.97


def test_classifies_and_filters_edge_case_rows(spark, model):
    mostly_greek_text = (
        random_text(2000, 1, ALPHABETS["front"])
        + " "
        + random_text(300_000, 2, ALPHABETS["greek"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 €"),
        (4, mostly_greek_text),
        *[(5, "NOT SO WORTS")] * 2,
        (None, "αβγ δεζ"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert model.languages == sorted(ALPHABETS)
    predictions = to_sorted_tuples(
        docs_df.select("doc_id", model.identify(F.col("text")))
    )
    assert [lang for _, (lang, _) in predictions] == [
        "und",
        "und",
        "und",
        "greek",
        "back",
        "back",
        "greek",
    ]
    assert filter_by_language(docs_df, model).dtypes == docs_df.dtypes
    assert to_sorted_tuples(filter_by_language(docs_df, model).select("doc_id")) == [
        (4,),
        (5,),
        (5,),
        (None,),
    ]
    assert to_sorted_tuples(
        filter_by_language(docs_df, model, ["back"]).select("doc_id")
    ) == [(5,), (5,)]


def test_rejects_mixed_language_text(spark, model):
    mixed_df = make_documents_df(
        spark,
        [
            (
                1,
                random_text(300, 1, ALPHABETS["front"])
                + " "
                + random_text(300, 1, ALPHABETS["back"]),
            )
        ],
    )
    assert filter_by_language(mixed_df, model, min_score=0.8).isEmpty()


def test_untrained_model_predicts_undetermined(spark, model):
    untrained_model = fit_language_model(make_documents_df(spark, []))
    assert to_sorted_tuples(
        make_documents_df(spark, [(1, "abc")]).select(
            untrained_model.identify(F.col("text"))
        )
    ) == [(("und", 0.0),)]
    assert filter_by_language(make_documents_df(spark, []), model).isEmpty()
