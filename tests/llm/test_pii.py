"""Tests for PII detection, checked against a regex reference. All addresses, numbers and keys are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoal.llm import plans
from shoal.llm.boosting import fit_trees, predict_margin
from shoal.llm.pii import fit_pii_detector
from shoal.llm.pii_examples import generate_seed_examples
from tests.llm.corpus import make_documents_df, get_physical_plan
from tests.support import table, to_sorted_tuples


def extract_digits(value: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", value)))


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_VALIDATORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_VALIDATORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(generate_seed_examples(spark))


def redact_texts(spark, detector, texts) -> list[str]:
    return [
        text
        for _, text in to_sorted_tuples(
            detector.redact(make_documents_df(spark, enumerate(texts))).drop("spans")
        )
    ]


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(10, size=(200, 3))
    labels = (features[:, 0] > 4) ^ (features[:, 2] > 6)
    trees = fit_trees(features, labels, np.ones(200), n_trees=15, depth=2)
    margins = sum(tree.margins(features) for tree in trees)
    assert ((margins > 0) == labels).all()
    df = table(spark, "id int, features array<int>", enumerate(features.tolist()))
    assert [
        value
        for _, value in to_sorted_tuples(
            df.select("id", predict_margin(trees, F.col("features")))
        )
    ] == pytest.approx(margins)


def test_validated_spans_match_regex_reference(spark, detector):
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        ".1",
        "1.2.3.4",
        "255",
        "256",
        "007",
        "+49",
        " ",
        "-",
        "(30)",
    ]
    fragments += ["\U0001f600", "é", "4111 1111 1111 1111", "1234567", "\n", "x", "0"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    for row in detector.redact(make_documents_df(spark, enumerate(texts))).collect():
        actual = [
            (span.kind, span.start, span.end) for span in row.spans if span.is_proven
        ]
        assert sorted(actual) == sorted(find_validated_spans(texts[row.doc_id]))


def test_ambiguous_spans_are_classified_by_context(spark, detector):
    cases = {
        "Käthe's card is 1234 5678 9012 3456.": "Käthe's card is [CARD].",
        "Your order 1234 5678 9012 3456 is on its way.": None,
        "Please phone (555) 010-2233 today": "Please phone [PHONE] today",
        "write to jane [at] example [dot] org!": "write to [EMAIL]!",
        "Her SSN is 000-12-3456": "Her SSN is [NATIONAL_ID]",
        'auth_token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"': 'auth_token = "[SECRET]"',
        "Fixed in commit 0f1e2d3c4b5a69788796a5b4c3d2e1f0": None,
        "From 2019-03-04 at 12:30:45, some 12345678 people used version 2.0.": None,
    }
    assert redact_texts(spark, detector, cases) == [
        expected or text for text, expected in cases.items()
    ]


def test_held_out_examples_are_redacted_with_calibrated_confidence(spark, detector):
    held_out = (
        generate_seed_examples(spark, 7500)
        .withColumn("doc_id", F.xxhash64("text"))
        .offset(6000)
        .distinct()
    )
    expected = set(to_sorted_tuples(held_out.select("doc_id", F.inline("spans"))))
    spans = detector.redact(held_out).select("doc_id", F.inline("spans"))
    predicted = to_sorted_tuples(
        spans.select("doc_id", "kind", "start", "end", "probability")
    )
    is_correct = [span[:4] in expected for span in predicted]
    assert sum(is_correct) / len(expected) >= 0.97 and np.mean(is_correct) >= 0.9
    assert np.mean([span[4] for span in predicted]) == pytest.approx(
        np.mean(is_correct), abs=0.06
    )


def test_redacts_edge_case_rows(spark, detector):
    adversarial = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "1 " * 100_000,
        "+1" + "(" * 100_000,
    ]
    texts = [
        None,
        "",
        "é a@b.c " * 20_000,
        "10.0.0.1@host.org and +1 1.2.3.4 5555",
        *adversarial,
    ]
    assert redact_texts(spark, detector, texts) == [
        "",
        "",
        "é [EMAIL] " * 20_000,
        "[EMAIL] and [PHONE]",
        *adversarial,
    ]
    redacted = detector.redact(
        make_documents_df(spark, [(1, "a@b.c"), (1, "a@b.c"), (None, "a@b.c")])
    )
    assert to_sorted_tuples(redacted.drop("spans")) == [
        (1, "[EMAIL]"),
        (1, "[EMAIL]"),
        (None, "[EMAIL]"),
    ]


def test_redaction_uses_no_python_udf_or_shuffle(spark, detector, capsys):
    redacted = detector.redact(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert redacted.isEmpty() and not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(redacted, capsys)
    )


def test_plan_counts_and_hashes_validated_spans(spark, small_dir):
    texts = pd.read_parquet(f"{small_dir}/documents.parquet").set_index("doc_id").text
    rows = plans.personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = [
            ":".join(map(str, span)) for span in find_validated_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PII_VALIDATORS] == [
            sum(kind in span for span in expected) for kind in PII_VALIDATORS
        ]
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert not find_validated_spans(row.redacted_text) and (
            row.spans or row.redacted_text == texts[row.doc_id]
        )
