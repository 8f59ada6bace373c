"""Tests for fuzzy matching (checked against edit distance) and toxicity scoring. All insults are synthetic."""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoal.llm import plans
from shoal.llm.fuzzy_trie import TrieEntry, FuzzyTrie
from shoal.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import make_documents_df, random_text
from tests.support import table, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = [
    "blorf",
    "snagglewump",
    *(f"grum{suffix}" for suffix in ("bit", "pel", "dok", "fan", "zor")),
]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    vocabulary = [*random_text(300, 0).split(), "blurf"]

    def make_text(n_insults: int) -> str:
        words = rng.choices(vocabulary, k=rng.randint(5, 60)) + rng.choices(
            INSULTS, k=n_insults
        )
        return " ".join(rng.sample(words, len(words)))

    texts = (
        [make_text(1 + n % 2) for n in range(300)]
        + ["innocent bystanders blorf"] * 50
        + [make_text(0) for _ in range(1200)]
    )
    labels = [(n, int(n < 350)) for n in range(len(texts))] + [
        (0, 0),
        (400, None),
        (None, 1),
        (9999, 1),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)),
        table(spark, LABELS_SCHEMA, labels),
        max_examples=1000,
    )


def score_texts(spark, model, *texts: str) -> list[float]:
    return [
        score
        for _, score in to_sorted_tuples(
            model.score(make_documents_df(spark, enumerate(texts))).select(
                "doc_id", "score"
            )
        )
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(-1, 2), max_size=8
    ),
    st.lists(st.text("abéx", max_size=7) | st.just("ab" * 30), max_size=12),
)
def test_fuzzy_trie_matches_edit_distance_reference(terms, words):
    entries = [
        TrieEntry(term, max(edits, 0), is_stem=edits < 0)
        for term, edits in terms.items()
    ]
    expected = {}
    for word in words:
        distances = [
            edit_distance(word[: len(term)] if is_stem else word, term)
            for term, _, is_stem in entries
        ]
        candidates = [
            (edits, entries[i].is_stem, i)
            for i, edits in enumerate(distances)
            if edits <= entries[i].edits
        ]
        if candidates:
            expected[word] = min(candidates)[2], min(candidates)[0]
    assert FuzzyTrie(entries).match(words) == expected


def test_lexicon_learns_insults_and_stem_but_not_benign_words_from_duplicates(model):
    learned = {
        entry.term
        for entry, weights in zip(model.lexicon.entries, model.lexicon.weights)
        if weights[0]
    }
    assert learned == {*INSULTS, "grum"}


def test_flags_misspellings_and_unseen_variants_but_not_similar_benign_words(
    spark, model
):
    spellings = ["BLORF", "bl0rf", "bl*rf", "snaglewumpp", "grumnik", "blurf", "floor"]
    scores = score_texts(
        spark, model, *(f"you are such a {word}" for word in spellings)
    )
    assert [score >= plans.TOXICITY_THRESHOLD for score in scores] == [True] * 5 + [
        False
    ] * 2


def test_quoted_insults_score_lower_than_direct_abuse(spark, model):
    targeted, untargeted, *quoted = score_texts(
        spark,
        model,
        "look you blorf",
        "look a blorf",
        'he said "you blorf" once',
        "> you blorf\nPlease stay polite.",
    )
    assert targeted > untargeted >= plans.TOXICITY_THRESHOLD > max(quoted)


def test_scores_edge_case_rows(spark, model):
    long_text = "İ " + "calm " * 300_000 + "blorf"
    docs = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (4, "blorf"),
            (4, "blorf"),
            (None, "blorf"),
        ],
    )
    null_row, empty_row, long_row, *duplicate_rows = model.score(docs).collect()
    assert (
        null_row.score == empty_row.score < 0.1
        and len({row.score for row in duplicate_rows}) == 1
    )
    assert [long_text[match.start : match.end] for match in long_row.matches] == [
        "blorf"
    ]
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_known_terms_work_without_any_labels(spark):
    curated_model = fit_toxicity_model(
        make_documents_df(spark, []),
        table(spark, LABELS_SCHEMA, []),
        known_terms={"Blorf": 7.0},
    )
    assert [
        score >= plans.TOXICITY_THRESHOLD
        for score in score_texts(spark, curated_model, "you bl0rf", "you there")
    ] == [True, False]


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    scored = plans.toxicity_scores(spark, large_dir).toPandas()
    assert scored.doc_id.is_unique and scored.score.between(0, 1).all()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    true_positives = held_out.toxic @ held_out.predicted
    assert (
        true_positives / held_out.toxic.sum() >= 0.9
        and true_positives / held_out.predicted.sum() >= 0.95
    )
