"""Score toxicity using fuzzy lexicon matching and the context of each match.

Each word is looked up in the lexicon's trie. A context window around each match estimates how likely it is to be
abusive rather than quoted or reported speech, and logistic regression converts the weighted matches to a probability.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoal.llm.batches import rebatch_by_text_size
from shoal.llm.columns import in_sample
from shoal.llm.fuzzy_trie import FuzzyTrie
from shoal.llm.logistic import fit_logistic
from shoal.llm.toxic_lexicon import TOKEN, Lexicon, fold_case, learn_lexicon
from shoal.operators.joins import lookup_join
from shoal.storage.scratch import materialize_with_count

# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes eres".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called calling quote quoted quoting reported word term slur sagte schrieb nannte zitat wort "
    "dit écrit traité cité mot dijo escribió llamó cita palabra".split()
)
# Prior feature coefficients, used as the defaults when there are no labels.
PRIOR = (-4.0, 1.0, 0.5, 5.0, 0.0)

_QUOTATION = re.compile(
    r'(?<!\w)"[^"\n]{1,400}"|[“„][^“”\n]{1,400}[”“]|«[^«»\n]{1,400}»|^>.*', re.MULTILINE
)
_MAX_CACHED_WORDS = 600_000
_MATCHES_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "matches array<struct<start:int, end:int, term:string, edits:int, weight:double, abuse:double>>"
)


class Match(NamedTuple):
    """A word matching ``term``, with offsets in code points; ``abuse`` is its context score from 0 to 1.

    ``weight`` is 0 if the same match and context window occurred earlier in the text, as a duplicate adds no evidence.
    """

    start: int
    end: int
    term: str
    edits: int
    weight: float
    abuse: float


@dataclass(frozen=True)
class ContextWindow:
    """Window size (``words`` on each side) and log-odds adjustments for scoring a match as abuse versus quotation."""

    words: int = 4
    plain: float = 2.5
    quoted: float = -4.0
    reported: float = -2.0
    addressed: float = 1.0
    addressing: frozenset[str] = SECOND_PERSON_WORDS
    reporting: frozenset[str] = REPORTED_SPEECH_WORDS

    def around(self, words: Sequence[str], index: int) -> tuple[str, ...]:
        """Return the context window around the word at ``index``."""
        return tuple(words[max(index - self.words, 0) : index + self.words + 1])

    def abuse(self, window: Sequence[str], is_quoted: bool) -> float:
        """Return a window's abuse probability. Quoted second-person words are ignored, as they are not the author's."""
        log_odds = self.plain + self.reported * (not self.reporting.isdisjoint(window))
        log_odds += (
            self.quoted
            if is_quoted
            else self.addressed * (not self.addressing.isdisjoint(window))
        )
        return 1 / (1 + math.exp(-log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that score its matches. Created by ``fit_toxicity_model``."""

    lexicon: Lexicon
    context: ContextWindow = ContextWindow()
    coefficients: Sequence[float] = PRIOR

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, all ``matches`` in the text and a ``score`` from 0 to 1 for each input row.

        Null and empty texts are scored as having no matches. Rows are scored independently, so duplicate rows and
        null ids are preserved. Empty input returns no rows.
        """
        schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matcher = _Matcher(self.lexicon, self.context)
            for batch in rebatch_by_text_size(batches):
                yield pa.record_batch(
                    [batch["doc_id"], *zip(*matcher.scan(batch["text"].to_pylist()))],
                    schema=schema,
                )

        texts_df = docs.select(
            F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
        )
        matches_df = texts_df.mapInArrow(match_batches, _MATCHES_SCHEMA)
        log_odds = sum(
            feature * float(weight)
            for feature, weight in zip(_build_features(), self.coefficients)
        )
        return matches_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    context: ContextWindow = ContextWindow(),
    max_terms: int = 20_000,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

    The lexicon is learned from all labelled documents and holds the top ``max_terms`` terms plus ``known_terms``, which
    maps curated words to their log-odds. The coefficients are fitted on at most ``max_examples`` rows, sampled by id.

    Null labels are ignored and conflicting labels resolve to 1. Without labels, only the known terms are used.
    """
    labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    labels, n_labels = materialize_with_count(labels, "labels")
    texts_df = docs.select("doc_id", "text")
    lexicon = learn_lexicon(
        lookup_join(texts_df, labels, n_labels, ["doc_id"]),
        max_terms,
        known_terms or {},
    )

    is_sampled = in_sample(max_examples / max(n_labels, 1), seed=0)
    sampled_labels_df, n_sampled = materialize_with_count(
        labels.where(is_sampled), "example-labels"
    )
    sample_df = lookup_join(
        texts_df.where(is_sampled),
        sampled_labels_df,
        n_sampled,
        ["doc_id"],
        "left_semi",
    )
    scored_df = lookup_join(
        ToxicityModel(lexicon, context).score(sample_df),
        sampled_labels_df,
        n_sampled,
        ["doc_id"],
    )
    examples_df = scored_df.select(
        "doc_id",
        F.array(F.col("toxic").cast("double"), *_build_features()).alias("values"),
    )
    rows = (
        examples_df.orderBy(F.xxhash64("doc_id"), "values")
        .limit(max_examples)
        .collect()
    )
    train_data = np.array([row["values"] for row in rows]).reshape(-1, len(PRIOR) + 1)
    coefficients = fit_logistic(
        train_data[:, 1:], train_data[:, 0], np.ones(len(train_data)), np.array(PRIOR)
    )
    return ToxicityModel(lexicon, context, coefficients.tolist())


def _build_features() -> list[Column]:
    """Build the features: intercept, total match score, maximum match score, match score per word, and text length."""
    match_scores = F.transform(
        "matches", lambda match: match["weight"] * match["abuse"]
    )
    total = F.aggregate(match_scores, F.lit(0.0), lambda acc, x: acc + x)
    max_score = F.coalesce(F.array_max(match_scores), F.lit(0.0))
    return [
        F.lit(1.0),
        F.log1p(total),
        max_score,
        F.tanh(10 * total / (F.col("n_words") + 20)),
        F.log1p("n_words"),
    ]


class _Matcher:
    """Finds lexicon matches in texts, caching the trie lookup for each distinct word."""

    def __init__(self, lexicon: Lexicon, context: ContextWindow):
        self._lexicon = lexicon
        self._context = context
        self._trie = FuzzyTrie(lexicon.entries)
        self._seen: set[str] = set()
        self._toxic: dict[str, tuple[str, int, float]] = {}

    def scan(self, texts: Sequence[str | None]) -> Iterator[tuple[int, list[Match]]]:
        """Yield the word count and matches for each text."""
        lowercase_texts = list(map(fold_case, texts))
        word_lists = list(map(TOKEN.findall, lowercase_texts))
        self._look_up(set().union(*word_lists))
        for text, words in zip(lowercase_texts, word_lists):
            yield len(words), (
                []
                if self._toxic.keys().isdisjoint(words)
                else list(self._in_context(text, words))
            )

    def _look_up(self, words: set[str]) -> None:
        if len(self._seen) > _MAX_CACHED_WORDS:
            self._seen, self._toxic = set(), {}
        new_words = list(words - self._seen)
        self._seen.update(new_words)
        for word, (entry_index, edits) in self._trie.match(new_words).items():
            if weight := self._lexicon.weights[entry_index][edits]:
                self._toxic[word] = (
                    self._lexicon.entries[entry_index].term,
                    edits,
                    weight,
                )

    def _in_context(self, text: str, words: list[str]) -> Iterator[Match]:
        quote_offsets = [
            offset
            for quotation in _QUOTATION.finditer(text)
            for offset in quotation.span()
        ]
        seen_windows = set()
        for index, (word, token) in enumerate(zip(words, TOKEN.finditer(text))):
            if word in self._toxic:
                (term, edits, weight), window = self._toxic[word], self._context.around(
                    words, index
                )
                abuse_score = self._context.abuse(
                    window,
                    is_quoted=bisect_right(quote_offsets, token.start()) % 2 == 1,
                )
                yield Match(
                    *token.span(),
                    term,
                    edits,
                    0.0 if window in seen_windows else weight,
                    abuse_score,
                )
                seen_windows.add(window)
