"""Learn a lexicon of toxic words and stems from labelled documents."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.llm.batches import rebatch_by_text_size
from shoal.llm.fuzzy_trie import MAX_TERM_LENGTH, TrieEntry, FuzzyTrie
from shoal.storage.scratch import materialize, materialize_with_metrics

# Allow symbols inside a word so that an obfuscated spelling stays a single token.
TOKEN = re.compile(r"\w++(?:[*@$!]\w++)*+")
STEM_LENGTHS = range(4, 9)
# A term must be this many times as frequent in toxic documents, with a log-likelihood ratio of at least MIN_EVIDENCE.
MIN_RATE_RATIO = 4
MIN_EVIDENCE = 5
# Prior for misspellings: each edit scales a term's counts by this factor before observed counts are added.
MISSPELLING_RATE = 0.2
# A fuzzy match must occur in this many clean documents to count as a separate word rather than a misspelling.
MIN_HARMLESS_USES = 3
_MAX_COUNTED_WORDS = 500_000


@dataclass(frozen=True)
class Lexicon:
    """Trie entries and their weights: the toxicity log-odds that a match adds at edit distance 0, 1 or 2."""

    entries: Sequence[TrieEntry]
    weights: Sequence[Sequence[float]]


def fold_case(text: str | None) -> str:
    """Lowercase the text, preserving character offsets."""
    return (text or "").replace("İ", "i").lower()


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms must match exactly to avoid false positives."""
    return (len(term) >= 4) + (len(term) >= 9)


def learn_lexicon(
    labelled_df: DataFrame, max_terms: int, known_terms: Mapping[str, float]
) -> Lexicon:
    """Build a lexicon of ``known_terms`` followed by the top ``max_terms`` terms from all (``text``, ``toxic``) rows.

    Up to ``max_terms`` frequent benign words that fuzzy-match a term are allowlisted with zero weight.
    Rarer ones reduce the weight of that term's misspellings.
    """
    vocabulary_df, totals = materialize_with_metrics(
        _count_words(labelled_df),
        "vocabulary",
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    prior_odds = (totals["toxic"] or 1) / (totals["clean"] or 1)
    candidates_df = vocabulary_df.withColumn("is_stem", F.lit(False)).unionByName(
        _count_stems(vocabulary_df)
    )
    significant_df = candidates_df.withColumn(
        "evidence", _log_likelihood_ratio(prior_odds)
    ).filter(F.col("evidence") >= MIN_EVIDENCE)
    top_terms = (
        significant_df.orderBy(F.desc("evidence"), "term", "is_stem")
        .limit(max_terms)
        .collect()
    )

    entries = [TrieEntry(fold_case(term), allowed_edits(term)) for term in known_terms]
    entries += [
        TrieEntry(row.term, 0 if row.is_stem else allowed_edits(row.term), row.is_stem)
        for row in top_terms
    ]
    term_counts = [_Uses.worth(weight, prior_odds) for weight in known_terms.values()]
    term_counts += [_Uses(row.toxic, row.clean) for row in top_terms]

    allowlist, variant_counts = _find_fuzzy_matches(
        vocabulary_df, FuzzyTrie(entries), max_terms
    )
    weights = []
    for index, (entry, exact_counts) in enumerate(zip(entries, term_counts)):
        fuzzy_counts = (
            exact_counts.misspelled(edits, variant_counts.get((index, edits)))
            for edits in range(1, entry.edits + 1)
        )
        weights.append(
            [counts.log_odds(prior_odds) for counts in (exact_counts, *fuzzy_counts)]
        )
    return Lexicon(
        entries + [TrieEntry(word) for word in allowlist],
        weights + [[0.0]] * len(allowlist),
    )


@dataclass(frozen=True)
class _Uses:
    """A spelling's counts in toxic and clean documents. The clean count may be zero, so it is smoothed by 0.5."""

    toxic: float
    clean: float

    @classmethod
    def worth(cls, log_odds: float, prior_odds: float) -> "_Uses":
        return cls(0.5 * prior_odds * math.exp(log_odds), 0)

    def misspelled(self, edits: int, observed: "_Uses | None") -> "_Uses":
        observed = observed or _Uses(0, 0)
        rate = MISSPELLING_RATE**edits
        return _Uses(
            self.toxic * rate + observed.toxic, self.clean * rate + observed.clean
        )

    def log_odds(self, prior_odds: float) -> float:
        ratio = self.toxic / (self.clean + 0.5) / prior_odds
        return math.log(ratio) if ratio >= MIN_RATE_RATIO else 0.0


def _count_words(labelled_df: DataFrame) -> DataFrame:
    """For each ``term``, count the ``clean`` documents containing it and its distinct contexts in ``toxic`` documents.

    Counting distinct contexts prevents a heavily duplicated toxic text from making all its words look toxic.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean_counts = Counter()
        for batch in rebatch_by_text_size(batches):
            terms, contexts = [], []
            for text, is_toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                words = TOKEN.findall(fold_case(text))
                if is_toxic:
                    last_index_by_word = {
                        word: index for index, word in enumerate(words)
                    }
                    terms += last_index_by_word
                    contexts += (
                        " ".join(words[max(index - 2, 0) : index + 3])
                        for index in last_index_by_word.values()
                    )
                else:
                    clean_counts.update(set(words))
            yield _build_usage_batch(terms, contexts, [0] * len(terms))
            if len(clean_counts) > _MAX_COUNTED_WORDS:
                yield _build_usage_batch(
                    list(clean_counts),
                    [None] * len(clean_counts),
                    list(clean_counts.values()),
                )
                clean_counts.clear()
        yield _build_usage_batch(
            list(clean_counts), [None] * len(clean_counts), list(clean_counts.values())
        )

    texts_df = labelled_df.select(F.make_valid_utf8("text").alias("text"), "toxic")
    occurrences_df = texts_df.mapInArrow(
        count_batches, "term string, context string, clean bigint"
    )
    context_hash = F.when(F.col("context").isNotNull(), F.hash("context"))
    by_term = occurrences_df.filter(F.length("term") <= MAX_TERM_LENGTH).groupBy("term")
    return by_term.agg(
        F.count_distinct(context_hash).alias("toxic"), F.sum("clean").alias("clean")
    )


def _build_usage_batch(*columns: list) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns),
        pa.schema({"term": pa.string(), "context": pa.string(), "clean": pa.int64()}),
    )


def _count_stems(vocabulary_df: DataFrame) -> DataFrame:
    """Aggregate counts by stem, excluding each stem's most toxic branch so that a single word cannot create a stem."""
    branches_df = (
        vocabulary_df.withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
        .filter("length < length(term)")
        .groupBy(F.expr("left(term, length + 1) AS branch"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    most_toxic = F.max(F.struct("toxic", "clean"))
    remaining_counts = [
        (F.sum(label) - most_toxic[label]).alias(label) for label in ("toxic", "clean")
    ]
    by_stem = branches_df.groupBy(F.expr("left(branch, length(branch) - 1) AS term"))
    return by_stem.agg(*remaining_counts).withColumn("is_stem", F.lit(True))


def _log_likelihood_ratio(prior_odds: float) -> Column:
    """Return the log-likelihood ratio against the null hypothesis of a toxic/clean rate ratio of ``MIN_RATE_RATIO``."""
    toxic, clean = F.col("toxic"), F.col("clean")
    expected_toxic = (toxic + clean) * (
        MIN_RATE_RATIO * prior_odds / (MIN_RATE_RATIO * prior_odds + 1)
    )
    clean_contribution = F.when(
        clean > 0, clean * F.log(clean / (toxic + clean - expected_toxic))
    ).otherwise(0)
    return F.when(
        toxic > expected_toxic,
        toxic * F.log(toxic / expected_toxic) + clean_contribution,
    )


def _find_fuzzy_matches(
    vocabulary_df: DataFrame, trie: FuzzyTrie, limit: int
) -> tuple[list[str], dict[tuple, _Uses]]:
    """Return an allowlist of benign fuzzy matches, and the remaining matches' counts by (entry, edit distance)."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["term"].to_pylist()
            matches = trie.match(words)
            match_array = pa.array(map(matches.get, words), pa.list_(pa.int32()))
            yield batch.append_column("match", match_array).drop_null()

    matches_df = vocabulary_df.mapInArrow(
        match_batches, "term string, toxic bigint, clean bigint, match array<int>"
    )
    matches_df = materialize(matches_df.filter("match[1] > 0"), "look-alikes")
    is_benign = (F.col("clean") >= MIN_HARMLESS_USES) & (
        F.col("clean") > F.col("toxic")
    )
    allowlist_df = (
        matches_df.filter(is_benign).orderBy(F.desc("clean"), "term").limit(limit)
    )
    variants_df = (
        matches_df.join(allowlist_df, "term", "left_anti")
        .groupBy("match")
        .agg(F.sum("toxic"), F.sum("clean"))
    )
    variant_counts = {
        tuple(match): _Uses(toxic, clean)
        for match, toxic, clean in variants_df.collect()
    }
    return [row.term for row in allowlist_df.collect()], variant_counts
