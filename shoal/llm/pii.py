"""Detect and redact personally identifiable information (PII).

Candidate generators favour recall and may produce overlapping spans. A span validated by its format (``is_proven``),
such as a card number that passes the Luhn check, is always redacted. The others are scored by boosted trees on format
and context features, and redacted if their calibrated probability reaches the threshold for their kind. Redaction is
a single row-wise Spark SQL projection, with no shuffle and no Python on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.text import evaluate_once
from shoal.llm.boosting import Tree, fit_trees, predict_margin
from shoal.llm.columns import let, prefix_scan, replace_spans, text_or_empty
from shoal.llm.logistic import fit_logistic, sigmoid
from shoal.llm.pii_candidates import KINDS, find_candidate_spans


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt scaling parameters and a threshold per PII kind. Created by ``fit_pii_detector``."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Sequence[float]

    def redact(self, docs_df: DataFrame) -> DataFrame:
        """Replace each PII span in the full text with ``[KIND]``, returning ``doc_id``, ``spans`` and ``text`` per row.

        Spans are sorted by ``start``, and have an exclusive ``end`` in code points, a ``kind``, a ``probability`` and
        ``is_proven``. Validated spans are always listed, even if they overlap; others are dropped if already covered.

        Null text is treated as empty and has no spans. Rows are processed independently, so duplicate rows and null
        ids are preserved. Empty input returns no rows.
        """
        scored = F.transform(
            find_candidate_spans(text_or_empty()),
            lambda span: self._with_probability(span),
        )
        detected = F.filter(
            scored,
            lambda span: span["probability"]
            >= F.lit(list(self.thresholds))[span["kind"]],
        )
        detections_df = docs_df.select(
            "doc_id", "text", evaluate_once(_resolve_overlaps(detected)).alias("chosen")
        )

        def get_kind_name(span: Column) -> Column:
            return F.lit(list(KINDS))[span["kind"]]

        spans_to_redact = F.filter(
            "chosen", lambda span: span["start_byte"] < span["end_byte"]
        )
        output_spans = F.transform(
            "chosen",
            lambda span: span.withField("kind", get_kind_name(span)).dropFields(
                "start_byte", "end_byte", "features"
            ),
        )
        redacted = replace_spans(
            text_or_empty(),
            spans_to_redact,
            lambda span: F.format_string("[%S]", get_kind_name(span)),
        )
        return detections_df.select(
            "doc_id", output_spans.alias("spans"), redacted.alias("text")
        )

    def _with_probability(self, span: Column) -> Column:
        log_odds = (
            self.slope * predict_margin(self.trees, span["features"]) + self.intercept
        )
        return span.withField(
            "probability",
            F.when(span["is_proven"], 1.0).otherwise(1 / (1 + F.exp(-log_odds))),
        )


def fit_pii_detector(
    labelled_df: DataFrame, recall_weight: float = 2.0, max_candidates: int = 100_000
) -> PiiDetector:
    """Train on ``text`` and ground-truth ``spans`` (kind, start, end), e.g. ``pii_examples.generate_seed_examples``.

    Uses at most ``max_candidates`` of the candidates not validated by format. Two thirds of the texts train the
    trees. The rest are held out to calibrate the probabilities (Platt, 1999) and select the threshold with the best
    F-beta score for each kind, where beta is ``recall_weight``. Null ``spans`` are treated as empty.
    """
    span = F.col("span")
    is_positive = F.exists(
        F.coalesce("spans", F.array()),
        lambda true_span: (true_span["kind"] == F.lit(list(KINDS))[span["kind"]])
        & (true_span["start"] == span["start"])
        & (true_span["end"] == span["end"]),
    )
    grouped_examples = (
        labelled_df.select(
            "spans",
            F.xxhash64("text").alias("draw"),
            F.explode(find_candidate_spans(text_or_empty())).alias("span"),
        )
        .filter(~span["is_proven"])
        .select(
            "draw",
            "span.start",
            "span.kind",
            "span.features",
            is_positive.alias("is_true"),
        )
        .orderBy("draw", "start", "features")
        .limit(max_candidates)
        .groupBy((F.pmod("draw", F.lit(3)) == 0).alias("held_out"), "kind", "features")
        .agg(F.count_if("is_true"), F.count("*"))
        .collect()
    )
    if len({row.held_out for row in grouped_examples}) < 2:
        raise ValueError(
            "The labelled texts hold too few candidates to train on some and calibrate on others"
        )
    held_out, kinds, features, positives, totals = map(
        np.array, zip(*sorted(grouped_examples))
    )
    trees = fit_trees(features[~held_out], positives[~held_out], totals[~held_out])

    margins = np.column_stack(
        [sum(tree.margins(features) for tree in trees), np.ones(len(features))]
    )
    platt_params = fit_logistic(
        margins[held_out],
        positives[held_out],
        totals[held_out],
        prior=np.array([1.0, 0.0]),
    )
    probs = sigmoid(margins @ platt_params)
    kind_masks = (held_out & (kinds == kind) for kind in range(len(KINDS)))
    thresholds = [
        _select_best_threshold(
            probs[mask], positives[mask], totals[mask], recall_weight
        )
        for mask in kind_masks
    ]
    return PiiDetector(trees, *platt_params.tolist(), thresholds)


def _select_best_threshold(
    probs: np.ndarray, positives: np.ndarray, totals: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the best F-beta score, searching in steps of 0.01. Ties use the middle value."""
    thresholds = np.arange(1, 100) / 100
    predictions = probs >= thresholds[:, None]
    scores = (
        predictions
        @ positives
        / np.maximum(recall_weight**2 * positives.sum() + predictions @ totals, 1)
    )
    best_thresholds = thresholds[scores == scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _resolve_overlaps(spans: Column) -> Column:
    """Sort spans, advance ``start_byte`` past earlier spans, and drop fully covered spans unless ``is_proven``."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            -span["end"],
            ~span["is_proven"],
            -span["probability"],
            span.alias("span"),
        )

    def trim_overlaps(ordered: Column, max_ends: Column) -> Column:
        return F.transform(
            ordered,
            lambda span, i: span.withField(
                "start_byte", F.greatest(span["start_byte"], F.get(max_ends, i - 1))
            ),
        )

    trimmed = let(
        F.sort_array(F.transform(spans, with_sort_key))["span"],
        lambda ordered: let(
            prefix_scan(ordered["end_byte"], F.greatest),
            lambda max_ends: trim_overlaps(ordered, max_ends),
        ),
    )
    return F.filter(
        trimmed,
        lambda span: span["is_proven"] | (span["start_byte"] < span["end_byte"]),
    )
