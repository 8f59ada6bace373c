"""Language identification with a byte-level convolutional neural network (CNN).

Each text is split into overlapping, fixed-length windows. Tasks classify the windows of many texts in one batch,
then aggregate the predictions per text, weighting each window by its letter count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.llm.batches import split_ranges_by_bytes, rebatch_by_text_size
from shoal.llm.byte_cnn import PADDING, CnnConfig, ByteCnn, softmax, train
from shoal.llm.columns import in_sample
from shoal.operators.joins import lookup_join
from shoal.storage.scratch import materialize_with_count

UNDETERMINED = "und"
MIN_SCORE = 0.5
WINDOWS_PER_TRAINING_TEXT = 6
# Smoothing term added to window probabilities so that a foreign quotation cannot rule out the main language.
_PROBABILITY_EPSILON = 1e-3
_PREDICTION_SCHEMA = "struct<lang: string, score: double>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its class labels. Created by ``fit_language_model``."""

    languages: Sequence[str]
    network: ByteCnn | None
    shape: CnnConfig

    def identify(self, text: Column) -> Column:
        """Predict the language of the full text as a struct of ``lang`` and a ``score`` from 0 to 1.

        Ties are broken by language name. Returns ``und`` with score 0 if the text is null or has no letters, or if
        the model has no trained languages.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if self.network is None:
            return undetermined

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def classify(texts: pa.Array) -> pa.Array:
            scores = np.vstack(
                [
                    self._language_shares(texts[rows])
                    for rows in split_ranges_by_bytes(texts, 1 << 21)
                ]
            )
            predictions = pa.array(self.languages).take(scores.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, pa.array(scores.max(axis=1))], ["lang", "score"]
            )

        return F.when(_has_letter(text), classify(text)).otherwise(undetermined)

    def _language_shares(self, texts: pa.Array) -> np.ndarray:
        """Return the normalized, weighted geometric mean of the window probabilities for each text."""
        windows, offsets = extract_windows(texts, self.shape)
        weights = _count_letter_bytes(windows)[:, None] + 1e-6
        weighted_log_probs = (
            np.log(self.network.probabilities(windows) + _PROBABILITY_EPSILON) * weights
        )
        return softmax(
            np.add.reduceat(weighted_log_probs, offsets)
            / np.add.reduceat(weights, offsets)
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_documents: int = 10_000,
    shape: CnnConfig = CnnConfig(),
    seed: int = 42,
) -> LanguageModel:
    """Train on documents labelled with ``lang``, skipping those with a null label, null text or no letters.

    Spark samples about ``max_documents`` documents, balanced across languages, and extracts up to six evenly spaced
    windows from each. The training set is capped at six times ``max_documents`` windows, regardless of corpus size.
    """
    valid_df = labelled_df.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull()
    )
    counts_df, n_languages = materialize_with_count(
        valid_df.groupBy("lang").count(), "languages"
    )
    fraction = max_documents / max(n_languages, 1) / F.col("count")
    sample_df = lookup_join(valid_df, counts_df, n_languages, ["lang"]).filter(
        in_sample(fraction, seed) & _has_letter(F.col("text"))
    )

    def sample_training_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            windows, offsets = extract_windows(batch["text"], shape)
            quantiles = (
                np.arange(WINDOWS_PER_TRAINING_TEXT) + 0.5
            ) / WINDOWS_PER_TRAINING_TEXT
            indices = np.unique(
                offsets[:, None]
                + (np.diff(offsets, append=len(windows))[:, None] * quantiles).astype(
                    int
                )
            )
            languages = batch["lang"].take(
                np.searchsorted(offsets, indices, side="right") - 1
            )
            yield pa.record_batch(
                {"lang": languages, "window": list(map(bytes, windows[indices]))}
            )

    examples = (
        sample_df.mapInArrow(sample_training_windows, "lang string, window binary")
        .orderBy(F.xxhash64("window", "lang"))
        .limit(max_documents * WINDOWS_PER_TRAINING_TEXT)
        .toArrow()
    )
    if not examples.num_rows:
        return LanguageModel([], None, shape)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    windows = np.frombuffer(b"".join(examples["window"].to_pylist()), np.uint8).reshape(
        -1, shape.window
    )
    return LanguageModel(
        languages.tolist(), train(windows, labels, len(languages), shape, seed), shape
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: all trained languages) with at least ``min_score``."""
    prediction = model.identify(F.col("text"))
    allowed_languages = list(model.languages if languages is None else languages)
    return docs_df.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def extract_windows(texts: pa.Array, shape: CnnConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased byte windows of all texts and the row index of each text's first window.

    Windows overlap just enough for the widest filter to cover every position. An empty text produces a single
    window of padding.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    overlap = max(shape.widths) - 1
    stride = shape.window - overlap
    counts = np.maximum(-(-(lengths - overlap) // stride), 1)
    window_offsets = np.cumsum(counts) - counts
    text_indices = np.repeat(np.arange(len(counts)), counts)

    padding = bytes([PADDING]) * shape.window
    buffer = np.frombuffer(padding.join([*encoded, b""]).lower(), np.uint8)
    text_offsets = np.cumsum(lengths + shape.window) - lengths - shape.window
    starts = (
        text_offsets[text_indices]
        + (np.arange(len(text_indices)) - window_offsets[text_indices]) * stride
    )
    return sliding_window_view(buffer, shape.window)[starts], window_offsets


def _count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count the lowercase ASCII letters and non-ASCII bytes in each window, excluding padding."""
    return (
        ((windows >= ord("a")) & (windows <= ord("z")))
        | ((windows >= 0x80) & (windows != PADDING))
    ).sum(axis=1)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
