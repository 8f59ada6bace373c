"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def in_sample(fraction: Column | float, seed: int) -> Column:
    """Check whether a document is sampled at the given fraction. Depends only on ``doc_id`` and the seed."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53 < fraction
    )


def wrap_rows_in_struct(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct so ``extra_cols`` can be added without name collisions."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row for ``body``. Inside a lambda, Spark would evaluate it for every element."""
    return F.transform(F.array(value), body)[0]


def replace_spans(
    text: Column, spans: Column, replace_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replace_fn(span)``. Expects sorted, disjoint ``start_byte``/``end_byte`` structs."""

    def splice(text_bytes: Column, byte_spans: Column) -> Column:
        def get_text_before_span(index: Column) -> Column:
            start = F.coalesce(F.get(byte_spans, index - 1)["end_byte"], F.lit(0))
            end = F.coalesce(
                F.get(byte_spans, index)["start_byte"], F.length(text_bytes)
            )
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        parts = F.transform(
            byte_spans,
            lambda span, index: F.concat(get_text_before_span(index), replace_fn(span)),
        )
        return F.concat(
            F.array_join(parts, ""), get_text_before_span(F.size(byte_spans))
        )

    spliced = let(
        text.cast("binary"),
        lambda text_bytes: let(
            spans, lambda byte_spans: splice(text_bytes, byte_spans)
        ),
    )
    return F.when(F.size(spans) > 0, spliced).otherwise(text)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative numbers in log2(n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - offset), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial)))), initial, scan_step
        )

    return let(values, scan)
