"""Remove duplicate passages within and across documents.

Texts are split into content-defined chunks, and every chunk after the first with a given digest is a duplicate.
Chunks are short so that few bytes are missed at passage boundaries; only a long run of duplicates counts as a
passage. Digests are shuffled once, and texts are shuffled once to remove the spans.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.llm.batches import rebatch_by_text_size
from shoal.llm.chunking import Chunker
from shoal.llm.columns import replace_spans
from shoal.operators.joins import null_safe_join

MIN_PASSAGE_BYTES = 100

# ``version`` is a checksum of the text that distinguishes rows with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_CHUNK_SCHEMA = "doc_id bigint, version int, start_byte int, end_byte int, digest binary, seen_nearby boolean"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove runs of duplicate chunks spanning at least ``min_bytes``, keeping the first occurrence by id and offset.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the ``removed`` spans as byte offsets into the
    original UTF-8 text, and ``removed_bytes``.

    Null and empty texts are unchanged; long texts are chunked in full. Rows with the same id and text are treated as
    one document and get the same result. Null ids sort first. Empty input returns no rows.
    """
    keyed_df = docs.select(
        F.col("doc_id").cast("bigint"), F.hash("text").alias("version"), "text"
    )
    sorted_chunks = F.sort_array(
        F.collect_set(F.struct("start_byte", "end_byte"))
    ).alias("chunks")
    duplicates_df = (
        _find_duplicate_chunks(_chunk_documents(keyed_df, chunker))
        .groupBy(_DOCUMENT_KEY)
        .agg(sorted_chunks)
    )
    passages_df = duplicates_df.select(
        *_DOCUMENT_KEY, _runs(F.col("chunks"), min_bytes).alias("removed")
    )

    removed_spans = F.coalesce("removed", F.array())
    return null_safe_join(keyed_df, passages_df, _DOCUMENT_KEY, "left").select(
        "doc_id",
        replace_spans(F.col("text"), removed_spans, lambda span: F.lit("")).alias(
            "text"
        ),
        removed_spans.alias("removed"),
        F.aggregate(
            removed_spans, F.lit(0), lambda total, span: total + _span_length(span)
        )
        .cast("bigint")
        .alias("removed_bytes"),
    )


def _chunk_documents(docs: DataFrame, chunker: Chunker) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 1 << 23):
            yield _chunk_batch(batch, chunker)

    texts_df = docs.filter("text <> ''").withColumn(
        "text", F.col("text").cast("binary")
    )
    # Sorting also makes task retries deterministic: they get the same batches and the same ``seen_nearby`` flags.
    return texts_df.sortWithinPartitions(*_DOCUMENT_KEY).mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )


def _chunk_batch(batch: pa.RecordBatch, chunker: Chunker) -> pa.RecordBatch:
    """Chunk the distinct documents in a sorted batch. ``seen_nearby`` flags duplicates of its earlier chunks."""
    row_index_by_key = {
        key: row_index
        for row_index, key in enumerate(
            zip(*batch.select(_DOCUMENT_KEY).to_pydict().values())
        )
    }
    bounds, digests = [], []
    for row_index in row_index_by_key.values():
        text = batch["text"][row_index].as_py()
        bounds.append(chunker.bounds(text).astype(np.int32))
        offsets = bounds[-1].tolist()
        digests += [
            xxhash.xxh3_128_digest(text[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]

    digests = pa.array(digests, pa.binary())
    # Dictionary codes are assigned in order of appearance, so only a first occurrence increases the running maximum.
    running_max_code = np.maximum.accumulate(
        digests.dictionary_encode().indices.to_numpy()
    )
    row_indices = np.repeat(
        list(row_index_by_key.values()), [len(offsets) - 1 for offsets in bounds]
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in _DOCUMENT_KEY},
            "start_byte": np.concatenate([offsets[:-1] for offsets in bounds]),
            "end_byte": np.concatenate([offsets[1:] for offsets in bounds]),
            "digest": digests,
            "seen_nearby": np.diff(running_max_code, prepend=-1) == 0,
        }
    )


def _find_duplicate_chunks(chunks_df: DataFrame) -> DataFrame:
    """Return all chunks except the first occurrence of each digest.

    Known duplicates are salted to avoid skew, so even a hot digest's unsalted partition gets only one row per batch.
    """
    salt = F.when(
        F.col("seen_nearby"),
        F.pmod(F.hash(*_DOCUMENT_KEY, "start_byte"), F.lit(1 << 16)),
    )
    rank = F.rank().over(
        Window.partitionBy("digest", "scatter").orderBy(*_DOCUMENT_KEY, "start_byte")
    )
    ranked_df = (
        chunks_df.withColumn("scatter", salt)
        .drop("seen_nearby")
        .withColumn("rank", rank)
    )
    return ranked_df.filter("rank > 1 OR scatter IS NOT NULL")


def _runs(chunks: Column, min_bytes: int) -> Column:
    """Merge adjacent sorted chunks into runs and keep those of at least ``min_bytes``."""

    def find_boundaries(field: str, neighbour_field: str, step: int) -> Column:
        return F.filter(
            chunks,
            lambda chunk, i: ~chunk[field].eqNullSafe(
                F.get(chunks, i + step)[neighbour_field]
            ),
        )[field]

    starts = find_boundaries("start_byte", "end_byte", -1)
    ends = find_boundaries("end_byte", "start_byte", 1)
    runs = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start_byte"), end.alias("end_byte")),
    )
    return F.filter(runs, lambda run: _span_length(run) >= min_bytes)


def _span_length(span: Column) -> Column:
    return span["end_byte"] - span["start_byte"]
