"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and a sequence of that class is
closed once it has k pieces. This needs no search or coordination: each task packs its own partition as it
tokenizes, keeping one open sequence per class, and neither text nor tokens are ever shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoal.llm.batches import release_memory, rebatch_by_text_size
from shoal.llm.columns import text_or_empty
from shoal.llm.tokens import (
    BYTES_PER_ID,
    TextEncoder,
    serialize_token_ids,
    read_tokenizer,
)

CAPACITY = 2048
SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens int, token_ids binary, "
    "pieces array<struct<doc_id:bigint, copy:int, doc_tokens:bigint, start:bigint, length:bigint, offset:bigint>>"
)
# Copies of a document are spread over this many open sequences per size class before two can share a sequence.
_COPY_LANES = 4
_SEQUENCES_PER_BATCH = 128
_TEXT_BYTES_PER_BATCH = 1 << 22


class Piece(NamedTuple):
    """A slice of ``length`` tokens, beginning at ``start``, from one copy of a document."""

    doc_id: int | None
    copy: int
    doc_tokens: int
    start: int
    length: int
    ids: bytes


def pack_sequences(
    docs_df: DataFrame,
    eos_id: int,
    capacity: int = CAPACITY,
    slack: float = 0.03,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, the unpadded ``token_ids`` (little-endian uint32) and
    ``pieces``, which maps each document slice to its ``offset`` in the sequence. Every token belongs to exactly one
    piece. A document is split if it would otherwise leave padding of more than ``slack`` times its length; a slack
    of 1 splits only documents longer than a sequence.

    Null or empty text produces only the EOS token. Rows with duplicate or null ids are all packed; ``copy`` numbers
    them within their partition. Empty input returns no sequences. Sequence ids are unique but not consecutive. They
    depend on the input partitioning but not on row order, so task retries produce the same sequences.
    """
    if capacity < 1:
        raise ValueError(f"A sequence holds at least one token, not {capacity}")
    tokenizer_config = read_tokenizer(tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH)
        if (first := next(slices, None)) is None:
            return
        pieces = _pieces(
            chain([first], slices),
            TextEncoder(tokenizer_config),
            serialize_token_ids([eos_id]),
            capacity,
            slack,
        )
        indexed_bins = enumerate(
            pack_bins(pieces, capacity), first["partition"][0].as_py() << 32
        )
        for sequences in batched(indexed_bins, _SEQUENCES_PER_BATCH):
            yield pa.record_batch(
                list(zip(*(_build_sequence_row(*sequence) for sequence in sequences))),
                schema=schema,
            )
        release_memory()

    sorted_df = docs_df.select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    ).sortWithinPartitions("doc_id", "text")
    return sorted_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    piece_tokens = F.substring(
        "token_ids", F.col("offset") * BYTES_PER_ID + 1, F.col("length") * BYTES_PER_ID
    )
    return sequences_df.select(
        "sequence_id", F.inline("pieces"), "token_ids"
    ).withColumn("token_ids", piece_tokens)


def compute_piece_lengths(n_tokens: int, capacity: int, slack: float) -> Iterator[int]:
    """Yield a document's piece lengths, splitting off the largest exact fit until the rest fits within ``slack``."""
    max_padding = slack * min(n_tokens, capacity)
    while n_tokens:
        k = capacity // n_tokens
        length = (
            n_tokens
            if k and capacity // k - n_tokens <= max_padding
            else capacity // (k + 1)
        )
        yield length
        n_tokens -= length


def pack_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield each bin of size class k once it has k pieces, then repack the open bins with first-fit decreasing."""
    open_bins = defaultdict(list)
    for piece in pieces:
        k = capacity // piece.length
        bin_key = k, piece.copy % _COPY_LANES
        open_bins[bin_key].append(piece)
        if len(open_bins[bin_key]) == k:
            yield open_bins.pop(bin_key)

    merged_bins, free_space = [], []
    for piece in sorted(chain(*open_bins.values()), key=lambda piece: -piece.length):
        bin_index = next(
            (i for i, free in enumerate(free_space) if free >= piece.length),
            len(free_space),
        )
        if bin_index == len(free_space):
            merged_bins.append([])
            free_space.append(capacity)
        merged_bins[bin_index].append(piece)
        free_space[bin_index] -= piece.length
    yield from merged_bins


def _pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    eos_bytes: bytes,
    capacity: int,
    slack: float,
) -> Iterator[Piece]:
    encoded = (
        zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist()))
        for batch in batches
    )
    for doc_id, copies in groupby(chain.from_iterable(encoded), itemgetter(0)):
        for copy_index, (_, text_ids) in enumerate(copies):
            token_ids = text_ids + eos_bytes
            n_tokens = len(token_ids) // BYTES_PER_ID
            start = 0
            for length in compute_piece_lengths(n_tokens, capacity, slack):
                piece_tokens = token_ids[
                    start * BYTES_PER_ID : (start + length) * BYTES_PER_ID
                ]
                yield Piece(doc_id, copy_index, n_tokens, start, length, piece_tokens)
                start += length


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> tuple:
    *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    layout = [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)]
    return sequence_id, n_tokens, b"".join(piece.ids for piece in pieces), layout
