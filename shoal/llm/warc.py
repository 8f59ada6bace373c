"""Parse, build, read and write WARC records (ISO 28500) stored as binary columns.

A ``record`` consists of a header, a blank line and a content block. It excludes the two trailing CRLFs that separate
records in a file.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
BLANK_LINE = 2 * CRLF

_CONTENT_LENGTH = re.compile(
    rb"^content-length:\s*([0-9]+)", re.IGNORECASE | re.MULTILINE
)
_RECORDS_PER_BATCH = 200
_SPARK_BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def head_length(message: Column) -> Column:
    """Return the header length in bytes of a WARC record or HTTP message, including the first blank line.

    Returns the full message length if there is no blank line.
    """
    raw = message.cast("string")
    offsets = [
        F.octet_length(F.substring_index(raw, sep, 1)) + len(sep)
        for sep in (BLANK_LINE, "\n\n")
    ]
    return F.least(
        *(F.when(offset <= F.length(message), offset) for offset in offsets),
        F.length(message),
    )


def parse_header_fields(header: Column) -> Column:
    """Parse the fields after the first line into ``name`` and ``value`` structs.

    Continuation lines are unfolded. Field order and duplicates are preserved.
    """
    text = F.coalesce(
        F.try_validate_utf8(header.cast("string")), F.decode(header, "ISO-8859-1")
    )
    lines = F.regexp_extract_all(
        F.regexp_replace(text, r"\r?\n[ \t]+", " "), F.lit(r"\n([^:\r\n]++:[^\r\n]*+)")
    )

    def parse_field(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.substring_index(line, ":", 1).alias("name"), value.alias("value")
        )

    return F.transform(lines, parse_field)


def get_field_value(fields: Column | str, name: str) -> Column:
    """Return the value of the first field matching ``name`` (case-insensitive), or null if there is none."""
    return F.get(
        F.filter(fields, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def sha1_digest(data: Column) -> Column:
    """Compute the conventional WARC digest: ``sha1:`` followed by the Base32-encoded hash."""
    hex_chunks = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.concat(F.lit("sha1:"), F.translate(digits, _SPARK_BASE_32, _RFC_BASE_32))


def make_record_id(name: Column) -> Column:
    """Build a deterministic ID formatted as a name-based UUID, so task retries produce identical records."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(F.sha1(name), uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """A record of the fields that are not null, a Content-Length and the block; null if the block is."""
    lines = [
        F.concat(
            F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
        )
        for name, value in {**fields, "Content-Length": F.length(block)}.items()
    ]
    return F.concat(
        F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, F.lit(CRLF)).cast("binary"), block
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Each ``record`` in the WARC files at ``path``, plain or gzipped. A file that is cut or garbled fails the job.

    Only its length says where a record ends, so one task reads a whole file, which may have up to 2 GB as stored.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            for records in batched(
                _iter_records(content.as_buffer()), _RECORDS_PER_BATCH
            ):
                yield pa.record_batch({"record": records})

    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files.select("content").mapInArrow(split_records, "record binary")


def write_warc(records: DataFrame, path: str) -> None:
    """Write a single binary column to a directory of gzipped WARC files, one per partition. Nulls are skipped."""
    rows = records.toDF("record").dropna()
    rows.select(F.col("record").cast("string")).write.text(
        path, compression="gzip", lineSep=BLANK_LINE
    )


def _iter_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    header = b""
    for line in stream:
        if line.strip():
            header += line
        elif header:
            length_match = (
                _CONTENT_LENGTH.search(header) if header.startswith(b"WARC/") else None
            )
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                break
            yield header + line + block
            header = b""
    if header:
        raise ValueError(f"A WARC record is cut or garbled: {header[:300]!r}")
