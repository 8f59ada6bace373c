"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Spark SQL parses records, validates and computes digests, and builds the linked records; Python only parses the
payload. Each response is processed independently, so no shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.page_text import HTML_TYPES, parse_page
from shoal.llm.warc import (
    build_record,
    get_field_value,
    head_length,
    parse_header_fields,
    read_warc,
    make_record_id,
    sha1_digest,
    write_warc,
)
from shoal.storage.files import check_paths
from shoal.storage.scratch import materialize

_PAGE_TYPE = pa.struct(
    {"title": pa.string(), "text": pa.string(), "links": pa.list_(pa.string())}
)


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata_record`` and a ``conversion_record`` from each WARC ``record``, linked to it by ID.

    The metadata is JSON containing the source's WARC and HTTP headers, its digests, the page title and links, and
    the ID and digest of the conversion record, whose block is the full visible text. Returns one row per input row,
    including ``refers_to``, ``target_uri``, ``payload_digest``, ``metadata_id``, ``conversion_id`` and ``status``:

    - 'ok', or 'digest_mismatch' if a declared SHA-1 digest is wrong: both records are produced.
    - 'not_text' or 'unreadable' (unknown or corrupt encoding): only the metadata record is produced.
    - 'not_response' or 'malformed' (null, truncated or missing an ID): neither record is produced.

    An empty payload produces empty text. IDs depend only on the source's ID and content, so duplicate rows produce
    identical records. Other columns are ignored, and empty input returns no rows.
    """
    parsed = _parse_pages(_parse_records(records))
    has_metadata = ~F.col("status").isin("malformed", "not_response")
    text = F.col("page.text").cast("binary")
    source_key = F.concat("refers_to", "block_digest")
    with_ids = parsed.withColumns(
        {
            "metadata_id": F.when(
                has_metadata, make_record_id(F.concat(F.lit("metadata"), source_key))
            ),
            "conversion_id": F.when(
                text.isNotNull(),
                make_record_id(F.concat(F.lit("conversion"), source_key)),
            ),
            "text_digest": sha1_digest(text),
        }
    ).withColumn("envelope", F.when(has_metadata, _build_envelope().cast("binary")))

    metadata_fields = _build_header_fields(
        "metadata", "application/json", sha1_digest(F.col("envelope"))
    )
    metadata_fields["WARC-Concurrent-To"] = F.col("conversion_id")
    conversion_fields = _build_header_fields(
        "conversion", "text/plain; charset=utf-8", F.col("text_digest")
    )
    return with_ids.select(
        "status",
        "refers_to",
        "target_uri",
        "payload_digest",
        "metadata_id",
        "conversion_id",
        build_record(metadata_fields, F.col("envelope")).alias("metadata_record"),
        build_record(conversion_fields, text).alias("conversion_record"),
    )


def build_derivative_files(
    spark: SparkSession, warc_path: str, output_path: str
) -> DataFrame:
    """Convert WARC files to ``wat`` and ``wet`` directories under ``output_path`` and return counts by ``status``."""
    check_paths(spark, [warc_path], [output_path])
    derived = materialize(derive_records(read_warc(spark, warc_path)), "derivatives")
    write_warc(derived.select("metadata_record"), f"{output_path}/wat")
    write_warc(derived.select("conversion_record"), f"{output_path}/wet")
    return derived.groupBy("status").count()


def _parse_records(records: DataFrame) -> DataFrame:
    """Extract the ``warc`` and ``http`` headers and the ``payload``, and compute digests of the actual content."""
    record, block, warc_header_len, http_header_len = map(
        F.col, ("record", "block", "warc_head", "http_head")
    )
    block_len = get_field_value("warc", "Content-Length").try_cast("int")
    is_complete = F.startswith(record, F.lit(b"WARC/")) & block_len.between(
        0, F.length(record) - warc_header_len
    )
    return (
        records.select(record.cast("binary"))
        .withColumn("warc_head", head_length(record))
        .withColumn(
            "warc", parse_header_fields(F.substring(record, 1, warc_header_len))
        )
        .select(
            "warc",
            F.when(
                is_complete, F.substring(record, warc_header_len + 1, block_len)
            ).alias("block"),
        )
        .withColumn(
            "http_head",
            F.when(F.startswith(block, F.lit(b"HTTP/")), head_length(block)).otherwise(
                0
            ),
        )
        .withColumns(
            {
                "head": F.substring(block, 1, http_header_len),
                "payload": F.substr(block, http_header_len + 1),
            }
        )
        .select(
            "warc",
            get_field_value("warc", "WARC-Record-ID").alias("refers_to"),
            get_field_value("warc", "WARC-Target-URI").alias("target_uri"),
            F.regexp_substr(F.decode("head", "ISO-8859-1"), F.lit(r"\A[^\r\n]+")).alias(
                "status_line"
            ),
            parse_header_fields(F.col("head")).alias("http"),
            "payload",
            sha1_digest(block).alias("block_digest"),
            sha1_digest(F.col("payload")).alias("payload_digest"),
        )
    )


def _parse_pages(parsed_records: DataFrame) -> DataFrame:
    """Add a ``status`` to every record and a parsed ``page`` to the readable ones."""

    @F.arrow_udf("struct<title: string, text: string, links: array<string>>")
    def parse_payloads(
        payloads: pa.Array, content_types: pa.Array, encodings: pa.Array
    ) -> pa.Array:
        rows = zip(payloads, content_types.to_pylist(), encodings.to_pylist())
        return pa.array(
            [
                parse_page(data.as_py(), *rest) if data.is_valid else None
                for data, *rest in rows
            ],
            _PAGE_TYPE,
        )

    def has_digest_mismatch(field_name: str, digest_col: str) -> Column:
        declared = get_field_value("warc", field_name)
        return declared.rlike(r"(?i)\Asha1:[a-z2-7]{32}\z") & (
            F.upper(declared) != F.upper(digest_col)
        )

    content_type = get_field_value("http", "Content-Type")
    media_type = F.lower(F.trim(F.substring_index(content_type, ";", 1)))
    encodings = F.concat_ws(
        ",",
        get_field_value("http", "Content-Encoding"),
        get_field_value("http", "Transfer-Encoding"),
    )
    skip_reason = (
        F.when(F.col("payload").isNull() | F.col("refers_to").isNull(), "malformed")
        .when(
            ~F.lower(get_field_value("warc", "WARC-Type")).eqNullSafe("response"),
            "not_response",
        )
        .when(
            F.col("status_line").isNull() | ~media_type.isin(*HTML_TYPES, "text/plain"),
            "not_text",
        )
    )
    parse_status = (
        F.when(F.col("page.text").isNull(), "unreadable")
        .when(
            has_digest_mismatch("WARC-Block-Digest", "block_digest"), "digest_mismatch"
        )
        .when(
            has_digest_mismatch("WARC-Payload-Digest", "payload_digest"),
            "digest_mismatch",
        )
        .otherwise("ok")
    )
    page = parse_payloads(
        F.when(F.col("status").isNull(), F.col("payload")), content_type, encodings
    )
    pages = parsed_records.withColumn("status", skip_reason).withColumn("page", page)
    return pages.withColumn("status", F.coalesce("status", parse_status))


def _build_envelope() -> Column:
    def build_struct(name: str, fields: dict[str, str]) -> Column:
        return F.struct(
            *(F.col(column).alias(key) for key, column in fields.items())
        ).alias(name)

    return F.to_json(
        F.struct(
            F.col("warc").alias("WARC-Headers"),
            build_struct(
                "Computed-Digests",
                {"Block": "block_digest", "Payload": "payload_digest"},
            ),
            build_struct(
                "HTTP-Response", {"Status-Line": "status_line", "Headers": "http"}
            ),
            build_struct("Page", {"Title": "page.title", "Links": "page.links"}),
            build_struct(
                "Conversion",
                {
                    "Status": "status",
                    "Record-ID": "conversion_id",
                    "Block-Digest": "text_digest",
                },
            ),
        )
    )


def _build_header_fields(
    record_type: str, content_type: str, block_digest: Column
) -> dict[str, Column]:
    """Build a derived record's header, using the source's declared digests and falling back to computed ones."""
    return {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": F.col(f"{record_type}_id"),
        "WARC-Date": get_field_value("warc", "WARC-Date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Refers-To-Block-Digest": F.coalesce(
            get_field_value("warc", "WARC-Block-Digest"), "block_digest"
        ),
        "WARC-Refers-To-Payload-Digest": F.coalesce(
            get_field_value("warc", "WARC-Payload-Digest"), "payload_digest"
        ),
        "WARC-Block-Digest": block_digest,
        "Content-Type": F.lit(content_type),
    }
