"""Tests for derived WARC records, checked with an independent parser. All pages and corrupt records are synthetic."""

import gzip
import json
from base64 import b32encode
from email.parser import BytesHeaderParser
from hashlib import sha1
from uuid import UUID

import pytest
from pyspark.errors import PySparkException

from shoal.llm.page_text import Page, parse_page
from shoal.llm.warc import read_warc
from shoal.llm.warc_derivatives import build_derivative_files, derive_records
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import table, to_sorted_tuples

MARKUP = (
    '<title>Fish &amp; chips</title><script>x="</p>"</script><!-- <p>no --><p>Caf\xe9 <b>au</b>\n lait<br>1 < 2'
    "<p><a class=a href='/next?a=1&amp;b=2'>more</a>"
)
EXPECTED_TEXT = "Café au lait\n1 < 2\nmore"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;\r\n charset=utf-8\r\nSet-Cookie: a\r\nSet-Cookie: \xe9\r\n"


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def make_warc_record(
    name: str,
    payload: bytes = MARKUP.encode(),
    http_headers: bytes = HTTP_HEADERS,
    **overrides: str,
) -> bytes:
    block = http_headers + b"\r\n" + payload
    fields = {
        "Type": "response",
        "Record-ID": f"<urn:test:{name}>",
        "Date": "2024-05-06T07:08:09Z",
        "Target-URI": f"http://example.org/{name}",
        "Block-Digest": digest(block),
        "Payload-Digest": digest(payload),
    }
    header = "".join(
        f"WARC-{key}: {value}\r\n" for key, value in (fields | overrides).items()
    )
    return f"WARC/1.0\r\n{header}content-length: {len(block)}\r\n\r\n".encode() + block


def parse_warc_record(data: bytes) -> tuple[dict, bytes]:
    header, block = data.removeprefix(b"WARC/1.1\r\n").split(b"\r\n\r\n", 1)
    fields = dict(BytesHeaderParser().parsebytes(header))
    assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
        len(block),
        digest(block),
    )
    return fields, block


def run_derive_records(spark, records):
    return derive_records(
        with_conflicting_columns(
            table(
                spark, "record binary, status string", [(data, "x") for data in records]
            )
        )
    )


@pytest.mark.parametrize(
    ("payload", "content_type", "codings"),
    [
        (MARKUP.encode("latin-1"), "text/html; charset=ISO-8859-1", ""),
        (b"<meta charset='latin-1'>" + MARKUP.encode("latin-1"), None, "identity"),
        (MARKUP.encode("utf-16"), "text/html; charset=nonsense", ""),
        (
            b"".join(b"1;x\r\n%c\r\n" % byte for byte in gzip.compress(MARKUP.encode()))
            + b"0\r\n",
            None,
            "GZIP,chunked",
        ),
    ],
    ids=["header", "markup", "byte order mark", "coded"],
)
def test_payloads_are_decoded(payload, content_type, codings):
    assert parse_page(payload, content_type, codings) == Page(
        "Fish & chips", EXPECTED_TEXT, ["/next?a=1&b=2"]
    )


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<p "', "<!--", "<script>", "<title", "<a href="]
)
def test_malformed_markup_parses_in_linear_time(unit):
    assert parse_page(b"start " + unit.encode() * 200_000, None, "").text.startswith(
        "start"
    )


def test_derived_records_reference_response_and_preserve_headers_and_digests(
    spark, capsys
):
    derived = run_derive_records(spark, [make_warc_record("a")])
    assert "Exchange" not in get_physical_plan(derived, capsys)
    [row] = derived.collect()
    (metadata, envelope), (conversion, text) = parse_warc_record(
        row.metadata_record
    ), parse_warc_record(row.conversion_record)
    assert (metadata["WARC-Type"], conversion["WARC-Type"], text.decode()) == (
        "metadata",
        "conversion",
        EXPECTED_TEXT,
    )
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    for fields in (metadata, conversion):
        assert UUID(fields["WARC-Record-ID"].strip("<>")).version == 5
        assert (fields["WARC-Refers-To"], fields["WARC-Target-URI"]) == (
            "<urn:test:a>",
            "http://example.org/a",
        )
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert fields["WARC-Refers-To-Payload-Digest"] == digest(MARKUP.encode())

    envelope = json.loads(envelope)
    source_headers = (
        make_warc_record("a").split(b"\r\n\r\n")[0].decode().split("\r\n")[1:]
    )
    assert [
        f"{field['name']}: {field['value']}" for field in envelope["WARC-Headers"]
    ] == source_headers
    assert [field["value"] for field in envelope["HTTP-Response"]["Headers"]] == [
        "text/html; charset=utf-8",
        "a",
        "é",
    ]
    assert envelope["Page"] == {"Title": "Fish & chips", "Links": ["/next?a=1&b=2"]}
    assert envelope["Conversion"]["Block-Digest"] == digest(text)


def test_edge_case_records_have_expected_status(spark):
    long_payload = b"<p>" + b"word " * 1_000_000 + b"end"
    cases = [
        (make_warc_record("empty", b""), "ok", b""),
        (make_warc_record("long", long_payload), "ok", long_payload[3:]),
        (
            make_warc_record(
                "plain",
                b"<b>\r\n\r\n",
                b"HTTP/1.0 200 OK\r\ncontent-type: Text/Plain\r\n",
            ),
            "ok",
            b"<b>\r\n\r\n",
        ),
        (
            make_warc_record("wrong", **{"Payload-Digest": digest(b"other")}),
            "digest_mismatch",
            EXPECTED_TEXT.encode(),
        ),
        (
            make_warc_record(
                "image", b"\xff\xd8", b"HTTP/1.1 200 OK\r\nContent-Type: image/jpeg\r\n"
            ),
            "not_text",
            None,
        ),
        (
            make_warc_record(
                "garbled", b"no gzip", HTTP_HEADERS + b"Content-Encoding: gzip\r\n"
            ),
            "unreadable",
            None,
        ),
        (make_warc_record("request", Type="request"), "not_response", None),
        *(
            (corrupt, "malformed", None)
            for corrupt in (make_warc_record("cut")[:-5], b"\xff\xfe", b"", None)
        ),
    ]
    rows = run_derive_records(spark, [data for data, _, _ in cases] * 2).collect()
    assert rows[: len(cases)] == rows[len(cases) :]
    for row, (_, status, text) in zip(rows, cases):
        assert (
            row.status,
            row.conversion_record and parse_warc_record(row.conversion_record)[1],
        ) == (status, text)
        assert (row.metadata_record is None) == (
            status in ("not_response", "malformed")
        )
    assert run_derive_records(spark, []).isEmpty()


def test_builds_wat_and_wet_files_from_warc_responses(spark, tmp_path):
    nested = make_warc_record(
        "nested", b"\r\n\r\n" + make_warc_record("inner") + b"\r\n\r\n"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(
        make_warc_record("a")
        + b"\r\n\r\n"
        + make_warc_record("r", Type="request")
        + b"\r\n\r\n"
    )
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(
            gzip.compress(r + b"\r\n\r\n") for r in (make_warc_record("b"), nested)
        )
    )

    counts = build_derivative_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert to_sorted_tuples(counts) == [("not_response", 1), ("ok", 3)]
    expected = run_derive_records(
        spark, [make_warc_record("a"), make_warc_record("b"), nested]
    )
    for subdir, column in (("wat", "metadata_record"), ("wet", "conversion_record")):
        assert to_sorted_tuples(
            read_warc(spark, str(tmp_path / "out" / subdir))
        ) == to_sorted_tuples(expected.select(column))


def test_read_warc_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record("a")[:-1])
    with pytest.raises(PySparkException, match="cut or garbled"):
        read_warc(spark, str(tmp_path)).collect()
