"""Extract the title, visible text and links from an HTTP payload.

The regular expressions run in linear time, even on malformed markup.
"""

import codecs
import re
import zlib
from contextlib import suppress
from html import unescape
from typing import NamedTuple

# Payloads that decompress beyond this limit are treated as decompression bombs and reported as unreadable.
MAX_DECOMPRESSED_BYTES = 1 << 28
HTML_TYPES = ("text/html", "application/xhtml+xml")

_REST_OF_TAG = r"""(?:[^>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+(?:>|\Z)"""
_HIDDEN_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TITLE = re.compile(rf"<title\b{_REST_OF_TAG}([^<]*)", re.I)
_BLOCK_TAG = re.compile(
    r"</?(?:p|li|br|div|h[1-6]|[uod]l|d[dt]|t[rdh]|table|hr|pre|blockquote|article|section|nav|header|footer|aside|"
    rf"main|form|figure|figcaption|option|body)\b{_REST_OF_TAG}",
    re.I,
)
_ANY_TAG = re.compile(rf"<[/!?]?[a-zA-Z]{_REST_OF_TAG}")
_LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"<]*+)"|'([^'<]*+)'|([^\s<>"']++))""", re.I
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)


class Page(NamedTuple):
    """Parsed page content. ``text`` has one line per block-level element."""

    title: str | None
    text: str
    links: list[str]


def parse_page(payload: bytes, content_type: str | None, encodings: str) -> Page | None:
    """Parse an HTML or plain-text payload. Return None if its content or transfer encodings cannot be decoded."""
    try:
        for encoding in reversed(encodings.lower().replace(",", " ").split()):
            payload = _decode_http_encoding(encoding, payload)
    except (ValueError, zlib.error):
        return None
    text = _decode_text(payload, content_type or "")
    return (
        Page(None, text, [])
        if (content_type or "").lower().startswith("text/plain")
        else _parse_html(text)
    )


def _parse_html(markup: str) -> Page:
    markup, title = _HIDDEN_MARKUP.sub("", markup).replace("\n", " "), None
    if match := _TITLE.search(markup):
        markup, title = markup[: match.start()] + markup[match.end() :], " ".join(
            unescape(match[1]).split()
        )
    blocks = unescape(_ANY_TAG.sub("", _BLOCK_TAG.sub("\n", markup))).split("\n")
    lines = filter(None, (" ".join(block.split()) for block in blocks))
    return Page(
        title,
        "\n".join(lines),
        [unescape("".join(groups)) for groups in _LINK.findall(markup)],
    )


def _decode_http_encoding(encoding: str, payload: bytes) -> bytes:
    if encoding == "identity":
        return payload
    if encoding == "chunked":
        return _decode_chunked(payload)
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"Unknown coding {encoding}")
    decompressed = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(
        payload, MAX_DECOMPRESSED_BYTES + 1
    )
    if len(decompressed) > MAX_DECOMPRESSED_BYTES:
        raise ValueError("The payload is a compression bomb")
    return decompressed


def _decode_chunked(payload: bytes) -> bytes:
    chunks, offset = [], 0
    while offset < len(payload):
        start = payload.index(b"\r\n", offset) + 2
        if (size := int(payload[offset:start].partition(b";")[0], 16)) <= 0:
            break
        chunks.append(payload[start : start + size])
        offset = start + size + 2
    return b"".join(chunks)


def _decode_text(payload: bytes, content_type: str) -> str:
    """A byte order mark decides the character set, then the header, then the markup. The default is UTF-8."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        payload, 0, 1024
    )
    if charset_match and not payload.startswith(codecs.BOM_UTF8):
        with suppress(LookupError, UnicodeError):
            return (
                payload.decode(charset_match[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
    return payload.decode("utf-8-sig", "replace")
