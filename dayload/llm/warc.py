"""Metadata and plain-text records derived from the HTTP responses of a web archive."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Fields of a derived record. ``header`` and ``block`` together are the record as a WARC/1.1 file holds it.
RECORD = StructType(
    [StructField(c, StringType()) for c in ("record_id", "warc_type", "refers_to", "target_uri", "content_type")]
    + [StructField("content_length", LongType())]
    + [StructField(c, StringType()) for c in ("block_digest", "source_digest", "header", "block")]
)

_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard's namespace for URLs
# Parts without readable text. An unclosed one runs to the end, so that no text is searched twice.
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BREAKS = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main"
    r"|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>",
    re.I,
)
_TAGS = re.compile(r"""<[a-z/!?](?:(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>|[^<>]*>?)""", re.I)
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_BLANKS, _LINES = re.compile(r"[^\S\n]+"), re.compile(r"\s*\n\s*")


def page_text(markup: str) -> str:
    """The readable text of an HTML page, one line for each paragraph, heading, list item or cell."""
    text = _TAGS.sub("", _BREAKS.sub("\n", _UNSEEN.sub(" ", markup)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)]
    return status, fields, body


def _joined(data: bytes) -> bytes:
    """The content of a chunked body; a body that was stored without its chunk sizes stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(data, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(data[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) or data


def _inflated(data: bytes) -> bytes:
    """The content of a gzip, zlib or bare deflate stream; other data stays as it is."""
    for bits in (47, -15):
        parts, rest = [], data
        try:
            while rest:
                stream = zlib.decompressobj(bits)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass
        if parts:
            return b"".join(parts)
    return data


def content(fields: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without the chunks and the compression that the headers name."""
    for header in ("transfer-encoding", "content-encoding"):
        codings = [c.strip().lower() for name, value in fields if name.lower() == header for c in value.split(",")]
        for coding in reversed(codings):
            if coding == "chunked":
                body = _joined(body)
            elif coding in ("gzip", "x-gzip", "deflate"):
                body = _inflated(body)
    return body


def digest(data: bytes) -> str:
    """A SHA-1 digest written as web archives do."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, source: str, uri: str | None, date: str | None, content_type: str, text: str, source_digest: str) -> dict:
    block = text.encode()
    found = {
        "record_id": f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{kind} {source}')}>",
        "warc_type": kind,
        "refers_to": source,
        "target_uri": uri,
        "content_type": content_type,
        "content_length": len(block),
        "block_digest": digest(block),
        "source_digest": source_digest,
        "block": text,
    }
    names = {"WARC-Type": kind, "WARC-Record-ID": found["record_id"], "WARC-Date": date, "WARC-Refers-To": source,
             "WARC-Target-URI": uri, "WARC-Block-Digest": found["block_digest"], "Content-Type": content_type,
             "Content-Length": len(block)}
    found["header"] = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in names.items() if v is not None) + "\r\n"
    return found


def derive(source: str | None, uri: str | None, date: str | None, block: bytes | None) -> list[dict]:
    """The metadata record and the conversion record of one response."""
    block = block or b""
    status, fields, body = split_response(block)
    payload = digest(body)
    source = source or f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{uri} {date} {digest(block)}')}>"
    uri = uri and re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", uri)
    charset = next((m[1] for k, v in fields if k.lower() == "content-type" and (m := re.search(r"charset=[\"']?([\w-]+)", v))), "utf-8")
    page = content(fields, body)
    try:
        markup = page.decode(charset, "replace")
    except LookupError:
        markup = page.decode("utf-8", "replace")
    about = [("source-status", status), ("source-payload-digest", payload), ("source-payload-length", len(body))]
    about += [(f"source-header-{name.lower()}", value) for name, value in fields if name]
    metadata = "".join(f"{k}: {v}\r\n" for k, v in about)
    return [
        _record("metadata", source, uri, date, "application/warc-fields", metadata, payload),
        _record("conversion", source, uri, date, "text/plain; charset=utf-8", page_text(markup), payload),
    ]


def derivatives(responses: DataFrame) -> DataFrame:
    """Two linked records for every response record of a web archive.

    ``responses`` has ``record_id``, ``target_uri`` and ``date`` as strings and
    ``block``, the bytes of the HTTP response. Each row gives a ``metadata``
    record, which keeps the response's status, headers and payload digest, and
    a ``conversion`` record with its text. Both name the response in
    ``refers_to``. Their ids follow from the response's id, so that a job that
    runs again writes the same records; repeated responses give repeated
    records. A null block counts as empty, a response without an id gets one
    from its content, and a null URI or date leaves its field out. Other input
    columns are left out.
    """
    kind = pa.list_(pa.struct([(f.name, pa.int64() if f.dataType == LongType() else pa.string()) for f in RECORD]))

    @F.arrow_udf(f"array<{RECORD.simpleString()}>")
    def derived(ids: pa.Array, uris: pa.Array, dates: pa.Array, blocks: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (ids, uris, dates, blocks)))
        return pa.array([derive(*row) for row in rows], kind)

    return responses.select(F.explode(derived("record_id", "target_uri", "date", "block")).alias("_r")).select("_r.*")
