"""Metadata and plain-text derivatives of archived web responses.

Each WARC ``response`` record gives two records that refer to it by its id: a
``metadata`` record with the source's headers, title and links as JSON, and a
``conversion`` record with the page as plain text.  Both keep the target URI,
the capture date and the source's payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from neighborly.llm.frames import row_mapper

UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAKS = re.compile(r"<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|blockquote|pre)|br)\b[^>]*>", re.I)
TAGS = re.compile(r"</?[a-zA-Z][^>]*(?:>|\Z)|<[!?][^>]*>")
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
LINKS = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:\-]+)", re.I)

LENGTH = re.compile(r"[0-9]{1,18}")

COLUMNS = (
    "record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, "
    "source_digest string, block_digest string, source_headers map<string,string>, block string"
)
SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("record_id", "warc_type", "refers_to", "target_uri", "date")),
        *((name, pa.string()) for name in ("content_type", "source_digest", "block_digest")),
        ("source_headers", pa.map_(pa.string(), pa.string())),
        ("block", pa.string()),
    ]
)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def headers(block: bytes) -> tuple[str, dict[str, str]]:
    """First line and header fields; repeated fields are joined by commas."""
    first, *lines = block.decode("utf-8", "replace").split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return first, fields


def plain_text(html: str) -> str:
    """All visible text of a page, one line per block."""
    text = unescape(TAGS.sub("", BREAKS.sub("\n", UNSEEN.sub(" ", html))))
    return "\n".join(line for line in (" ".join(part.split()) for part in text.split("\n")) if line)


def derive(record: bytes | None) -> list[tuple]:
    """The two derivatives of one record; none if it isn't a response."""
    head, _, message = (record or b"").partition(b"\r\n\r\n")
    version, warc = headers(head)
    if not version.startswith("WARC/") or warc.get("warc-type") != "response" or "warc-record-id" not in warc:
        return []
    length = warc.get("content-length", "")
    message = message[: int(length)] if LENGTH.fullmatch(length) else message
    http, _, payload = message.partition(b"\r\n\r\n")
    status, fields = headers(http)
    charset = CHARSET.search(fields.get("content-type", "")) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        html = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        html = payload.decode("utf-8", "replace")
    source = warc["warc-record-id"]
    payload_digest = warc.get("warc-payload-digest") or digest(payload)
    title = TITLE.search(html)
    metadata = json.dumps(
        {
            "status": status,
            "headers": fields,
            "title": " ".join(unescape(title[1]).split()) if title else None,
            "links": [unescape(a or b or c) for a, b, c in LINKS.findall(html)],
        },
        ensure_ascii=False,
    )
    out = []
    for kind, content_type, block in (
        ("metadata", "application/json", metadata),
        ("conversion", "text/plain; charset=utf-8", plain_text(html)),
    ):
        number = uuid.uuid5(uuid.NAMESPACE_URL, f"{source} {kind}")
        out.append(
            (
                f"<urn:uuid:{number}>", kind, source, warc.get("warc-target-uri"), warc.get("warc-date"), content_type,
                payload_digest, digest(block.encode("utf-8", "replace")), list(fields.items()), block,
            )
        )
    return out


def as_warc(record: dict) -> bytes:
    """One derivative as a WARC/1.1 record, ready to be appended to a file."""
    block = record["block"].encode("utf-8", "replace")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record['warc_type']}",
        f"WARC-Record-ID: {record['record_id']}",
        f"WARC-Refers-To: {record['refers_to']}",
        *([f"WARC-Target-URI: {record['target_uri']}"] if record["target_uri"] else []),
        *([f"WARC-Date: {record['date']}"] if record["date"] else []),
        f"WARC-Block-Digest: {record['block_digest']}",
        f"Content-Type: {record['content_type']}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_derivatives(records: DataFrame) -> DataFrame:
    """Metadata and conversion records for each response in ``records`` (a binary column ``record``).

    Record ids follow from the source's id, so a repeated run gives the same
    ones, and copies of a source give copies.  Other record types, null and
    broken records give nothing; an empty page gives an empty conversion.
    """
    return records.select("record").mapInArrow(row_mapper(lambda: derive, SCHEMA, 1000), COLUMNS)
