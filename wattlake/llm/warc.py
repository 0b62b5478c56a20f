"""Metadata and plain-text records derived from archived web responses.

Every WARC response record gives a metadata record (JSON with the source's WARC
and HTTP headers and its digests) and, if it holds text, a conversion record
with the page as plain text. Both name the response in WARC-Refers-To and each
other in WARC-Concurrent-To. Identifiers come from the source's identifier, so a
repeated or retried run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

DERIVED = ("record_type string, record_id string, refers_to string, target_uri string, date string, "
           "content_type string, block_digest string, source_digest string, digest_matches boolean, "
           "text string, record binary, body_whole boolean")
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|"
                    r"header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|tr|ul)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>", re.I)
TAGS = re.compile(r"</?[a-z!?](?:\"[^\"]*\"|'[^']*'|[^'\">])*>", re.I)


def split_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers in order, and what follows the empty line; folded lines are joined."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found:
        head, _, rest = data.partition(b"\n\n")
    first, *lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines() or [""]
    return first, [(n.strip(), v.strip()) for n, colon, v in (x.partition(":") for x in lines) if colon], rest


def value(headers: list[tuple[str, str]], name: str) -> str | None:
    return next((v for n, v in headers if n.lower() == name.lower()), None)


def unchunk(body: bytes) -> bytes:
    """Body of a chunked transfer; what comes after a broken chunk is left out."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.match(rb"[0-9a-fA-F]+", body[at:end])
        if not size or not int(size[0], 16):
            break
        at = end + 2 + int(size[0], 16) + 2
        out.append(body[end + 2:at - 2])
    return b"".join(out)


def unpack(data: bytes, window: int) -> tuple[bytes, bool]:
    """What a gzip or deflate stream holds up to its end or first fault, and whether it is all of it."""
    out: list[bytes] = []
    while True:
        stream, at = zlib.decompressobj(window), 0
        while at < len(data) and not stream.eof:
            try:  # in small steps, to keep all that comes before a fault
                out.append(stream.decompress(data[at:at + 256]))
            except zlib.error:
                return b"".join(out), False
            at += 256
        if not stream.eof:
            return b"".join(out), False
        data = stream.unused_data + data[at:]
        if not data.startswith(b"\x1f\x8b"):
            return b"".join(out), True


def decoded(body: bytes, headers: list[tuple[str, str]]) -> tuple[bytes, bool]:
    """Body without its transfer and content coding, and whether all of it could be decoded.

    Of a damaged body the readable part is kept. A body that was stored decoded,
    although its headers name a coding, is taken as it is.
    """
    if "chunked" in (value(headers, "Transfer-Encoding") or "").lower():
        body = unchunk(body)
    coding = (value(headers, "Content-Encoding") or "identity").lower().strip()
    if not body or coding == "identity":
        return body, True
    if "gzip" in coding:
        return unpack(body, 31) if body.startswith(b"\x1f\x8b") else (body, True)
    if "deflate" in coding:
        for window in (15, -15):  # with the zlib header, or without, as some servers send it
            text, whole = unpack(body, window)
            if whole or (text and window == 15):
                return text, whole
        try:
            return body, bool(body.decode())
        except UnicodeDecodeError:
            return text, False
    try:
        return body, bool(body.decode())
    except UnicodeDecodeError:
        return b"", False


def plain_text(body: bytes, content_type: str) -> str:
    """Text in the charset of the header or of the page; markup gives line breaks between blocks."""
    named = re.search(r"charset=[\"']?([\w-]+)", content_type, re.I) or re.search(
        rb"<meta[^>]+charset=[\"']?([\w-]+)", body[:4096], re.I)
    charset = named[1] if named else "utf-8"
    try:
        text = body.decode(charset if isinstance(charset, str) else charset.decode(), "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    if "html" not in content_type.lower():
        return text
    text = html.unescape(TAGS.sub("", BREAKS.sub("\0", HIDDEN.sub("", text))))
    return "\n".join(filter(None, (" ".join(block.split()) for block in text.split("\0"))))


def digest(data: bytes, like: str | None = None) -> str:
    """Labelled digest, in the algorithm of ``like`` if that is known, else SHA-1."""
    name = (like or "sha1").partition(":")[0].lower().replace("-", "")
    name = name if name in ("md5", "sha1", "sha256", "sha512") else "sha1"
    return f"{name}:{base64.b32encode(hashlib.new(name, data).digest()).decode()}"


def build(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A whole record; headers without a value are left out."""
    head = "".join(f"{n}: {v}\r\n" for n, v in [*headers, ("Content-Length", str(len(block)))] if v)
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive_one(record: bytes | None) -> list[tuple]:
    """Rows derived from one record: none for other types, one marked ``invalid`` if it can't be read."""
    version, source, rest = split_headers(record or b"")
    own_id, length = value(source, "WARC-Record-ID"), value(source, "Content-Length") or ""
    if not version.startswith("WARC/") or not own_id or not length.isdecimal() or len(rest) < int(length):
        return [("invalid", None, own_id, *[None] * 9)]
    if (value(source, "WARC-Type") or "").lower() != "response":
        return []
    status, http, body = split_headers(rest[:int(length)])
    stated = value(source, "WARC-Payload-Digest")
    matches = None if stated is None else digest(body, stated) == stated
    media = value(http, "Content-Type") or ""
    uri, date = value(source, "WARC-Target-URI"), value(source, "WARC-Date")
    name = lambda kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{own_id} {kind}')}>"
    content, whole = decoded(body, http)
    text = plain_text(content, media) if re.match(r"text/|application/xhtml", media, re.I) else None
    details = json.dumps({"warc_headers": source, "http_status": status, "http_headers": http,
                          "payload_digest": stated or digest(body), "payload_digest_matches": matches, "body_whole": whole}, ensure_ascii=False)
    rows = []
    for kind, other, form, block in (("metadata", "conversion", "application/json", details.encode()),
                                     ("conversion", "metadata", "text/plain; charset=utf-8",
                                      None if text is None else text.encode("utf-8", "replace"))):
        if block is not None:
            headers = [("WARC-Type", kind), ("WARC-Record-ID", name(kind)), ("WARC-Date", date), ("WARC-Target-URI", uri),
                       ("WARC-Refers-To", own_id), ("WARC-Concurrent-To", name(other) if text is not None else None),
                       ("WARC-Block-Digest", digest(block)), ("Content-Type", form)]
            rows.append((kind, name(kind), own_id, uri, date, form, digest(block), stated, matches,
                         text if kind == "conversion" else details, build(headers, block), whole))
    return rows


def derive(records: DataFrame) -> DataFrame:
    """Derived records of all responses in ``records`` (binary column record, one WARC record per row).

    Other record types give no rows. A null, cut-off or malformed record gives
    one row of type ``invalid``. Where a body is damaged or in an unknown coding,
    ``body_whole`` is false and the text holds what could be read. Repeated
    records give repeated rows. Further columns are ignored.
    """
    columns = [part.split()[0] for part in DERIVED.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = [row for record in batch["record"].iloc[at:at + 1000] for row in derive_one(record)]
                yield pd.DataFrame(rows, columns=columns).astype({"digest_matches": object, "body_whole": object})

    return records.select("record").mapInPandas(run, DERIVED)
