"""Derived WARC records: metadata and plain text of archived web responses.

Every response record gives a metadata record (JSON: status, source headers,
title, links, digests) and, if its body is HTML or text, a conversion record
with the plain text.  Both refer to the response by its record id, name each
other, and carry on its target address, date and payload digest.

Archives are read and written by Spark's text source with a record separator,
so files may be of any size and in any store that Spark reads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm.html_text import parse_page
from sessioncast.llm.words import small_batches

_VERSION = "WARC/1.0\r\n"
_SEPARATOR = "\r\n\r\n"
_START = "WARC/1."  # of every record; a digit and a line end follow
RECORD_TYPE = (
    "struct<warc_type: string, record_id: string, refers_to: string, target_uri: string, date: string, "
    "content_type: string, payload_digest: string, block_digest: string, content: string, record: string>"
)


def sha1_digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(record binary) of every record of WARC/1.0 and 1.1 files, plain or compressed record by record.

    Records are split where one ends and the next begins; a payload that itself
    contains this exact sequence, with a whole version line, is split there as well.
    """
    start, gap = _START.encode(), (_SEPARATOR + _START).encode()

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A payload may have a paragraph that begins like a version line: such pieces go back to their record.
        parts: list[bytes] = []
        for batch in batches:
            records = []
            for piece in batch["piece"]:
                piece = piece.removeprefix(start)
                if parts and not re.match(rb"\d\r\n", piece):
                    parts += [gap, piece]
                    continue
                if parts:
                    records.append(b"".join(parts))
                parts = [start, piece]
            yield pd.DataFrame({"record": records})
        if parts:
            yield pd.DataFrame({"record": [b"".join(parts)]})

    pieces = spark.read.option("lineSep", _SEPARATOR + _START).text(path).select(F.col("value").cast("binary").alias("piece"))
    small_batches(pieces)
    return pieces.mapInPandas(join, "record binary")


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column, text or binary, as WARC files; ``path`` must not exist."""
    records.select(F.col("record").cast("string")).write.option("lineSep", _SEPARATOR).text(path, compression=compression)


def build_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record without its closing blank lines; headers without a value are left out."""
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    return (_VERSION + "".join(lines) + f"Content-Length: {len(block)}\r\n\r\n").encode() + block


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; folded lines are joined and repeated fields listed with commas."""
    fields: dict[str, str] = {}
    name = None
    for line in head.decode("utf-8", "replace").splitlines()[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = (part.strip() for part in line.split(":", 1))
            name = name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return body  # not chunked after all: some archives store the plain body
        if size == 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def decoded_body(headers: dict[str, str], body: bytes) -> str:
    """Text of an HTTP body: transfer and content encodings undone, characters decoded; wrong bytes become U+FFFD."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    encoding = headers.get("content-encoding", "").lower()
    try:
        if "gzip" in encoding:
            body = gzip.decompress(body)
        elif "deflate" in encoding:
            body = zlib.decompress(body)
    except (OSError, EOFError, zlib.error):
        pass  # stored without the encoding that its header names, or damaged
    declared = re.search(r"charset=[\"']?([\w.:-]+)", headers.get("content-type", ""), re.I)
    found = declared or re.search(r"<meta[^>]{0,200}charset=[\"']?([\w.:-]+)", body[:4096].decode("latin-1"), re.I)
    try:
        return body.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record: bytes | None) -> list[dict]:
    """The derived records of one archived record: none unless it is a response."""
    head, _, block = (record or b"").partition(b"\r\n\r\n")
    source = parse_headers(head)
    if source.get("warc-type", "").lower() != "response":
        return []
    length = source.get("content-length", "")
    cut_short = length.isdigit() and len(block) < int(length)
    block = block[: int(length)] if length.isdigit() else block
    http_head, _, body = block.partition(b"\r\n\r\n")
    http = parse_headers(http_head)
    status = re.match(rb"HTTP/\S+ +(\d{3})", http_head)
    kind = http.get("content-type", "text/html").split(";")[0].strip().lower()
    text = decoded_body(http, body) if kind.startswith("text/") or "html" in kind else None
    page = parse_page(text, judged=False) if text is not None and "html" in kind else None
    payload_digest = source.get("warc-payload-digest") or sha1_digest(body)
    origin = source.get("warc-record-id") or f"<urn:sha1:{sha1_digest(record)[5:]}>"
    ids = {t: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {t}').urn}>" for t in ("metadata", "conversion")}
    metadata = {
        "status": int(status[1]) if status else None,
        "warc_headers": source,
        "http_headers": http,
        "payload_digest": payload_digest,
        "block_digest_matches": source["warc-block-digest"] == sha1_digest(block) if "warc-block-digest" in source else None,
        "truncated": cut_short or "warc-truncated" in source,
        "title": page.title if page else None,
        "links": page.links if page else [],
    }
    contents = {"metadata": ("application/json", json.dumps(metadata, ensure_ascii=False, sort_keys=True))}
    if text is not None:
        # Scripts and styles are never text; menus and footers are, as this is a conversion of the whole page.
        contents["conversion"] = ("text/plain", "\n".join(block[0] for block in page.blocks) if page else text)
    found = []
    for kind, (content_type, content) in contents.items():
        other = "conversion" if kind == "metadata" else "metadata"
        data = content.encode("utf-8", "replace")
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Refers-To": origin,
            "WARC-Concurrent-To": ids[other] if other in contents else None,
            "WARC-Target-URI": source.get("warc-target-uri"),
            "WARC-Date": source.get("warc-date"),
            "WARC-Payload-Digest": payload_digest,
            "WARC-Block-Digest": sha1_digest(data),
            "Content-Type": content_type,
        }
        columns = ("Type", "Record-ID", "Refers-To", "Target-URI", "Date", None, "Payload-Digest", "Block-Digest")
        names = ("warc_type", "record_id", "refers_to", "target_uri", "date", "content_type", "payload_digest", "block_digest")
        row = {n: headers[f"WARC-{c}" if c else "Content-Type"] for n, c in zip(names, columns)}
        found.append(row | {"content": data.decode(), "record": build_record(headers, data).decode()})
    return found


def derived_records(archived: DataFrame) -> DataFrame:
    """One row per derived record, with the other columns of ``archived``.

    ``archived`` has the binary column ``record``, which is replaced.  Null
    records and those that aren't responses derive nothing.  Other columns
    with the names of the result's are dropped.
    """

    small_batches(archived)

    @F.pandas_udf(f"array<{RECORD_TYPE}>")
    def of(records: pd.Series) -> pd.Series:
        return pd.Series([derive(r) for r in records], dtype=object)

    names = [part.split(":")[0] for part in RECORD_TYPE[7:-1].split(", ")]
    others = [c for c in archived.columns if c not in names]
    return archived.select(*others, F.explode(of("record")).alias("__derived")).select(*others, "__derived.*")
