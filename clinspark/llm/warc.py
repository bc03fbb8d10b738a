"""WARC archives: a writer, and a reader that salvages damaged files.

The writer makes each record a gzip member of its own; the reader also takes plain
records and members with several. It checks a member's checksum, the version line,
the length and the digests of block and payload. Where a check fails it searches for
the next member or version line that holds a valid record, goes on from there, and
returns the skipped bytes as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHORTEST_REVISIT = 1000  # bytes; smaller payloads are stored each time
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"  # for pages without a capture time
RECORDS_PER_FILE = 4000
_EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff0300") + bytes(8)
_START = re.compile(rb"\x1f\x8b\x08|WARC/(?:0\.1[78]|1\.[01])\r\n")
_LIMIT = 1 << 20  # bytes unpacked at once
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def write_warc(pages: DataFrame, path: str, date: str = DATE) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Of equal payloads of at least ``SHORTEST_REVISIT`` bytes, that with the
    largest ``page_id`` becomes a response and the others revisit it; all
    others are responses. A null ``html`` is an empty payload. Rows that repeat
    the largest ``page_id`` are responses too; null ids revisit if they can.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    large = F.col("bytes") >= SHORTEST_REVISIT
    responses = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("response"))
    # Small payloads find no partner; their own keys spread them evenly.
    keyed = rows.withColumn("key", F.when(large, F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("page_id", "url").cast("string"))))
    found = keyed.join(responses.withColumnRenamed("digest", "key"), "key", "left")
    refers = F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response"))

    @F.pandas_udf("binary")
    def member(ids: pd.Series, urls: pd.Series, refs: pd.Series, digests: pd.Series, html: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([_member(*row, date) for row in zip(ids, urls, refs, digests, html, sizes, strict=True)], dtype=object)

    refers = refers.cast("string")
    body = F.when(refers.isNull(), F.col("html"))
    data = member(F.col("page_id").cast("string"), "url", refers, "digest", body, "bytes")
    # A member ends with a zero byte, which the text writer adds as line end.
    found.select(data.cast("string").alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _member(page: str | None, url: str | None, refers: str | None, digest: str, html: str | None, size: int, date: str) -> bytes:
    """One record as a gzip member without its last byte, which is zero."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (html or "").encode("utf-8", "replace")
    fields = {
        "WARC-Type": "revisit" if refers else "response",
        "WARC-Record-ID": f"<urn:page:{page or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": PROFILE if refers else None,
        "WARC-Refers-To": f"<urn:page:{refers}>" if refers else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    data = zlib.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, 31)
    return (data if data[-1] == 0 else data + _EMPTY_MEMBER)[:-1]


def records(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | None]]:
    """Records of an archive: ``start, end, fields, payload``. Quarantined gaps
    have neither fields nor payload. Records of one gzip member share its place, and
    so does a gap between them."""
    at = gap = 0
    while at < len(data):
        found = _record(data, at)
        if found is None:
            near = _START.search(data, at + 1)
            at = near.start() if near else len(data)
            continue
        if gap < at:
            yield gap, at, None, None
        end, parts = found
        for fields, payload in parts:
            yield at, end, fields, payload
        at = gap = end
    if gap < len(data):
        yield gap, len(data), None, None


def _record(data: bytes, at: int) -> tuple[int, list[tuple[dict[str, str] | None, bytes | None]]] | None:
    """End and content of the valid record, or of the member with valid records or
    none at all, that starts at ``at``."""
    if data.startswith(b"WARC/", at):
        parsed = _parsed(data, at)
        return parsed and (parsed[2], [parsed[:2]])
    if not data.startswith(b"\x1f\x8b\x08", at):
        return None
    unpack, parts, fed = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof and fed < len(data):
            parts.append(unpack.decompress(data[fed : fed + _LIMIT]))
            fed += _LIMIT
            if parts[0] and not b"WARC/".startswith(parts[0][:5]):
                return None
    except zlib.error:
        return None
    if not unpack.eof:
        return None
    end, text = min(fed, len(data)) - len(unpack.unused_data), b"".join(parts)
    inside = [(fields, payload) for _, _, fields, payload in records(text)]
    return (end, inside) if not text or any(fields for fields, _ in inside) else None


def _parsed(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Fields, payload and end of the plain record at ``at``, if all checks hold."""
    stop = data.find(b"\r\n\r\n", at)
    lines = data[at:stop].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    size = fields.get("content-length", "")
    if stop < 0 or not _START.match(data, at) or not re.fullmatch("[0-9]{1,18}", size):
        return None
    start, end = stop + 4, stop + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block = data[start:end]
    http = block.startswith(b"HTTP/")
    head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
    length = re.search(rb"(?i)\r\ncontent-length: *([0-9]{1,18})", head)
    fields["payload-length"] = length[1].decode() if length else str(len(payload))
    # A chunked payload's digest may be that of the joined chunks, and a request's or revisit's that of the page.
    own = fields.get("warc-type") not in ("request", "revisit") and not re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head)
    if not _matches(fields.get("warc-block-digest"), block) or own and not _matches(fields.get("warc-payload-digest"), payload):
        return None
    return fields, payload, end + 4


def _matches(digest: str | None, data: bytes) -> bool:
    """Whether ``data`` has this SHA-1, in base 16 or 32. Other digests aren't checked."""
    name, _, value = (digest or "").partition(":")
    if name.lower() != "sha1" or len(value) not in (32, 40):
        return True
    found = hashlib.sha1(data).digest()
    return value.lower() == (found.hex() if len(value) == 40 else base64.b32encode(found).decode().lower())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives under ``path``, each file in one task.

    Returns ``file, start, end, fields, payload`` with one row per record, and
    one per quarantined gap with null ``fields``. Field names are lower-case;
    ``payload-length`` is the length of the full payload, also for revisits.
    """

    def salvage(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for start, end, fields, payload in records(content):
                    rows.append((file, start, end, fields, payload))
                    held += len(payload or b"")
                    if held > 32 * _LIMIT or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    names = ["file", "start", "end", "fields", "payload"]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(salvage, "file string, start bigint, end bigint, fields map<string,string>, payload binary")
