"""Archives: round trips, and salvage of files damaged on purpose."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from clinspark.llm.warc import _member, read_warc, records, write_warc


def archive(n=6):
    members = [_member(str(i), f"http://a/{i}", None, hashlib.sha1(b"x%d" % i).hexdigest(), f"x{i}", 2, "2020-01-01T00:00:00Z") + b"\0" for i in range(n)]
    return members, b"".join(members)


def test_members_are_standard_gzip():
    members, data = archive()
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len(members)
    assert [f["warc-record-id"] for _, _, f, _ in records(data)] == [f"<urn:page:{i}>" for i in range(6)]


def test_reader_goes_on_behind_damage():
    members, _ = archive()
    broken = bytearray(members[2])
    broken[len(broken) // 2] ^= 0xFF
    plain = gzip.decompress(members[4])
    data = b"junk" + members[0] + members[1][:-9] + bytes(broken) + members[3] + plain + plain.replace(b"x4", b"y4") + members[5] + b"WARC/1.1\r\n"
    found = list(records(data))
    assert [p for *_, f, p in found if f] == [b"x0", b"x3", b"x4", b"x5"]
    assert sum(e - s for s, e, f, _ in found if f is None) == 4 + len(members[1]) - 9 + len(broken) + len(plain) + 10
    assert [s for s, *_ in found[1:]] == [e for _, e, *_ in found[:-1]]
    assert list(records(b"")) == []


def test_records_of_one_member():
    members, _ = archive()
    plain = [gzip.decompress(m) for m in members]
    whole = gzip.compress(b"".join(plain), mtime=0)
    assert [(s, e, p) for s, e, _, p in records(whole)] == [(0, len(whole), b"x%d" % i) for i in range(6)]
    damaged = gzip.compress(b"".join(plain[:2]) + plain[2].replace(b"x2", b"y2") + plain[3], mtime=0)
    assert [p for *_, p in records(members[5] + damaged)] == [b"x5", b"x0", b"x1", None, b"x3"]


def test_other_versions_and_digests():
    record = gzip.decompress(archive()[0][0])
    value = hashlib.sha1(b"x0")
    base32 = record.replace(value.hexdigest().encode(), base64.b32encode(value.digest()))
    for good in (base32, record.replace(b"WARC/1.1", b"WARC/0.18"), base32.replace(b"WARC/1.1", b"WARC/0.17")):
        assert [p for *_, p in records(good)] == [b"x0"]
        assert [p for *_, p in records(good.replace(b"x0\r\n\r\n", b"y0\r\n\r\n"))] == [None]
    block = record[record.index(b"HTTP/1.1") : -4]
    checked = record.replace(b"WARC-Type", b"WARC-Block-Digest: sha1:" + hashlib.sha1(block).hexdigest().encode() + b"\r\nWARC-Type")
    assert [p for *_, p in records(checked)] == [b"x0"]
    assert [p for *_, p in records(checked.replace(b"200 OK", b"404 OK"))] == [None]
    chunked = record.replace(b"Content-Length: 2\r\n", b"Transfer-Encoding: chunked\r\n").replace(b"x0\r\n\r\n", b"2\r\nx0\r\n0\r\n\r\n\r\n\r\n")
    grown = len(chunked) - len(record)
    chunked = chunked.replace(f"Content-Length: {len(block)}".encode(), f"Content-Length: {len(block) + grown}".encode())
    assert [p for *_, p in records(chunked)] == [b"2\r\nx0\r\n0\r\n\r\n"]


def test_round_trip_with_revisits(spark, scratch_dir):
    page = "é" * 600
    rows = [(1, "u 1\n", page), (2, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page), (6, "u", "z" * 3_000_000), (2, None, page)]
    path = os.path.join(scratch_dir, "archives")
    write_warc(spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("digest", pages_clash()), path)
    found = read_warc(spark, path).collect()
    assert len(found) == len(rows) and all(r.fields for r in found)
    got = sorted((r.fields["warc-record-id"], r.fields["warc-type"], r.fields.get("warc-refers-to"), int(r.fields["payload-length"]), len(r.payload)) for r in found)
    two = "<urn:page:2>"
    assert got == [
        ("<urn:page:1>", "revisit", two, 1200, 0), (two, "response", None, 1200, 1200), (two, "response", None, 1200, 1200),
        ("<urn:page:3>", "response", None, 5, 5), ("<urn:page:4>", "response", None, 5, 5), ("<urn:page:5>", "response", None, 0, 0),
        ("<urn:page:6>", "response", None, 3_000_000, 3_000_000), ("<urn:page:>", "revisit", two, 1200, 0),
    ]


def pages_clash():
    from pyspark.sql import functions as F

    return F.lit("clash")
