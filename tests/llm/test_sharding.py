"""Shards: even counts, gapless places, little movement."""

from __future__ import annotations

import zlib
from collections import defaultdict

from clinspark.llm import sharding
from clinspark.llm.sharding import ring, settle, shard_rows


def test_counts_places_and_sizes(spark):
    texts = ["copy"] * 700 + [f"téxt {i}" for i in range(1300)] + [None, "", None]
    rows = [(i // 2 if i > 1900 else i, t, i) for i, t in enumerate(texts)]
    out = shard_rows(spark.createDataFrame(rows, "doc_id bigint, text string, slot int"), 7).collect()
    places = defaultdict(list)
    for r in out:
        places[r.shard].append(r.slot)
    assert sorted(places) == list(range(7)) and len(out) == len(rows)
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    want = sorted((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in out) == want


def test_a_full_shard_parts_one_text_at_most(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE", 20)
    texts = [f"text {i % 3000}" for i in range(15_000)] + ["copy"] * 300
    out = shard_rows(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 7).collect()
    assert len({(r.shard, r.slot) for r in out}) == len(texts)
    homes = defaultdict(set)
    for r in out:
        homes[texts[r.doc_id]].add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 7


def test_no_rows_and_fewer_rows_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id bigint, text string")
    assert shard_rows(docs.limit(0), 4).count() == 0
    assert sorted(r.slot for r in shard_rows(docs, 4).collect()) == [0, 0]


def test_a_new_shard_moves_few_rows_when_loads_have_slack():
    def owner_of_arcs(shards):
        ends, owners = ring(shards)
        return {int(e): o for e, o in zip(ends, owners, strict=True)}

    old, new = owner_of_arcs(10), owner_of_arcs(11)
    assert all(new[e] == o for e, o in old.items())
    counts = dict.fromkeys(range(640), 10)
    _, owners = ring(10)
    dealt = settle(counts, owners, [800] * 10)
    assert sum(b - a for _, a, b, *_ in dealt) == 6400
    assert sum(b - a for arc, a, b, shard, _ in dealt if shard == owners[arc]) > 5500
