"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from clinspark.operators.components import connected_components
from clinspark.llm.simhash import drop_near_copies, fingerprint, links, simhash_groups


def plain_fingerprint(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Straße", "ÄÖ", "NBSP in"]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(25)]
    for base in texts[:8]:
        for _ in range(4):
            near = base.split(" ")
            near[rng.randrange(200)] = "changed"
            texts.append(" ".join(near))
    return [*texts, texts[0], texts[0].upper(), None, "", " \t\n", "one", "one two", "x " * 40_000]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in made_up_texts():
        assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_links_are_all_pairs_within_the_distance(spark, distance):
    rng = random.Random(distance)
    values = {0, -1, 1}
    for _ in range(30):
        base = rng.getrandbits(64)
        for flips in range(7):
            x = base
            for bit in rng.sample(range(64), flips):
                x ^= 1 << bit
            values.add(x - 2**64 if x >= 2**63 else x)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    got = {tuple(r) for r in links(df, distance).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= distance}


def test_groups_equal_brute_force(spark):
    rows = [(i * 7 % 1000, t, "clash") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    low = components(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3])
    assert got == {i: (prints[i], low[i]) for i in prints}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(low.values()))


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, None), (None, "p q r s t")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_groups(docs).collect()) == [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1)]
    assert sorted(str(r.text) for r in drop_near_copies(docs).collect()) == ["None", "a b c d", "p q r s t"]
    assert simhash_groups(docs.limit(0)).count() == 0 == drop_near_copies(docs.limit(0)).count()


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, 300), (5, None)]
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 150)), [200, 201, 202]]
