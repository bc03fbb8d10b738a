"""Contamination against a search for every window in every text."""

from __future__ import annotations

import random
import re

from clinspark.llm.decontamination import contamination, remove_contamination

DOCS = "doc_id bigint, text string, items string, n_chars bigint"


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == item[i : i + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(name))
    return len(doc), len(hit), sorted(found)


def made_up_tables():
    rng = random.Random(3)
    vocabulary = ["a", "b", "c", "Öl", "x1", "été"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(n)) for i, n in enumerate([10, 14, 30, 3, 9, 25, 1, 12])]
    items = [(i, t.replace("a", "rare") if i in (3, 6) else t) for i, t in items]
    items += [(20, items[2][1]), (21, ""), (22, None), (23, "?!")]
    docs = [text(n) for n in (0, 1, 5, 12, 60, 300)]
    for _, item in items[:8]:
        docs.append(f"{text(5)}. {item.upper() if item.isascii() else item}; {text(6)}")
    cut = items[2][1].split()
    docs += [" ".join(cut[3:13]), "\n".join(cut[3:12]), items[5][1] + " " + items[5][1], None, " - "]
    return items, [(i, t, "clash", len(t or "")) for i, t in enumerate(docs)]


def test_equals_brute_force_in_one_and_in_many_blocks(spark):
    items, docs = made_up_tables()
    item_df = spark.createDataFrame(items, "item_id bigint, text string")
    doc_df = spark.createDataFrame(docs, DOCS)
    want = {i: brute_force(t, items) for i, t, *_ in docs}
    for block in (10_000, 30):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(doc_df, item_df, block_words=block).collect()}
        assert got == want


def test_removal_leaves_no_window_and_clean_texts_alone(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = [(1, "Keep  this, please!", "", 19), (2, f"Before. {item.upper()}! After", "", 5), (3, item, "", 5), (4, None, "", None), (5, "", "", 0), (5, "", "", 0)]
    items = spark.createDataFrame([(1, item), (2, "other words")], "item_id bigint, text string")
    for block in (1000, 3):
        out = remove_contamination(spark.createDataFrame(docs, DOCS), items, block_words=block)
        assert out.columns == ["doc_id", "text", "items", "n_chars"]
        rows = sorted(((r.doc_id, r.text, r.n_chars) for r in out.collect()), key=str)
        assert rows == [(1, "Keep  this, please!", 19), (2, "Before. \n! After", 16), (4, None, None), (5, "", 0), (5, "", 0)]


def test_removal_is_the_same_in_one_and_in_many_blocks(spark):
    w = [f"w{i}" for i in range(1, 21)]
    items = [(1, " ".join(w[:12])), (2, " ".join(w[5:])), (3, "a b c d e f g h i j")]
    docs = [(1, " ".join(["so", *w, "then"])), (1, " ".join(["so", *w, "then"])), (None, " ".join(w)), (2, f"a b c d e {' '.join(w)} f g h i j"), (3, None)]
    item_df = spark.createDataFrame(items, "item_id bigint, text string")
    doc_df = spark.createDataFrame(docs, "doc_id bigint, text string")
    for block in (1000, 1):
        out = sorted((tuple(r) for r in remove_contamination(doc_df, item_df, block_words=block).collect()), key=str)
        assert out == [(1, "so \n then"), (1, "so \n then"), (2, "a b c d e \n f g h i j"), (3, None)], block


def test_every_row_keeps_its_result_in_many_blocks(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "b c"), (None, "b c"), (None, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a"), (2, "b")], "item_id bigint, text string")
    for block in (1000, 1):
        got = sorted((tuple(r) for r in contamination(docs, items, block_words=block).collect()), key=str)
        assert got == [(1, 2, 2, ["1", "2"])] * 2 + [(None, 0, 0, [])] + [(None, 2, 1, ["2"])] * 2, block


def test_most_of_a_short_item_is_cut(spark):
    items = spark.createDataFrame([(1, "a b c d e f g h i"), (2, "k l m n o p q r s t u v")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "so b c d e f g h i then"), (2, "so a b c d e f then"), (3, "so l m n o p q r s t then")], "doc_id bigint, text string")
    cut = lambda **limits: [r.text for r in remove_contamination(docs, items, **limits).orderBy("doc_id").collect()]
    assert cut() == ["so \n then", "so a b c d e f then", "so l m n o p q r s t then"]
    assert cut(coverage=0.75) == ["so \n then", "so a b c d e f then", "so \n then"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in contamination(docs, none).collect()] == [(1, 2, 0, [])]
    assert contamination(docs.limit(0), none).count() == 0
    assert remove_contamination(docs, none).collect() == docs.collect()
