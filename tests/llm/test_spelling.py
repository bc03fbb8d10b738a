"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from clinspark.llm.spelling import letter_runs, near_words, spelling_variants, vocabulary


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    return out


def made_up_words():
    rng = random.Random(3)
    words = {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "größe", "grösse", "größen", "x" * 400, "x" * 399 + "y", "x" * 401}
    words |= {"".join(rng.choices("abc", k=rng.randint(4, 8))) for _ in range(500)}
    words |= {"shared" + "".join(rng.choices("abcdefgh", k=3)) for _ in range(150)}
    return {w: rng.choice([3, 4, 5, 8, 20, 20, 50, 120]) for w in words}


@pytest.mark.parametrize("crowd", [3, 40, 2000])
def test_near_words_are_those_one_edit_away(spark, crowd):
    counts = made_up_words()
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = {r.word: (r.n_near, r.near, r.near_n) for r in near_words(df, crowd).collect()}
    want = {}
    for w in counts:
        others = [v for v in counts if one_edit(w, v)]
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            want[w] = (len(others), best, counts[best])
    assert got == want


def test_forms_and_roots(spark):
    counts = made_up_words() | {"chain1": 1, "chain12": 2, "chain123": 4, "chain1234": 8, "chain12345": 16, "alone": 7}
    df = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n bigint, form string")
    rows = spelling_variants(df).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == plain_variants(counts)
    assert len(rows) == len(counts)


def test_vocabulary_and_no_words(spark):
    tokens = spark.createDataFrame([("apple",)] * 3 + [("pear",)] * 9 + [("plums",)] * 2 + [(None,)] * 5, "word string")
    words = vocabulary(tokens)
    assert [tuple(r) for r in words.collect()] == [("apple", 3)]
    assert spelling_variants(words.where("false")).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ab-c É1été\n"), (2, None), (3, ""), (None, "x")], "doc_id bigint, text string")
    assert sorted(letter_runs(docs).collect(), key=repr) == sorted([(1, "ab"), (1, "c"), (1, "É"), (1, "été"), (None, "x")], key=repr)
