"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clinspark.llm.collocations import collocations


def plain_collocations(rows, least=30, cover=80, top=2000):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = set()
    for (lang, *words), a in phrases.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner = (lang, *words[i : i + k])
                if 100 * a >= cover * phrases[inner]:
                    covered.add(inner)
    found = {}
    for p, a in phrases.items():
        if p not in covered:
            cuts = ((counts[p[: k + 1]], counts[p[0], *p[k + 1 :]]) for k in range(1, len(p) - 1))
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return {
        (lang, i, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in found.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    }


def made_up_texts():
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "état", "ÉTAT", "w x", "\u0000", "-", "ab", "cd", "ef"]
    rows = [(rng.choice(["en", "fr", None, "und"]), "".join(w + rng.choice("    \t\t.\n,") for w in rng.choices(words, k=200))) for _ in range(60)]
    return [*rows, ("en", None), (None, ""), ("fr", " \t"), ("fr", "new york city " * 20_000), ("it", "one two")]


@pytest.mark.parametrize(("buckets", "least", "top"), [(1 << 20, 30, 2000), (8, 30, 2000), (1 << 20, 5, 7)])
def test_equals_counts_of_all_phrases(spark, buckets, least, top):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = collocations(docs, least=least, top=top, buckets=buckets)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = [tuple(r) for r in got.collect()]
    assert set(found) == plain_collocations(rows, least, 80, top)
    assert len(set(found)) == len(found)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), buckets=1 << 10).count() == 0
