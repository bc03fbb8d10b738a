"""The rule ledger against counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from clinspark.llm.quality_rules import POLICIES, RULES, Policy, ablations, apply_policies, rule_ledger

WORD = re.compile("[^ \t-\r]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_letters": sum(c.isalpha() for c in text),
        "n_capitals": sum(c.isupper() for c in text),
        "n_marks": text.count("!") + text.count("?"),
    }


def made_up_texts():
    rng = random.Random(4)
    words = ["a", "b", "Ä", "#x", "|", "LOUD!", "𝒳y", "12", "w x"]
    texts = ["".join(w + rng.choice([" ", " ", "\t", "\n", " \r\n", "\v"]) for w in rng.choices(words[:k], k=n)) for k in (2, 5, 9) for n in range(0, 90, 7)]
    return [*texts, None, "", " \n\n", "one two", "same line\n" * 60, "a a a a a", "long text of words " * 20_000]


def test_measures_and_bits(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, failed string")
    rows = {r.doc_id: r.asDict() for r in rule_ledger(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = plain_measures(text)
        assert {k: rows[i][k] for k in want} == want, text
        bits = sum(1 << b for b, rule in enumerate(RULES) if eval(rule.fails, {}, want))
        assert rows[i]["failed"] == bits


def test_policies_and_ablations(spark):
    sets = [0, 0, 1, 2, 3, 3, 8, 9, 256]
    ledger = spark.createDataFrame([(i, b) for i, b in enumerate(sets)], "doc_id bigint, failed bigint")
    assert {p.version: p.mask for p in POLICIES} == {"base": 3, "full": (1 << len(RULES)) - 1}
    own = (*POLICIES, Policy("long", ("long_words",)))
    for r in apply_policies(ledger, own).collect():
        assert r.kept == {p.version: r.failed & p.mask == 0 for p in own}
    got = {(r.version, r.rule): (r.n_failed, r.n_alone) for r in ablations(ledger, own).collect()}
    bit = {r.name: 1 << i for i, r in enumerate(RULES)}
    assert got == {
        (p.version, r): (sum(b & bit[r] > 0 for b in sets), sum(b & p.mask == bit[r] for b in sets)) for p in own for r in p.rules
    }


def test_no_rows(spark):
    ledger = rule_ledger(spark.createDataFrame([], "doc_id bigint, text string"))
    assert ledger.count() == 0 == ablations(ledger).count()
