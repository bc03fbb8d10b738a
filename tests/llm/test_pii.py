"""Personal data against plain regular expressions, on texts made up for the test."""

from __future__ import annotations

import random
import re

from clinspark.llm.pii import find_pii, redact_pii


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, m.end(), n) for k, (n, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m.group())]
    return [f"{n}:{a}:{b}" for a, _, b, n in sorted(found)]


def made_up_texts():
    rng = random.Random(9)
    bits = ["a.b@c.de", "x@y", "@", "a@b.c_d@e.f.g", "1.2.3.4", "256.1.1.1", "001.02.3.0255", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
            "4111111111111112", "+1 (743) 555-3824", "+49 30 1234567", "+1-2", "é🙂", " ", "\n", "12-34", ".", "+", "7", "word", "(", "%", "_"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 25))) for _ in range(400)]
    return [*texts, None, "", "1 " * 9_000, "a" * 3_000 + "@", "9" * 9_000, "+1" + " (" * 9_000, "a@b.cc " * 800]


def test_base_spans_equal_plain_expressions(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    base = ("email", "ip", "card", "phone")
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind in base] for r in find_pii(docs).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_classifier_adds_spans_that_the_labelers_support(spark):
    # Made-up numbers.
    rows = [f"call me on {a}-555-0{a}, thanks" for a in range(200, 300)] + [f"version {a}-555-0{a}x" for a in range(100, 150)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = {r.doc_id for r in find_pii(docs).collect() if r.spans}
    assert found == set(range(100))


def test_redaction_changes_only_what_holds_personal_data(spark):
    rows = [(1, "é mail a@b.org, or +1 (743) 555-3824.", 0), (2, "Nothing here: 12, 1.2.3", 7), (3, None, None), (4, "", 0), (4, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    out = redact_pii(docs)
    assert out.columns == docs.columns
    got = sorted(map(tuple, out.collect()), key=str)
    assert got == [(1, "é mail [EMAIL], or [PHONE].", 27), *rows[1:2], *rows[2:]]
    assert redact_pii(docs.limit(0)).count() == 0
