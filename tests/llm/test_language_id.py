"""The byte network: exact gradients, held-out accuracy, odd texts."""

from __future__ import annotations

import random

import numpy as np

from clinspark.llm.language_id import ByteTagger, fit_language, language_column


def test_gradients_equal_finite_differences():
    net = ByteTagger(["a", "b", "c"], hidden=3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    rng = np.random.default_rng(0)
    x, y = rng.integers(97, 101, (5, 4)), rng.integers(0, 3, 4)
    _, grad = net.gradients(x, y)
    for name, w in net.weights.items():
        for at in [tuple(rng.integers(0, s) for s in w.shape) for _ in range(6)] + ([(98, 1)] if "byte" in name else []):
            old, ends = w[at], []
            for step in (1e-5, -1e-5):
                w[at] = old + step
                ends.append(net.gradients(x, y)[0])
            w[at] = old
            assert abs((ends[0] - ends[1]) / 2e-5 - grad[name][at]) < 1e-6


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    parts = {"xa": ["ka", "lo", "mi", "ru"], "yb": ["sch", "ung", "ö", "ei"], "zc": ["ção", "lho", "ei", "mi"]}
    text = lambda k: " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(rng.randrange(5, 60)))
    rows = [(i, text(k), k, 0.5) for i, k in enumerate(random.Random(2).choices(sorted(parts), k=600))]
    schema = "doc_id bigint, text string, lang string, score double"
    model = fit_language(spark.createDataFrame([*rows[:400], (None, None, "xa", 0.0), (1, "x", None, 0.0)], schema))
    odd = [(900, None, "xa", 0.0), (901, "12 ² _ %", "xa", 0.0), (902, "", None, 0.0), (903, "kalomi" * 50_000, "xa", 0.0)]
    docs = spark.createDataFrame(rows[400:] + odd, schema)
    out = {r.doc_id: r.p for r in docs.select("doc_id", language_column(docs, model).alias("p")).collect()}
    assert np.mean([out[i].lang_pred == k for i, _, k, _ in rows[400:]]) > 0.97
    assert [out[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "xa"]
    assert all(0 <= p.score <= 1 for p in out.values())
    empty = fit_language(docs.limit(0))
    assert {r.p.lang_pred for r in docs.select(language_column(docs, empty).alias("p")).collect()} == {"und"}
