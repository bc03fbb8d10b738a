"""The quality classifier: calibration, held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np

from clinspark.llm.quality import drop_low_quality, fit_quality, isotonic, quality_score


def test_isotonic_pools_neighbours():
    x, y = isotonic([0.0, 1.0, 2.0, 3.0], [1, 1, 1, 1], [0, 1, 0, 1])
    assert x.tolist() == [0.0, 1.0, 2.0, 3.0] and y.tolist() == [0.0, 0.5, 0.5, 1.0]


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    good = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))) + "."
    rows = [(i, good() if i % 3 else good().replace(" ", "$$ "), i) for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, 0), (5000, "", 0)], "doc_id bigint, text string, quality int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(1, None), (None, 1)], "doc_id bigint, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(docs, model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == (i % 3 > 0) for i in range(600, 900)]) > 0.97
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    assert {s for s in (r.s for r in docs.select(quality_score(docs, fit_quality(docs, labels.limit(0))).alias("s")).collect())} == {0.5}
