"""Bootstrap limits of the AUC against theory and plain resampling."""

from __future__ import annotations

import numpy as np

from clinspark.operators.bootstrap import poisson_weights, resampled_auc
from clinspark.plans import models


def auc(label, score, weight):
    up, down = label == 1, label == 0
    wins = (score[up][:, None] > score[down]) + 0.5 * (score[up][:, None] == score[down])
    return (wins * weight[up][:, None] * weight[down]).sum() / (weight[up].sum() * weight[down].sum())


def test_weights_are_poisson():
    weights = poisson_weights(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 2000))
    assert abs(weights.mean() - 1) < 0.01 and abs(weights.var() - 1) < 0.01
    assert abs(np.corrcoef(weights[:, 0], weights[:, 1])[0, 1]) < 0.1


def test_resamples_equal_weighted_auc(spark):
    rng = np.random.default_rng(3)
    label = rng.integers(0, 2, 300)
    draw = rng.integers(-(2**63), 2**63 - 1, 300)
    scores = [np.clip(rng.integers(0, 60, 300) + 5 * label, 0, 63) / 64 for _ in range(2)]
    rows = [(int(y), int(d), float(a), float(b)) for y, d, a, b in zip(label, draw, *scores, strict=True)]
    got = resampled_auc(spark.createDataFrame(rows, "label int, draw bigint, p0 double, p1 double").repartition(3), 2, 50)
    weights = poisson_weights(draw, 50).astype(float)
    want = [[auc(label, s, weights[:, b]) for b in range(50)] for s in scores]
    assert np.allclose(got, want)


def test_report(spark, sf001):
    rows = {r.measure: r for r in models.readmission_model_intervals(spark, sf001).collect()}
    assert set(rows) == {"AUC", "AGE", "SEX", "RACE", "BMIBL", "NHOSP", "CREATINI", "GLUCOSE"}
    assert all(r.lower <= r.upper and r.lower - 0.05 <= r.estimate <= r.upper + 0.05 for r in rows.values())
    report = models.readmission_test_report(spark, sf001).first()
    assert abs(rows["AUC"].estimate - report.auc) < 1e-9
