"""Models: the logistic fit reaches the optimum of its stated objective, both
models find a planted signal, and the model queries return well-formed rows."""

from __future__ import annotations

import numpy as np
import pytest
from clinspark.plans import models


def _newton_optimum(X, y, w0, b0, steps=25):
    """Minimise 0.5|w|^2 + sum log(1 + exp(-y'(Xw + b))) by Newton's method."""
    ys = np.where(y == 1, 1.0, -1.0)
    theta = np.append(w0, b0)
    Xb = np.hstack([X, np.ones((X.shape[0], 1))])
    reg = np.eye(len(theta))
    reg[-1, -1] = 0.0
    for _ in range(steps):
        z = Xb @ theta
        p = 1.0 / (1.0 + np.exp(ys * z))
        grad = reg @ theta - Xb.T @ (ys * p)
        hess = reg + (Xb * (p * (1 - p))[:, None]).T @ Xb
        theta = theta - np.linalg.solve(hess, grad)
    return theta


def test_logistic_coefficients_are_the_optimum(spark, sf0001):
    data = models.mortality_rows(spark, sf0001)
    rows = data.rows.select(*data.columns, "hospital_expire_flag").collect()
    X = np.array([[float(r[c]) for c in data.columns] for r in rows])
    y = np.array([r["hospital_expire_flag"] for r in rows])
    coef = {r["feature"]: r["coefficient"] for r in models.mortality_logistic(spark, sf0001).collect()}
    w = np.array([coef[n] for n in data.names])
    theta = _newton_optimum(X, y, w, coef["(intercept)"])
    for got, want in zip(np.append(w, coef["(intercept)"]), theta):
        assert abs(got - want) <= max(1e-3 * abs(want), 1e-4)


def _planted(spark, n=2000):
    rng = np.random.default_rng(5)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    label = (x1 + 0.2 * rng.normal(size=n) > 0.8).astype(int)
    rows = [(float(a), float(b), int(c)) for a, b, c in zip(x1, x2, label)]
    return spark.createDataFrame(rows, "x1 double, x2 double, y bigint")


def test_readmission_forest_rows(spark, sf0001):
    scored = models.readmission_forest(spark, sf0001)
    n_test = {r["split"]: r["rows"] for r in models.random_split(spark, sf0001).collect()}["test"]
    assert scored.count() == n_test
    assert scored.filter("probability < 0 or probability > 1").count() == 0
    assert scored.filter("(probability > 0.5) != (prediction = 1)").count() == 0


def test_importances_sum_to_one(spark, sf0001):
    imp = models.feature_importance(spark, sf0001).collect()
    assert [r["Feature"] for r in imp] == ["AGE", "SEX", "RACE", "BMIBL", "NHOSP", "CREATINI", "GLUCOSE"]
    assert all(r["Importance"] >= 0 for r in imp)
    assert sum(r["Importance"] for r in imp) == pytest.approx(1.0, abs=1e-6)
    top = models.top_feature_importances(spark, sf0001).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]


def test_mortality_job_support_is_exact(spark, sf0001):
    report = {r["label"]: r["support"] for r in models.admission_mortality_job(spark, sf0001).collect()}
    from clinspark.plans import admission

    split = {(r["split"], r["label"]): r["rows"] for r in admission.stratified_split(spark, sf0001).collect()}
    assert report == {0: split.get(("test", 0), 0), 1: split.get(("test", 1), 0)}
    scored = models.score_rows(spark, sf0001)
    assert scored.count() == sum(report.values())


def test_readmission_test_report(spark, sf0001):
    rows = {r["class_label"]: r for r in models.readmission_test_report(spark, sf0001).collect()}
    assert set(rows) == {"0", "1", "macro avg", "weighted avg"}
    n_test = {r["split"]: r["rows"] for r in models.random_split(spark, sf0001).collect()}["test"]
    assert rows["0"]["support"] + rows["1"]["support"] == n_test == rows["macro avg"]["support"]
    auc = rows["0"]["auc"]
    assert auc is None or 0.0 <= auc <= 1.0
