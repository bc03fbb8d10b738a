"""Cox regression against the partial likelihood written out patient by patient."""

from __future__ import annotations

import math
import random

import duckdb
import numpy as np

from clinspark.operators.survival import cox_regression
from clinspark.plans import readmission_risk
from clinspark.plans.common import output_path

# Covariates of each patient before missing ones are filled.
COVARIATES_SQL = """
WITH i AS (
  SELECT DISTINCT patient_id, encounter_id, admission_date, discharge_date FROM (
    SELECT *, rank() OVER (PARTITION BY patient_id ORDER BY admission_date, src_ord) AS r FROM encounters WHERE discharge_date >= admission_date)
  WHERE r = 1),
l AS (SELECT DISTINCT * FROM labs),
v AS (SELECT DISTINCT * FROM vitals)
SELECT patient_id,
  (discharge_date - (SELECT min(dob) FROM patients p WHERE p.patient_id = i.patient_id)) / 365.25,
  (SELECT CAST(upper(trim(min(gender))) = 'M' AS DOUBLE) FROM patients p WHERE p.patient_id = i.patient_id),
  discharge_date - admission_date,
  (SELECT avg(value) FROM v WHERE v.encounter_id = i.encounter_id AND measure = 'BMI' AND NOT isnan(value) AND coalesce(date <= discharge_date, true)),
  (SELECT avg(result_value) FROM l WHERE l.encounter_id = i.encounter_id AND test_name = 'Glucose' AND NOT isnan(result_value) AND coalesce(date <= discharge_date, true)),
  (SELECT avg(result_value) FROM l WHERE l.encounter_id = i.encounter_id AND test_name = 'Creatinine' AND NOT isnan(result_value) AND coalesce(date <= discharge_date, true))
FROM i"""


def likelihood(rows, beta):
    total = 0.0
    for t, event, *x in rows:
        if event:
            total += np.dot(beta, x) - math.log(sum(math.exp(np.dot(beta, y)) for s, _, *y in rows if s >= t))
    return total


def test_maximises_the_partial_likelihood(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(150):
        a, b = rng.gauss(50, 9), float(rng.random() < 0.4)
        t = int(rng.expovariate(0.05 * math.exp(0.04 * (a - 50) - 0.7 * b)))
        rows.append((min(t, 30), t <= 30, a, b))
    df = spark.createDataFrame([(*r, 3.0) for r in rows], "t int, e boolean, a double, b double, flat double")
    a, b, flat = cox_regression(df, "t", "e", ["a", "b", "flat"])
    assert (flat.coefficient, flat.std_error) == (None, None)
    beta, h = np.array([a.coefficient, b.coefficient]), np.array([1e-3, 1e-2])
    steps = np.diag(h)
    curve = np.empty((2, 2))
    for i in range(2):
        up, down = likelihood(rows, beta + steps[i]), likelihood(rows, beta - steps[i])
        assert likelihood(rows, beta) > max(up, down)
        assert abs(up - down) / (2 * h[i]) < 1e-2
        for j in range(2):
            corners = [likelihood(rows, beta + p * steps[i] + q * steps[j]) * p * q for p in (1, -1) for q in (1, -1)]
            curve[i, j] = -sum(corners) / (4 * h[i] * h[j])
    assert np.allclose([a.std_error, b.std_error], np.sqrt(np.diag(np.linalg.inv(curve))), rtol=1e-2)


def test_nothing_to_estimate(spark):
    none = spark.createDataFrame([], "t int, e boolean, a double")
    never = spark.createDataFrame([(1, False, 1.0), (2, False, 2.0)], "t int, e boolean, a double")
    assert [e.coefficient for df in (none, never) for e in cox_regression(df, "t", "e", ["a"])] == [None, None]


def test_records_and_report(spark, sf001):
    report = readmission_risk.readmission_cox_job(spark, sf001).collect()
    assert [r.covariate for r in report] == list(readmission_risk.COVARIATES)
    assert all(r.lower < r.hazard_ratio < r.upper for r in report)
    con = duckdb.connect()
    for t in ("encounters", "patients", "labs", "vitals"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    want = {r[0]: r[1:] for r in con.sql(COVARIATES_SQL).fetchall()}
    stored = spark.read.parquet(output_path(spark, sf001, "models", "readmission_risk")).collect()
    assert len(stored) == len(want)
    for r in stored:
        for name, x in zip(readmission_risk.COVARIATES, want[r.patient_id], strict=True):
            assert r[name] is not None and (x is None or math.isclose(r[name], x, rel_tol=1e-9)), (name, r, x)
