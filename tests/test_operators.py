"""Operators on small hand-built tables with known answers: subject-level
derivations, baselines, sequence numbers, distributions, splits, metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinspark.operators import adam, distributions
from clinspark.operators.admissions import diagnosis_lists
from clinspark.operators.sequence import sequence_number

D = dt.date


def test_adsl_edge_cases(spark):
    # Made-up subjects A-E for the test, one per edge case of the derivations.
    dm = spark.createDataFrame([(s,) for s in "ABCDE"], "USUBJID string").withColumns(
        {c: F.lit(None).cast("string") for c in ("STUDYID", "SUBJID", "SITEID", "SEX", "RACE", "ARM", "BRTHDTC")}
    ).withColumn("AGE", F.lit(None).cast("long"))
    ho = spark.createDataFrame(
        [("A", "DISCHARGED"), ("A", "READMITTED"), ("A", "READMITTED"), ("C", "readmitted"), ("D", "DEATH"), ("E", "TRANSFERRED")],
        "USUBJID string, HOTERM string",
    )
    vs = spark.createDataFrame(
        [
            ("A", 1, "BMI", "2020-03-01", 30.0), ("A", 2, "BMI", "2020-01-01", 25.0),
            ("C", 1, "BMI", "2020-01-01", None), ("C", 2, "BMI", "2020-02-01", 22.0),
            ("D", 1, "BMI", "2020-01-01", 28.0), ("D", 2, "BMI", "2020-01-01", 21.0),
            ("E", 1, "BMI", None, 40.0), ("E", 2, "BMI", "2020-01-01", 24.0),
        ],
        "USUBJID string, VSSEQ bigint, VSTESTCD string, VSDTC string, VSSTRESN double",
    )
    got = {r["USUBJID"]: (r["NHOSP"], r["READM_FL"], r["BMIBL"]) for r in adam.adam_adsl(dm, ho, vs).collect()}
    assert got == {"A": (3, "Y", 25.0), "B": (0, "N", None), "C": (1, "N", None), "D": (1, "N", 28.0), "E": (1, "N", 24.0)}
    restated = adam.baseline_bmi(vs, missing_dates_first=True).filter("USUBJID = 'E'").first()["BMIBL"]
    assert restated == 40.0


def test_lab_baseline_and_change(spark):
    # One made-up subject for the test, rows in file order.
    lb = spark.createDataFrame(
        [
            ("S", 1, "GLUCOSE", "2020-01-03", 125.0), ("S", 2, "GLUCOSE", "2020-01-01", None),
            ("S", 3, "GLUCOSE", "2020-01-02", 100.0), ("S", 4, "GLUCOSE", "2020-01-02", 75.0),
            ("S", 5, "GLUCOSE", None, 50.0), ("S", 6, "CREATINI", "2020-01-01", 0.0),
            ("S", 7, "CREATINI", "2020-01-02", 1.5),
        ],
        "USUBJID string, LBSEQ bigint, LBTESTCD string, LBDTC string, LBSTRESN double",
    ).withColumns({"LBTEST": F.col("LBTESTCD"), "LBSTRESU": F.lit("u")})
    adsl = spark.createDataFrame([("S", "T", "Y")], "USUBJID string, TRT01P string, SAFFL string")
    rows = {r["LBSEQ"]: (r["BASE"], r["CHG"], r["PCHG"]) for r in adam.adam_adlb(lb, adsl).collect()}
    assert rows == {
        1: (100.0, 25.0, 25.0), 2: (100.0, None, None), 3: (100.0, 0.0, 0.0), 4: (100.0, -25.0, -25.0),
        5: (100.0, -50.0, -50.0), 6: (0.0, 0.0, None), 7: (0.0, 1.5, None),
    }


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_sequence_numbers_are_exact_for_any_range_width(spark, width):
    # One hot key with most of the rows, a few small keys, and exact copies.
    rows = [("hot", i) for i in range(200)] + [("a", 5), ("a", 1), ("a", 5), ("b", 7)]
    df = spark.createDataFrame(rows, "k string, o bigint").repartition(7)
    out = sequence_number(df, "k", "o", "seq", range_width=width).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r["k"], []).append((r["o"], r["seq"]))
    for k, pairs in by_key.items():
        pairs.sort(key=lambda p: p[1])
        assert [s for _, s in pairs] == list(range(1, len(pairs) + 1))
        assert [o for o, _ in pairs] == sorted(o for o, _ in pairs)


def test_diagnosis_list_keeps_order_and_repeats(spark):
    rows = [("A", "R51", 3), ("A", "I10", 5), ("A", "R51", 9), ("A", None, 1), ("B", None, 2)]
    got = {r[0]: r[1] for r in diagnosis_lists(spark.createDataFrame(rows, "admission_id string, diagnosis_code string, src_ord bigint")).collect()}
    assert got == {"A": ["R51", "I10", "R51"], "B": []}


def test_histogram_keeps_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (10.0,)], "x double")
    got = [r["n"] for r in distributions.histogram(df, "x", 5).orderBy("bin").collect()]
    assert got == [2, 1, 0, 0, 1]


def test_histogram_of_a_constant(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = distributions.histogram(df, "x", 2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["n"]) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_box_stats(spark):
    df = spark.createDataFrame([("v", float(x)) for x in (1, 2, 3, 4, 100)], "g string, value double")
    r = distributions.box_stats(df, ["g"]).first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (2, 3, 4, 1, 4, 1)


def test_density_integrates_to_histogram_counts(spark):
    values = [float(x % 17) for x in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = distributions.density_curve(df, "x", 20).orderBy("point").collect()
    assert len(rows) == 200
    step = rows[1]["x"] - rows[0]["x"]
    width = (max(values) - min(values)) / 20
    area = sum(r["y"] for r in rows) * step / width
    assert 0.8 * len(values) < area < 1.05 * len(values)


def test_pivot_over_adlb_equals_raw_lab_means(spark, odd_dir):
    from clinspark.operators import sdtm
    from clinspark.plans import study

    labs = spark.read.parquet(f"{odd_dir}/labs.parquet")
    from_adlb = {r["USUBJID"]: (r["CREATINI"], r["GLUCOSE"]) for r in adam.subject_lab_means(study.build_adlb(spark, odd_dir)).collect()}
    from_raw = {r["USUBJID"]: (r["CREATINI"], r["GLUCOSE"]) for r in adam.lab_means_from_raw(labs, sdtm.subject_id).collect()}
    assert from_adlb.keys() == from_raw.keys()
    for k, (a, b) in from_adlb.items():
        assert a == pytest.approx(from_raw[k][0], nan_ok=True) and b == pytest.approx(from_raw[k][1], nan_ok=True)


def test_adsl_from_domains_equals_adsl_from_raw_tables(spark, odd_dir):
    from clinspark.functions import subject_id_joined
    from clinspark.operators import sdtm
    from clinspark.plans import study

    patients, encounters, vitals = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("patients", "encounters", "vitals"))
    from_domains = adam.adam_adsl(sdtm.sdtm_dm(patients), sdtm.sdtm_ho(encounters, patients), sdtm.sdtm_vs(vitals, patients))
    assert sorted(from_domains.collect(), key=repr) == sorted(study.build_adsl(spark, odd_dir).collect(), key=repr)
    full = adam.adam_adsl_full(
        sdtm.sdtm_dm_aged(patients),
        sdtm.sdtm_ho(encounters, patients, key=subject_id_joined),
        sdtm.sdtm_vs(vitals, patients, key=subject_id_joined),
    )
    assert sorted(full.collect(), key=repr) == sorted(study.build_adsl_full(spark, odd_dir).collect(), key=repr)
