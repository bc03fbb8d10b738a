"""Hospital and laboratory queries on results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clinspark.operators.units import harmonised
from pyspark.sql import functions as F

from clinspark.plans import hospital


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_units_and_status(spark):
    rows = [
        (" sodium (serum)", 140.0, "mmol/L"), ("Glucose", 5.0, "MMOL/l"), ("Creatinine", 1.0, "mg/dl "), ("Creatinine", 1.0, "mg/dL"),
        ("Creatinine Clearance", 90.0, "mg/dL"), ("Lactate", 1.0, "mg/dL"), ("Glucose", float("nan"), None),
    ]
    df = spark.createDataFrame(rows, "name string, v double, u string")
    got = [(r.test, r.factor, r.status, r.standard_value) for r in harmonised(df, "name", "v", "u").collect()]
    assert got == [
        ("Sodium", 1.0, "converted", 140.0), ("Glucose", 18.016, "converted", pytest.approx(90.08)), ("Creatinine", 1.0, "converted", 1.0),
        ("Creatinine", 1.0, "as_delivered", 1.0), ("Creatinine Clearance", None, "unknown", None), (None, None, "unknown", None), ("Glucose", None, "unknown", None),
    ]


def test_census_counts_each_night(spark):
    rows = [
        ("a", "Urgent", at(1), at(3), 1), ("a", "Urgent", at(1), at(4), 2), ("b", "Urgent", at(2), at(2, 5), 3),
        ("c", "Elective", at(4), None, 4), ("d", "Urgent", at(3), at(2), 5),
    ]
    df = spark.createDataFrame(rows, "admission_id string, admission_type string, admittime timestamp_ntz, dischtime timestamp_ntz, src_ord long")
    got = {(r.census_date.day, r.admission_type): (r.admitted, r.discharged, r.occupied) for r in hospital.bed_census(df).collect()}
    assert len(got) == 8
    assert [got[d, "Urgent"] for d in (1, 2, 3, 4)] == [(1, 0, 1), (1, 1, 1), (0, 0, 1), (0, 1, 0)]
    assert [got[d, "Elective"] for d in (1, 4)] == [(0, 0, 0), (1, 0, 1)]


def test_creatinine_rises_within_48_hours(spark):
    values = [(at(1, 23, 59), 1.0), (at(3, 23, 59), 1.3), (at(3, 23, 59), 1.0), (at(6), 1.6), (at(9), 5.0), (at(10), None)]
    rows = [("a", "Creatinine", v, "mg/dL", t, i) for i, (t, v) in enumerate(values)]
    df = spark.createDataFrame([*rows, rows[1]], "admission_id string, item_name string, value double, value_unit string, charttime timestamp_ntz, src_ord long")
    got = sorted((r.src_ord, r.lowest_48h, r.rise) for r in hospital.creatinine_rises(df).collect())
    assert got == [(1, 1.0, 0.3)]


def test_pairs_count_admissions_once(spark):
    rows = [("1", "i10"), ("1", " I10 "), ("1", "E11"), ("2", "I10"), ("2", "E11"), ("3", "I10"), ("4", "R51"), ("5", None)]
    got = hospital.pairs_of_codes(spark.createDataFrame(rows, "admission_id string, diagnosis_code string")).collect()
    assert [tuple(r) for r in got] == [("E11", "I10", 2, pytest.approx(2 * 4 / (2 * 3)))]


def test_features_with_more_than_ten_thousand_lab_items(spark):
    from clinspark.operators.admissions import AdmissionLevels, lab_means_map

    items = tuple(f"item {i:05d}" for i in range(12_000))
    levels = AdmissionLevels(lab_items=items, categories={})
    df = spark.createDataFrame([({"lab_mean_item 00007": 2.5},), (None,)], "lab_means map<string,double>")
    got = [r.m for r in df.select(lab_means_map(levels).alias("m")).collect()]
    assert [len(m) for m in got] == [12_000, 12_000]
    assert got[0]["lab_mean_item 00007"] == 2.5 and got[1]["lab_mean_item 00007"] == 0.0


def test_shift_from_first_to_last_category(spark):
    rows = [
        ("A", "2020-01-01", "Glucose", 69.0, 2),
        ("A", "2020-01-01", "Glucose", 100.0, 1),  # first of its day
        ("A", "2020-02-01", "Glucose", 141.0, 3),
        ("A", "2020-02-01", "Glucose", 141.0, 3),
        ("B", "2020-01-01", "Glucose", 140.0, 4),
        ("B", "2020-01-01", "Glucose", 10.0, 5),  # no later day
        ("C", None, "Glucose", 10.0, 6),
        ("C", "2020-01-01", "Glucose", None, 7),
        ("C", "2020-01-01", "Sodium", 1.0, 8),
    ]
    labs = spark.createDataFrame(rows, "patient_id string, date string, test_name string, result_value double, src_ord long")
    labs = labs.withColumns({"date": F.to_date("date"), "unit": F.lit("mg/dL")})
    got = sorted(map(tuple, hospital.range_shifts(hospital.range_flags(labs)).collect()))
    assert got == [("Glucose", "NORMAL", "HIGH", 1, 50.0), ("Glucose", "NORMAL", "MISSING", 1, 50.0)]


def test_share_not_readmitted(spark):
    rows = [
        ("A", "2020-01-01", "2020-01-01", 1),  # a stay of one day isn't its own readmission
        ("A", "2020-01-03", None, 2),
        ("B", "2020-01-01", "2020-01-08", 3),
        ("B", "2020-01-09", "2020-01-02", 4),  # ends before it begins
        ("C", "2020-01-01", "2020-01-05", 5),
        ("C", "2020-01-10", None, 6),
        ("D", "2020-01-02", None, 7),
    ]
    stays = spark.createDataFrame(rows, "patient_id string, admission_date string, discharge_date string, src_ord long")
    stays = stays.withColumns({c: F.to_date(c) for c in ("admission_date", "discharge_date")})
    times = hospital.times_to_readmission(stays)
    assert sorted(map(tuple, times.collect())) == [("A", 2, True), ("B", 2, False), ("C", 5, True)]
    first, last = hospital.share_not_readmitted(times).orderBy("days").collect()
    assert tuple(first)[:3] == (2, 3, 1) and abs(first.not_readmitted - 2 / 3) < 1e-12
    assert tuple(last) == (5, 1, 1, 0.0)
