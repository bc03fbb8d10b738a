"""Column functions and single operators on small rows built here, including
the awkward ones (leap days, midnight-crossing stays, NaN, missing values)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinspark.functions import (
    age_at_admission,
    age_completed_years,
    coerce_numeric,
    decimal_text,
    title_label,
    length_of_stay_days,
    percent_change,
    subject_id_joined,
    weekend_flag,
)
from clinspark.functions import text
from clinspark.functions.text import VITAL_CODES, code_lookup


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_test_code_collides_on_eight_characters(spark):
    got = _one(spark, text.test_code(F.col("t")), [("Creatinine",), ("Creatinine Clearance",), ("Glucose",)], "t string")
    assert got == ["CREATINI", "CREATINI", "GLUCOSE"]


def test_vital_code_lookup_is_exact(spark):
    rows = [("Systolic BP",), ("Pulse",), ("bmi",), ("BMI",)]
    assert _one(spark, code_lookup(F.col("m"), VITAL_CODES), rows, "m string") == ["SYSBP", None, None, "BMI"]


def test_coerce_numeric_rejects_text_and_nan(spark):
    rows = [("1.5",), ("<5",), ("NaN",), ("1d",), (None,), (" 2e1 ",)]
    assert _one(spark, coerce_numeric(F.col("x")), rows, "x string") == [1.5, None, None, None, None, 20.0]


def test_decimal_text(spark):
    known = {
        125.0: "125.0", 0.87: "0.87", float("nan"): None, None: None, 0.0: "0.0", 0.0001: "0.0001", -0.00012345: "-0.00012345",
        12345678.0: "12345678.0", -1e7: "-10000000.0", 123456789.125: "123456789.125", 1.5e20: "150000000000000000000.0", 9999999.5: "9999999.5",
    }
    assert _one(spark, decimal_text(F.col("x")), [(x,) for x in known], "x double") == list(known.values())


def test_completed_years_on_leap_day(spark):
    dob = dt.date(2000, 2, 29)
    rows = [(dob, dt.date(2023, 2, 28)), (dob, dt.date(2023, 3, 1)), (dt.date(2001, 1, 1), dt.date(2019, 1, 1))]
    got = _one(spark, age_completed_years(F.col("dob"), F.col("d")), rows, "dob date, d date")
    assert got == [22, 23, 18]


def test_truncated_age_at_admission(spark):
    rows = [(dt.date(2001, 1, 1), dt.datetime(2019, 1, 1, 12, 0)), (None, dt.datetime(2019, 1, 1))]
    got = _one(spark, age_at_admission(F.col("dob"), F.col("t")), rows, "dob date, t timestamp_ntz")
    assert got == [17, None]


def test_stay_length_counts_whole_days(spark):
    start = dt.datetime(2020, 1, 1, 23, 0)
    rows = [
        (start, dt.datetime(2020, 1, 2, 1, 0)),
        (start, dt.datetime(2020, 1, 3, 1, 0)),
        (start, dt.datetime(2020, 1, 4, 23, 0)),
        (start, None),
        (start, dt.datetime(2019, 12, 30)),
    ]
    got = _one(spark, length_of_stay_days(F.col("a"), F.col("b")), rows, "a timestamp_ntz, b timestamp_ntz")
    assert got == [1, 1, 3, 1, 1]


def test_weekend_flag(spark):
    rows = [(dt.datetime(2024, 1, 5),), (dt.datetime(2024, 1, 6),), (dt.datetime(2024, 1, 7),)]
    assert _one(spark, weekend_flag(F.col("t")), rows, "t timestamp_ntz") == [0, 1, 1]


def test_percent_change_guards_zero_base(spark):
    rows = [(125.0, 100.0), (1.5, 0.0), (None, 1.0)]
    assert _one(spark, percent_change(F.col("a"), F.col("b")), rows, "a double, b double") == [25.0, None, None]


def test_joined_subject_id_trims(spark):
    rows = [("ABC",), (" ABC ",), ("  ",)]
    got = _one(spark, subject_id_joined(F.col("p"), "EHR-001-"), rows, "p string")
    assert got == ["EHR-001-ABC", "EHR-001-ABC", "EHR-001"]


def test_labels_start_every_run_of_letters_with_a_capital(spark):
    rows = [("white_blood_cell_count",), ("free_T4 (repeat)",), ("sodium",), ("",), (None,)]
    assert _one(spark, title_label(F.col("n")), rows, "n string") == ["White Blood Cell Count", "Free T4 (Repeat)", "Sodium", "", None]


def test_parsing_is_strict_and_iso_part_is_lenient(spark):
    import pytest as _pytest

    from clinspark.functions import iso_date_part, parse_date, parse_timestamp

    ok = _one(spark, parse_date(F.col("s")), [("2020-02-29",)], "s string")
    assert ok == [dt.date(2020, 2, 29)]
    ts = _one(spark, parse_timestamp(F.col("s")), [("2020-01-03 09:17:00",)], "s string")
    assert ts == [dt.datetime(2020, 1, 3, 9, 17)]
    with _pytest.raises(Exception):
        _one(spark, parse_date(F.col("s")), [("2020-13-45",)], "s string")
    lenient = _one(spark, iso_date_part(F.col("s")), [("2020-01-02T10:00",), ("2020",), ("bad",)], "s string")
    assert lenient == [dt.date(2020, 1, 2), None, None]
