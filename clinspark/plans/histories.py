"""Queries over patients' histories: readings known at a time, and overlapping stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions import nan_to_null
from clinspark.operators.admissions import current_admissions
from clinspark.operators.histories import latest_known, overlaps
from clinspark.plans.common import load

# Output prefix by vital sign, as it is stored.
READINGS = {"systolic": "Systolic BP", "diastolic": "Diastolic BP", "bmi": "BMI"}


def labs_with_vitals(labs: DataFrame, vitals: DataFrame) -> DataFrame:
    """Each distinct lab result with the patient's latest blood pressure and BMI
    of that day or before, and their age in days."""
    day = F.datediff("date", F.lit("1970-01-01")).alias("day")
    read = vitals.where(F.col("date").isNotNull() & nan_to_null(F.col("value")).isNotNull())
    # One row per patient and day; of several readings the last filed counts.
    latest = (F.max_by("value", F.when(F.col("measure") == name, F.col("src_ord"))).alias(k) for k, name in READINGS.items())
    daily = read.where(F.col("measure").isin(*READINGS.values())).groupBy("patient_id", day).agg(*latest)
    values = {k: F.when(F.col(k).isNotNull(), F.struct(F.col(k).alias("value"), F.col("day").alias("day"))) for k in READINGS}
    results = labs.distinct().withColumn("day", day)
    known = latest_known(results, daily, "patient_id", "day", values)
    columns = []
    for k in READINGS:
        columns.append(F.col(f"{k}.value").alias(k if k == "bmi" else f"{k}_bp"))
        columns.append((F.col("day") - F.col(f"{k}.day")).cast("long").alias(f"{k}_days"))
    return results.join(known, ["patient_id", "day"], "left").select(
        "src_ord", "patient_id", "date", "test_name", nan_to_null(F.col("result_value")).alias("result_value"), *columns
    )


def lab_vitals_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study lab results beside the latest blood pressure and BMI known at the time."""
    return labs_with_vitals(*load(spark, base_dir, "labs", "vitals"))


def overlapping_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of one patient's current admissions that overlap in time."""
    (admissions,) = load(spark, base_dir, "admissions")
    stays = current_admissions(admissions, ["patient_id", "admittime", "dischtime"])
    return overlaps(stays, "patient_id", "admission_id", "admittime", "dischtime")
