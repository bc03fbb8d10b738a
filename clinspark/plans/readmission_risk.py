"""How patients' traits change the risk of readmission over time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions import nan_to_null
from clinspark.operators.survival import cox_regression
from clinspark.operators.units import harmonised
from clinspark.plans.common import load, output_path, store
from clinspark.plans.hospital import times_to_readmission

COVARIATES = ("age", "male", "stay_days", "bmi", "glucose", "creatinine")


def risk_records(encounters: DataFrame, patients: DataFrame, labs: DataFrame, vitals: DataFrame) -> DataFrame:
    """One row per patient with a closed stay: ``patient_id, days, readmitted`` and
    the covariates, measured during the first closed stay.

    Readings count by their ``encounter_id`` unless dated after the discharge.
    Missing covariates get the mean of the patients who have them, or 0 if none has.
    """
    closed = encounters.where("discharge_date >= admission_date")
    index = closed.groupBy("patient_id").agg(F.min(F.struct("admission_date", "src_ord", "discharge_date", "encounter_id")).alias("i"))
    index = index.select("patient_id", "i.admission_date", "i.discharge_date", "i.encounter_id")

    person = patients.groupBy("patient_id").agg(F.min("dob").alias("dob"), F.min("gender").alias("gender"))
    results = harmonised(labs.distinct(), "test_name", "result_value", "unit").select("encounter_id", "date", F.lower("test").alias("kind"), F.col("standard_value").alias("value"))
    bmi = vitals.distinct().where("measure = 'BMI'").select("encounter_id", "date", F.lit("bmi").alias("kind"), nan_to_null(F.col("value")).alias("value"))
    kinds = ("bmi", "glucose", "creatinine")
    read = results.unionByName(bmi).where(F.col("kind").isin(*kinds)).join(index, "encounter_id")
    read = read.where(F.coalesce(F.col("date") <= F.col("discharge_date"), F.lit(True)))
    means = read.groupBy("patient_id").agg(*(F.avg(F.when(F.col("kind") == k, F.col("value"))).alias(k) for k in kinds))

    known = index.join(person, "patient_id", "left").join(means, "patient_id", "left").select(
        "patient_id",
        (F.datediff("discharge_date", "dob") / 365.25).alias("age"),
        (F.upper(F.trim("gender")) == "M").cast("double").alias("male"),
        F.datediff("discharge_date", "admission_date").cast("double").alias("stay_days"),
        *kinds,
    )
    usual = F.broadcast(known.agg(*(F.coalesce(F.avg(c), F.lit(0.0)).alias(f"{c}_mean") for c in COVARIATES)))  # one row
    filled = known.join(usual).select("patient_id", *(F.coalesce(c, f"{c}_mean").alias(c) for c in COVARIATES))
    return times_to_readmission(encounters).join(filled, "patient_id")


def readmission_cox_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every patient's time to readmission with the covariates, and estimate
    how each covariate multiplies the risk, with 95% limits."""
    records = risk_records(*load(spark, base_dir, "encounters", "patients", "labs", "vitals"))
    stored = store(spark, records, output_path(spark, base_dir, "models", "readmission_risk"))
    rows = []
    for effect in cox_regression(stored, "days", "readmitted", COVARIATES):
        b, e = effect.coefficient, effect.std_error
        ratios = (None,) * 3 if b is None else tuple(math.exp(b + k * e) for k in (0, -1.96, 1.96))
        rows.append((effect.covariate, b, e, *ratios))
    return spark.createDataFrame(rows, "covariate string, coefficient double, std_error double, hazard_ratio double, lower double, upper double")
