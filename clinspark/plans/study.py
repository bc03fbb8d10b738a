"""Study workflow queries: raw tables -> SDTM -> ADaM -> summaries.

Each public function takes ``(spark, base_dir)`` where ``base_dir`` holds the
raw Parquet tables, and returns a DataFrame. Functions whose job is to produce
a stored dataset write it under the workspace and return the stored copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.config import DEFAULT_AS_OF
from clinspark.functions import age_completed_years, age_fractional, subject_id_joined
from clinspark.operators import adam, sdtm
from clinspark.operators.profile import frequency_table, summary_means
from clinspark.plans.common import load, output_path, store
from clinspark.schemas import ADSL_FULL
from clinspark.sources import sorted_table_sink, read_layer


# -- building blocks ---------------------------------------------------------------

def _dm(spark, base_dir):
    (patients,) = load(spark, base_dir, "patients")
    return sdtm.sdtm_dm(patients)


def _lb(spark, base_dir):
    labs, patients = load(spark, base_dir, "labs", "patients")
    return sdtm.sdtm_lb(labs, patients)


def _vs(spark, base_dir, key=sdtm.subject_id):
    vitals, patients = load(spark, base_dir, "vitals", "patients")
    return sdtm.sdtm_vs(vitals, patients, key=key)


def _ho(spark, base_dir, key=sdtm.subject_id):
    encounters, patients = load(spark, base_dir, "encounters", "patients")
    return sdtm.sdtm_ho(encounters, patients, key=key)


def build_adsl(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADSL from the raw tables (aggregates only), not stored."""
    patients, encounters, vitals = load(spark, base_dir, "patients", "encounters", "vitals")
    return adam.adsl_from_raw(sdtm.sdtm_dm(patients), patients, encounters, vitals, sdtm.subject_id)


def build_adsl_full(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The restated ADSL from the raw tables (trimmed subject ids), not stored."""
    patients, encounters, vitals = load(spark, base_dir, "patients", "encounters", "vitals")
    return adam.adsl_from_raw(
        sdtm.sdtm_dm_aged(patients, as_of),
        patients,
        encounters,
        vitals,
        subject_id_joined,
        missing_dates_first=True,
        schema=ADSL_FULL,
    )


def build_adlb(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADLB from the raw tables, not stored (baseline from the raw labs)."""
    (labs,) = load(spark, base_dir, "labs")
    return adam.adam_adlb(
        _lb(spark, base_dir), build_adsl(spark, base_dir), baseline=adam.lab_baseline_raw(labs, sdtm.subject_id)
    )


# -- tabulation domains ------------------------------------------------------------

def sdtm_dm(spark: SparkSession, base_dir: str) -> DataFrame:
    """DM, one row per patients row, stored in the tabulation layer."""
    return store(spark, _dm(spark, base_dir), output_path(spark, base_dir, "tabulation", "DM"))


def sdtm_dm_aged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen-column DM with age in completed years as of 2025-01-01."""
    (patients,) = load(spark, base_dir, "patients")
    return sdtm.sdtm_dm_aged(patients, DEFAULT_AS_OF)


def sdtm_lb(spark: SparkSession, base_dir: str) -> DataFrame:
    """LB with per-subject sequence numbers in file order, stored."""
    return store(spark, _lb(spark, base_dir), output_path(spark, base_dir, "tabulation", "LB"))


def sdtm_vs(spark: SparkSession, base_dir: str) -> DataFrame:
    """VS with per-subject sequence numbers in file order, stored."""
    return store(spark, _vs(spark, base_dir), output_path(spark, base_dir, "tabulation", "VS"))


def sdtm_ho(spark: SparkSession, base_dir: str) -> DataFrame:
    """HO, one row per stay record, stored."""
    return store(spark, _ho(spark, base_dir), output_path(spark, base_dir, "tabulation", "HO"))


def stays_per_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of HO rows per subject key."""
    encounters, patients = load(spark, base_dir, "encounters", "patients")
    return sdtm.stays_per_subject_raw(encounters, patients)


def readmitted_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects with at least one stay whose outcome is exactly READMITTED."""
    (encounters,) = load(spark, base_dir, "encounters")
    return sdtm.readmitted_subjects_raw(encounters)


def readmission_30day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct stay: the patient's next admission and whether it came
    within 30 days of discharge."""
    (encounters,) = load(spark, base_dir, "encounters")
    return sdtm.next_stay_flags(encounters, 30)


def subject_stay_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct stay: the previous stay's discharge and the days since it."""
    (encounters,) = load(spark, base_dir, "encounters")
    return sdtm.previous_stay_gaps(encounters)


def baseline_bmi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline BMI per subject having a BMI record (earliest record's value).

    Computed on raw vitals: VSSEQ follows src_ord within a subject, and the
    patient join only repeats rows."""
    (vitals,) = load(spark, base_dir, "vitals")
    return adam.baseline_bmi_raw(vitals, sdtm.subject_id)


def patient_ages(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Completed, fractional and truncated ages per patients row."""
    (patients,) = load(spark, base_dir, "patients")
    frac = age_fractional(F.col("dob"), as_of)
    return patients.select(
        "patient_id",
        "dob",
        age_completed_years(F.col("dob"), as_of).alias("age_completed"),
        frac.alias("age_fractional"),
        frac.cast("long").alias("age_truncated"),
    )


# -- analysis datasets -------------------------------------------------------------

def adam_adsl(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADSL stored in the analysis layer."""
    return store(spark, build_adsl(spark, base_dir), output_path(spark, base_dir, "analysis", "ADSL"))


def adam_adsl_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restated ADSL, stored ordered by USUBJID."""
    path = output_path(spark, base_dir, "analysis", "ADSL_FULL")
    sorted_table_sink(build_adsl_full(spark, base_dir), path, ["USUBJID"])
    return read_layer(spark, path)


def adam_adlb(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADLB stored in the analysis layer ordered by USUBJID, PARAMCD, LBDTC."""
    path = output_path(spark, base_dir, "analysis", "ADLB")
    sorted_table_sink(build_adlb(spark, base_dir), path, ["USUBJID", "PARAMCD", "LBDTC"])
    return read_layer(spark, path)


def adlb_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-from-baseline counts and means per lab parameter."""
    return adam.adlb_change_summary(build_adlb(spark, base_dir))


def adlb_baseline_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADLB records with the baseline-record flag ABLFL."""
    return adam.baseline_flags(build_adlb(spark, base_dir))


def subject_lab_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean analysis value per subject for CREATINI and GLUCOSE."""
    (labs,) = load(spark, base_dir, "labs")
    return adam.lab_means_from_raw(labs, sdtm.subject_id)


def readmission_rate_by_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects, readmitted subjects and rate per (SEX, RACE) of ADSL."""
    adsl = build_adsl(spark, base_dir)
    return adsl.groupBy("SEX", "RACE").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.count_if(F.col("READM_FL") == "Y").alias("readmitted"),
    ).withColumn("rate", F.col("readmitted") / F.col("subjects"))


def adsl_summary_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mean, min and max of NHOSP and BMIBL over ADSL."""
    return summary_means(build_adsl(spark, base_dir), ["NHOSP", "BMIBL"])


def adsl_frequency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency check of READM_FL and SAFFL over the restated ADSL."""
    return frequency_table(build_adsl_full(spark, base_dir), ["READM_FL", "SAFFL"])


def adsl_implementation_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects whose NHOSP, READM_FL or BMIBL differ between the two ADSL rule sets."""
    return adam_diff(build_adsl(spark, base_dir), build_adsl_full(spark, base_dir))


def adam_diff(first: DataFrame, restated: DataFrame) -> DataFrame:
    """Per SUBJID and field, the differing values of two ADSL versions as text."""
    fields = ["NHOSP", "READM_FL", "BMIBL"]

    def per_subject(df, tag):
        return df.groupBy("SUBJID").agg(
            *[F.first(F.col(f).cast("string"), ignorenulls=False).alias(f"{tag}_{f}") for f in fields]
        )

    a = per_subject(first, "a")
    b = per_subject(restated, "b")
    joined = a.join(b, "SUBJID", "inner")
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"a_{f}").alias("first_value"),
                    F.col(f"b_{f}").alias("restated_value"),
                )
                for f in fields
            ]
        )
    )
    return (
        joined.select("SUBJID", rows.alias("d"))
        .select("SUBJID", "d.field", "d.first_value", "d.restated_value")
        .filter(~F.col("first_value").eqNullSafe(F.col("restated_value")))
    )


# -- restated SAS-style jobs -------------------------------------------------------

def sas_dm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the aged DM ordered by USUBJID; return its frequency check of SEX, RACE and ARM."""
    (patients,) = load(spark, base_dir, "patients")
    path = output_path(spark, base_dir, "tabulation", "DM_AGED")
    sorted_table_sink(sdtm.sdtm_dm_aged(patients, DEFAULT_AS_OF), path, ["USUBJID"])
    return frequency_table(read_layer(spark, path), ["SEX", "RACE", "ARM"])


def sas_adsl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the restated ADSL ordered by USUBJID; write its frequency check of
    READM_FL and SAFFL; return the summary of NHOSP and BMIBL."""
    stored = adam_adsl_full(spark, base_dir)
    store(
        spark,
        frequency_table(stored, ["READM_FL", "SAFFL"]),
        output_path(spark, base_dir, "checks", "ADSL_FREQ"),
    )
    return summary_means(stored, ["NHOSP", "BMIBL"])
