"""Raw study tables to CDISC SDTM tabulation domains: DM, LB, VS and HO.

Each fact row is attached to the patients table by a left join on the raw
patient id: orphans are kept, and a patient id stored twice doubles its rows
(the mapping does not deduplicate). Sequence numbers follow the file order
recorded in ``src_ord``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinspark.config import DEFAULT_AS_OF, DEFAULT_STUDY, StudyConfig
from clinspark.functions import (
    age_completed_years,
    code_lookup,
    decimal_text,
    iso_date_text,
    nan_to_null,
    subject_id,
    subject_id_joined,
    test_code,
)
from clinspark.functions.text import VITAL_CODES
from clinspark.operators.sequence import sequence_number
from clinspark.schemas import DM, DM_AGED, HO, LB, VS

SubjectKey = Callable[[Column, str], Column]


def null_of(dtype: str, name: str) -> Column:
    return F.lit(None).cast(dtype).alias(name)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types;
    columns the frame lacks are added as typed NULLs."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def attach_subject(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Left join on ``patient_id`` that adds no column: orphans stay once, an id
    present twice in patients doubles the fact rows."""
    return facts.join(patients.select("patient_id"), "patient_id", "left")


def sdtm_dm(patients: DataFrame, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Demographics: one DM row per patients row, ids and values as stored."""
    pid = F.col("patient_id")
    return conform(
        patients.select(
            F.lit(cfg.study_id).alias("STUDYID"),
            F.lit("DM").alias("DOMAIN"),
            subject_id(pid, cfg.subject_prefix).alias("USUBJID"),
            pid.alias("SUBJID"),
            F.lit(cfg.site_id).alias("SITEID"),
            F.lit(cfg.age_unit).alias("AGEU"),
            F.col("gender").alias("SEX"),
            F.col("race").alias("RACE"),
            F.lit(cfg.arm_code).alias("ARMCD"),
            F.lit(cfg.arm).alias("ARM"),
            F.lit(cfg.arm_code).alias("ACTARMCD"),
            F.lit(cfg.arm).alias("ACTARM"),
            F.lit(cfg.country).alias("COUNTRY"),
            iso_date_text(F.col("dob")).alias("BRTHDTC"),
        ),
        DM,
    )


def sdtm_dm_aged(
    patients: DataFrame, as_of: dt.date = DEFAULT_AS_OF, cfg: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Fifteen-column DM with AGE in completed years as of ``as_of`` and the
    subject id built from the trimmed patient id."""
    pid = F.col("patient_id")
    return conform(
        patients.select(
            F.lit(cfg.study_id).alias("STUDYID"),
            F.lit("DM").alias("DOMAIN"),
            subject_id_joined(pid, cfg.subject_prefix).alias("USUBJID"),
            pid.alias("SUBJID"),
            F.lit(cfg.site_id).alias("SITEID"),
            age_completed_years(F.col("dob"), as_of).alias("AGE"),
            F.lit(cfg.age_unit).alias("AGEU"),
            F.col("gender").alias("SEX"),
            F.col("race").alias("RACE"),
            F.lit(cfg.arm_code).alias("ARMCD"),
            F.lit(cfg.arm).alias("ARM"),
            F.lit(cfg.arm_code).alias("ACTARMCD"),
            F.lit(cfg.arm).alias("ACTARM"),
            F.lit(cfg.country).alias("COUNTRY"),
            iso_date_text(F.col("dob")).alias("BRTHDTC"),
        ),
        DM_AGED,
    )


def _keyed(facts: DataFrame, patients: DataFrame, cfg: StudyConfig, key: SubjectKey) -> DataFrame:
    return attach_subject(facts, patients).withColumn(
        "USUBJID", key(F.col("patient_id"), cfg.subject_prefix)
    )


def sdtm_lb(
    labs: DataFrame,
    patients: DataFrame,
    cfg: StudyConfig = DEFAULT_STUDY,
    key: SubjectKey = subject_id,
) -> DataFrame:
    """Laboratory results: LBSEQ in file order per subject, numbers as text and
    as doubles (NaN read as missing), no unit conversion."""
    keyed = _keyed(labs, patients, cfg, key)
    return conform(_lb_columns(sequence_number(keyed, "USUBJID", "src_ord", "LBSEQ"), "LBSEQ", cfg), LB)


def unnumbered_lb(labs: DataFrame, patients: DataFrame, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """LB rows that carry ``src_ord`` instead of LBSEQ, so that they can be
    stored as they arrive; :func:`number_lb` numbers them."""
    return _lb_columns(_keyed(labs, patients, cfg, subject_id), "src_ord", cfg)


def number_lb(rows: DataFrame) -> DataFrame:
    """LB from the rows of :func:`unnumbered_lb`."""
    return conform(sequence_number(rows, "USUBJID", "src_ord", "LBSEQ"), LB)


def _lb_columns(keyed: DataFrame, order: str, cfg: StudyConfig) -> DataFrame:
    value = nan_to_null(F.col("result_value"))
    return keyed.withColumn("_text", decimal_text(value)).select(
        F.lit(cfg.study_id).alias("STUDYID"),
        F.lit("LB").alias("DOMAIN"),
        "USUBJID",
        order,
        test_code(F.col("test_name")).alias("LBTESTCD"),
        F.col("test_name").alias("LBTEST"),
        F.lit(cfg.lab_category).alias("LBCAT"),
        F.col("_text").alias("LBORRES"),
        F.col("unit").alias("LBORRESU"),
        F.col("_text").alias("LBSTRESC"),
        value.alias("LBSTRESN"),
        F.col("unit").alias("LBSTRESU"),
        iso_date_text(F.col("date")).alias("LBDTC"),
        F.lit(cfg.visit_number).alias("VISITNUM"),
        F.lit(cfg.visit).alias("VISIT"),
    )


def sdtm_vs(
    vitals: DataFrame,
    patients: DataFrame,
    cfg: StudyConfig = DEFAULT_STUDY,
    key: SubjectKey = subject_id,
) -> DataFrame:
    """Vital signs: VSSEQ in file order per subject; measure names mapped to
    codes exactly (case and blanks matter), unknown names to NULL."""
    keyed = _keyed(vitals, patients, cfg, key)
    numbered = sequence_number(keyed, "USUBJID", "src_ord", "VSSEQ")
    value = F.col("value")
    return conform(
        numbered.withColumn("_text", decimal_text(value)).select(
            F.lit(cfg.study_id).alias("STUDYID"),
            F.lit("VS").alias("DOMAIN"),
            "USUBJID",
            "VSSEQ",
            code_lookup(F.col("measure"), VITAL_CODES).alias("VSTESTCD"),
            F.col("measure").alias("VSTEST"),
            F.col("_text").alias("VSORRES"),
            F.col("unit").alias("VSORRESU"),
            F.col("_text").alias("VSSTRESC"),
            value.alias("VSSTRESN"),
            F.col("unit").alias("VSSTRESU"),
            iso_date_text(F.col("date")).alias("VSDTC"),
        ),
        VS,
    )


def sdtm_ho(
    encounters: DataFrame,
    patients: DataFrame,
    cfg: StudyConfig = DEFAULT_STUDY,
    key: SubjectKey = subject_id,
) -> DataFrame:
    """Hospital stays: one HO row per encounter row (times patient copies),
    HOSEQ in file order, outcome and diagnosis kept as stored."""
    keyed = _keyed(encounters, patients, cfg, key)
    numbered = sequence_number(keyed, "USUBJID", "src_ord", "HOSEQ")
    return conform(
        numbered.select(
            F.lit(cfg.study_id).alias("STUDYID"),
            F.lit("HO").alias("DOMAIN"),
            "USUBJID",
            "HOSEQ",
            F.lit(cfg.stay_decode).alias("HODECOD"),
            F.col("outcome").alias("HOTERM"),
            iso_date_text(F.col("admission_date")).alias("HOSTDTC"),
            iso_date_text(F.col("discharge_date")).alias("HOENDTC"),
            F.col("diagnosis_code").alias("HOCAT"),
        ),
        HO,
    )


def stays_per_subject(ho: DataFrame) -> DataFrame:
    """HO rows per subject key."""
    return ho.groupBy("USUBJID").agg(F.count(F.lit(1)).alias("n_stays"))


def readmitted_subjects(ho: DataFrame, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Distinct subjects with a stay whose outcome is exactly the readmission term."""
    return ho.filter(F.col("HOTERM") == cfg.readmitted_term).select("USUBJID").distinct()


def next_stay_flags(encounters: DataFrame, window_days: int = 30) -> DataFrame:
    """For each distinct stay row, the next admission date of the same patient
    (later date, or the same date with a larger src_ord), the days from
    discharge to it, and whether it falls within ``window_days``.

    Rows are ordered within (patient, admission date) only; the step to the
    next day comes from the distinct (patient, date) pairs. A patient with a
    very large share of the rows is thus spread over its dates instead of
    being ordered in one task.
    """
    rows = encounters.distinct()
    by_day = Window.partitionBy("patient_id", "admission_date").orderBy("src_ord")
    days = rows.select("patient_id", "admission_date").distinct()
    following = days.withColumn(
        "_next_day", F.lead("admission_date").over(Window.partitionBy("patient_id").orderBy("admission_date"))
    )
    flagged = rows.withColumn("_later_same_day", F.lead("src_ord").over(by_day).isNotNull()).join(
        following, ["patient_id", "admission_date"], "left"
    )
    nxt = F.when(F.col("_later_same_day"), F.col("admission_date")).otherwise(F.col("_next_day"))
    gap = F.datediff(F.col("next_admission_date"), F.col("discharge_date")).cast("long")
    return flagged.withColumn("next_admission_date", nxt).select(
        "encounter_id",
        "patient_id",
        "src_ord",
        "next_admission_date",
        gap.alias("days_to_next"),
        F.when(F.col("next_admission_date").isNull(), F.lit(0))
        .when(F.col("discharge_date").isNull(), F.lit(None))
        .when((gap >= 0) & (gap <= window_days), F.lit(1))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("readmit_30d"),
    )


def stays_per_subject_raw(encounters: DataFrame, patients: DataFrame, cfg: StudyConfig = DEFAULT_STUDY, key: SubjectKey = subject_id) -> DataFrame:
    """HO rows per subject without building HO: each encounter row counts
    once per copy of its patient id (once for an orphan)."""
    copies = patients.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_copies"))
    per_patient = encounters.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_patient.join(copies, "patient_id", "left")
        .groupBy(key(F.col("patient_id"), cfg.subject_prefix).alias("USUBJID"))
        .agg(F.sum(F.col("_n") * F.coalesce(F.col("_copies"), F.lit(1))).alias("n_stays"))
    )


def readmitted_subjects_raw(encounters: DataFrame, cfg: StudyConfig = DEFAULT_STUDY, key: SubjectKey = subject_id) -> DataFrame:
    """Distinct subjects with a stay whose outcome is exactly the readmission
    term; the filter reaches the encounters scan and no join is needed (a
    patient join only repeats rows)."""
    return (
        encounters.filter(F.col("outcome") == cfg.readmitted_term)
        .select(key(F.col("patient_id"), cfg.subject_prefix).alias("USUBJID"))
        .distinct()
    )


def previous_stay_gaps(encounters: DataFrame) -> DataFrame:
    """For each distinct stay row, the discharge date of the patient's
    previous stay (earlier admission date, or the same date with a smaller
    src_ord) and the days from it to this admission.

    As in :func:`next_stay_flags`, rows are ordered within (patient, day)
    only; the last stay of each earlier day comes from the distinct
    (patient, day) summaries.
    """
    rows = encounters.distinct()
    by_day = Window.partitionBy("patient_id", "admission_date").orderBy("src_ord")
    days = rows.groupBy("patient_id", "admission_date").agg(
        F.max_by("discharge_date", "src_ord").alias("_last_discharge")
    )
    earlier = days.withColumn(
        "_prev_day_discharge",
        F.lag("_last_discharge").over(Window.partitionBy("patient_id").orderBy("admission_date")),
    ).drop("_last_discharge")
    flagged = (
        rows.withColumn("_same_day_prev", F.lag("discharge_date").over(by_day))
        .withColumn("_has_same_day_prev", F.lag("src_ord").over(by_day).isNotNull())
        .join(earlier, ["patient_id", "admission_date"], "left")
    )
    prev = F.when(F.col("_has_same_day_prev"), F.col("_same_day_prev")).otherwise(F.col("_prev_day_discharge"))
    return flagged.withColumn("previous_discharge_date", prev).select(
        "encounter_id",
        "patient_id",
        "src_ord",
        "admission_date",
        "previous_discharge_date",
        F.datediff(F.col("admission_date"), F.col("previous_discharge_date")).cast("long").alias("days_since_previous"),
    )
