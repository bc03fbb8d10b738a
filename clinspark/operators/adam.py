"""SDTM domains to ADaM analysis datasets: ADSL (one row per DM row) and
ADLB (lab rows with baseline and change from baseline).

Subject-level derivations are aggregates keyed by the subject, joined back to
DM with left joins, so subjects without stays or vitals keep their row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.config import DEFAULT_STUDY, StudyConfig
from clinspark.functions import change_from_baseline, coerce_numeric, percent_change
from clinspark.operators.sdtm import conform
from clinspark.operators.sequence import first_non_null_by, first_value_by
from clinspark.schemas import ADLB, ADSL, ADSL_FULL


def stay_summary(ho: DataFrame, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """NHOSP (HO rows) and whether any stay's outcome is exactly the
    readmission term, per subject; one aggregate over one scan of HO."""
    return ho.groupBy("USUBJID").agg(
        F.count(F.lit(1)).alias("NHOSP"),
        F.bool_or(F.coalesce(F.col("HOTERM") == cfg.readmitted_term, F.lit(False))).alias("_readm"),
    )


def baseline_bmi(vs: DataFrame, missing_dates_first: bool = False) -> DataFrame:
    """BMIBL per subject: the value on the first BMI record by date, then
    VSSEQ, even when that value is missing.

    Missing dates sort last by default and first with ``missing_dates_first``.
    """
    date = F.col("VSDTC")
    missing = date.isNotNull() if missing_dates_first else date.isNull()
    return (
        vs.filter(F.col("VSTESTCD") == "BMI")
        .groupBy("USUBJID")
        .agg(first_value_by(F.col("VSSTRESN"), missing, date, F.col("VSSEQ")).alias("BMIBL"))
    )


def _subject_level(dm: DataFrame, ho: DataFrame, vs: DataFrame, cfg, missing_dates_first):
    stays = stay_summary(ho, cfg)
    bmi = baseline_bmi(vs, missing_dates_first)
    return (
        dm.join(stays, "USUBJID", "left")
        .join(bmi, "USUBJID", "left")
        .withColumns(
            {
                "NHOSP": F.coalesce(F.col("NHOSP"), F.lit(0)).cast("long"),
                "READM_FL": F.when(F.col("_readm"), F.lit("Y")).otherwise(F.lit("N")),
                "SAFFL": F.lit(cfg.safety_flag),
                "ITTFL": F.lit(cfg.itt_flag),
                "TRT01P": F.lit(cfg.treatment),
                "TRT01A": F.lit(cfg.treatment),
            }
        )
    )


def adam_adsl(dm: DataFrame, ho: DataFrame, vs: DataFrame, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Subject-level dataset: stays, readmission flag and baseline BMI per DM
    row (missing BMI dates sort last)."""
    return conform(_subject_level(dm, ho, vs, cfg, missing_dates_first=False), ADSL)


def adam_adsl_full(
    dm_aged: DataFrame, ho: DataFrame, vs: DataFrame, cfg: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """The restated ADSL: every column of the fifteen-column DM plus the
    derivations and the actual treatment; missing BMI dates sort first."""
    return conform(_subject_level(dm_aged, ho, vs, cfg, missing_dates_first=True), ADSL_FULL)


def lab_baseline(lb: DataFrame) -> DataFrame:
    """BASE per (subject, parameter): the first non-missing analysis value by
    date (missing dates last), then LBSEQ."""
    aval = coerce_numeric(F.col("LBSTRESN"))
    date = F.col("LBDTC")
    return lb.groupBy("USUBJID", F.col("LBTESTCD").alias("PARAMCD")).agg(
        first_non_null_by(aval, date.isNull(), date, F.col("LBSEQ")).alias("BASE")
    )


def lab_baseline_raw(labs: DataFrame, subject_key, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """BASE per (subject, parameter) straight from raw labs: LBSEQ follows
    src_ord within a subject and the patient join only repeats rows, so the
    first valued row by (date, src_ord) carries the same value."""
    from clinspark.functions import nan_to_null, test_code

    date = F.col("date")
    return labs.groupBy(
        subject_key(F.col("patient_id"), cfg.subject_prefix).alias("USUBJID"),
        test_code(F.col("test_name")).alias("PARAMCD"),
    ).agg(first_non_null_by(nan_to_null(F.col("result_value")), date.isNull(), date, F.col("src_ord")).alias("BASE"))


def adam_adlb(
    lb: DataFrame, adsl: DataFrame, cfg: StudyConfig = DEFAULT_STUDY, baseline: DataFrame | None = None
) -> DataFrame:
    """Lab analysis dataset: each LB row once per ADSL row of its subject (once
    with NULL treatment if none), with AVAL, BASE, CHG and PCHG. ``baseline``
    (USUBJID, PARAMCD, BASE) may be given when it is cheaper to compute
    elsewhere; by default it comes from ``lb``."""
    aval = coerce_numeric(F.col("LBSTRESN"))
    treated = lb.join(adsl.select("USUBJID", "TRT01P", "SAFFL"), "USUBJID", "left")
    with_base = treated.withColumn("PARAMCD", F.col("LBTESTCD")).join(
        lab_baseline(lb) if baseline is None else baseline, ["USUBJID", "PARAMCD"], "left"
    )
    return conform(
        with_base.withColumns(
            {
                "AVAL": aval,
                "PARAM": F.col("LBTEST"),
                "AVALU": F.col("LBSTRESU"),
            }
        ).withColumns(
            {
                "CHG": change_from_baseline(F.col("AVAL"), F.col("BASE")),
                "PCHG": percent_change(F.col("AVAL"), F.col("BASE")),
                "ANL01FL": F.lit(cfg.analysis_flag),
            }
        ),
        ADLB,
    )


def adlb_change_summary(adlb: DataFrame) -> DataFrame:
    """Per parameter: rows, and count and mean of CHG and PCHG where present."""
    return adlb.groupBy("PARAMCD").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("CHG").alias("n_chg"),
        F.avg("CHG").alias("mean_chg"),
        F.count("PCHG").alias("n_pchg"),
        F.avg("PCHG").alias("mean_pchg"),
    )


def subject_lab_means(adlb_or_lb: DataFrame, params: tuple[str, ...] = ("CREATINI", "GLUCOSE")) -> DataFrame:
    """Mean analysis value per subject, one column per parameter code, over
    rows with a value; subjects with no valued row are absent.

    Works on ADLB (AVAL, PARAMCD) or directly on LB (LBSTRESN, LBTESTCD): the
    ADSL join only repeats rows, which leaves means unchanged.
    """
    if "AVAL" in adlb_or_lb.columns:
        value, code = F.col("AVAL"), F.col("PARAMCD")
    else:
        value, code = coerce_numeric(F.col("LBSTRESN")), F.col("LBTESTCD")
    valued = adlb_or_lb.select("USUBJID", code.alias("_code"), value.alias("_v")).filter(
        F.col("_v").isNotNull()
    )
    return valued.groupBy("USUBJID").agg(
        *[F.avg(F.when(F.col("_code") == p, F.col("_v"))).alias(p) for p in params]
    )


def patient_copies(patients: DataFrame) -> DataFrame:
    """Rows per raw patient id (a stored id repeats its DM and fact rows)."""
    return patients.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_copies"))


def adsl_from_raw(
    dm: DataFrame,
    patients: DataFrame,
    encounters: DataFrame,
    vitals: DataFrame,
    subject_key,
    cfg: StudyConfig = DEFAULT_STUDY,
    missing_dates_first: bool = False,
    schema=ADSL,
) -> DataFrame:
    """ADSL straight from the raw tables, with aggregates only.

    Gives the same rows as building HO and VS and then ADSL: an HO row is an
    encounter row repeated once per copy of its patient id, so NHOSP is the
    sum of those copy counts; VSSEQ follows src_ord within a subject, so the
    first BMI record is the first by (date, src_ord). Every aggregate runs
    before its join, and no per-subject numbering is needed.
    """
    copies = patient_copies(patients)
    key = subject_key(F.col("patient_id"), cfg.subject_prefix)
    stays = (
        encounters.join(copies, "patient_id", "left")
        .groupBy(key.alias("USUBJID"))
        .agg(
            F.sum(F.coalesce(F.col("_copies"), F.lit(1))).alias("NHOSP"),
            F.bool_or(F.coalesce(F.col("outcome") == cfg.readmitted_term, F.lit(False))).alias("_readm"),
        )
    )
    date = F.col("date")
    missing = date.isNotNull() if missing_dates_first else date.isNull()
    bmi = (
        vitals.filter(F.col("measure") == "BMI")
        .groupBy(key.alias("USUBJID"))
        .agg(first_value_by(F.col("value"), missing, date, F.col("src_ord")).alias("BMIBL"))
    )
    return conform(
        dm.join(stays, "USUBJID", "left")
        .join(bmi, "USUBJID", "left")
        .withColumns(
            {
                "NHOSP": F.coalesce(F.col("NHOSP"), F.lit(0)).cast("long"),
                "READM_FL": F.when(F.col("_readm"), F.lit("Y")).otherwise(F.lit("N")),
                "SAFFL": F.lit(cfg.safety_flag),
                "ITTFL": F.lit(cfg.itt_flag),
                "TRT01P": F.lit(cfg.treatment),
                "TRT01A": F.lit(cfg.treatment),
            }
        ),
        schema,
    )


def lab_means_from_raw(labs: DataFrame, subject_key, cfg: StudyConfig = DEFAULT_STUDY, params=("CREATINI", "GLUCOSE")) -> DataFrame:
    """Mean lab value per subject and parameter code straight from raw labs:
    the patient join of LB and the ADSL join of ADLB only repeat rows, which
    leaves means unchanged, and orphans keep their own subject key."""
    from clinspark.functions import nan_to_null, test_code

    value = nan_to_null(F.col("result_value"))
    code = test_code(F.col("test_name"))
    valued = labs.select(
        subject_key(F.col("patient_id"), cfg.subject_prefix).alias("USUBJID"), code.alias("_code"), value.alias("_v")
    ).filter(F.col("_v").isNotNull())
    return valued.groupBy("USUBJID").agg(
        *[F.avg(F.when(F.col("_code") == p, F.col("_v"))).alias(p) for p in params]
    )


def baseline_bmi_raw(vitals: DataFrame, subject_key, cfg: StudyConfig = DEFAULT_STUDY, missing_dates_first: bool = False) -> DataFrame:
    """BMIBL per subject from raw vitals: value of the first BMI record by
    date (missing dates last unless ``missing_dates_first``), then src_ord."""
    date = F.col("date")
    missing = date.isNotNull() if missing_dates_first else date.isNull()
    return (
        vitals.filter(F.col("measure") == "BMI")
        .groupBy(subject_key(F.col("patient_id"), cfg.subject_prefix).alias("USUBJID"))
        .agg(first_value_by(F.col("value"), missing, date, F.col("src_ord")).alias("BMIBL"))
    )


def baseline_flags(adlb: DataFrame) -> DataFrame:
    """ABLFL: 'Y' on the record each subject's BASE is taken from (the first
    with a value by date, missing dates last, then LBSEQ), NULL elsewhere.

    The chosen sequence number per (subject, parameter) is a partially
    aggregated ``min_by``, joined back on its key; no per-subject ordering.
    """
    date = F.col("LBDTC")
    chosen = (
        adlb.filter(F.col("AVAL").isNotNull())
        .groupBy("USUBJID", "PARAMCD")
        .agg(F.min_by(F.col("LBSEQ"), F.struct(date.isNull(), date, F.col("LBSEQ"))).alias("_base_seq"))
    )
    flagged = adlb.join(chosen, ["USUBJID", "PARAMCD"], "left")
    return flagged.select(
        "USUBJID",
        "PARAMCD",
        "LBSEQ",
        "LBDTC",
        "AVAL",
        "BASE",
        F.when(F.col("LBSEQ") == F.col("_base_seq"), F.lit("Y")).alias("ABLFL"),
    )
