"""Row validation for raw deliveries: each row gets the first rule it breaks
(or none), so accepted and quarantined rows can be written in one pass.

Membership rules ("unknown patient", "unknown encounter") are left joins to
the distinct keys of the parent table, never a collected key list. They are hash
joins, which needn't sort the rows that they check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failing(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else NULL."""
    expr = None
    for name, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def with_membership(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` occurs in ``parent``."""
    keys = parent.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(keys.hint("shuffle_hash"), key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def validate_study(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each study table with a ``rule`` column (NULL when the row is accepted)."""
    patients, encounters, labs, vitals = (tables[n] for n in ("patients", "encounters", "labs", "vitals"))
    out = {
        "patients": patients.withColumn("rule", first_failing([("missing_dob", F.col("dob").isNull())])),
    }
    enc = with_membership(encounters, patients, "patient_id", "_known")
    out["encounters"] = enc.withColumn(
        "rule",
        first_failing(
            [
                ("discharge_before_admission", F.col("discharge_date") < F.col("admission_date")),
                ("unknown_patient", ~F.col("_known")),
            ]
        ),
    ).drop("_known")
    for name, df, value in (("labs", labs, "result_value"), ("vitals", vitals, "value")):
        checked = with_membership(df, encounters, "encounter_id", "_known")
        out[name] = checked.withColumn(
            "rule",
            first_failing(
                [
                    ("unknown_encounter", ~F.col("_known")),
                    ("missing_value", F.col(value).isNull() | F.isnan(F.col(value))),
                ]
            ),
        ).drop("_known")
    return {n: out[n].select(*tables[n].columns, "rule") for n in out}


def validate_admissions(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each admission-workflow table with a ``rule`` column."""
    patients, admissions, diagnoses, labs = (
        tables[n] for n in ("adm_patients", "admissions", "diagnoses", "lab_results")
    )
    out = {"adm_patients": patients.withColumn("rule", first_failing([("missing_dob", F.col("dob").isNull())]))}
    adm = with_membership(admissions, patients, "patient_id", "_known")
    out["admissions"] = adm.withColumn(
        "rule",
        first_failing(
            [
                ("discharge_before_admission", F.col("dischtime") < F.col("admittime")),
                ("unknown_patient", ~F.col("_known")),
            ]
        ),
    )
    diag = with_membership(diagnoses, admissions, "admission_id", "_known")
    out["diagnoses"] = diag.withColumn(
        "rule",
        first_failing([("unknown_admission", ~F.col("_known")), ("missing_code", F.col("diagnosis_code").isNull())]),
    )
    bounds = admissions.groupBy("admission_id").agg(
        F.min("admittime").alias("_start"), F.max("dischtime").alias("_end"), F.lit(True).alias("_known")
    )
    lab = labs.join(bounds.hint("shuffle_hash"), "admission_id", "left")
    out["lab_results"] = lab.withColumn(
        "rule",
        first_failing(
            [
                ("unknown_admission", F.col("_known").isNull()),
                ("missing_value", F.col("value").isNull()),
                (
                    "outside_stay",
                    (F.col("charttime") < F.col("_start"))
                    | (F.col("_end").isNotNull() & (F.col("charttime") > F.col("_end"))),
                ),
            ]
        ),
    )
    return {n: out[n].select(*tables[n].columns, "rule") for n in out}
