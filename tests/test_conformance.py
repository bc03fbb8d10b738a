"""Conformance rules on small domains built here, with known violations."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinspark.operators.conformance import conformance_report


def _dm(spark, rows):
    df = spark.createDataFrame(rows, "USUBJID string, SEX string, RACE string, BRTHDTC string")
    consts = {"STUDYID": "S", "DOMAIN": "DM", "SUBJID": "x", "SITEID": "001", "ARMCD": "SCRN", "ARM": "Screening", "COUNTRY": "USA", "AGEU": "YEARS"}
    return df.withColumns({k: F.lit(v) for k, v in consts.items()}).withColumn("AGE", F.lit(40).cast("long"))


def test_dm_rules(spark):
    # Made-up subjects for the test, with deliberately bad codes and dates.
    dm = _dm(
        spark,
        [
            ("S-1", "M", "WHITE", "1980-01-02"),
            ("S-2", "f", "White", "02/01/1980"),
            ("S-2", "F", "ASIAN", None),
            ("S-3", None, None, "1980"),
        ],
    )
    found = {(r["rule"], r["USUBJID"]) for r in conformance_report({"DM": dm}).collect()}
    assert ("CT_SEX", "S-2") in found and ("CT_RACE", "S-2") in found
    assert ("ISO_BRTHDTC", "S-2") in found and ("REQ_SEX", "S-3") in found
    assert ("UNIQUE_USUBJID", "S-2") in found
    assert not any(u == "S-1" for _, u in found)


def test_findings_rules(spark):
    # Made-up lab rows for the test: a shared test code, mixed units, an orphan.
    dm = _dm(spark, [("S-1", "M", "WHITE", "1980-01-02")])
    lb = spark.createDataFrame(
        [
            ("S-1", 1, "CREATINI", "Creatinine", "2020-01-01", 1.0, "1.0", "mg/dL"),
            ("S-1", 1, "CREATINI", "Creatinine Clearance", "2020-01-01", 80.0, "80.0", "mL/min"),
            ("S-9", 1, "GLUCOSE", "Glucose", "01/13/2020", None, "x", "mg/dL"),
        ],
        "USUBJID string, LBSEQ bigint, LBTESTCD string, LBTEST string, LBDTC string, LBSTRESN double, LBSTRESC string, LBSTRESU string",
    ).withColumns({"STUDYID": F.lit("S"), "DOMAIN": F.lit("LB")})
    found = {(r["rule"], r["value"]) for r in conformance_report({"DM": dm, "LB": lb}).collect()}
    rules = {r for r, _ in found}
    assert {"UNIQUE_USUBJID_LBSEQ", "ONE_LBTEST_PER_LBTESTCD", "ONE_LBSTRESU_PER_LBTESTCD", "REF_DM", "RESULT_LB"} <= rules
    assert ("ISO_LBDTC", "01/13/2020") in found
