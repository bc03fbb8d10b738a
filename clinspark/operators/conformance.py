"""Conformance checks of tabulation and analysis datasets.

Three kinds of rule, each reported as one row per violation:

* row rules (required values, controlled terminology, ISO 8601 dates, code
  formats, value consistency) are evaluated together in one pass per dataset;
* uniqueness rules (one DM row per subject, unique sequence numbers) are
  aggregates over the key;
* referential rules (every subject in a findings or event domain exists in DM;
  every ADLB subject has an ADSL row) are anti joins to the distinct keys.

Output columns: dataset, rule, severity, USUBJID, seq, variable, value, message.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# CDISC controlled terminology used by the checks.
# Sex (C66731).
SEX_TERMS = ("F", "M", "U", "UNDIFFERENTIATED")
# Race (C74457), plus the sponsor extensions OTHER, MULTIPLE, NOT REPORTED, UNKNOWN.
RACE_TERMS = (
    "AMERICAN INDIAN OR ALASKA NATIVE",
    "ASIAN",
    "BLACK OR AFRICAN AMERICAN",
    "NATIVE HAWAIIAN OR OTHER PACIFIC ISLANDER",
    "WHITE",
    "OTHER",
    "MULTIPLE",
    "NOT REPORTED",
    "UNKNOWN",
)
# Age unit (C66781).
AGE_UNITS = ("YEARS", "MONTHS", "WEEKS", "DAYS", "HOURS")
# No/Yes response (C66742) for flags.
YES_NO = ("Y", "N")
# Vital signs test codes (C66741) that the mapping can produce or commonly meets.
VS_TEST_CODES = ("SYSBP", "DIABP", "BMI", "PULSE", "HEIGHT", "WEIGHT", "TEMP", "RESP", "OXYSAT")

ISO_DATE = r"^\d{4}(-\d{2}(-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?)?)?$"
TEST_CODE = r"^[A-Z][A-Z0-9_]{0,7}$"

OUTPUT = "dataset string, rule string, severity string, USUBJID string, seq bigint, variable string, value string, message string"


@dataclass(frozen=True)
class RowRule:
    rule: str
    severity: str
    variable: str
    failed: Column
    message: str


def required(variables: Sequence[str]) -> list[RowRule]:
    return [RowRule(f"REQ_{v}", "error", v, F.col(v).isNull() | (F.trim(F.col(v).cast("string")) == ""), f"{v} is required") for v in variables]


def in_terms(variable: str, terms: Sequence[str], allow_null: bool = True, severity: str = "error") -> RowRule:
    c = F.col(variable)
    bad = ~c.isin(*terms)
    return RowRule(
        f"CT_{variable}", severity, variable, (c.isNotNull() & bad) if allow_null else (c.isNull() | bad),
        f"{variable} is not in the controlled terminology",
    )


def iso_date(variable: str) -> RowRule:
    c = F.col(variable)
    return RowRule(f"ISO_{variable}", "error", variable, c.isNotNull() & ~c.rlike(ISO_DATE), f"{variable} is not an ISO 8601 date")


def test_code_format(variable: str) -> RowRule:
    c = F.col(variable)
    return RowRule(
        f"FMT_{variable}", "error", variable, c.isNotNull() & ~c.rlike(TEST_CODE),
        f"{variable} must be at most 8 characters, upper-case letters, digits or _ , starting with a letter",
    )


def check_rows(df: DataFrame, dataset: str, seq: str | None, rules: Sequence[RowRule]) -> DataFrame:
    """All row rules of a dataset in one pass: failing rules become rows."""
    seq_col = F.col(seq).cast("long") if seq else F.lit(None).cast("long")
    checks = F.array(
        *[
            F.struct(
                F.lit(r.rule).alias("rule"),
                F.lit(r.severity).alias("severity"),
                F.lit(r.variable).alias("variable"),
                F.col(r.variable).cast("string").alias("value"),
                F.lit(r.message).alias("message"),
                F.coalesce(r.failed, F.lit(False)).alias("failed"),
            )
            for r in rules
        ]
    )
    return (
        df.select("USUBJID", seq_col.alias("seq"), F.explode(F.filter(checks, lambda x: x["failed"])).alias("v"))
        .select(
            F.lit(dataset).alias("dataset"), "v.rule", "v.severity", "USUBJID", "seq", "v.variable", "v.value", "v.message"
        )
    )


def check_unique(df: DataFrame, dataset: str, keys: Sequence[str]) -> DataFrame:
    """One violation per key value that occurs on more than one row."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    seq = F.col(keys[1]).cast("long") if len(keys) > 1 else F.lit(None).cast("long")
    return dup.select(
        F.lit(dataset).alias("dataset"),
        F.lit("UNIQUE_" + "_".join(keys)).alias("rule"),
        F.lit("error").alias("severity"),
        F.col("USUBJID"),
        seq.alias("seq"),
        F.lit(", ".join(keys)).alias("variable"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("value"),
        F.format_string("key occurs on %d rows", F.col("n")).alias("message"),
    )


def check_referential(df: DataFrame, dataset: str, seq: str | None, parent: DataFrame, parent_name: str) -> DataFrame:
    """Rows whose subject is missing from the parent dataset."""
    orphans = df.join(parent.select("USUBJID").distinct(), "USUBJID", "left_anti")
    seq_col = F.col(seq).cast("long") if seq else F.lit(None).cast("long")
    return orphans.select(
        F.lit(dataset).alias("dataset"),
        F.lit(f"REF_{parent_name}").alias("rule"),
        F.lit("error").alias("severity"),
        "USUBJID",
        seq_col.alias("seq"),
        F.lit("USUBJID").alias("variable"),
        F.col("USUBJID").alias("value"),
        F.lit(f"subject not found in {parent_name}").alias("message"),
    )


def check_one_name_per_code(df: DataFrame, dataset: str, code: str, name: str) -> DataFrame:
    """A test code must stand for one test name; report codes shared by several."""
    shared = df.groupBy(code).agg(F.sort_array(F.collect_set(name)).alias("names")).filter(F.size("names") > 1)
    return shared.select(
        F.lit(dataset).alias("dataset"),
        F.lit(f"ONE_{name}_PER_{code}").alias("rule"),
        F.lit("error").alias("severity"),
        F.lit(None).cast("string").alias("USUBJID"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(code).alias("variable"),
        F.col(code).alias("value"),
        F.concat(F.lit(f"{code} is used for several {name} values: "), F.concat_ws(", ", "names")).alias("message"),
    )


def check_one_unit_per_code(df: DataFrame, dataset: str, code: str, unit: str) -> DataFrame:
    """Standard units must be the same for every result of a test code."""
    mixed = df.filter(F.col(unit).isNotNull()).groupBy(code).agg(F.sort_array(F.collect_set(unit)).alias("units")).filter(
        F.size("units") > 1
    )
    return mixed.select(
        F.lit(dataset).alias("dataset"),
        F.lit(f"ONE_{unit}_PER_{code}").alias("rule"),
        F.lit("warning").alias("severity"),
        F.lit(None).cast("string").alias("USUBJID"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(unit).alias("variable"),
        F.col(code).alias("value"),
        F.concat(F.lit(f"{code} has results in several units: "), F.concat_ws(", ", "units")).alias("message"),
    )


def conformance_report(datasets: dict[str, DataFrame]) -> DataFrame:
    """Violations of every rule over DM, LB, VS, HO, ADSL and ADLB (those given)."""
    parts: list[DataFrame] = []
    dm = datasets.get("DM")
    if dm is not None:
        parts.append(
            check_rows(
                dm, "DM", None,
                [
                    *required(["STUDYID", "DOMAIN", "USUBJID", "SUBJID", "SITEID", "SEX", "ARMCD", "ARM", "COUNTRY"]),
                    RowRule("DOMAIN_VALUE", "error", "DOMAIN", F.col("DOMAIN") != "DM", "DOMAIN must be DM"),
                    in_terms("SEX", SEX_TERMS),
                    in_terms("RACE", RACE_TERMS),
                    in_terms("AGEU", AGE_UNITS),
                    iso_date("BRTHDTC"),
                    RowRule("AGE_WITH_UNIT", "warning", "AGEU", F.col("AGE").isNull() & F.col("AGEU").isNotNull(), "AGEU is set but AGE is missing"),
                ],
            )
        )
        parts.append(check_unique(dm, "DM", ["USUBJID"]))
    for name, seq, testcd, test, dtc, unit, terms in (
        ("LB", "LBSEQ", "LBTESTCD", "LBTEST", "LBDTC", "LBSTRESU", None),
        ("VS", "VSSEQ", "VSTESTCD", "VSTEST", "VSDTC", "VSSTRESU", VS_TEST_CODES),
    ):
        df = datasets.get(name)
        if df is None:
            continue
        rules = [
            *required(["STUDYID", "DOMAIN", "USUBJID", seq, testcd, test]),
            RowRule("DOMAIN_VALUE", "error", "DOMAIN", F.col("DOMAIN") != name, f"DOMAIN must be {name}"),
            test_code_format(testcd),
            iso_date(dtc),
            RowRule(
                f"RESULT_{name}", "warning", f"{name}STRESN",
                F.col(f"{name}STRESN").isNull() & F.col(f"{name}STRESC").isNotNull(),
                "numeric result missing for a character result",
            ),
        ]
        if terms:
            rules.append(in_terms(testcd, terms))
        parts += [
            check_rows(df, name, seq, rules),
            check_unique(df, name, ["USUBJID", seq]),
            check_one_name_per_code(df, name, testcd, test),
            check_one_unit_per_code(df, name, testcd, unit),
        ]
        if dm is not None:
            parts.append(check_referential(df, name, seq, dm, "DM"))
    ho = datasets.get("HO")
    if ho is not None:
        parts += [
            check_rows(
                ho, "HO", "HOSEQ",
                [
                    *required(["STUDYID", "DOMAIN", "USUBJID", "HOSEQ", "HODECOD", "HOSTDTC"]),
                    RowRule("DOMAIN_VALUE", "error", "DOMAIN", F.col("DOMAIN") != "HO", "DOMAIN must be HO"),
                    iso_date("HOSTDTC"),
                    iso_date("HOENDTC"),
                    RowRule("END_BEFORE_START", "error", "HOENDTC", F.col("HOENDTC") < F.col("HOSTDTC"), "HOENDTC precedes HOSTDTC"),
                ],
            ),
            check_unique(ho, "HO", ["USUBJID", "HOSEQ"]),
        ]
        if dm is not None:
            parts.append(check_referential(ho, "HO", "HOSEQ", dm, "DM"))
    adsl = datasets.get("ADSL")
    if adsl is not None:
        parts += [
            check_rows(
                adsl, "ADSL", None,
                [
                    *required(["STUDYID", "USUBJID", "SUBJID", "SAFFL", "ITTFL", "TRT01P"]),
                    in_terms("SAFFL", YES_NO, allow_null=False),
                    in_terms("ITTFL", YES_NO, allow_null=False),
                    in_terms("READM_FL", YES_NO, allow_null=False),
                    RowRule("NHOSP_RANGE", "error", "NHOSP", F.col("NHOSP") < 0, "NHOSP must not be negative"),
                ],
            ),
            check_unique(adsl, "ADSL", ["USUBJID"]),
        ]
    adlb = datasets.get("ADLB")
    if adlb is not None:
        parts += [
            check_rows(
                adlb, "ADLB", "LBSEQ",
                [
                    *required(["STUDYID", "USUBJID", "PARAMCD", "PARAM"]),
                    RowRule("CHG_WITHOUT_BASE", "error", "CHG", F.col("CHG").isNotNull() & F.col("BASE").isNull(), "CHG is set without BASE"),
                    RowRule("PCHG_ZERO_BASE", "error", "PCHG", F.col("PCHG").isNotNull() & (F.col("BASE") == 0), "PCHG is set with BASE 0"),
                ],
            ),
            check_one_name_per_code(adlb, "ADLB", "PARAMCD", "PARAM"),
        ]
        if adsl is not None:
            parts.append(check_referential(adlb, "ADLB", "LBSEQ", adsl, "ADSL"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
