"""Expected-result SQL (DuckDB dialect) for the ingest, tabulation, analysis and
export jobs, over views named after the raw tables."""

from clinspark.plans.study_sql import _CTE

STUDY_RAW_INGEST_SQL = """
WITH pk AS (SELECT DISTINCT patient_id FROM patients),
ek AS (SELECT DISTINCT encounter_id FROM encounters),
q AS (
  SELECT 'patients' AS source_table, CAST(NULL AS BIGINT) AS src_ord, patient_id,
    CASE WHEN dob IS NULL THEN 'missing_dob' END AS rule FROM patients
  UNION ALL
  SELECT 'encounters', e.src_ord, e.patient_id,
    CASE WHEN e.discharge_date < e.admission_date THEN 'discharge_before_admission'
         WHEN pk.patient_id IS NULL THEN 'unknown_patient' END
  FROM encounters e LEFT JOIN pk ON e.patient_id = pk.patient_id
  UNION ALL
  SELECT 'labs', l.src_ord, l.patient_id,
    CASE WHEN ek.encounter_id IS NULL THEN 'unknown_encounter'
         WHEN l.result_value IS NULL OR isnan(l.result_value) THEN 'missing_value' END
  FROM labs l LEFT JOIN ek ON l.encounter_id = ek.encounter_id
  UNION ALL
  SELECT 'vitals', v.src_ord, v.patient_id,
    CASE WHEN ek.encounter_id IS NULL THEN 'unknown_encounter'
         WHEN v.value IS NULL OR isnan(v.value) THEN 'missing_value' END
  FROM vitals v LEFT JOIN ek ON v.encounter_id = ek.encounter_id)
SELECT * FROM q WHERE rule IS NOT NULL"""

ADMISSION_RAW_INGEST_SQL = """
WITH pk AS (SELECT DISTINCT patient_id FROM adm_patients),
b AS (SELECT admission_id, min(admittime) AS s, max(dischtime) AS e FROM admissions GROUP BY 1),
q AS (
  SELECT 'adm_patients' AS source_table, CAST(NULL AS BIGINT) AS src_ord, patient_id AS row_key,
    CASE WHEN dob IS NULL THEN 'missing_dob' END AS rule FROM adm_patients
  UNION ALL
  SELECT 'admissions', a.src_ord, a.admission_id,
    CASE WHEN a.dischtime < a.admittime THEN 'discharge_before_admission'
         WHEN pk.patient_id IS NULL THEN 'unknown_patient' END
  FROM admissions a LEFT JOIN pk ON a.patient_id = pk.patient_id
  UNION ALL
  SELECT 'diagnoses', d.src_ord, d.admission_id,
    CASE WHEN b.admission_id IS NULL THEN 'unknown_admission'
         WHEN d.diagnosis_code IS NULL THEN 'missing_code' END
  FROM diagnoses d LEFT JOIN b ON d.admission_id = b.admission_id
  UNION ALL
  SELECT 'lab_results', l.src_ord, l.admission_id,
    CASE WHEN b.admission_id IS NULL THEN 'unknown_admission'
         WHEN l.value IS NULL THEN 'missing_value'
         WHEN l.charttime < b.s OR (b.e IS NOT NULL AND l.charttime > b.e) THEN 'outside_stay' END
  FROM lab_results l LEFT JOIN b ON l.admission_id = b.admission_id)
SELECT * FROM q WHERE rule IS NOT NULL"""

SDTM_MAPPING_JOB_SQL = _CTE + """
SELECT 'DM' AS output, count(*) AS rows FROM dm
UNION ALL SELECT 'LB', count(*) FROM lb
UNION ALL SELECT 'VS', count(*) FROM vs
UNION ALL SELECT 'HO', count(*) FROM ho"""

ADAM_DERIVATION_JOB_SQL = _CTE + """
SELECT 'ADSL' AS output, count(*) AS rows FROM adsl
UNION ALL SELECT 'ADLB', count(*) FROM adlb"""


def _line(domain: str, columns: list[str]) -> str:
    fields = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in columns)
    return f"SELECT '{domain.upper()}' AS domain, concat_ws('|', {fields}) AS line FROM {domain}"


_DOMAIN_COLUMNS = {
    "dm": ["STUDYID", "DOMAIN", "USUBJID", "SUBJID", "RFSTDTC", "RFENDTC", "SITEID", "AGE", "AGEU", "SEX",
           "RACE", "ETHNIC", "ARMCD", "ARM", "ACTARMCD", "ACTARM", "COUNTRY", "BRTHDTC"],
    "lb": ["STUDYID", "DOMAIN", "USUBJID", "LBSEQ", "LBTESTCD", "LBTEST", "LBCAT", "LBORRES", "LBORRESU",
           "LBORNRLO", "LBORNRHI", "LBSTRESC", "LBSTRESN", "LBSTRESU", "LBDTC", "VISITNUM", "VISIT"],
    "vs": ["STUDYID", "DOMAIN", "USUBJID", "VSSEQ", "VSTESTCD", "VSTEST", "VSORRES", "VSORRESU", "VSSTRESC",
           "VSSTRESN", "VSSTRESU", "VSDTC"],
    "ho": ["STUDYID", "DOMAIN", "USUBJID", "HOSEQ", "HODECOD", "HOTERM", "HOSTDTC", "HOENDTC", "HOSTDY", "HOCAT"],
}

SDTM_CSV_EXPORT_SQL = _CTE + " UNION ALL ".join(_line(d, cols) for d, cols in _DOMAIN_COLUMNS.items())
