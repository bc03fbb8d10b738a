"""Expected-result SQL (DuckDB dialect) stating what the study-workflow queries
return, over views named after the raw tables. The tests compare each query
with its statement; the shared pieces are common table expressions.
"""

# Subject key, the patient join, and the three mapped fact tables.
_CTE = """
WITH pat AS (SELECT patient_id FROM patients),
lbj AS (
  SELECT l.*, 'EHR-001-' || l.patient_id AS USUBJID
  FROM labs l LEFT JOIN pat p ON l.patient_id = p.patient_id),
lb AS (
  SELECT 'EHR_PROJECT_001' AS STUDYID, 'LB' AS DOMAIN, USUBJID,
    CAST(row_number() OVER (PARTITION BY USUBJID ORDER BY src_ord) AS BIGINT) AS LBSEQ,
    left(upper(test_name), 8) AS LBTESTCD, test_name AS LBTEST, 'CHEMISTRY' AS LBCAT,
    CAST(CASE WHEN isnan(result_value) THEN NULL ELSE result_value END AS VARCHAR) AS LBORRES,
    unit AS LBORRESU, CAST(NULL AS VARCHAR) AS LBORNRLO, CAST(NULL AS VARCHAR) AS LBORNRHI,
    CAST(CASE WHEN isnan(result_value) THEN NULL ELSE result_value END AS VARCHAR) AS LBSTRESC,
    CASE WHEN isnan(result_value) THEN NULL ELSE result_value END AS LBSTRESN,
    unit AS LBSTRESU, strftime(date, '%Y-%m-%d') AS LBDTC, CAST(1 AS BIGINT) AS VISITNUM,
    'UNSCHEDULED' AS VISIT
  FROM lbj),
vsj AS (
  SELECT v.*, 'EHR-001-' || v.patient_id AS USUBJID
  FROM vitals v LEFT JOIN pat p ON v.patient_id = p.patient_id),
vs AS (
  SELECT 'EHR_PROJECT_001' AS STUDYID, 'VS' AS DOMAIN, USUBJID,
    CAST(row_number() OVER (PARTITION BY USUBJID ORDER BY src_ord) AS BIGINT) AS VSSEQ,
    CASE measure WHEN 'Systolic BP' THEN 'SYSBP' WHEN 'Diastolic BP' THEN 'DIABP'
      WHEN 'BMI' THEN 'BMI' END AS VSTESTCD,
    measure AS VSTEST, CAST(value AS VARCHAR) AS VSORRES, unit AS VSORRESU,
    CAST(value AS VARCHAR) AS VSSTRESC, value AS VSSTRESN, unit AS VSSTRESU,
    strftime(date, '%Y-%m-%d') AS VSDTC
  FROM vsj),
hoj AS (
  SELECT e.*, 'EHR-001-' || e.patient_id AS USUBJID
  FROM encounters e LEFT JOIN pat p ON e.patient_id = p.patient_id),
ho AS (
  SELECT 'EHR_PROJECT_001' AS STUDYID, 'HO' AS DOMAIN, USUBJID,
    CAST(row_number() OVER (PARTITION BY USUBJID ORDER BY src_ord) AS BIGINT) AS HOSEQ,
    'INPATIENT STAY' AS HODECOD, outcome AS HOTERM,
    strftime(admission_date, '%Y-%m-%d') AS HOSTDTC,
    strftime(discharge_date, '%Y-%m-%d') AS HOENDTC,
    CAST(NULL AS BIGINT) AS HOSTDY, diagnosis_code AS HOCAT
  FROM hoj),
dm AS (
  SELECT 'EHR_PROJECT_001' AS STUDYID, 'DM' AS DOMAIN, 'EHR-001-' || patient_id AS USUBJID,
    patient_id AS SUBJID, CAST(NULL AS VARCHAR) AS RFSTDTC, CAST(NULL AS VARCHAR) AS RFENDTC,
    '001' AS SITEID, CAST(NULL AS BIGINT) AS AGE, 'YEARS' AS AGEU, gender AS SEX, race AS RACE,
    CAST(NULL AS VARCHAR) AS ETHNIC, 'SCRN' AS ARMCD, 'Screening' AS ARM, 'SCRN' AS ACTARMCD,
    'Screening' AS ACTARM, 'USA' AS COUNTRY, strftime(dob, '%Y-%m-%d') AS BRTHDTC
  FROM patients),
dm_aged AS (
  SELECT 'EHR_PROJECT_001' AS STUDYID, 'DM' AS DOMAIN,
    CASE WHEN trim(patient_id) = '' THEN 'EHR-001' ELSE 'EHR-001-' || trim(patient_id) END AS USUBJID,
    patient_id AS SUBJID, '001' AS SITEID,
    CAST(floor(((2025 - year(dob)) * 12 + 1 - month(dob)
      - CASE WHEN 1 < day(dob) THEN 1 ELSE 0 END) / 12.0) AS BIGINT) AS AGE,
    'YEARS' AS AGEU, gender AS SEX, race AS RACE, 'SCRN' AS ARMCD, 'Screening' AS ARM,
    'SCRN' AS ACTARMCD, 'Screening' AS ACTARM, 'USA' AS COUNTRY,
    strftime(dob, '%Y-%m-%d') AS BRTHDTC
  FROM patients),
stays AS (
  SELECT USUBJID, count(*) AS NHOSP, bool_or(coalesce(HOTERM = 'READMITTED', false)) AS readm
  FROM ho GROUP BY USUBJID),
bmi AS (
  SELECT USUBJID, VSSTRESN AS BMIBL FROM (
    SELECT USUBJID, VSSTRESN, row_number() OVER (
      PARTITION BY USUBJID ORDER BY VSDTC IS NULL, VSDTC, VSSEQ) AS rn
    FROM vs WHERE VSTESTCD = 'BMI') WHERE rn = 1),
adsl AS (
  SELECT d.STUDYID, d.USUBJID, d.SUBJID, d.SITEID, d.AGE, d.SEX, d.RACE, d.ARM,
    'Y' AS SAFFL, 'Y' AS ITTFL, 'Standard of Care' AS TRT01P,
    CAST(coalesce(s.NHOSP, 0) AS BIGINT) AS NHOSP,
    CASE WHEN s.readm THEN 'Y' ELSE 'N' END AS READM_FL, b.BMIBL, d.BRTHDTC
  FROM dm d LEFT JOIN stays s ON d.USUBJID = s.USUBJID LEFT JOIN bmi b ON d.USUBJID = b.USUBJID),
hot AS (
  SELECT CASE WHEN trim(e.patient_id) = '' THEN 'EHR-001' ELSE 'EHR-001-' || trim(e.patient_id) END AS USUBJID,
    e.outcome AS HOTERM
  FROM encounters e LEFT JOIN pat p ON e.patient_id = p.patient_id),
vst AS (
  SELECT CASE WHEN trim(v.patient_id) = '' THEN 'EHR-001' ELSE 'EHR-001-' || trim(v.patient_id) END AS USUBJID,
    v.date, v.value, v.src_ord
  FROM vitals v LEFT JOIN pat p ON v.patient_id = p.patient_id WHERE v.measure = 'BMI'),
stays_t AS (
  SELECT USUBJID, count(*) AS NHOSP, bool_or(coalesce(HOTERM = 'READMITTED', false)) AS readm
  FROM hot GROUP BY USUBJID),
bmi_t AS (
  SELECT USUBJID, value AS BMIBL FROM (
    SELECT USUBJID, value, row_number() OVER (
      PARTITION BY USUBJID ORDER BY date IS NOT NULL, date, src_ord) AS rn
    FROM vst) WHERE rn = 1),
adsl_full AS (
  SELECT d.*, CAST(coalesce(s.NHOSP, 0) AS BIGINT) AS NHOSP,
    CASE WHEN s.readm THEN 'Y' ELSE 'N' END AS READM_FL, b.BMIBL,
    'Y' AS SAFFL, 'Y' AS ITTFL, 'Standard of Care' AS TRT01P, 'Standard of Care' AS TRT01A
  FROM dm_aged d LEFT JOIN stays_t s ON d.USUBJID = s.USUBJID LEFT JOIN bmi_t b ON d.USUBJID = b.USUBJID),
base AS (
  SELECT USUBJID, LBTESTCD AS PARAMCD, LBSTRESN AS BASE FROM (
    SELECT USUBJID, LBTESTCD, LBSTRESN, row_number() OVER (
      PARTITION BY USUBJID, LBTESTCD ORDER BY LBDTC IS NULL, LBDTC, LBSEQ) AS rn
    FROM lb WHERE LBSTRESN IS NOT NULL) WHERE rn = 1),
adlb AS (
  SELECT lb.*, a.TRT01P, a.SAFFL, lb.LBSTRESN AS AVAL, lb.LBTEST AS PARAM,
    lb.LBTESTCD AS PARAMCD, lb.LBSTRESU AS AVALU, b.BASE,
    lb.LBSTRESN - b.BASE AS CHG,
    CASE WHEN b.BASE <> 0 THEN 100.0 * (lb.LBSTRESN - b.BASE) / b.BASE END AS PCHG,
    'Y' AS ANL01FL
  FROM lb LEFT JOIN adsl a ON lb.USUBJID = a.USUBJID
  LEFT JOIN base b ON lb.USUBJID = b.USUBJID AND lb.LBTESTCD = b.PARAMCD)
"""


def _freq(source: str, variables: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{v}' AS variable, CAST({v} AS VARCHAR) AS level FROM {source}" for v in variables
    )
    return f"""
, lv AS ({parts}),
c AS (SELECT variable, level, count(*) AS count FROM lv GROUP BY ALL)
SELECT variable, level, count,
  100.0 * count / sum(count) OVER (PARTITION BY variable) AS percent,
  CAST(sum(count) OVER (PARTITION BY variable ORDER BY level NULLS FIRST) AS BIGINT) AS cum_count,
  100.0 * sum(count) OVER (PARTITION BY variable ORDER BY level NULLS FIRST)
    / sum(count) OVER (PARTITION BY variable) AS cum_percent
FROM c"""


def _summary(source: str) -> str:
    return f"""
SELECT 'NHOSP' AS variable, count(NHOSP) AS n, avg(NHOSP) AS mean,
  CAST(min(NHOSP) AS DOUBLE) AS min, CAST(max(NHOSP) AS DOUBLE) AS max FROM {source}
UNION ALL
SELECT 'BMIBL', count(BMIBL), avg(BMIBL), min(BMIBL), max(BMIBL) FROM {source}"""


SDTM_DM_SQL = _CTE + "SELECT * FROM dm"
SDTM_DM_AGED_SQL = _CTE + "SELECT * FROM dm_aged"
SDTM_LB_SQL = _CTE + "SELECT * FROM lb"
SDTM_VS_SQL = _CTE + "SELECT * FROM vs"
SDTM_HO_SQL = _CTE + "SELECT * FROM ho"
STAYS_PER_SUBJECT_SQL = _CTE + "SELECT USUBJID, count(*) AS n_stays FROM ho GROUP BY USUBJID"
READMITTED_SUBJECTS_SQL = _CTE + "SELECT DISTINCT USUBJID FROM ho WHERE HOTERM = 'READMITTED'"
BASELINE_BMI_SQL = _CTE + "SELECT * FROM bmi"
PATIENT_AGES_SQL = """
SELECT patient_id, dob,
  CAST(floor(((2025 - year(dob)) * 12 + 1 - month(dob)
    - CASE WHEN 1 < day(dob) THEN 1 ELSE 0 END) / 12.0) AS BIGINT) AS age_completed,
  (DATE '2025-01-01' - dob) / 365.25 AS age_fractional,
  CAST(trunc((DATE '2025-01-01' - dob) / 365.25) AS BIGINT) AS age_truncated
FROM patients"""
ADAM_ADSL_SQL = _CTE + "SELECT * FROM adsl"
ADAM_ADSL_FULL_SQL = _CTE + "SELECT * FROM adsl_full"
ADAM_ADLB_SQL = _CTE + "SELECT * FROM adlb"
ADLB_CHANGE_SUMMARY_SQL = _CTE + """
SELECT PARAMCD, count(*) AS n_rows, count(CHG) AS n_chg, avg(CHG) AS mean_chg,
  count(PCHG) AS n_pchg, avg(PCHG) AS mean_pchg
FROM adlb GROUP BY PARAMCD"""
SUBJECT_LAB_PIVOT_SQL = _CTE + """
SELECT USUBJID, avg(AVAL) FILTER (WHERE PARAMCD = 'CREATINI') AS CREATINI,
  avg(AVAL) FILTER (WHERE PARAMCD = 'GLUCOSE') AS GLUCOSE
FROM adlb WHERE AVAL IS NOT NULL GROUP BY USUBJID"""
READMISSION_RATE_BY_DEMOGRAPHICS_SQL = _CTE + """
SELECT SEX, RACE, count(*) AS subjects, count(*) FILTER (WHERE READM_FL = 'Y') AS readmitted,
  count(*) FILTER (WHERE READM_FL = 'Y') / count(*) AS rate
FROM adsl GROUP BY SEX, RACE"""
ADSL_SUMMARY_MEANS_SQL = _CTE + _summary("adsl")
ADSL_FREQUENCY_TABLE_SQL = _CTE + _freq("adsl_full", ["READM_FL", "SAFFL"])
SAS_DM_JOB_SQL = _CTE + _freq("dm_aged", ["SEX", "RACE", "ARM"])
SAS_ADSL_JOB_SQL = _CTE + _summary("adsl_full")
ADSL_IMPLEMENTATION_DIFF_SQL = _CTE + """
, a AS (SELECT SUBJID, any_value(CAST(NHOSP AS VARCHAR)) AS NHOSP, any_value(READM_FL) AS READM_FL,
    any_value(CAST(BMIBL AS VARCHAR)) AS BMIBL FROM adsl GROUP BY SUBJID),
b AS (SELECT SUBJID, any_value(CAST(NHOSP AS VARCHAR)) AS NHOSP, any_value(READM_FL) AS READM_FL,
    any_value(CAST(BMIBL AS VARCHAR)) AS BMIBL FROM adsl_full GROUP BY SUBJID),
d AS (
  SELECT a.SUBJID, 'NHOSP' AS field, a.NHOSP AS first_value, b.NHOSP AS restated_value FROM a JOIN b USING (SUBJID)
  UNION ALL SELECT a.SUBJID, 'READM_FL', a.READM_FL, b.READM_FL FROM a JOIN b USING (SUBJID)
  UNION ALL SELECT a.SUBJID, 'BMIBL', a.BMIBL, b.BMIBL FROM a JOIN b USING (SUBJID))
SELECT * FROM d WHERE first_value IS DISTINCT FROM restated_value"""

# Subject feature rows before filling: encoded levels, birth-date age, lab means.
_SUBJECT_CTE = _CTE + """
, lvl AS (
  SELECT DISTINCT 'SEX' AS k, SEX AS v FROM adsl WHERE SEX IS NOT NULL
  UNION SELECT DISTINCT 'RACE', RACE FROM adsl WHERE RACE IS NOT NULL),
codes AS (SELECT k, v, CAST(row_number() OVER (PARTITION BY k ORDER BY v) - 1 AS BIGINT) AS code FROM lvl),
labm AS (
  SELECT USUBJID, avg(AVAL) FILTER (WHERE PARAMCD = 'CREATINI') AS CREATINI,
    avg(AVAL) FILTER (WHERE PARAMCD = 'GLUCOSE') AS GLUCOSE
  FROM adlb WHERE AVAL IS NOT NULL GROUP BY USUBJID),
raw AS (
  SELECT a.USUBJID, (DATE '2025-01-01' - CAST(a.BRTHDTC AS DATE)) / 365.25 AS AGE,
    cs.code AS SEX, cr.code AS RACE, a.BMIBL, a.NHOSP, l.CREATINI, l.GLUCOSE,
    CAST(CASE WHEN a.READM_FL = 'Y' THEN 1 ELSE 0 END AS BIGINT) AS Target
  FROM adsl a
  LEFT JOIN codes cs ON cs.k = 'SEX' AND cs.v = a.SEX
  LEFT JOIN codes cr ON cr.k = 'RACE' AND cr.v = a.RACE
  LEFT JOIN labm l ON l.USUBJID = a.USUBJID)
"""

SUBJECT_FEATURES_SQL = _SUBJECT_CTE + """
SELECT USUBJID, coalesce(AGE, avg(AGE) OVER ()) AS AGE, SEX, RACE,
  coalesce(BMIBL, avg(BMIBL) OVER ()) AS BMIBL, NHOSP,
  coalesce(CREATINI, avg(CREATINI) OVER ()) AS CREATINI,
  coalesce(GLUCOSE, avg(GLUCOSE) OVER ()) AS GLUCOSE, Target
FROM raw"""

MEAN_IMPUTE_FEATURES_SQL = _SUBJECT_CTE + """
SELECT 'AGE' AS feature, count(*) FILTER (WHERE AGE IS NULL) AS n_missing, avg(AGE) AS fill_value FROM raw
UNION ALL SELECT 'BMIBL', count(*) FILTER (WHERE BMIBL IS NULL), avg(BMIBL) FROM raw
UNION ALL SELECT 'CREATINI', count(*) FILTER (WHERE CREATINI IS NULL), avg(CREATINI) FROM raw
UNION ALL SELECT 'GLUCOSE', count(*) FILTER (WHERE GLUCOSE IS NULL), avg(GLUCOSE) FROM raw"""

LABEL_ENCODE_LEVELS_SQL = _SUBJECT_CTE + "SELECT k AS variable, v AS level, code FROM codes"

READMISSION_VALUE_COUNTS_SQL = _SUBJECT_CTE + """
SELECT CAST(CASE WHEN READM_FL = 'Y' THEN 1 ELSE 0 END AS BIGINT) AS Target, count(*) AS n FROM adsl GROUP BY 1"""

BALANCED_WEIGHTS_SQL = _SUBJECT_CTE + """
SELECT Target, count(*) AS n_rows,
  (SELECT count(*) FROM raw) / ((SELECT count(DISTINCT Target) FROM raw) * count(*)) AS weight
FROM raw GROUP BY Target"""

RANDOM_SPLIT_SQL = _SUBJECT_CTE + """
, t AS (SELECT count(*) AS n, CAST((3 * count(*) + 9) // 10 AS BIGINT) AS test FROM raw)
SELECT 'test' AS split, test AS rows FROM t UNION ALL SELECT 'train', n - test FROM t"""

READMISSION_30DAY_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
n AS (
  SELECT e.encounter_id, e.patient_id, e.src_ord, e.discharge_date,
    (SELECT min(o.admission_date) FROM e o
     WHERE o.patient_id = e.patient_id AND (o.admission_date > e.admission_date
       OR (o.admission_date = e.admission_date AND o.src_ord > e.src_ord))) AS next_admission_date
  FROM e)
SELECT encounter_id, patient_id, src_ord, next_admission_date,
  CAST(next_admission_date - discharge_date AS BIGINT) AS days_to_next,
  CAST(CASE WHEN next_admission_date IS NULL THEN 0 WHEN discharge_date IS NULL THEN NULL
    WHEN next_admission_date - discharge_date BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS BIGINT) AS readmit_30d
FROM n"""

ADLB_BASELINE_FLAG_SQL = _CTE + """
, chosen AS (
  SELECT USUBJID, PARAMCD, LBSEQ AS base_seq FROM (
    SELECT USUBJID, PARAMCD, LBSEQ, row_number() OVER (
      PARTITION BY USUBJID, PARAMCD ORDER BY LBDTC IS NULL, LBDTC, LBSEQ) AS rn
    FROM adlb WHERE AVAL IS NOT NULL) WHERE rn = 1)
SELECT a.USUBJID, a.PARAMCD, a.LBSEQ, a.LBDTC, a.AVAL, a.BASE,
  CASE WHEN a.LBSEQ = c.base_seq THEN 'Y' END AS ABLFL
FROM adlb a LEFT JOIN chosen c ON a.USUBJID = c.USUBJID AND a.PARAMCD = c.PARAMCD"""

SUBJECT_STAY_TIMELINE_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
p AS (
  SELECT e.encounter_id, e.patient_id, e.src_ord, e.admission_date,
    (SELECT o.discharge_date FROM e o
     WHERE o.patient_id = e.patient_id AND (o.admission_date < e.admission_date
       OR (o.admission_date = e.admission_date AND o.src_ord < e.src_ord))
     ORDER BY o.admission_date DESC, o.src_ord DESC LIMIT 1) AS previous_discharge_date
  FROM e)
SELECT *, CAST(admission_date - previous_discharge_date AS BIGINT) AS days_since_previous FROM p"""
