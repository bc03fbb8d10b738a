"""Expected-result SQL (DuckDB dialect) for the final state of the incremental
queries, over views named after the raw tables."""

from clinspark.plans.admission_sql import _CTE as _ADM_CTE
from clinspark.plans.admission_sql import _cte
from clinspark.plans.study_sql import _CTE as _STUDY_CTE

ADMISSIONS_UPSERT_SQL = _ADM_CTE + "SELECT * FROM cur"

ENCOUNTERS_DEDUP_LOAD_SQL = "SELECT DISTINCT * FROM encounters"

LAB_DAILY_COUNTS_STREAM_SQL = """
SELECT CAST(charttime AS DATE) AS chart_date, itemid, count(*) AS n_results,
  count(*) FILTER (WHERE value IS NULL) AS n_missing
FROM lab_results GROUP BY ALL"""

ADMISSION_LAB_MEANS_STREAM_SQL = """
SELECT admission_id, item_name, count(value) AS n_values, avg(value) AS mean_value
FROM lab_results GROUP BY ALL"""

LB_STREAM_APPEND_SQL = _STUDY_CTE + "SELECT * FROM lb"

ADSL_MERGE_UPSERT_SQL = _STUDY_CTE + "SELECT * FROM adsl"

ADMISSION_FEATURES_UPSERT_SQL = _cte("cur") + """
, lists AS (
  SELECT admission_id,
    coalesce(list(diagnosis_code ORDER BY src_ord) FILTER (WHERE diagnosis_code IS NOT NULL), []) AS l
  FROM diagnoses GROUP BY 1),
fr AS (SELECT row_number() OVER () AS rid, f.* FROM f),
lm AS (
  SELECT fr.rid, map_from_entries(list(struct_pack(k := 'lab_mean_' || i.item_name, v := coalesce(m.mean, 0.0)))) AS lab_means
  FROM fr CROSS JOIN items i
  LEFT JOIN means m ON m.admission_id = fr.admission_id AND m.item_name = i.item_name
  GROUP BY fr.rid)
SELECT fr.patient_id, fr.admission_id, fr.admittime, fr.dischtime, fr.hospital_expire_flag, fr.dob,
  fr.age_at_admission, fr.length_of_stay_days, coalesce(lists.l, []) AS diagnoses_list,
  fr.is_weekend_admission, lm.lab_means, fr.gender, fr.ethnicity, fr.marital_status, fr.admission_type,
  fr.admission_location, fr.discharge_location, fr.insurance
FROM fr LEFT JOIN lists ON lists.admission_id = fr.admission_id LEFT JOIN lm ON lm.rid = fr.rid"""
