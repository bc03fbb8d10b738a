"""Expected results of the history queries, as SQL over the raw tables."""


def _latest(measure: str) -> str:
    return (
        "LEFT JOIN LATERAL (SELECT v.value, v.date FROM vitals v WHERE v.patient_id = l.patient_id AND v.measure = '" + measure + "'"
        " AND v.date <= l.date AND v.value IS NOT NULL AND NOT isnan(v.value) ORDER BY v.date DESC, v.src_ord DESC LIMIT 1)"
    )


LAB_VITALS_ASOF_SQL = f"""
SELECT l.src_ord, l.patient_id, l.date, l.test_name, CASE WHEN NOT isnan(l.result_value) THEN l.result_value END AS result_value,
  s.value AS systolic_bp, l.date - s.date AS systolic_days, d.value AS diastolic_bp, l.date - d.date AS diastolic_days,
  b.value AS bmi, l.date - b.date AS bmi_days
FROM (SELECT DISTINCT * FROM labs) l
{_latest('Systolic BP')} s ON true
{_latest('Diastolic BP')} d ON true
{_latest('BMI')} b ON true"""

OVERLAPPING_STAYS_SQL = """
WITH s AS (
  SELECT DISTINCT patient_id, admission_id, admittime, dischtime FROM (
    SELECT * FROM admissions QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY src_ord DESC) = 1)
  WHERE dischtime IS NULL OR dischtime >= admittime)
SELECT a.patient_id, a.admission_id AS first_id, b.admission_id AS second_id, b.admittime AS overlap_start,
  least(a.dischtime, b.dischtime) AS overlap_end
FROM s a JOIN s b ON a.patient_id = b.patient_id AND (a.admittime, a.admission_id) < (b.admittime, b.admission_id)
WHERE coalesce(b.admittime < least(a.dischtime, b.dischtime), true)"""
