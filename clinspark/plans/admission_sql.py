"""Expected-result SQL (DuckDB dialect) stating what the admission-workflow queries
return, over views named after the raw tables. The tests compare each query
with its statement.
"""

def _cte(rows: str = "admissions") -> str:
    """Common table expressions; ``rows`` is the admission relation the
    feature rows start from (all rows as stored, or ``cur``)."""
    return f"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY src_ord DESC) AS rn FROM admissions)
  WHERE rn = 1),
j AS (
  SELECT a.*, p.gender, p.dob, p.ethnicity, p.marital_status
  FROM {rows} a LEFT JOIN adm_patients p ON a.patient_id = p.patient_id),
f AS (
  SELECT j.*,
    CAST(coalesce(trunc((CAST(admittime AS DATE) - dob) / 365.25), 0) AS BIGINT) AS age_at_admission,
    CAST(CASE WHEN dischtime IS NULL THEN 1
      ELSE greatest(1, floor(epoch(dischtime - admittime) / 86400)) END AS BIGINT) AS length_of_stay_days,
    CAST(CASE WHEN isodow(admittime) IN (6, 7) THEN 1 ELSE 0 END AS BIGINT) AS is_weekend_admission
  FROM j),
items AS (SELECT DISTINCT item_name FROM lab_results),
means AS (
  SELECT admission_id, item_name, avg(value) AS mean
  FROM lab_results WHERE value IS NOT NULL GROUP BY ALL),
scored AS (
  SELECT hospital_expire_flag AS label,
    least(CASE WHEN dischtime IS NULL THEN 1
      ELSE greatest(1, floor(epoch(dischtime - admittime) / 86400)) END, 30) / 30.0 AS score
  FROM admissions),
scored2 AS (SELECT label, score, CAST(score >= 0.5 AS BIGINT) AS prediction FROM scored)
"""


# Feature rows (admissions times matching patients) with age, stay length and
# weekend flag; current admissions; per-admission lab means; stand-in scores.
_CTE = _cte()


def _histogram(column: str, bins: int) -> str:
    return _CTE + f"""
, s AS (SELECT min({column}) AS lo0, max({column}) AS hi0 FROM f),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s),
c AS (
  SELECT CAST(least(floor(({column} - lo) * {bins} / (hi - lo)) + 1, {bins}) AS BIGINT) AS bin, count(*) AS n
  FROM f, b GROUP BY 1)
SELECT g.bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / {bins}) AS lower,
  b.lo + g.bin * ((b.hi - b.lo) / {bins}) AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT CAST(range AS BIGINT) AS bin FROM range(1, {bins} + 1)) g CROSS JOIN b
LEFT JOIN c ON g.bin = c.bin"""


def _density(column: str, bins: int) -> str:
    return _CTE + f"""
, s AS (SELECT count({column}) AS n, min({column}) AS lo, max({column}) AS hi,
          stddev_samp({column}) AS sd FROM f),
v AS (SELECT CAST({column} AS DOUBLE) AS xj, count(*) AS c FROM f GROUP BY 1),
g AS (SELECT CAST(range AS BIGINT) AS point, s.lo + (range - 1) * ((s.hi - s.lo) / 199.0) AS x,
        s.sd * pow(s.n, -0.2) AS h, (s.hi - s.lo) / {bins} AS w
      FROM range(1, 201), s)
SELECT g.point, g.x,
  g.w / g.h * sum(v.c * exp(-0.5 * pow((g.x - v.xj) / g.h, 2)) / sqrt(2 * pi())) AS y
FROM g CROSS JOIN v GROUP BY g.point, g.x, g.w, g.h"""


ADMISSION_LAB_PIVOT_SQL = _CTE + """
SELECT admission_id, map_from_entries(list(struct_pack(k := 'lab_mean_' || item_name, v := mean))) AS lab_means
FROM means GROUP BY admission_id"""

DIAGNOSIS_LISTS_SQL = """
SELECT admission_id,
  coalesce(list(diagnosis_code ORDER BY src_ord) FILTER (WHERE diagnosis_code IS NOT NULL), []) AS diagnoses_list
FROM diagnoses GROUP BY admission_id"""

AGE_HISTOGRAM_SQL = _histogram("age_at_admission", 20)
STAY_LENGTH_HISTOGRAM_SQL = _histogram("length_of_stay_days", 30)
AGE_DENSITY_CURVE_SQL = _density("age_at_admission", 20)
STAY_LENGTH_DENSITY_CURVE_SQL = _density("length_of_stay_days", 30)

GENDER_COUNTS_SQL = _CTE + """
SELECT coalesce(gender = 'Male', false) AS gender_male, count(*) AS n FROM f GROUP BY 1"""

AGE_STAY_JOINT_COUNTS_SQL = _CTE + """
SELECT age_at_admission, length_of_stay_days, hospital_expire_flag, count(*) AS n FROM f GROUP BY ALL"""

EXPIRE_VALUE_COUNTS_SQL = _CTE + """
SELECT hospital_expire_flag, count(*) AS n FROM f WHERE hospital_expire_flag IS NOT NULL GROUP BY 1"""

WEEKEND_ADMISSION_SUMMARY_SQL = _CTE + """
SELECT is_weekend_admission, count(*) AS admissions,
  count(*) FILTER (WHERE hospital_expire_flag = 1) AS deaths, avg(length_of_stay_days) AS mean_los
FROM f GROUP BY 1"""

LAB_BOX_STATS_SQL = _CTE + """
, lv AS (
  SELECT i.item AS variable, f.hospital_expire_flag, coalesce(m.mean, 0.0) AS value
  FROM f CROSS JOIN (VALUES ('Sodium'), ('Creatinine'), ('Hemoglobin')) i(item)
  LEFT JOIN means m ON m.admission_id = f.admission_id AND m.item_name = i.item),
q AS (
  SELECT variable, hospital_expire_flag, count(value) AS n, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM lv GROUP BY ALL)
SELECT q.variable, q.hospital_expire_flag, q.n, q.q1, q.median, q.q3,
  min(lv.value) FILTER (WHERE lv.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(lv.value) FILTER (WHERE lv.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE lv.value < q.q1 - 1.5 * (q.q3 - q.q1) OR lv.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN lv USING (variable, hospital_expire_flag)
GROUP BY q.variable, q.hospital_expire_flag, q.n, q.q1, q.median, q.q3"""

LAB_MEANS_BY_EXPIRY_SQL = _CTE + """
, lv AS (
  SELECT 'lab_mean_' || i.item_name AS variable, f.hospital_expire_flag, coalesce(m.mean, 0.0) AS value
  FROM f CROSS JOIN items i
  LEFT JOIN means m ON m.admission_id = f.admission_id AND m.item_name = i.item_name)
SELECT variable, hospital_expire_flag, count(*) AS n, avg(value) AS mean_value,
  count(*) FILTER (WHERE value <> 0) AS n_measured
FROM lv GROUP BY ALL"""

TOP_DIAGNOSES_SQL = _CTE + """
, c AS (
  SELECT d.diagnosis_code, count(*) AS n
  FROM f JOIN diagnoses d ON d.admission_id = f.admission_id
  WHERE d.diagnosis_code IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, diagnosis_code) AS BIGINT) AS rank, diagnosis_code, n
FROM c QUALIFY rank <= 10"""

_CATS = ("gender", "ethnicity", "marital_status", "admission_type", "admission_location",
         "discharge_location", "insurance")

ONE_HOT_ADMISSIONS_SQL = _CTE + """
, lv AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS level FROM j" for c in _CATS) + """),
c AS (SELECT column_name, level, count(*) AS n_true FROM lv WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level, column_name || '_' || level AS dummy_name, n_true
FROM c QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY level) > 1"""

STANDARD_SCALE_FEATURES_SQL = _CTE + """
, lv AS (
  SELECT 'age_at_admission' AS feature, CAST(age_at_admission AS DOUBLE) AS value FROM f
  UNION ALL SELECT 'length_of_stay_days', length_of_stay_days FROM f
  UNION ALL SELECT 'is_weekend_admission', is_weekend_admission FROM f
  UNION ALL
  SELECT 'lab_mean_' || i.item_name, coalesce(m.mean, 0.0)
  FROM f CROSS JOIN items i
  LEFT JOIN means m ON m.admission_id = f.admission_id AND m.item_name = i.item_name)
SELECT feature, avg(value) AS mean,
  CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM lv GROUP BY feature"""

STRATIFIED_SPLIT_SQL = _CTE + """
, cls AS (SELECT hospital_expire_flag AS label, count(*) AS n FROM f GROUP BY 1),
tot AS (SELECT sum(n) AS n, CAST((3 * sum(n) + 9) // 10 AS BIGINT) AS t FROM cls),
q AS (
  SELECT cls.label, cls.n, (tot.t * cls.n) // tot.n AS base,
    (tot.t * cls.n) % tot.n AS rem, tot.t FROM cls, tot),
r AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, n DESC, CAST(label AS VARCHAR)) AS rk,
    t - sum(base) OVER () AS extra FROM q),
test AS (SELECT label, n, CAST(base + CASE WHEN rk <= extra THEN 1 ELSE 0 END AS BIGINT) AS rows FROM r)
SELECT 'test' AS split, label, rows FROM test WHERE rows > 0
UNION ALL SELECT 'train', label, n - rows FROM test WHERE n - rows > 0"""

MORTALITY_BY_ADMISSION_TYPE_SQL = _CTE + """
SELECT admission_type, count(*) AS admissions, count(*) FILTER (WHERE hospital_expire_flag = 1) AS deaths,
  count(*) FILTER (WHERE hospital_expire_flag = 1) / count(*) AS death_rate
FROM cur GROUP BY 1"""

DIAGNOSIS_MORTALITY_SQL = _CTE + """
, d AS (SELECT DISTINCT admission_id, upper(trim(diagnosis_code)) AS diagnosis_code
        FROM diagnoses WHERE diagnosis_code IS NOT NULL)
SELECT d.diagnosis_code, count(*) AS admissions,
  count(*) FILTER (WHERE cur.hospital_expire_flag = 1) AS deaths,
  count(*) FILTER (WHERE cur.hospital_expire_flag = 1) / count(*) AS death_rate
FROM d JOIN cur ON d.admission_id = cur.admission_id GROUP BY 1"""

LAB_RESULTS_OUTSIDE_STAY_SQL = _CTE + """
SELECT l.admission_id, l.src_ord, l.charttime,
  CAST(CASE WHEN l.charttime < c.admittime THEN trunc(epoch(l.charttime - c.admittime) / 3600)
    ELSE trunc(epoch(l.charttime - c.dischtime) / 3600) END AS BIGINT) AS hours_outside
FROM lab_results l JOIN cur c ON l.admission_id = c.admission_id
WHERE l.charttime < c.admittime OR (c.dischtime IS NOT NULL AND l.charttime > c.dischtime)"""

_COLUMNS = {
    "adm_patients": ("patient_id", "gender", "dob", "ethnicity", "marital_status"),
    "admissions": ("patient_id", "admission_id", "admittime", "dischtime", "admission_type",
                   "admission_location", "discharge_location", "insurance", "hospital_expire_flag", "src_ord"),
    "diagnoses": ("admission_id", "diagnosis_code", "src_ord"),
    "lab_results": ("admission_id", "itemid", "item_name", "value", "value_unit", "charttime", "src_ord"),
}
_TYPES = {
    "dob": "date", "admittime": "timestamp_ntz", "dischtime": "timestamp_ntz", "charttime": "timestamp_ntz",
    "hospital_expire_flag": "bigint", "src_ord": "bigint", "value": "double",
}

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}"
    for t, cols in _COLUMNS.items() for c in cols
)

ADMISSION_PROFILE_JOB_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS BIGINT) AS position, "
    f"'{_TYPES.get(c, 'string')}' AS data_type, count(*) AS rows, CAST({len(cols)} AS BIGINT) AS ncols, "
    f"count({c}) AS non_null, count(*) - count({c}) AS nulls FROM {t}"
    for t, cols in _COLUMNS.items() for i, c in enumerate(cols)
)

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, "
    f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM {t}"
    for t, c in (("admissions", "hospital_expire_flag"), ("admissions", "src_ord"),
                 ("lab_results", "value"), ("lab_results", "src_ord"))
)

_TEXT = {
    "adm_patients": ("patient_id", "gender", "ethnicity", "marital_status"),
    "admissions": ("patient_id", "admission_id", "admission_type", "admission_location",
                   "discharge_location", "insurance"),
}

DESCRIBE_TEXT_SQL = "WITH lv AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t}"
    for t, cols in _TEXT.items() for c in cols
) + """),
vc AS (SELECT table_name, column_name, value, count(*) AS n FROM lv GROUP BY ALL),
top AS (
  SELECT table_name, column_name, value AS top, n AS freq FROM vc WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value) = 1)
SELECT s.table_name, s.column_name, s.count, s.unique, top.top, top.freq
FROM (SELECT table_name, column_name, CAST(coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS BIGINT) AS count,
        count(value) AS unique FROM vc GROUP BY ALL) s
LEFT JOIN top USING (table_name, column_name)"""

HEAD_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY src_ord) AS BIGINT) AS position, * FROM admissions
QUALIFY position <= 5"""

ACCURACY_SQL = _CTE + """
SELECT count(*) AS n, avg(CAST(label = prediction AS DOUBLE)) AS accuracy FROM scored2"""

CONFUSION_MATRIX_SQL = _CTE + """
SELECT CAST(a AS BIGINT) AS actual, CAST(p AS BIGINT) AS predicted,
  (SELECT count(*) FROM scored2 WHERE label = a AND prediction = p) AS n
FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p)"""

CLASSIFICATION_REPORT_SQL = _CTE + """
, c AS (
  SELECT k, count(*) FILTER (WHERE label = k AND prediction = k) AS tp,
    count(*) FILTER (WHERE prediction = k) AS pp, count(*) FILTER (WHERE label = k) AS sup
  FROM scored2, (VALUES (0), (1)) v(k) GROUP BY k),
m AS (
  SELECT k, coalesce(CASE WHEN pp > 0 THEN tp / pp END, 0.0) AS p,
    coalesce(CASE WHEN sup > 0 THEN tp / sup END, 0.0) AS r, sup FROM c),
m2 AS (SELECT *, coalesce(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) END, 0.0) AS f FROM m)
SELECT CAST(k AS VARCHAR) AS class_label, p AS precision, r AS recall, f AS f1, sup AS support FROM m2
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(sup) FROM m2
UNION ALL SELECT 'weighted avg', sum(p * sup) / sum(sup), sum(r * sup) / sum(sup), sum(f * sup) / sum(sup), sum(sup) FROM m2"""

ROC_AUC_SQL = _CTE + """
, s AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM scored GROUP BY score),
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
  THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc FROM r"""


_CASE_COLUMN = "CASE lv.column_name " + " ".join(f"WHEN '{c}' THEN fr.{c}" for c in _CATS) + " END"

ADMISSION_FEATURES_SQL = _CTE + """
, lists AS (
  SELECT admission_id,
    coalesce(list(diagnosis_code ORDER BY src_ord) FILTER (WHERE diagnosis_code IS NOT NULL), []) AS l
  FROM diagnoses GROUP BY 1),
fr AS (SELECT row_number() OVER () AS rid, f.* FROM f),
lm AS (
  SELECT fr.rid, map_from_entries(list(struct_pack(k := 'lab_mean_' || i.item_name, v := coalesce(m.mean, 0.0)))) AS lab_means
  FROM fr CROSS JOIN items i
  LEFT JOIN means m ON m.admission_id = fr.admission_id AND m.item_name = i.item_name
  GROUP BY fr.rid),
lv0 AS (""" + " UNION ".join(f"SELECT '{c}' AS column_name, {c} AS level FROM j WHERE {c} IS NOT NULL" for c in _CATS) + """),
lv AS (SELECT * FROM lv0 QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY level) > 1),
dm AS (
  SELECT fr.rid, map_from_entries(list(struct_pack(k := lv.column_name || '_' || lv.level,
    v := coalesce(""" + _CASE_COLUMN + """ = lv.level, false)))) AS dummies
  FROM fr CROSS JOIN lv GROUP BY fr.rid)
SELECT fr.patient_id, fr.admission_id, fr.admittime, fr.dischtime, fr.hospital_expire_flag, fr.dob,
  fr.age_at_admission, fr.length_of_stay_days, coalesce(lists.l, []) AS diagnoses_list,
  fr.is_weekend_admission, lm.lab_means, dm.dummies
FROM fr LEFT JOIN lists ON lists.admission_id = fr.admission_id
LEFT JOIN lm ON lm.rid = fr.rid LEFT JOIN dm ON dm.rid = fr.rid"""

SPARSE_ADMISSION_FEATURES_SQL = """
WITH cur AS (SELECT * FROM admissions QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY src_ord DESC) = 1),
j AS (SELECT c.*, p.* EXCLUDE (patient_id) FROM cur c LEFT JOIN (SELECT DISTINCT * FROM adm_patients) p USING (patient_id)),
levels AS (""" + " UNION ALL ".join(f"SELECT admission_id, '{c}' AS c, {c} AS level FROM j WHERE {c} IS NOT NULL" for c in _CATS) + """),
entries AS (
  SELECT admission_id, 'age_at_admission' AS name, coalesce(trunc((CAST(admittime AS DATE) - dob) / 365.25), 0) AS value FROM j
  UNION ALL SELECT admission_id, 'length_of_stay_days',
    CASE WHEN dischtime IS NULL THEN 1 ELSE greatest(1, floor(epoch(dischtime - admittime) / 86400)) END FROM j
  UNION ALL SELECT admission_id, 'is_weekend_admission', 1 FROM j WHERE isodow(admittime) IN (6, 7)
  UNION ALL SELECT admission_id, c || '_' || level, 1 FROM levels l WHERE level > (SELECT min(level) FROM levels m WHERE m.c = l.c)
  UNION ALL SELECT admission_id, 'lab_mean_' || item_name, avg(value) FROM lab_results WHERE value IS NOT NULL GROUP BY 1, item_name
  UNION ALL SELECT DISTINCT admission_id, 'diagnosis_' || upper(trim(diagnosis_code)), 1 FROM diagnoses WHERE diagnosis_code IS NOT NULL),
used AS (SELECT * FROM entries WHERE value <> 0 AND admission_id IN (SELECT admission_id FROM cur)),
dictionary AS (SELECT name, row_number() OVER (ORDER BY name) - 1 AS i FROM (SELECT DISTINCT name FROM used))
SELECT c.admission_id, c.hospital_expire_flag, (SELECT count(*) FROM dictionary) AS n_features,
  coalesce(list(i ORDER BY i) FILTER (WHERE i IS NOT NULL), []) AS indices,
  coalesce(list(u.value ORDER BY i) FILTER (WHERE i IS NOT NULL), []) AS "values"
FROM cur c LEFT JOIN (used u JOIN dictionary USING (name)) u ON u.admission_id = c.admission_id
GROUP BY c.admission_id, c.hospital_expire_flag"""
