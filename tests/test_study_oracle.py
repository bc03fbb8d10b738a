"""Study-workflow queries against their expected-result SQL, on the regular tables
and on the small set with nulls, repeats and duplicated keys."""

from __future__ import annotations

import pytest

from clinspark.plans import study, study_sql
from tests.oracle import assert_same_rows

CASES = [
    ("sdtm_dm", study_sql.SDTM_DM_SQL),
    ("sdtm_dm_aged", study_sql.SDTM_DM_AGED_SQL),
    ("sdtm_lb", study_sql.SDTM_LB_SQL),
    ("sdtm_vs", study_sql.SDTM_VS_SQL),
    ("sdtm_ho", study_sql.SDTM_HO_SQL),
    ("stays_per_subject", study_sql.STAYS_PER_SUBJECT_SQL),
    ("readmitted_subjects", study_sql.READMITTED_SUBJECTS_SQL),
    ("baseline_bmi", study_sql.BASELINE_BMI_SQL),
    ("patient_ages", study_sql.PATIENT_AGES_SQL),
    ("adam_adsl", study_sql.ADAM_ADSL_SQL),
    ("adam_adsl_full", study_sql.ADAM_ADSL_FULL_SQL),
    ("adam_adlb", study_sql.ADAM_ADLB_SQL),
    ("adlb_change_summary", study_sql.ADLB_CHANGE_SUMMARY_SQL),
    ("subject_lab_pivot", study_sql.SUBJECT_LAB_PIVOT_SQL),
    ("readmission_rate_by_demographics", study_sql.READMISSION_RATE_BY_DEMOGRAPHICS_SQL),
    ("adsl_summary_means", study_sql.ADSL_SUMMARY_MEANS_SQL),
    ("adsl_frequency_table", study_sql.ADSL_FREQUENCY_TABLE_SQL),
    ("sas_dm_job", study_sql.SAS_DM_JOB_SQL),
    ("sas_adsl_job", study_sql.SAS_ADSL_JOB_SQL),
    ("adsl_implementation_diff", study_sql.ADSL_IMPLEMENTATION_DIFF_SQL),
    ("readmission_30day", study_sql.READMISSION_30DAY_SQL),
    ("adlb_baseline_flag", study_sql.ADLB_BASELINE_FLAG_SQL),
    ("subject_stay_timeline", study_sql.SUBJECT_STAY_TIMELINE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(study, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(study, name)(spark, odd_dir), sql, odd_dir)
