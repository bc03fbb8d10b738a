"""Admission-workflow queries against their expected-result SQL, on the regular
tables and on the small set with nulls, repeats and duplicated keys."""

from __future__ import annotations

import pytest

from clinspark.plans import admission, admission_sql, models
from tests.oracle import assert_same_rows

NAMES = [
    (admission, "admission_lab_pivot"),
    (admission, "diagnosis_lists"),
    (admission, "sparse_admission_features"),
    (admission, "age_histogram"),
    (admission, "stay_length_histogram"),
    (admission, "age_density_curve"),
    (admission, "stay_length_density_curve"),
    (admission, "gender_counts"),
    (admission, "age_stay_joint_counts"),
    (admission, "expire_value_counts"),
    (admission, "weekend_admission_summary"),
    (admission, "lab_box_stats"),
    (admission, "lab_means_by_expiry"),
    (admission, "top_diagnoses"),
    (admission, "one_hot_admissions"),
    (admission, "standard_scale_features"),
    (admission, "stratified_split"),
    (admission, "mortality_by_admission_type"),
    (admission, "diagnosis_mortality"),
    (admission, "lab_results_outside_stay"),
    (admission, "null_counts"),
    (admission, "admission_profile_job"),
    (admission, "describe_numeric"),
    (admission, "describe_text"),
    (admission, "head_rows"),
    (models, "accuracy"),
    (models, "confusion_matrix"),
    (models, "classification_report"),
    (models, "roc_auc"),
]


def _sql(name):
    return getattr(admission_sql, f"{name.upper()}_SQL")


@pytest.mark.parametrize("mod,name", NAMES, ids=[n for _, n in NAMES])
def test_matches_expected_sql(spark, sf001, mod, name):
    assert_same_rows(getattr(mod, name)(spark, sf001), _sql(name), sf001)


@pytest.mark.parametrize("mod,name", NAMES, ids=[n for _, n in NAMES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, mod, name):
    assert_same_rows(getattr(mod, name)(spark, odd_dir), _sql(name), odd_dir)
