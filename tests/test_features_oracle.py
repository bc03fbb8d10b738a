"""Feature-table and model-input queries against their expected-result SQL."""

from __future__ import annotations

import pytest

from clinspark.plans import admission, admission_sql, models, study_sql
from tests.oracle import assert_same_rows

CASES = [
    (admission.admission_features, admission_sql.ADMISSION_FEATURES_SQL),
    (models.subject_features, study_sql.SUBJECT_FEATURES_SQL),
    (models.mean_impute_features, study_sql.MEAN_IMPUTE_FEATURES_SQL),
    (models.label_encode_levels, study_sql.LABEL_ENCODE_LEVELS_SQL),
    (models.readmission_value_counts, study_sql.READMISSION_VALUE_COUNTS_SQL),
    (models.balanced_weights, study_sql.BALANCED_WEIGHTS_SQL),
    (models.random_split, study_sql.RANDOM_SPLIT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_expected_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), sql, odd_dir)
