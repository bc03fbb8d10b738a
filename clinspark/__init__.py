"""Spark-native clinical records analytics.

Two workflows share this package:

* the study workflow turns raw patients, encounters, labs and vitals into
  CDISC-style tabulation domains (DM, LB, VS, HO), analysis datasets
  (ADSL, ADLB) and a readmission model;
* the admission workflow profiles admissions, diagnoses and lab results,
  builds one feature row per admission and fits an in-hospital mortality model.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function; jobs in :mod:`clinspark.plans` wire them to tables on disk.
"""

from clinspark.config import StudyConfig, DEFAULT_STUDY, DEFAULT_AS_OF

__all__ = ["StudyConfig", "DEFAULT_STUDY", "DEFAULT_AS_OF"]
