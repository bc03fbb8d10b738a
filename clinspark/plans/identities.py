"""Study patients who are filed under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.operators.linkage import linked_ids, persons
from clinspark.plans.common import load, output_path, store


def patient_linkage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every linked pair of patient ids with its highest total, and name the
    person behind each id."""
    (forms,) = load(spark, base_dir, "registrations")
    return persons(forms, store(spark, linked_ids(forms), output_path(spark, base_dir, "identities", "linked_ids")))
