"""Sparse feature vectors of admissions.

Features are rows of name and value, never columns: a new lab item, category
level or diagnosis code adds a row to the dictionary and leaves the plan as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinspark.functions import nan_to_null
from clinspark.operators.admissions import CATEGORICAL, LAB_PREFIX, NUMERIC_FEATURES, feature_rows, with_patients

DIAGNOSIS_PREFIX = "diagnosis_"


def feature_entries(stays: DataFrame, adm_patients: DataFrame, diagnoses: DataFrame, lab_results: DataFrame) -> DataFrame:
    """The features of each admission that aren't 0: ``admission_id, name, value``.

    ``stays`` has one row per admission. Of each categorical column all levels
    but the first are features; of diagnoses all codes, trimmed and in upper case.
    """
    rows = feature_rows(with_patients(stays, adm_patients.dropDuplicates(["patient_id"])))
    numeric = rows.select("admission_id", F.inline(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in NUMERIC_FEATURES))))

    levels = rows.select("admission_id", F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in CATEGORICAL)))).where("level IS NOT NULL")
    # One row per categorical column.
    first = F.broadcast(levels.groupBy("column").agg(F.min("level").alias("first")))
    flags = levels.join(first, "column").where("level != first").select("admission_id", F.concat_ws("_", "column", "level").alias("name"), F.lit(1.0).alias("value"))

    means = lab_results.where("value IS NOT NULL").groupBy("admission_id", "item_name").agg(F.avg("value").alias("value"))
    labs = means.select("admission_id", F.concat(F.lit(LAB_PREFIX), "item_name").alias("name"), nan_to_null(F.col("value")).alias("value"))

    code = F.concat(F.lit(DIAGNOSIS_PREFIX), F.upper(F.trim("diagnosis_code")))
    codes = diagnoses.where("diagnosis_code IS NOT NULL").select("admission_id", code.alias("name")).distinct().withColumn("value", F.lit(1.0))
    # Lab results and diagnoses may name admissions that don't exist.
    measured = labs.unionByName(codes).join(stays.select("admission_id"), "admission_id", "left_semi")
    return numeric.unionByName(flags).unionByName(measured).where("value != 0")


def feature_dictionary(entries: DataFrame) -> DataFrame:
    """Number the names in ``entries`` from 0 in code-point order: ``name, index``.

    Names are dealt into ordered ranges and numbered within each, so that no
    task orders all of them.
    """
    ranges = entries.select("name").distinct().repartitionByRange("name").withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    starts = ranges.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("range").orderBy("name"))
    return ranges.join(starts, "range").select("name", (F.col("start") + number - 1).alias("index"))


def sparse_vectors(stays: DataFrame, entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``admission_id, indices, values`` of every row of ``stays``: its entries by
    their numbers, ascending. Names that ``dictionary`` lacks are left out, so a
    stored dictionary serves for scoring."""
    pairs = entries.join(dictionary, "name").groupBy("admission_id").agg(F.array_sort(F.collect_list(F.struct("index", "value"))).alias("f"))
    part = lambda field, kind: F.coalesce(F.col(f"f.{field}"), F.array().cast(f"array<{kind}>"))
    return stays.select("admission_id").join(pairs, "admission_id", "left").select(
        "admission_id", part("index", "bigint").alias("indices"), part("value", "double").alias("values")
    )
