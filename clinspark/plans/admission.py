"""Admission workflow queries: profiling, the admission feature table, the
tables behind the exploratory charts, and summaries by outcome.

Each public function takes ``(spark, base_dir)`` with the raw tables in
``base_dir`` and returns a DataFrame. Queries over "feature rows" read only
the inputs their columns need: age and stay length need admissions and
patients, lab means add lab_results, diagnosis lists add diagnoses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.operators import admissions as adm
from clinspark.operators import distributions as dist
from clinspark.operators import profile, sparse
from clinspark.operators.models import scaling_stats
from clinspark.operators.splits import exact_split, split_counts
from clinspark.plans.common import load, output_path, store

INPUTS = ("adm_patients", "admissions", "diagnoses", "lab_results")


def _joined(spark, base_dir) -> DataFrame:
    admissions, patients = load(spark, base_dir, "admissions", "adm_patients")
    return adm.with_patients(admissions, patients)


def _feature_rows(spark, base_dir) -> DataFrame:
    """Feature rows with age, stay length and weekend flag (no lab or diagnosis inputs)."""
    return adm.feature_rows(_joined(spark, base_dir))


def levels(spark: SparkSession, base_dir: str) -> adm.AdmissionLevels:
    (labs,) = load(spark, base_dir, "lab_results")
    return adm.discover_levels(_joined(spark, base_dir), labs)


def _with_lab_means(spark, base_dir, lv: adm.AdmissionLevels) -> DataFrame:
    """Feature rows plus one zero-filled ``_lab<i>`` column per lab item."""
    (labs,) = load(spark, base_dir, "lab_results")
    rows = _feature_rows(spark, base_dir)
    means = adm.lab_mean_columns(labs, lv.lab_items)
    out = rows.join(means, "admission_id", "left")
    return out.withColumns({f"_lab{i}": F.coalesce(F.col(f"_lab{i}"), F.lit(0.0)) for i in range(len(lv.lab_items))})


def admission_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feature row per admission row times matching patient rows."""
    admissions, patients, diagnoses, labs = load(spark, base_dir, "admissions", "adm_patients", "diagnoses", "lab_results")
    return adm.admission_features(admissions, patients, diagnoses, labs)


def sparse_admission_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse feature vector of each current admission; the dictionary that names
    the features is stored beside the other model inputs."""
    admissions, patients, diagnoses, labs = load(spark, base_dir, "admissions", "adm_patients", "diagnoses", "lab_results")
    stays = adm.current_admissions(admissions)
    entries = sparse.feature_entries(stays, patients, diagnoses, labs)
    path = output_path(spark, base_dir, "models", "feature_dictionary")
    dictionary = store(spark, sparse.feature_dictionary(entries), path)
    vectors = sparse.sparse_vectors(stays, entries, dictionary).withColumn("n_features", F.lit(dictionary.count()))
    return stays.select("admission_id", "hospital_expire_flag").join(vectors, "admission_id").select(
        "admission_id", "hospital_expire_flag", "n_features", "indices", "values"
    )


def admission_lab_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per admission with any valued lab row, the mean per item it has."""
    (labs,) = load(spark, base_dir, "lab_results")
    return adm.lab_mean_entries(labs)


def diagnosis_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis codes per admission_id in file order."""
    (diagnoses,) = load(spark, base_dir, "diagnoses")
    return adm.diagnosis_lists(diagnoses)


# -- chart tables -------------------------------------------------------------------

def age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty equal-width bins of age at admission over the feature rows, empty bins kept."""
    return dist.histogram(_feature_rows(spark, base_dir), "age_at_admission", 20)


def stay_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty equal-width bins of stay length over the feature rows, empty bins kept."""
    return dist.histogram(_feature_rows(spark, base_dir), "length_of_stay_days", 30)


def age_density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of age at admission on 200 points, scaled to histogram counts."""
    return dist.density_curve(_feature_rows(spark, base_dir), "age_at_admission", 20)


def stay_length_density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of stay length on 200 points, scaled to histogram counts."""
    return dist.density_curve(_feature_rows(spark, base_dir), "length_of_stay_days", 30)


def gender_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows by whether gender is exactly 'Male'."""
    rows = _feature_rows(spark, base_dir)
    return rows.groupBy(adm.dummy_flag("gender", "Male").alias("gender_male")).agg(F.count(F.lit(1)).alias("n"))


def age_stay_joint_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows per (age at admission, stay length, death flag)."""
    rows = _feature_rows(spark, base_dir)
    return rows.groupBy("age_at_admission", "length_of_stay_days", "hospital_expire_flag").agg(
        F.count(F.lit(1)).alias("n")
    )


def expire_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows per non-NULL in-hospital death flag."""
    return profile.value_counts(_joined(spark, base_dir), "hospital_expire_flag")


def weekend_admission_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions, deaths and mean stay length for weekend against weekday admissions."""
    rows = _feature_rows(spark, base_dir)
    return rows.groupBy("is_weekend_admission").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"),
        F.avg("length_of_stay_days").alias("mean_los"),
    )


# Lab items shown in the box plots; the label is the item name.
BOX_ITEMS = ("Sodium", "Creatinine", "Hemoglobin")


def lab_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of three lab means (zeros included) by death flag."""
    lv = adm.AdmissionLevels(lab_items=BOX_ITEMS)
    rows = _with_lab_means(spark, base_dir, lv)
    long = dist.unpivot_columns(
        rows, {item: F.col(f"_lab{i}") for i, item in enumerate(BOX_ITEMS)}, ["hospital_expire_flag"]
    )
    return dist.box_stats(long, ["variable", "hospital_expire_flag"]).select(
        "variable", "hospital_expire_flag", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def lab_means_by_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each zero-filled lab mean column by death flag, and rows measured."""
    lv = levels(spark, base_dir)
    rows = _with_lab_means(spark, base_dir, lv)
    long = dist.unpivot_columns(rows, {n: F.col(f"_lab{i}") for i, n in enumerate(lv.lab_names())}, ["hospital_expire_flag"])
    return long.groupBy("variable", "hospital_expire_flag").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean_value"),
        F.count_if(F.col("value") != 0).alias("n_measured"),
    )


def top_diagnoses(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent codes over all feature rows' diagnosis lists.

    Each admission's code counts are multiplied by the admission's number of
    feature rows, instead of exploding every row's list.
    """
    (diagnoses,) = load(spark, base_dir, "diagnoses")
    per_adm = (
        diagnoses.filter(F.col("diagnosis_code").isNotNull())
        .groupBy("admission_id", "diagnosis_code")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    rows = _joined(spark, base_dir).groupBy("admission_id").agg(F.count(F.lit(1)).alias("r"))
    totals = per_adm.join(rows, "admission_id").groupBy("diagnosis_code").agg(
        F.sum(F.col("c") * F.col("r")).alias("n")
    )
    top = totals.orderBy(F.desc("n"), F.asc("diagnosis_code")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("diagnosis_code"))).cast("long").alias("rank"),
        "diagnosis_code",
        "n",
    )


def one_hot_admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dummy columns (all levels but the first) and their true counts."""
    joined = _joined(spark, base_dir)
    return adm.one_hot_summary(joined, adm.discover_levels(joined))


def numeric_feature_names(lv: adm.AdmissionLevels) -> list[str]:
    return [*adm.NUMERIC_FEATURES, *lv.lab_names()]


def standard_scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population deviation (1 if 0) of each numeric feature."""
    lv = levels(spark, base_dir)
    cols = lv.feature_columns()
    rows = _with_lab_means(spark, base_dir, lv)
    names = numeric_feature_names(lv)
    stats = scaling_stats(rows, [cols[n] for n in names])
    label = F.create_map(*[x for n in names for x in (F.lit(cols[n]), F.lit(n))])
    return stats.select(label[F.col("feature")].alias("feature"), "mean", "scale")


def stratified_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Rows per split and death label with exactly ceil(0.3 n) test rows."""
    rows = _joined(spark, base_dir)
    split = exact_split(rows, 0.3, seed, stratum="hospital_expire_flag")
    return split_counts(split, by=["hospital_expire_flag"]).select(
        "split", F.col("hospital_expire_flag").alias("label"), "rows"
    )


# -- current admissions and outcomes ------------------------------------------------

def mortality_by_admission_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current admissions, deaths and death rate per admission type."""
    (admissions,) = load(spark, base_dir, "admissions")
    cur = adm.current_admissions(admissions, ["admission_type", "hospital_expire_flag"])
    return cur.groupBy("admission_type").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"),
    ).withColumn("death_rate", F.col("deaths") / F.col("admissions"))


def diagnosis_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised code: admissions carrying it and deaths among them."""
    admissions, diagnoses = load(spark, base_dir, "admissions", "diagnoses")
    cur = adm.current_admissions(admissions, ["hospital_expire_flag"])
    codes = (
        diagnoses.select("admission_id", F.upper(F.trim(F.col("diagnosis_code"))).alias("diagnosis_code"))
        .filter(F.col("diagnosis_code").isNotNull())
        .distinct()
    )
    return codes.join(cur, "admission_id").groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"),
    ).withColumn("death_rate", F.col("deaths") / F.col("admissions"))


def lab_results_outside_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lab rows charted before admission or after discharge of their current
    admission row, with whole hours outside (negative before)."""
    admissions, labs = load(spark, base_dir, "admissions", "lab_results")
    cur = adm.current_admissions(admissions, ["admittime", "dischtime"])
    joined = labs.select("admission_id", "src_ord", "charttime").join(cur, "admission_id")
    before = F.col("charttime") < F.col("admittime")
    after = F.col("dischtime").isNotNull() & (F.col("charttime") > F.col("dischtime"))

    def whole_hours(delta):
        return F.extract(F.lit("DAY"), delta).cast("long") * 24 + F.extract(F.lit("HOUR"), delta).cast("long")

    return joined.filter(before | after).select(
        "admission_id",
        "src_ord",
        "charttime",
        F.when(before, whole_hours(F.col("charttime") - F.col("admittime")))
        .otherwise(whole_hours(F.col("charttime") - F.col("dischtime")))
        .alias("hours_outside"),
    )


# -- profiling ----------------------------------------------------------------------

def _inputs(spark, base_dir):
    return dict(zip(INPUTS, load(spark, base_dir, *INPUTS)))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells per table and column of the four admission-workflow inputs."""
    return profile.null_counts(_inputs(spark, base_dir))


def admission_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, column count, and per column its position, type and filled cells, for each input."""
    return profile.table_profile(_inputs(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, deviation, exact quartiles and extremes of the numeric admission and lab columns."""
    admissions, labs = load(spark, base_dir, "admissions", "lab_results")
    return profile.describe_numeric(
        {
            "admissions": (admissions, ["hospital_expire_flag", "src_ord"]),
            "lab_results": (labs, ["value", "src_ord"]),
        }
    )


def describe_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, distinct values, most frequent value and its count for each text column."""
    patients, admissions = load(spark, base_dir, "adm_patients", "admissions")
    return profile.describe_text({"adm_patients": patients, "admissions": admissions})


def head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five admission rows in file order with their position."""
    (admissions,) = load(spark, base_dir, "admissions")
    return profile.head_rows(admissions)


def distinct_admissions_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and approximate distinct admissions (HyperLogLog++, 1% rsd) per item."""
    (labs,) = load(spark, base_dir, "lab_results")
    return labs.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("admission_id", rsd=0.01).alias("n_admissions"),
    )


def lab_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles per item from a mergeable quantile sketch."""
    (labs,) = load(spark, base_dir, "lab_results")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], 10000)
    return (
        labs.filter(F.col("value").isNotNull())
        .groupBy("itemid")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("itemid", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )
