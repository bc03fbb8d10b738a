"""Incremental queries: streams over the raw tables merged into stored
tables, and upserts keyed by record id.

Each query reads its input table(s) with Structured Streaming (new files in
the input folder become new micro-batches), processes whatever is available,
and returns the stored result. Checkpoints and stored tables live under the
workspace, so running a query again resumes where it stopped: rows already
merged are neither lost nor counted twice. All files that wait form one batch,
and so one merge; ``files_per_batch`` cuts a long backlog into several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinspark.config import DEFAULT_STUDY
from clinspark.operators import admissions as adm
from clinspark.operators import sdtm
from clinspark.plans.common import load, output_path
from clinspark.schemas import ADSL
from clinspark.sources import stream_table
from clinspark.sources.snapshots import BatchLog, SnapshotTable
from clinspark.streaming.merges import merge_into, replace_keys, upsert_distinct, upsert_latest
from clinspark.streaming.runner import run_available


def _paths(spark, base_dir, name):
    return (
        output_path(spark, base_dir, "incremental", name),
        output_path(spark, base_dir, "incremental", f"_checkpoints/{name}"),
    )


# -- upserts by key -----------------------------------------------------------------

def admissions_upsert(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge admission deliveries into a table holding, per admission_id, the
    row with the largest src_ord (re-sent and corrected rows replace older ones)."""
    path, ckpt = _paths(spark, base_dir, "admissions_current")
    table = SnapshotTable(spark, path)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_into(table, batch_id, lambda stored: upsert_latest(stored, batch, "admission_id", "src_ord"))

    run_available(stream_table(spark, base_dir, "admissions", files_per_batch), ckpt, each)
    return table.read()


def load_distinct(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Load rows into the snapshot table at ``path``, dropping exact repeats of
    rows already stored or within the load; loading the same rows again
    leaves the table unchanged."""
    table = SnapshotTable(spark, path)
    stored = table.read()
    table.commit(upsert_distinct(stored, rows), table.next_version())
    return table.read()


def encounters_dedup_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load study encounters into a stored table without exact repeats."""
    (encounters,) = load(spark, base_dir, "encounters")
    path, _ = _paths(spark, base_dir, "encounters_dedup")
    return load_distinct(spark, encounters, path)


# -- running aggregates ---------------------------------------------------------------

def lab_daily_counts_stream(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running counts of lab results (and missing values) per chart date and
    item; late rows update their date, none is dropped for lateness.

    Each batch appends its own counts, which are added up on reading."""
    path, ckpt = _paths(spark, base_dir, "lab_daily_counts")
    keys = [F.to_date("charttime").alias("chart_date"), F.col("itemid")]
    counts = [F.count(F.lit(1)).alias("n_results"), F.count_if(F.col("value").isNull()).alias("n_missing")]
    parts = _append_aggregates(spark, stream_table(spark, base_dir, "lab_results", files_per_batch), path, ckpt, keys, counts)
    return parts.groupBy("chart_date", "itemid").agg(F.sum("n_results").alias("n_results"), F.sum("n_missing").alias("n_missing"))


def admission_lab_means_stream(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running count and mean of non-NULL values per admission and item name.

    Each batch appends its own counts and sums, which are added up on reading."""
    path, ckpt = _paths(spark, base_dir, "admission_lab_means")
    keys = [F.col("admission_id"), F.col("item_name")]
    sums = [F.count("value").alias("n_values"), F.sum("value").alias("total")]
    parts = _append_aggregates(spark, stream_table(spark, base_dir, "lab_results", files_per_batch), path, ckpt, keys, sums)
    n_values = F.sum("n_values")
    mean = F.when(n_values > 0, F.sum("total") / n_values)
    return parts.groupBy("admission_id", "item_name").agg(n_values.alias("n_values"), mean.alias("mean_value"))


def _append_aggregates(spark, stream, path, ckpt, keys, aggregates) -> DataFrame:
    """Append the aggregates of every new batch to the log at ``path``; all of the log's rows."""
    log = BatchLog(spark, path)

    def reduced(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*aggregates)

    run_available(stream, ckpt, lambda batch, batch_id: log.write_once(batch_id, reduced(batch)))
    return log.read_all(reduced(stream).schema)


# -- LB kept current by appends -------------------------------------------------------

SCORES = T.StructType(
    [
        T.StructField("admission_id", T.StringType()),
        T.StructField("src_ord", T.LongType()),
        T.StructField("prediction", T.LongType()),
        T.StructField("probability", T.DoubleType()),
    ]
)


def lb_stream_append(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append newly arrived lab rows to a stored LB. LBSEQ follows src_ord and
    is given on reading, so the order in which files arrive doesn't matter."""
    path, ckpt = _paths(spark, base_dir, "LB")
    log = BatchLog(spark, path)
    (patients,) = load(spark, base_dir, "patients")
    stream = sdtm.unnumbered_lb(stream_table(spark, base_dir, "labs", files_per_batch), patients)
    run_available(stream, ckpt, lambda batch, batch_id: log.write_once(batch_id, batch))
    return sdtm.number_lb(log.read_all(stream.schema))


# -- scoring with the fitted mortality model ---------------------------------------------

def score_admissions_stream(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Score admission rows as they arrive with the mortality model fitted
    once (levels, scaling and coefficients reused, never refitted).

    The first run keeps its own copy of the model, so that all scores of the
    table come from one model even if a newer one has been fitted since."""
    from clinspark.plans.models import FittedMortality, fitted_mortality

    path, ckpt = _paths(spark, base_dir, "mortality_scores")
    out = BatchLog(spark, path)
    own = f"{path}/model"
    fitted = FittedMortality.load(spark, own)
    if fitted is None:
        fitted = fitted_mortality(spark, base_dir)
        fitted.save(spark, own)
    patients, labs = load(spark, base_dir, "adm_patients", "lab_results")
    # Rows of one patient id are copies; one of them gives one score per admission row.
    patients = patients.dropDuplicates(["patient_id"])
    lab_static = adm.lab_mean_columns(labs, fitted.levels.lab_items).checkpoint()
    stream = stream_table(spark, base_dir, "admissions", files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        if out.is_committed(batch_id):
            return
        scored = fitted.score(batch, patients, lab_static)
        out.write_once(batch_id, scored.select("admission_id", "src_ord", "prediction", "probability"))

    run_available(stream, ckpt, each)
    return out.read_all(SCORES)


# -- ADSL kept current by merging stays and vitals ------------------------------------------

def _stay_and_vital_events(spark, base_dir, files_per_batch) -> DataFrame:
    enc = stream_table(spark, base_dir, "encounters", files_per_batch).select(
        "patient_id",
        F.lit(1).cast("long").alias("is_stay"),
        (F.col("outcome") == DEFAULT_STUDY.readmitted_term).alias("readm"),
        F.lit(None).cast("struct<missing:boolean,date:date,src_ord:bigint,value:double>").alias("bmi"),
    )
    bmi = F.struct(
        F.col("date").isNull().alias("missing"), F.col("date").alias("date"), F.col("src_ord").alias("src_ord"),
        F.col("value").alias("value"),
    )
    vit = stream_table(spark, base_dir, "vitals", files_per_batch).select(
        "patient_id",
        F.lit(0).cast("long").alias("is_stay"),
        F.lit(False).alias("readm"),
        F.when(F.col("measure") == "BMI", bmi).alias("bmi"),
    )
    return enc.unionByName(vit)


def _fold_state(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    add = batch.groupBy("patient_id").agg(
        F.sum("is_stay").alias("n_enc"), F.bool_or(F.coalesce("readm", F.lit(False))).alias("readm"), F.min("bmi").alias("bmi")
    )
    rows = add if stored is None else stored.unionByName(add)
    return rows.groupBy("patient_id").agg(
        F.sum("n_enc").alias("n_enc"), F.bool_or("readm").alias("readm"), F.min("bmi").alias("bmi")
    )


def adsl_rows(dm: DataFrame, patients: DataFrame, state: DataFrame, cfg=DEFAULT_STUDY) -> DataFrame:
    """ADSL rows for the given DM rows from the per-patient stay and BMI state.

    A patient id stored k times in patients has k DM rows and k HO rows per
    stay, so NHOSP is the stay count times k.
    """
    copies = patients.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_k"))
    rows = dm.join(state.withColumnRenamed("patient_id", "SUBJID"), "SUBJID", "left").join(
        copies.withColumnRenamed("patient_id", "SUBJID"), "SUBJID", "left"
    )
    return sdtm.conform(
        rows.withColumns(
            {
                "NHOSP": F.coalesce(F.col("n_enc") * F.col("_k"), F.lit(0)).cast("long"),
                "READM_FL": F.when(F.col("readm"), F.lit("Y")).otherwise(F.lit("N")),
                "BMIBL": F.col("bmi.value"),
                "SAFFL": F.lit(cfg.safety_flag),
                "ITTFL": F.lit(cfg.itt_flag),
                "TRT01P": F.lit(cfg.treatment),
            }
        ),
        ADSL,
    )


def adsl_merge_upsert(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep a stored ADSL current from arriving encounters and vitals: each
    batch refreshes the subjects it touches and adds subjects new to DM."""
    path, ckpt = _paths(spark, base_dir, "ADSL")
    state = SnapshotTable(spark, f"{path}/state")
    stored = SnapshotTable(spark, f"{path}/adsl")
    (patients,) = load(spark, base_dir, "patients")
    dm = sdtm.sdtm_dm(patients)

    def each(batch: DataFrame, batch_id: int) -> None:
        if stored.is_committed(batch_id):
            return
        if not state.is_committed(batch_id):
            state.commit(_fold_state(state.read(state.latest(before=batch_id)), batch), batch_id)
        current = state.read(batch_id)
        previous = stored.read(stored.latest(before=batch_id))
        touched = batch.select(F.col("patient_id").alias("SUBJID")).distinct()
        if previous is not None:
            new = dm.select("SUBJID").join(previous.select("SUBJID"), "SUBJID", "left_anti")
            touched = touched.unionByName(new).distinct()
            scope = dm.join(touched, "SUBJID", "left_semi")
        else:
            scope = dm
        stored.commit(replace_keys(previous, adsl_rows(scope, patients, current), ["USUBJID"]), batch_id)

    run_available(_stay_and_vital_events(spark, base_dir, files_per_batch), ckpt, each)
    return stored.read()


# -- admission features kept current --------------------------------------------------------


UPSERT_COLUMNS = (
    "patient_id", "admission_id", "admittime", "dischtime", "hospital_expire_flag", "dob", "age_at_admission",
    "length_of_stay_days", "diagnoses_list", "is_weekend_admission", "lab_means",
    "gender", "ethnicity", "marital_status", "admission_type", "admission_location", "discharge_location", "insurance",
)


def _admission_events(spark, base_dir, files_per_batch) -> DataFrame:
    adm_cols = ["patient_id", "admittime", "dischtime", "admission_type", "admission_location",
                "discharge_location", "insurance", "hospital_expire_flag"]
    none_row = F.lit(None).cast(
        "struct<patient_id:string,admittime:timestamp_ntz,dischtime:timestamp_ntz,admission_type:string,"
        "admission_location:string,discharge_location:string,insurance:string,hospital_expire_flag:bigint>"
    )
    a = stream_table(spark, base_dir, "admissions", files_per_batch).select(
        "admission_id", "src_ord", F.lit("A").alias("kind"), F.struct(*adm_cols).alias("row"),
        F.lit(None).cast("string").alias("diagnosis_code"), F.lit(None).cast("string").alias("item_name"),
        F.lit(None).cast("double").alias("value"),
    )
    d = stream_table(spark, base_dir, "diagnoses", files_per_batch).select(
        "admission_id", "src_ord", F.lit("D").alias("kind"), none_row.alias("row"), "diagnosis_code",
        F.lit(None).cast("string").alias("item_name"), F.lit(None).cast("double").alias("value"),
    )
    lab = stream_table(spark, base_dir, "lab_results", files_per_batch).select(
        "admission_id", "src_ord", F.lit("L").alias("kind"), none_row.alias("row"),
        F.lit(None).cast("string").alias("diagnosis_code"), "item_name", "value",
    )
    return a.unionByName(d).unionByName(lab)


def _feature_rows_for(current: DataFrame, patients: DataFrame, diag_rows: DataFrame, lab_state: DataFrame) -> DataFrame:
    """Feature rows (sparse lab means) for the given current admission rows."""
    joined = adm.with_patients(current, patients)
    lists = adm.diagnosis_lists(diag_rows)
    sparse = lab_state.filter(F.col("n") > 0).groupBy("admission_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat(F.lit(adm.LAB_PREFIX), F.col("item_name")), F.col("s") / F.col("n")))
        ).alias("lab_means")
    )
    rows = adm.feature_rows(joined.join(lists, "admission_id", "left").join(sparse, "admission_id", "left"))
    return rows.withColumn(
        "diagnoses_list", F.coalesce(F.col("diagnoses_list"), F.array().cast("array<string>"))
    ).select(*UPSERT_COLUMNS)


def admission_features_upsert(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the admission feature table current: every batch of admissions,
    diagnoses and lab rows replaces the feature rows of the admissions it
    touches. Lab means are stored per measured item and completed with 0 for
    every known item on read."""
    path, ckpt = _paths(spark, base_dir, "admission_features")
    current = SnapshotTable(spark, f"{path}/admissions")
    diag_log = BatchLog(spark, f"{path}/diagnoses")
    lab_state = SnapshotTable(spark, f"{path}/lab_state")
    features = SnapshotTable(spark, f"{path}/features")
    (patients,) = load(spark, base_dir, "adm_patients")

    def each(batch: DataFrame, batch_id: int) -> None:
        if features.is_committed(batch_id):
            return
        a_rows = batch.filter(F.col("kind") == "A").select("admission_id", "src_ord", "row.*")
        if not current.is_committed(batch_id):
            current.commit(
                upsert_latest(current.read(current.latest(before=batch_id)), a_rows, "admission_id", "src_ord"), batch_id
            )
        diag_log.write_once(
            batch_id, batch.filter(F.col("kind") == "D").select("admission_id", "src_ord", "diagnosis_code")
        )
        if not lab_state.is_committed(batch_id):
            add = batch.filter(F.col("kind") == "L").groupBy("admission_id", "item_name").agg(
                F.count("value").alias("n"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("s")
            )
            prev = lab_state.read(lab_state.latest(before=batch_id))
            rows = add if prev is None else prev.unionByName(add)
            lab_state.commit(rows.groupBy("admission_id", "item_name").agg(F.sum("n").alias("n"), F.sum("s").alias("s")), batch_id)
        touched = batch.select("admission_id").distinct()
        cur = current.read(batch_id).join(touched, "admission_id", "left_semi")
        diags = diag_log.read_all().join(touched, "admission_id", "left_semi")
        labs = lab_state.read(batch_id).join(touched, "admission_id", "left_semi")
        refreshed = _feature_rows_for(cur, patients, diags, labs)
        previous = features.read(features.latest(before=batch_id))
        if previous is None:
            kept = refreshed
        else:
            kept = previous.join(touched, "admission_id", "left_anti").select(*UPSERT_COLUMNS).unionByName(refreshed)
        features.commit(kept, batch_id)

    run_available(_admission_events(spark, base_dir, files_per_batch), ckpt, each)
    stored = features.read()
    items = [r[0] for r in lab_state.read().select("item_name").distinct().collect()]
    full = (
        F.create_map(*[x for it in sorted(items) for x in (F.lit(adm.LAB_PREFIX + it), F.coalesce(F.col("lab_means")[adm.LAB_PREFIX + it], F.lit(0.0)))])
        if items
        else F.create_map().cast("map<string,double>")
    )
    return stored.withColumn("lab_means", full).select(*UPSERT_COLUMNS)
