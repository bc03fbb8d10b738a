"""Model queries: readmission features, splits and forest; admission
features, logistic mortality model and scoring; metrics over stand-in scores.

Training inputs are checkpointed (written to the session's checkpoint folder)
before fitting, because the fitting algorithms read them many times and the
lineage behind them spans several joins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.functions import length_of_stay_days
from clinspark.operators import adam, sdtm
from clinspark.operators import admissions as adm
from clinspark.operators import bootstrap, metrics
from clinspark.operators import models as ml
from clinspark.operators import subjects
from clinspark.operators.splits import exact_split, split_counts
from clinspark.plans import study
from clinspark.plans.common import load, output_path
from clinspark.sources import csv_sink, write_layer
from clinspark.sources.snapshots import SnapshotTable

SEED = 42
TEST_FRACTION = 0.3


# -- readmission model --------------------------------------------------------------

def _subject_rows(spark, base_dir):
    adsl = study.build_adsl(spark, base_dir)
    (labs,) = load(spark, base_dir, "labs")
    lab_means = adam.lab_means_from_raw(labs, sdtm.subject_id)
    levels = subjects.label_levels(adsl, subjects.ENCODED)
    return subjects.unfilled_subject_rows(adsl, lab_means, levels), adsl, levels


def subject_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One model row per ADSL row: encoded demographics, imputed age, BMI and
    lab means, stays, and the readmission Target."""
    rows, _, _ = _subject_rows(spark, base_dir)
    return subjects.mean_fill(rows)


def mean_impute_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows missing each imputed readmission feature and the mean used to fill it."""
    rows, _, _ = _subject_rows(spark, base_dir)
    return subjects.fill_summary(rows)


def label_encode_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes of the SEX and RACE levels of ADSL."""
    adsl = study.build_adsl(spark, base_dir)
    codes = subjects.level_codes(subjects.label_levels(adsl, subjects.ENCODED))
    return spark.createDataFrame(codes, "variable string, level string, code bigint")


def readmission_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADSL rows per readmission Target (1 if READM_FL is 'Y', else 0)."""
    adsl = study.build_adsl(spark, base_dir)
    target = F.when(F.col("READM_FL") == "Y", 1).otherwise(0).cast("long")
    return adsl.groupBy(target.alias("Target")).agg(F.count(F.lit(1)).alias("n"))


def balanced_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and balancing weight n / (classes x rows) per readmission Target."""
    return ml.class_weights(subject_features(spark, base_dir), "Target").select("Target", "n_rows", "weight")


def _split_subjects(spark, base_dir) -> DataFrame:
    feats = subject_features(spark, base_dir).checkpoint()
    return exact_split(feats, TEST_FRACTION, SEED).checkpoint()


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test row counts of the seeded exact 70/30 split."""
    return split_counts(_split_subjects(spark, base_dir))


@dataclass
class ReadmissionFit:
    model: object
    scaling: dict
    train: DataFrame
    test: DataFrame
    scored: DataFrame


def fit_readmission(spark: SparkSession, base_dir: str, max_depth: int = 10) -> ReadmissionFit:
    """Split, scale on training rows, weight classes, fit the forest, score test rows."""
    split = _split_subjects(spark, base_dir)
    feats = list(subjects.SUBJECT_FEATURES)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    scaling = ml.fit_scaling(train, feats)

    def prepared(df):
        # After centring, a remaining gap (an unknown SEX or RACE level) takes
        # the training mean, which is 0.
        return ml.apply_scaling(df, scaling).na.fill(0.0, subset=feats)

    train_s = ml.with_class_weights(prepared(train), "Target")
    model = ml.fit_forest(train_s, feats, "Target", max_depth=max_depth, seed=SEED)
    scored = ml.score(model, prepared(test), feats).select(*test.columns, "prediction", "probability").checkpoint()
    return ReadmissionFit(model, scaling, train, test, scored)


def readmission_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows with the forest's prediction and probability of readmission."""
    fit = fit_readmission(spark, base_dir)
    return fit.scored.select("USUBJID", "Target", "prediction", "probability")


def _importances(spark, fit: ReadmissionFit) -> DataFrame:
    return ml.importances(fit.model, list(subjects.SUBJECT_FEATURES), spark)


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance per feature; also written as CSV, largest first."""
    imp = _importances(spark, fit_readmission(spark, base_dir))
    csv_sink(imp.orderBy(F.desc("Importance"), "Feature").coalesce(1), output_path(spark, base_dir, "models", "feature_importance"))
    return imp


def top_feature_importances(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k features with the largest forest importance, ranked (ties by name)."""
    imp = _importances(spark, fit_readmission(spark, base_dir))
    order = Window.orderBy(F.desc("Importance"), F.asc("Feature"))
    return imp.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= k).select(
        "rank", "Feature", "Importance"
    )


def test_set_report(scored: DataFrame, label: str, score_col: str = "probability") -> DataFrame:
    """Per-class precision, recall, F1 and support plus the exact ROC AUC of
    the scores, on one row per class and average."""
    rows = scored.withColumnRenamed(label, "label")
    report = metrics.classification_report(rows)
    auc = metrics.roc_auc(rows, score=score_col).first()["auc"]
    return report.withColumn("auc", F.lit(auc).cast("double"))


def readmission_test_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readmission forest's precision, recall, F1 and AUC on its test rows."""
    return test_set_report(fit_readmission(spark, base_dir).scored, "Target")


def readmission_training_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole readmission job: features, split, scaling, weighted forest,
    test-set report (precision, recall, F1, AUC) and importances on disk."""
    fit = fit_readmission(spark, base_dir)
    write_layer(test_set_report(fit.scored, "Target"), output_path(spark, base_dir, "models", "readmission_report"))
    imp = _importances(spark, fit)
    csv_sink(imp.orderBy(F.desc("Importance"), "Feature").coalesce(1), output_path(spark, base_dir, "models", "feature_importance"))
    return imp


def readmission_model_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC of the readmission forest and what each feature adds to it, with 95%
    limits over resamples of the test rows; NULL if they have one class only."""
    fit = fit_readmission(spark, base_dir)
    feats = list(subjects.SUBJECT_FEATURES)
    rows = ml.apply_scaling(fit.test, fit.scaling).na.fill(0.0, subset=feats)
    scores = bootstrap.permuted_scores(rows, fit.model, feats, "Target", SEED).checkpoint()
    exact = [metrics.roc_auc(scores, score=f"p{i}").first()["auc"] for i in range(len(feats) + 1)]
    drawn = bootstrap.resampled_auc(scores, len(exact))
    n, out = scores.count(), []
    for i, name in enumerate(["AUC", *feats]):
        if exact[0] is None:
            out.append((name, n, None, None, None))
            continue
        values = drawn[0] - drawn[i] if i else drawn[0]
        low, high = np.quantile(values[~np.isnan(values)], [0.025, 0.975]).tolist()
        out.append((name, n, exact[0] - exact[i] if i else exact[0], low, high))
    return spark.createDataFrame(out, "measure string, rows bigint, estimate double, lower double, upper double")


# -- stand-in scores ----------------------------------------------------------------

def stand_in_scores(admissions: DataFrame) -> DataFrame:
    """A fixed score per admission row: stay length capped at 30 days, over 30;
    predicted positive from 0.5."""
    los = length_of_stay_days(F.col("admittime"), F.col("dischtime"))
    score = F.least(los, F.lit(30)) / F.lit(30.0)
    return admissions.select(
        F.col("hospital_expire_flag").alias("label"),
        score.alias("score"),
        (score >= 0.5).cast("long").alias("prediction"),
    )


def _stand_in(spark, base_dir):
    (admissions,) = load(spark, base_dir, "admissions")
    return stand_in_scores(admissions)


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share of correct predictions of the stand-in admission scores."""
    return metrics.accuracy(_stand_in(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (actual, predicted) class of the stand-in scores, empty cells as 0."""
    return metrics.confusion_matrix(_stand_in(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means, of the stand-in scores."""
    return metrics.classification_report(_stand_in(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in scores (ties count half; NULL for one class)."""
    return metrics.roc_auc(_stand_in(spark, base_dir))


# -- mortality model ----------------------------------------------------------------

@dataclass
class MortalityData:
    levels: adm.AdmissionLevels
    rows: DataFrame
    names: list
    columns: list
    scaling: dict


def model_inputs(
    admissions: DataFrame, patients: DataFrame, lab_means: DataFrame, levels: adm.AdmissionLevels
) -> DataFrame:
    """Unscaled model inputs per admission row (times matching patient rows):
    the numeric features, one zero-filled ``_lab<i>`` mean per lab item and
    one 0/1 ``_dummy<j>`` per dummy level. The same columns the feature
    table's maps hold, built without going through the maps."""
    rows = adm.feature_rows(adm.with_patients(admissions, patients).join(lab_means, "admission_id", "left"))
    cols = levels.feature_columns()
    return rows.withColumns(
        {f"_lab{i}": F.coalesce(F.col(f"_lab{i}"), F.lit(0.0)) for i in range(len(levels.lab_items))}
    ).withColumns({cols[f"{c}_{lvl}"]: adm.dummy_flag(c, lvl).cast("double") for c, lvl in levels.dummy_levels()})


def mortality_rows(spark: SparkSession, base_dir: str, levels: adm.AdmissionLevels | None = None) -> MortalityData:
    """Model input rows with numeric features scaled over all rows and
    dummies as 0/1, checkpointed for fitting."""
    admissions, patients, labs = load(spark, base_dir, "admissions", "adm_patients", "lab_results")
    if levels is None:
        levels = adm.discover_levels(adm.with_patients(admissions, patients), labs)
    cols = levels.feature_columns()
    numeric = [cols[n] for n in [*adm.NUMERIC_FEATURES, *levels.lab_names()]]
    inputs = model_inputs(admissions, patients, adm.lab_mean_columns(labs, levels.lab_items), levels).checkpoint()
    scaling = ml.fit_scaling(inputs, numeric)
    rows = ml.apply_scaling(inputs, scaling)
    names = [*adm.NUMERIC_FEATURES, *levels.lab_names(), *levels.dummy_names()]
    return MortalityData(levels, rows, names, [cols[n] for n in names], scaling)


def mortality_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic model fitted on all feature rows."""
    data = mortality_rows(spark, base_dir)
    n = data.rows.count()
    model = ml.fit_logistic(data.rows, data.columns, "hospital_expire_flag", n)
    coef = ml.coefficients(model, data.names)
    return spark.createDataFrame(coef, "feature string, coefficient double")


@dataclass
class FittedMortality:
    """A fitted mortality model with everything needed to score new rows the
    same way: category levels, scaling parameters and feature order."""

    levels: adm.AdmissionLevels
    scaling: dict
    columns: list
    names: list
    model: object

    def features(self, admissions: DataFrame, patients: DataFrame, lab_means: DataFrame) -> DataFrame:
        """Scaled model inputs for admission rows; ``lab_means`` holds the
        ``_lab<i>`` columns per admission (as from ``lab_mean_columns``). A
        level not seen at fitting sets no dummy."""
        return ml.apply_scaling(model_inputs(admissions, patients, lab_means, self.levels), self.scaling)

    def score(self, admissions: DataFrame, patients: DataFrame, lab_means: DataFrame) -> DataFrame:
        return ml.score(self.model, self.features(admissions, patients, lab_means), self.columns)

    def save(self, spark: SparkSession, root: str) -> None:
        """Store the model, then its parameters; the parameters' commit marker
        makes the saved model visible."""
        import json
        import uuid

        model_path = f"{root}/model-{uuid.uuid4().hex}"
        self.model.write().save(model_path)
        meta = {
            "lab_items": list(self.levels.lab_items),
            "categories": {k: list(v) for k, v in self.levels.categories.items()},
            "scaling": {k: list(v) for k, v in self.scaling.items()},
            "columns": self.columns,
            "names": self.names,
            "model_path": model_path,
        }
        table = SnapshotTable(spark, f"{root}/meta")
        table.commit(spark.createDataFrame([(json.dumps(meta),)], "meta string"), table.next_version())

    @staticmethod
    def load(spark: SparkSession, root: str) -> "FittedMortality | None":
        import json

        from pyspark.ml.classification import LogisticRegressionModel

        stored = SnapshotTable(spark, f"{root}/meta").read()
        if stored is None:
            return None
        meta = json.loads(stored.first()["meta"])
        levels = adm.AdmissionLevels(
            lab_items=tuple(meta["lab_items"]), categories={k: tuple(v) for k, v in meta["categories"].items()}
        )
        return FittedMortality(
            levels,
            {k: tuple(v) for k, v in meta["scaling"].items()},
            meta["columns"],
            meta["names"],
            LogisticRegressionModel.load(meta["model_path"]),
        )


@dataclass
class MortalityFit:
    data: MortalityData
    model: object
    test: DataFrame
    scored: DataFrame

    def fitted(self) -> FittedMortality:
        return FittedMortality(self.data.levels, self.data.scaling, self.data.columns, self.data.names, self.model)


def fit_mortality(spark: SparkSession, base_dir: str) -> MortalityFit:
    """Stratified exact 70/30 split, logistic fit on training rows, scored test rows."""
    data = mortality_rows(spark, base_dir)
    key_cols = [c for c in data.rows.columns if c not in data.columns]
    split = exact_split(data.rows, TEST_FRACTION, SEED, stratum="hospital_expire_flag", key_columns=key_cols).checkpoint()
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = ml.fit_logistic(train, data.columns, "hospital_expire_flag", train.count())
    scored = ml.score(model, test, data.columns).select(*test.columns, "prediction", "probability").checkpoint()
    return MortalityFit(data, model, test, scored)


def mortality_model_root(spark: SparkSession, base_dir: str) -> str:
    return output_path(spark, base_dir, "models", "mortality")


def fitted_mortality(spark: SparkSession, base_dir: str) -> FittedMortality:
    """The stored mortality model; fitted (as the admission job does) and
    stored only when none exists yet."""
    root = mortality_model_root(spark, base_dir)
    found = FittedMortality.load(spark, root)
    if found is None:
        found = fit_mortality(spark, base_dir).fitted()
        found.save(spark, root)
    return found


def score_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows of the stratified split with the mortality model's probability and prediction."""
    fit = fit_mortality(spark, base_dir)
    return fit.scored.select("admission_id", "hospital_expire_flag", "prediction", "probability")


def admission_mortality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole admission job: profile the inputs, build features, fit on the
    stratified training rows, and report per-class metrics on the test rows
    (accuracy and the confusion matrix are written beside the report)."""
    from clinspark.plans import admission

    write_layer(admission.admission_profile_job(spark, base_dir), output_path(spark, base_dir, "models", "admission_profile"))
    fit = fit_mortality(spark, base_dir)
    fit.fitted().save(spark, mortality_model_root(spark, base_dir))
    scored = fit.scored.withColumnRenamed("hospital_expire_flag", "label")
    write_layer(metrics.accuracy(scored), output_path(spark, base_dir, "models", "mortality_accuracy"))
    write_layer(metrics.confusion_matrix(scored), output_path(spark, base_dir, "models", "mortality_confusion"))
    report = metrics.classification_report(scored).filter(F.col("class_label").isin("0", "1"))
    return report.select(
        F.col("class_label").cast("long").alias("label"), "precision", "recall", "f1", "support"
    )
