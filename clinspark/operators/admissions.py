"""Admission workflow operators: current admission rows, diagnosis lists,
lab means per admission, category levels and the admission feature table.

Category levels (lab item names, values of the seven categorical columns)
shape the output columns. They are discovered once with one distinct-values
job and can be passed back in so that scoring reuses the levels seen at fitting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.functions import age_at_admission, length_of_stay_days, weekend_flag

# The categorical columns turned into dummy flags, in output order.
CATEGORICAL = (
    "gender",
    "ethnicity",
    "marital_status",
    "admission_type",
    "admission_location",
    "discharge_location",
    "insurance",
)
LAB_PREFIX = "lab_mean_"
NUMERIC_FEATURES = ("age_at_admission", "length_of_stay_days", "is_weekend_admission")
_LAB_ITEM = "\u0000lab_item"


@dataclass(frozen=True)
class AdmissionLevels:
    """Lab item names and categorical levels, each sorted by code point."""

    lab_items: tuple[str, ...] = ()
    categories: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def dummy_levels(self) -> list[tuple[str, str]]:
        """(column, level) of every dummy flag: all levels but the first."""
        return [(c, lvl) for c in CATEGORICAL for lvl in self.categories.get(c, ())[1:]]

    def dummy_names(self) -> list[str]:
        return [f"{c}_{lvl}" for c, lvl in self.dummy_levels()]

    def lab_names(self) -> list[str]:
        return [LAB_PREFIX + item for item in self.lab_items]

    def feature_columns(self) -> dict[str, str]:
        """Feature name -> internal column name of the wide table. Internal
        names are positional because item names may differ only in case
        (``Sodium``/``sodium``), which Spark column names do not tell apart."""
        cols = {n: n for n in NUMERIC_FEATURES}
        cols.update({n: f"_lab{i}" for i, n in enumerate(self.lab_names())})
        cols.update({n: f"_dummy{i}" for i, n in enumerate(self.dummy_names())})
        return cols


def current_admissions(admissions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per admission_id: the row with the largest src_ord.

    Exact repeats share their src_ord and are the same row. ``max_by`` is
    partially aggregated, so re-sent admissions cost one shuffle of winners.
    ``columns`` limits the output (and so the columns read) to those named.
    """
    wanted = list(columns) if columns else list(admissions.columns)
    out = ["admission_id"] + [c for c in wanted if c != "admission_id"]
    cols = [c for c in out if c != "admission_id"]
    return (
        admissions.groupBy("admission_id")
        .agg(F.max_by(F.struct(*cols), F.col("src_ord")).alias("_cur"))
        .select(*[F.col("_cur." + c).alias(c) if c != "admission_id" else F.col(c) for c in out])
    )


def with_patients(admissions: DataFrame, adm_patients: DataFrame) -> DataFrame:
    """Admission rows times matching patient rows (orphans once, with NULLs)."""
    return admissions.join(
        adm_patients.select("patient_id", "gender", "dob", "ethnicity", "marital_status"),
        "patient_id",
        "left",
    )


def diagnosis_lists(diagnoses: DataFrame) -> DataFrame:
    """Per admission_id, its non-NULL codes ordered by src_ord, repeats kept;
    ``[]`` when all of its codes are NULL."""
    entry = F.when(F.col("diagnosis_code").isNotNull(), F.struct("src_ord", "diagnosis_code"))
    return diagnoses.groupBy("admission_id").agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda s: s["diagnosis_code"]).alias(
            "diagnoses_list"
        )
    )


def lab_mean_entries(lab_results: DataFrame) -> DataFrame:
    """Per admission, a map from ``lab_mean_<item_name>`` to the mean of its
    non-NULL values, for the items it has (names kept as stored).

    The first aggregate on (admission, item) combines map-side, so an
    admission holding a large share of all rows is reduced before the shuffle.
    """
    per_item = (
        lab_results.filter(F.col("value").isNotNull())
        .groupBy("admission_id", "item_name")
        .agg(F.avg("value").alias("mean"))
    )
    return per_item.groupBy("admission_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat(F.lit(LAB_PREFIX), F.col("item_name")), F.col("mean")))
        ).alias("lab_means")
    )


def discover_levels(joined: DataFrame, lab_results: DataFrame | None = None) -> AdmissionLevels:
    """Distinct lab item names and non-NULL categorical levels, in one job."""
    cats = joined.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in CATEGORICAL])
        ).alias("kv")
    ).select("kv.k", "kv.v")
    if lab_results is not None:
        cats = cats.unionByName(lab_results.select(F.lit(_LAB_ITEM).alias("k"), F.col("item_name").alias("v")))
    found = cats.filter(F.col("v").isNotNull()).distinct().collect()
    per: dict[str, list[str]] = {}
    for row in found:
        per.setdefault(row["k"], []).append(row["v"])
    return AdmissionLevels(
        lab_items=tuple(sorted(per.pop(_LAB_ITEM, []))),
        categories={c: tuple(sorted(per.get(c, []))) for c in CATEGORICAL},
    )


def lab_mean_columns(lab_results: DataFrame, items: Sequence[str]) -> DataFrame:
    """Per admission, one mean column per known item (single aggregate)."""
    valued = lab_results.filter(F.col("value").isNotNull())
    return valued.groupBy("admission_id").agg(
        *[F.avg(F.when(F.col("item_name") == item, F.col("value"))).alias(f"_lab{i}") for i, item in enumerate(items)]
    )


def feature_rows(joined: DataFrame) -> DataFrame:
    """Add age at admission (0 if unknown), stay length and the weekend flag."""
    return joined.withColumns(
        {
            "age_at_admission": F.coalesce(age_at_admission(F.col("dob"), F.col("admittime")), F.lit(0)).cast("long"),
            "length_of_stay_days": length_of_stay_days(F.col("admittime"), F.col("dischtime")),
            "is_weekend_admission": weekend_flag(F.col("admittime")),
        }
    )


def admission_base(
    admissions: DataFrame,
    adm_patients: DataFrame,
    diagnoses: DataFrame,
    lab_results: DataFrame,
    levels: AdmissionLevels,
) -> DataFrame:
    """Admission rows with patient attributes, age, stay length, weekend flag,
    diagnosis list and the map ``lab_means`` of the items measured."""
    joined = with_patients(admissions, adm_patients)
    lists = diagnosis_lists(diagnoses)
    labs = lab_mean_entries(lab_results)
    return feature_rows(
        joined.join(lists, "admission_id", "left").join(labs, "admission_id", "left")
    ).withColumn("diagnoses_list", F.coalesce(F.col("diagnoses_list"), F.array().cast("array<string>")))


def lab_means_map(levels: AdmissionLevels, zero_fill: bool = True) -> Column:
    """``lab_mean_<item>`` -> mean for every known item; 0 when unmeasured
    (or NULL with ``zero_fill=False``)."""
    if not levels.lab_items:
        return F.create_map().cast("map<string,double>")
    measured = F.coalesce(F.col("lab_means"), F.create_map().cast("map<string,double>"))
    missing = F.array_except(F.lit(levels.lab_names()), F.map_keys(measured))
    fill = F.array_repeat(F.lit(0.0 if zero_fill else None).cast("double"), F.size(missing))
    return F.map_concat(measured, F.map_from_arrays(missing, fill))


def dummy_flag(column: str, level: str) -> Column:
    """True where ``column`` equals ``level`` exactly; NULL gives false."""
    return F.coalesce(F.col(column) == F.lit(level), F.lit(False))


def dummies_map(levels: AdmissionLevels) -> Column:
    pairs = levels.dummy_levels()
    if not pairs:
        return F.create_map().cast("map<string,boolean>")
    by_column: dict[str, list[str]] = {}
    for c, lvl in pairs:
        by_column.setdefault(c, []).append(lvl)

    def flags(column: str, levels: list[str]) -> Column:
        return F.transform(F.lit(levels), lambda level: F.coalesce(F.col(column) == level, F.lit(False)))

    names = [f"{c}_{lvl}" for c, lv in by_column.items() for lvl in lv]
    return F.map_from_arrays(F.lit(names), F.concat(*(flags(c, lv) for c, lv in by_column.items())))


FEATURE_KEYS = ("patient_id", "admission_id", "admittime", "dischtime", "hospital_expire_flag", "dob")


def admission_features(
    admissions: DataFrame,
    adm_patients: DataFrame,
    diagnoses: DataFrame,
    lab_results: DataFrame,
    levels: AdmissionLevels | None = None,
    zero_fill: bool = True,
) -> DataFrame:
    """One feature row per admission row (times matching patient rows):
    age, stay length, diagnosis list, weekend flag, lab means map and dummy
    flags map. Levels are discovered when not given."""
    if levels is None:
        levels = discover_levels(with_patients(admissions, adm_patients), lab_results)
    base = admission_base(admissions, adm_patients, diagnoses, lab_results, levels)
    return base.select(
        *FEATURE_KEYS,
        "age_at_admission",
        "length_of_stay_days",
        "diagnoses_list",
        "is_weekend_admission",
        lab_means_map(levels, zero_fill).alias("lab_means"),
        dummies_map(levels).alias("dummies"),
    )


def one_hot_summary(joined: DataFrame, levels: AdmissionLevels) -> DataFrame:
    """Per dummy column: its source column, level, name and rows set to true;
    one aggregate pass."""
    pairs = levels.dummy_levels()
    if not pairs:
        return joined.sparkSession.createDataFrame(
            [], "column_name string, level string, dummy_name string, n_true bigint"
        )
    agg = joined.agg(*[F.count_if(F.col(c) == F.lit(lvl)).alias(f"_{i}") for i, (c, lvl) in enumerate(pairs)])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(lvl).alias("level"),
                        F.lit(f"{c}_{lvl}").alias("dummy_name"),
                        F.col(f"_{i}").alias("n_true"),
                    )
                    for i, (c, lvl) in enumerate(pairs)
                ]
            )
        )
    )
