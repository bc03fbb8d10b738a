"""Hospital operations and laboratory surveillance over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.functions import title_label
from clinspark.operators.admissions import LAB_PREFIX
from clinspark.operators.units import harmonised
from clinspark.plans.common import load, output_path, store

HOURS_48 = 48 * 3600 * 1_000_000  # microseconds
LEAST_RISE = 0.3  # mg/dL

# Normal ranges in the standard unit, limits included.
NORMAL_RANGES = {"Glucose": (70.0, 140.0), "Creatinine": (0.6, 1.3), "Creatinine Clearance": (90.0, 140.0)}


def lab_unit_harmonisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lab results of both workflows in one standard unit per test."""
    labs, results = load(spark, base_dir, "labs", "lab_results")
    sources = (("labs", labs, "test_name", "result_value", "unit"), ("lab_results", results, "item_name", "value", "value_unit"))
    parts = [
        df.select(F.lit(table).alias("source_table"), "src_ord", F.col(name).alias("source_test"), F.col(value).alias("value"), F.col(unit).alias("unit"))
        for table, df, name, value, unit in sources
    ]
    return harmonised(parts[0].unionByName(parts[1]), "source_test", "value", "unit")


def lab_feature_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """A readable label for each lab feature."""
    (results,) = load(spark, base_dir, "lab_results")
    name = F.col("item_name")
    return results.select(name).distinct().select(F.concat(F.lit(LAB_PREFIX), name).alias("feature"), title_label(name).alias("label"))


def bed_census(admissions: DataFrame) -> DataFrame:
    """Admissions, discharges and occupied beds per date and admission type.

    Of re-sent admissions the latest row counts; stays that end before they
    begin don't. Every date from the first to the last admission has a row for
    each type.
    """
    row = F.struct("src_ord", "admission_type", "admittime", "dischtime")
    stays = (
        admissions.groupBy("admission_id")
        .agg(F.max(row).alias("r"))
        .select("r.admission_type", F.to_date("r.admittime").alias("came"), F.to_date("r.dischtime").alias("went"), (F.col("r.dischtime") < F.col("r.admittime")).alias("odd"))
        .where(~F.coalesce("odd", F.lit(False)))
    )
    moves = F.explode(F.array(F.struct(F.col("came").alias("day"), F.lit(1).alias("a"), F.lit(0).alias("d")), F.struct(F.col("went").alias("day"), F.lit(0).alias("a"), F.lit(1).alias("d"))))
    daily = (
        stays.select("admission_type", moves.alias("m"))
        .groupBy("admission_type", F.col("m.day").alias("census_date"))
        .agg(F.sum("m.a").alias("admitted"), F.sum("m.d").alias("discharged"))
    )
    ends = stays.agg(F.min("came").alias("lo"), F.max("came").alias("hi"))
    # One row per type and day: both lists are short, whatever the table's size.
    days = stays.select("admission_type").distinct().join(F.broadcast(ends)).select("admission_type", F.explode(F.sequence("lo", "hi")).alias("census_date"))
    filled = days.join(daily, ["admission_type", "census_date"], "left").na.fill(0, ["admitted", "discharged"])
    so_far = Window.partitionBy("admission_type").orderBy("census_date")
    return filled.select("census_date", "admission_type", "admitted", "discharged", F.sum(F.col("admitted") - F.col("discharged")).over(so_far).alias("occupied"))


def daily_bed_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily admissions, discharges and occupied beds by admission type."""
    return bed_census(*load(spark, base_dir, "admissions"))


def creatinine_results(lab_results: DataFrame) -> DataFrame:
    """Creatinine results with a value, in the standard unit, and their time ``t``
    in microseconds: ``src_ord, admission_id, charttime, value, t``."""
    day = F.datediff(F.to_date("charttime"), F.lit("1970-01-01"))
    seconds = (F.hour("charttime") * 3600 + F.minute("charttime") * 60).cast("long")
    time = day * F.lit(86_400_000_000) + (seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), "charttime") * 1_000_000)).cast("long")
    results = harmonised(lab_results.distinct(), "item_name", "value", "value_unit").where("test = 'Creatinine' AND standard_value IS NOT NULL")
    return results.select("src_ord", "admission_id", "charttime", F.col("standard_value").alias("value"), time.alias("t"))


def creatinine_rises(lab_results: DataFrame) -> DataFrame:
    """Creatinine results at least ``LEAST_RISE`` above the lowest of the 48
    hours before them in the same admission.

    Time is cut into 48-hour spans. Each result joins its own span and, as
    history, the next one, so a stay of years is spread over many tasks.
    """
    timed = creatinine_results(lab_results)
    span = F.floor(F.col("t") / HOURS_48)
    spread = timed.withColumn("span", F.explode(F.array(span, span + 1))).withColumn("own", F.col("span") == span)
    earlier = Window.partitionBy("admission_id", "span").orderBy("t").rangeBetween(-HOURS_48, -1)
    found = spread.withColumn("lowest_48h", F.min("value").over(earlier)).where("own")
    rise = F.round(F.col("value") - F.col("lowest_48h"), 2)
    return found.select("src_ord", "admission_id", "charttime", "value", "lowest_48h", rise.alias("rise")).where(F.col("rise") >= LEAST_RISE)


def creatinine_rise_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creatinine results that rose by 0.3 mg/dL or more within 48 hours."""
    return creatinine_rises(*load(spark, base_dir, "lab_results"))


def pairs_of_codes(diagnoses: DataFrame) -> DataFrame:
    """Pairs of diagnosis codes within admissions, with their lift over chance."""
    code = F.upper(F.trim("diagnosis_code"))
    codes = diagnoses.where("diagnosis_code IS NOT NULL").select("admission_id", code.alias("code")).distinct()
    alone = codes.groupBy("code").agg(F.count("*").alias("n"))
    total = codes.select(F.count_distinct("admission_id")).scalar()
    lists = codes.groupBy("admission_id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    pairs = F.expr("flatten(transform(codes, (a, i) -> transform(slice(codes, i + 2, size(codes)), b -> struct(a as code_a, b as code_b))))")
    counts = lists.select(F.explode(pairs).alias("p")).groupBy("p.code_a", "p.code_b").agg(F.count("*").alias("admissions"))
    both = counts.join(alone.select(F.col("code").alias("code_a"), F.col("n").alias("n_a")), "code_a").join(
        alone.select(F.col("code").alias("code_b"), F.col("n").alias("n_b")), "code_b"
    )
    lift = F.col("admissions").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.select("code_a", "code_b", "admissions", lift.alias("lift"))


def diagnosis_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which diagnoses occur together, and how much more often than by chance."""
    return pairs_of_codes(*load(spark, base_dir, "diagnoses"))


def range_flags(labs: DataFrame, ranges: dict[str, tuple[float, float]] = NORMAL_RANGES) -> DataFrame:
    """Distinct dated results of the tests in ``ranges``, with their limits and
    ``category``: LOW, NORMAL or HIGH. Results without a standard value are left out."""
    results = harmonised(labs.where("date IS NOT NULL").distinct(), "test_name", "result_value", "unit")
    low, high = (F.create_map(*(F.lit(x) for t, r in ranges.items() for x in (t, r[i])))[F.col("test")] for i in (0, 1))
    value = F.col("standard_value")
    category = F.when(value < F.col("low"), "LOW").when(value > F.col("high"), "HIGH").otherwise("NORMAL")
    limited = results.where(F.col("test").isin(*ranges) & value.isNotNull()).withColumns({"low": low, "high": high})
    return limited.select("patient_id", "test", "date", "src_ord", value, "standard_unit", "low", "high", category.alias("category"))


def range_shifts(flagged: DataFrame) -> DataFrame:
    """How many patients went from each first category to each last one, by test.

    The last result must be of a later day than the first; without one the last
    category is MISSING.
    """
    result = F.struct("date", "src_ord", "category")
    ends = flagged.groupBy("patient_id", "test").agg(F.min(result).alias("a"), F.max(result).alias("b"))
    last = F.when(F.col("b.date") > F.col("a.date"), F.col("b.category")).otherwise("MISSING")
    counts = ends.groupBy("test", F.col("a.category").alias("baseline_category"), last.alias("last_category")).agg(F.count("*").alias("patients"))
    same_start = Window.partitionBy("test", "baseline_category")
    return counts.withColumn("percent", 100.0 * F.col("patients") / F.sum("patients").over(same_start))


def lab_range_shift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every study lab result with its normal range and category, and
    tabulate how patients moved from their first category to their last."""
    (labs,) = load(spark, base_dir, "labs")
    return range_shifts(store(spark, range_flags(labs), output_path(spark, base_dir, "surveillance", "lab_ranges")))


def times_to_readmission(encounters: DataFrame) -> DataFrame:
    """Per patient with a closed stay, the days from the first discharge to the
    next admission (``readmitted``), or else to the last admission of all."""
    stays = encounters.where("discharge_date IS NULL OR admission_date IS NULL OR discharge_date >= admission_date").distinct()
    first = stays.where("discharge_date IS NOT NULL").groupBy("patient_id").agg(F.min(F.struct("admission_date", "src_ord", "discharge_date")).alias("i"))
    later = (F.col("src_ord") != F.col("i.src_ord")) & (F.col("admission_date") >= F.col("i.discharge_date"))
    found = stays.join(first, "patient_id").groupBy("patient_id").agg(
        F.first("i.discharge_date").alias("discharged"), F.min(F.when(later, F.col("admission_date"))).alias("back")
    )
    end = stays.select(F.max("admission_date")).scalar()
    days = F.greatest(F.datediff(F.coalesce("back", end), "discharged"), F.lit(0)).cast("long")
    return found.select("patient_id", days.alias("days"), F.col("back").isNotNull().alias("readmitted"))


def share_not_readmitted(times: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share not readmitted after each number of days."""
    # One row per number of days: few, whatever the number of patients.
    daily = times.groupBy("days").agg(F.count("*").alias("n"), F.count_if("readmitted").alias("events"))
    at_risk = daily.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("days"))))
    left = F.product(1 - F.col("events") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.withColumn("not_readmitted", left).where("events > 0").select("days", "at_risk", "events", "not_readmitted")


def time_to_readmission_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each patient's time to readmission and estimate the share still at
    home after each number of days."""
    (encounters,) = load(spark, base_dir, "encounters")
    path = output_path(spark, base_dir, "surveillance", "time_to_readmission")
    return share_not_readmitted(store(spark, times_to_readmission(encounters), path))
