"""Kidney-injury alerts raised while laboratory results stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.plans.common import output_path
from clinspark.plans.hospital import HOURS_48, LEAST_RISE, creatinine_results
from clinspark.sources import stream_table
from clinspark.sources.snapshots import BatchLog
from clinspark.streaming.runner import run_available

HOURS_24 = HOURS_48 // 2
PLACE = ["admission_id", "span"]
ALERT = "src_ord: bigint, charttime: timestamp_ntz, value: double, lowest_48h: double, rise: double, rechecked: boolean"
VERSIONS = f"admission_id string, span bigint, alerts array<struct<{ALERT}>>, batch bigint"


def span_alerts(results: DataFrame, touched: DataFrame) -> DataFrame:
    """The alerts of the 48-hour spans in ``touched`` (``admission_id, span``), one
    row per span: ``admission_id, span, alerts``; a span without any has an empty list.

    ``results`` are those of :func:`creatinine_results`, repeats allowed. Each
    serves its own span, the next one as history and the one before as recheck.
    """
    span = F.floor(F.col("t") / HOURS_48)
    spread = results.withColumn("span", F.explode(F.array(span - 1, span, span + 1))).withColumn("own", F.col("span") == span)
    near = spread.join(touched, PLACE, "left_semi").distinct()
    times = Window.partitionBy(*PLACE).orderBy("t")
    lowest = F.min("value").over(times.rangeBetween(-HOURS_48, -1))
    rechecked = F.count("*").over(times.rangeBetween(1, HOURS_24)) > 0
    found = near.withColumns({"lowest_48h": lowest, "rechecked": rechecked}).withColumn("rise", F.round(F.col("value") - F.col("lowest_48h"), 2))
    alert = F.struct("src_ord", "charttime", "value", "lowest_48h", "rise", "rechecked")
    lists = found.where(F.col("own") & (F.col("rise") >= LEAST_RISE)).groupBy(*PLACE).agg(F.collect_list(alert).alias("alerts"))
    kind = lists.schema["alerts"].dataType
    return touched.join(lists, PLACE, "left").withColumn("alerts", F.coalesce("alerts", F.array().cast(kind)))


def creatinine_alerts_live(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Creatinine rises of 0.3 mg/dL within 48 hours, kept current while results
    arrive, and whether a new test followed within 24 hours.

    A batch stores its creatinine results, then the alerts of the spans around
    them, worked out anew. Of each span the latest version counts, so a late
    result corrects alerts, and a batch that is replayed changes nothing.
    """
    path = output_path(spark, base_dir, "incremental", "creatinine_alerts")
    arrived, versions = BatchLog(spark, f"{path}/results"), BatchLog(spark, f"{path}/alerts")

    def each(batch: DataFrame, batch_id: int) -> None:
        arrived.write_once(batch_id, creatinine_results(batch))
        span = F.floor(F.col("t") / HOURS_48)
        touched = arrived.read(batch_id).select("admission_id", F.explode(F.array(span - 1, span, span + 1)).alias("span")).distinct()
        versions.write_once(batch_id, span_alerts(arrived.read_all(), touched).withColumn("batch", F.lit(batch_id).cast("long")))

    stream = stream_table(spark, base_dir, "lab_results", files_per_batch)
    run_available(stream, output_path(spark, base_dir, "incremental", "_checkpoints/creatinine_alerts"), each)
    stored = versions.read_all(VERSIONS)
    latest = stored.groupBy(*PLACE).agg(F.max_by("alerts", "batch").alias("alerts"))
    return latest.select("admission_id", F.inline("alerts")).select(
        "src_ord", "admission_id", "charttime", "value", "lowest_48h", "rise", "rechecked"
    )
