"""Joins over time within one patient's history: the latest reading known at a
moment, and stays that overlap.

Neither orders or pairs a whole history in one task. Time is cut into ranges or
bins, and rows meet within those only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = 1024  # time units of a history that are ordered together
WIDTHS = (8, 64, 512)  # days of a bin, by length of stay; longer stays share one bin


def latest_known(probes: DataFrame, readings: DataFrame, key: str, time: str, values: Mapping[str, Column], width: int = RANGE) -> DataFrame:
    """For each distinct ``key`` and ``time`` of ``probes``, the latest non-null
    value of each kind read at that time or before.

    ``time`` is a whole number in both tables. ``values`` names expressions over
    ``readings``, of which there may be one row per key and time at most. Values
    are carried forward twice: from range to range over one row each, then
    within a range. Returns ``key, time`` and the columns of ``values``, null where
    nothing is known; rows without a key or time are left out.
    """
    names = list(values)
    known = readings.select(key, time, *(v.alias(n) for n, v in values.items()), F.lit(False).alias("asks"))
    asked = probes.select(key, time).distinct().select("*", *(F.lit(None).cast(known.schema[n].dataType).alias(n) for n in names), F.lit(True).alias("asks"))
    rows = known.unionByName(asked).where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("range", F.floor(F.col(time) / width))
    ends = rows.groupBy(key, "range").agg(*(F.max_by(n, F.when(F.col(n).isNotNull(), F.col(time))).alias(n) for n in names))
    before = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "range", *(F.last(n, ignorenulls=True).over(before).alias(f"{n}_before") for n in names))
    # Readings come before questions of the same time.
    within = Window.partitionBy(key, "range").orderBy(time, "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = rows.join(carried, [key, "range"]).select(
        key, time, "asks", *(F.coalesce(F.last(n, ignorenulls=True).over(within), f"{n}_before").alias(n) for n in names)
    )
    return latest.where("asks").drop("asks")


def overlaps(stays: DataFrame, key: str, id_: str, start: str, end: str) -> DataFrame:
    """Pairs of stays of one ``key`` that share a stretch of time, each pair once.

    A null ``end`` is open, and stays that end before they start share nothing.
    Returns ``key, first_id, second_id, overlap_start, overlap_end``; the first stay
    starts earlier, or at the same time with the smaller id.

    A stay is filed under bins at least as wide as it is long, two at most. The
    later stay of a pair looks into the one bin of each width that holds its start.
    """
    day = lambda column: F.datediff(F.to_date(column), F.lit("1970-01-01"))
    rows = stays.where(F.col(end).isNull() | (F.col(end) >= F.col(start))).select(key, F.col(id_).alias("id"), F.col(start).alias("start"), F.col(end).alias("end"))
    width = F.lit(0)
    for w in reversed(WIDTHS):
        width = F.when(day("end") - day("start") < w, w).otherwise(width)
    bin_of = lambda column, w: F.when(w == 0, 0).otherwise(F.floor(day(column) / F.when(w > 0, w)))
    filed = rows.withColumn("width", width)
    filed = filed.withColumn("bin", F.explode(F.array_distinct(F.array(bin_of("start", F.col("width")), F.coalesce(bin_of("end", F.col("width")), F.lit(0))))))
    looking = rows.withColumn("width", F.explode(F.array(*(F.lit(w) for w in (*WIDTHS, 0))))).withColumn("bin", bin_of("start", F.col("width")))
    a, b = filed.alias("a"), looking.alias("b")
    earlier = "(a.start < b.start OR (a.start = b.start AND a.id < b.id))"
    shared = f"a.{key} = b.{key} AND a.width = b.width AND a.bin = b.bin AND {earlier} AND (a.end IS NULL OR b.start < a.end) AND (b.end IS NULL OR b.start < b.end)"
    return a.join(b, F.expr(shared)).select(
        F.col(f"a.{key}").alias(key), F.col("a.id").alias("first_id"), F.col("b.id").alias("second_id"),
        F.col("b.start").alias("overlap_start"), F.least("a.end", "b.end").alias("overlap_end"),
    )
