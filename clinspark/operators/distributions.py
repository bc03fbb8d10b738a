"""The tables behind the exploratory charts: histograms, kernel density
curves, box-plot statistics and joint counts.

Only fixed-size summaries (min, max, count, deviation: four numbers) reach
the driver; binning, kernel sums and quartiles run as Spark aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.operators.quantiles import exact_quantiles


def _bounds(df: DataFrame, x: Column) -> tuple:
    row = df.agg(
        F.count(x).alias("n"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
        F.stddev_samp(x).alias("sd"),
    ).first()
    return row["n"], row["lo"], row["hi"], row["sd"]


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max]: bin i holds lo + (i-1)w <= x < lo + iw,
    the last bin also holds the maximum; empty bins are kept. When all values
    are equal the range is widened by 0.5 on each side."""
    x = F.col(column).cast("double")
    n, lo, hi, _ = _bounds(df, x)
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").alias("bin"))
    if n == 0:
        return grid.select(
            "bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("long").alias("n"),
        )
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    # (x - lo) * k / (hi - lo) keeps bin edges exact for whole-number data.
    bin_of = F.least(F.floor((x - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)) + 1, F.lit(bins)).cast("long")
    counts = df.filter(x.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def density_curve(df: DataFrame, column: str, bins: int, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from min to
    max, bandwidth ``s * n^(-1/5)`` (s the sample deviation), scaled to the
    counts of a ``bins``-bin histogram: y = (w / h) * sum phi((x - x_j) / h).

    Each distinct value (with its count) contributes to every grid point;
    the contributions are generated per value and summed by point.
    """
    x = F.col(column).cast("double")
    n, lo, hi, sd = _bounds(df, x)
    grid = df.sparkSession.range(1, points + 1).select(F.col("id").alias("point"))
    if n == 0:
        return grid.select("point", F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    lo, hi = float(lo), float(hi)
    step = (hi - lo) / (points - 1)
    width = (hi - lo) / bins
    h = (sd or 0.0) * n ** (-1.0 / 5.0)
    grid_x = F.lit(lo) + (F.col("point") - 1) * F.lit(step)
    if not h or not math.isfinite(h):
        return grid.select("point", grid_x.alias("x"), F.lit(None).cast("double").alias("y"))
    values = df.filter(x.isNotNull()).groupBy(x.alias("xj")).agg(F.count(F.lit(1)).alias("c"))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    z = (grid_x - F.col("xj")) / F.lit(h)
    contrib = (
        values.select("xj", "c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("p"))
        .select(F.col("p").cast("long").alias("point"), "xj", "c")
        .groupBy("point")
        .agg(F.sum(F.col("c") * F.lit(norm) * F.exp(-0.5 * z * z)).alias("s"))
    )
    return contrib.select(
        "point",
        grid_x.alias("x"),
        (F.lit(width / h) * F.col("s")).alias("y"),
    )


def box_stats(long: DataFrame, group_cols: list[str], value: str = "value") -> DataFrame:
    """Box-plot statistics per group: n, linear-interpolated quartiles (exact,
    without holding a group's values in one task), the whiskers (extreme
    values within 1.5 IQR of the quartiles) and the number of values outside
    them."""
    v = F.col(value).cast("double")
    quart = exact_quantiles(long, group_cols, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fenced = long.join(F.broadcast(quart), group_cols, "inner")
    low_fence = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    high_fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    whiskers = fenced.groupBy(*group_cols).agg(
        F.min(F.when(v >= low_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= high_fence, v)).alias("whisker_high"),
        F.count_if((v < low_fence) | (v > high_fence)).alias("n_outliers"),
    )
    return quart.join(whiskers, group_cols, "left").select(
        *group_cols, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def unpivot_columns(df: DataFrame, columns: Mapping[str, Column], keep: list[str], name: str = "variable") -> DataFrame:
    """Long form: one row per input row and listed column, with the label."""
    return df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(label).alias(name), col.cast("double").alias("value")) for label, col in columns.items()])
        ).alias("_kv"),
    ).select(*keep, f"_kv.{name}", "_kv.value")
