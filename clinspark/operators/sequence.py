"""Per-key numbering and first-row selection that hold up under key skew.

A plain ``row_number()`` over ``Window.partitionBy(key)`` sends every row of
a key to one task; a subject holding a third of all rows would then be
numbered by a single task. Here the order column is cut into fixed ranges:
rows are counted per (key, range), a running sum over that small count table
gives each range its offset, and ``row_number`` runs within (key, range)
only. A hot key is spread over as many tasks as it has ranges, and the
result is the same exact 1..n numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an order-column range. Bounds the rows one task numbers for a key
# (times the number of exact copies sharing an order value).
DEFAULT_RANGE_WIDTH = 1 << 20


def sequence_number(
    df: DataFrame,
    key: str,
    order: str,
    out: str,
    range_width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Add ``out`` = 1..n within each ``key`` in ascending ``order`` (a whole number).

    Rows that tie on ``order`` get distinct consecutive numbers in an
    unspecified order; they are expected to be exact copies.
    """
    # Never null and plainly equal, so that join and window share one shuffle.
    parts = ["_seq_key", "_seq_range"]
    ranged = df.withColumns({parts[0]: F.concat_ws("", F.lit("k"), F.col(key).cast("string")), parts[1]: F.floor(F.col(order) / F.lit(range_width))})
    counts = ranged.groupBy(*parts).agg(F.count(F.lit(1)).alias("_seq_n"))
    running = Window.partitionBy(parts[0]).orderBy(parts[1])
    offsets = counts.select(*parts, (F.sum("_seq_n").over(running) - F.col("_seq_n")).alias("_seq_offset"))
    within = Window.partitionBy(*parts).orderBy(order)
    # A hash join leaves the window's sort as the only one.
    numbered = ranged.join(offsets.hint("shuffle_hash"), parts).withColumn(out, F.col("_seq_offset") + F.row_number().over(within))
    return numbered.select(*df.columns, out)


def first_value_by(value: Column, *order: Column) -> Column:
    """Aggregate: ``value`` on the row that sorts first by ``order`` (ascending,
    each part compared in turn), even when that value is NULL.

    ``min_by`` is partially aggregated before the shuffle, so a hot key costs
    no more than any other.
    """
    return F.min_by(value, F.struct(*order))


def first_non_null_by(value: Column, *order: Column) -> Column:
    """Aggregate: the first non-NULL ``value`` in ``order``; NULL if there is none."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(*order)))
