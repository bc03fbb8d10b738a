"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many arcs of a ring, and a text's hash places its row on one.
A shard takes rows up to its bound; what overflows continues clockwise to the
next arc whose shard has room. Without slack the bounds add up to the number of
rows, so counts are at most one apart. Equal texts lie together, except for the
one text at which a full shard cuts an arc.

Only the row count of each arc reaches the driver, where the overflow is
settled for ranges of rows. Rows are ranked inside arcs by text, in pieces of
bounded size. A large group of copies is split into pieces that follow each
other, so its arc takes as many tasks as it needs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VIRTUAL = 64  # arcs per shard
PIECE = 50_000  # rows ranked in one window group, on average


def ring(shards: int, virtual: int = VIRTUAL) -> tuple[np.ndarray, list[int]]:
    """The ends of all arcs, ascending, and the shard that owns each."""
    points = sorted((xxhash.xxh64_intdigest(f"{s}/{v}") - 2**63, s) for s in range(shards) for v in range(virtual))
    return np.array([p for p, _ in points], np.int64), [s for _, s in points]


def settle(counts: dict[int, int], owners: list[int], bounds: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of all arcs out to shards.

    Returns ranges ``arc, first, last, shard, slot``: the rows ranked ``first``
    to ``last - 1`` in an arc go to ``shard``, from place ``slot`` on.
    """
    held = [0] * len(bounds)
    ranges = []
    waiting = [(arc, arc, 0, n) for arc, n in sorted(counts.items()) if n]  # arc, where it asks, first row, rows
    while waiting:
        over = []
        for arc, at, first, n in waiting:
            shard = owners[at]
            taken = min(n, bounds[shard] - held[shard])
            if taken:
                ranges.append((arc, first, first + taken, shard, held[shard]))
                held[shard] += taken
            if taken < n:
                over.append((arc, (at + 1) % len(owners), first + taken, n - taken))
        waiting = over
    return ranges


def shard_rows(docs: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """Place each row of ``docs`` (``doc_id``, ``text``) in a shard.

    Returns ``doc_id, size, text_crc32, shard, slot``: the text's UTF-8 bytes
    plus 16, its CRC-32, the shard from 0 and a gapless place inside it. A null
    text counts as an empty one. Repeated rows each get a place. A shard takes
    at most ``(1 + slack)`` times its even share.
    """
    spark = docs.sparkSession
    ends, owners = ring(shards)

    @F.pandas_udf("int")
    def arc_of(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, hashes.to_numpy(np.int64)) % len(ends), dtype="int32")

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        arc_of(F.xxhash64(text)).alias("arc"),
        F.xxhash64(text).alias("text_key"),
        F.xxhash64("doc_id", text).alias("key"),
    ).checkpoint()
    counts = {r.arc: r["count"] for r in rows.groupBy("arc").count().collect()}  # one row per arc at most
    total = sum(counts.values())
    bounds = [total // shards + (s < total % shards) + int(slack * total / shards) for s in range(shards)]
    ranges = spark.createDataFrame(settle(counts, owners, bounds), "arc int, first long, last long, shard int, start long")
    pieces = spark.createDataFrame([(a, 1 + n // PIECE) for a, n in counts.items()], "arc int, pieces long")
    large = rows.groupBy("text_key").agg(F.count("*").alias("copies")).where(F.col("copies") > PIECE)
    is_large = F.col("copies").isNotNull()
    piece = F.struct(
        F.pmod("text_key", "pieces").alias("texts"),
        F.when(is_large, F.col("text_key")).otherwise(F.lit(0)).alias("text"),
        F.when(is_large, F.pmod("key", F.floor(F.col("copies") / PIECE) + 1)).otherwise(F.lit(0)).alias("part"),
    )
    cut = rows.join(F.broadcast(pieces), "arc").join(F.broadcast(large), "text_key", "left").withColumn("piece", piece).drop("pieces", "copies")
    before = Window.partitionBy("arc").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy("arc", "piece").count().select("arc", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("arc", "piece").orderBy("text_key", "key", "doc_id")) - 1
    ranked = cut.withColumn("rank", rank).join(offsets, ["arc", "piece"]).withColumn("rank", F.col("rank") + F.col("offset"))
    at = F.col("rank")
    return (
        ranked.join(F.broadcast(ranges), "arc")
        .where((at >= F.col("first")) & (at < F.col("last")))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + at - F.col("first")).alias("slot"))
    )
