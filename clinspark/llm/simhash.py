"""Near-duplicate documents by SimHash and deletion-variant signatures.

A fingerprint holds 64 majority bits over the hashes of a text's word
shingles. Two fingerprints within ``distance`` bits, cut into
``distance // 2 + 1`` segments, agree in one segment up to a single bit. Each
segment is therefore indexed once per wildcard bit, equal variants are joined,
and the whole distance is verified inside the join.

Equal fingerprints are merged before the join, so a group of copies of any
size takes part as one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.operators.components import connected_components

BITS = 64
SEED = 42
_BLOCK = 1 << 15  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 if it has no words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for start in range(0, total, _BLOCK):
        stop = min(start + _BLOCK, total)
        parts = zip(*(words[start + i : stop + i] for i in range(size)), strict=True)
        hashes = np.fromiter((digest(b" ".join(p), SEED) for p in parts), "<u8", stop - start)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key`` (hash that tells
    texts of one id apart) and ``fingerprint``."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text", F.col("doc_id").isNull()).alias("text_key"), simhash("text").alias("fingerprint"))


def links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a, b`` of the distinct values in ``fingerprint`` that differ in at
    most ``distance`` bits. A pair may come once per segment."""
    segments = distance // 2 + 1
    width = -(-BITS // segments)
    slots = [(s * width, bit) for s in range(segments) for bit in range(min(width, BITS - s * width))]
    slot = F.explode(F.array(*(F.struct(F.lit(a).alias("shift"), F.lit(b).alias("bit")) for a, b in slots)))
    mask = (1 << width) - 1 if width < BITS else -1
    variants = fingerprints.select("fingerprint", slot.alias("slot")).select(
        F.col("fingerprint"),
        F.col("slot.shift").alias("shift"),
        F.col("slot.bit").alias("bit"),
        F.expr(f"shiftrightunsigned(fingerprint, slot.shift) & {mask}L").alias("segment"),
    )
    variants = variants.withColumn("variant", F.expr("segment & ~shiftleft(1L, bit)"))
    a, b = variants.alias("a"), variants.alias("b")
    return a.join(
        b,
        F.expr(
            "a.shift = b.shift AND a.bit = b.bit AND a.variant = b.variant AND a.fingerprint < b.fingerprint"
            # Equal segments share every variant; the first one stands for all.
            " AND (a.bit = 0 OR a.segment != b.segment)"
            f" AND bit_count(a.fingerprint ^ b.fingerprint) <= {distance}"
        ),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by linked fingerprints.

    Returns one row per input row: ``doc_id, text_key, fingerprint, root,
    component_id``. ``component_id`` is the smallest ``doc_id`` that links lead
    to; it is null only if every member's id is null. Null and blank texts have
    fingerprint 0 and link like any other. Repeated rows stay repeated.
    """
    rows = with_fingerprints(docs, shingle).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(links(distinct, distance))
    found = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = found.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(found.select("fingerprint", "root").join(lowest, "root"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "root", "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Keep one row of each group: that with the smallest ``doc_id``, then the
    smallest text hash; null ids come last. All columns of ``docs`` stay."""
    groups = simhash_groups(docs, shingle, distance)
    kept = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "text_key")).alias("m")
    ).select(F.coalesce("m.doc_id", F.lit(0)).alias("_kept_id"), F.col("m.text_key").alias("_kept_text"))
    keys = ["_kept_id", "_kept_text"]
    return (
        docs.withColumns({keys[0]: F.coalesce("doc_id", F.lit(0)), keys[1]: F.xxhash64("text", F.col("doc_id").isNull())})
        .join(kept, keys, "left_semi")
        .dropDuplicates(keys)
        .select(*docs.columns)
    )
