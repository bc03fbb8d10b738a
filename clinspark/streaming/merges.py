"""Merge rules for stored tables: each takes the stored rows and a batch and
returns the new table. All of them are commutative in the order of batches,
and idempotent under a replayed batch id (see :mod:`clinspark.streaming.runner`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.sources.snapshots import SnapshotTable


def keep_latest(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the largest ``order``."""
    cols = [c for c in rows.columns if c != key]
    return (
        rows.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_w"))
        .select(*[F.col(key) if c == key else F.col("_w." + c).alias(c) for c in rows.columns])
    )


def upsert_latest(stored: DataFrame | None, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Stored rows merged with a batch, keeping the largest ``order`` per key."""
    rows = batch if stored is None else stored.unionByName(batch)
    return keep_latest(rows, key, order)


def upsert_distinct(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored rows plus a batch, exact repeats once."""
    rows = batch if stored is None else stored.unionByName(batch)
    return rows.distinct()


def replace_keys(stored: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows with every key present in ``updates`` replaced by the update rows."""
    if stored is None:
        return updates
    keep = stored.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return keep.select(*stored.columns).unionByName(updates.select(*stored.columns))


def merge_into(table: SnapshotTable, batch_id: int, merge) -> bool:
    """Commit ``merge(stored)`` as snapshot ``batch_id`` unless it is already
    committed. Returns whether anything was written."""
    if table.is_committed(batch_id):
        return False
    stored = table.read(table.latest(before=batch_id))
    table.commit(merge(stored), batch_id)
    return True
