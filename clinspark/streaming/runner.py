"""Run a micro-batch stream to completion with a checkpoint.

Every stream here writes through ``foreachBatch`` into a
:class:`~clinspark.sources.snapshots.SnapshotTable` (or a folder per batch),
keyed by the micro-batch id. Structured Streaming replays an uncommitted
batch with the same id and the same rows after a restart, so a merge that
skips an already committed id, or rewrites the same batch folder, gives
exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, checkpoint: str, each_batch: Callable[[DataFrame, int], None], name: str | None = None) -> None:
    """Process everything available now, batch by batch, then stop."""
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()
