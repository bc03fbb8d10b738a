"""Tables kept as numbered, immutable snapshots under one folder.

A merge writes the next snapshot beside the previous ones and never rewrites
a committed one. Each write attempt goes to its own fresh folder
(``snapshot-<n>/attempt-<id>``); the snapshot is committed once an attempt
has Spark's ``_SUCCESS`` marker. A failure mid-write therefore leaves the
last committed snapshot intact, nothing is deleted, and a retry writes a new
attempt. Merges driven by a stream use the micro-batch id as the snapshot
number, which makes a replayed batch a no-op.

Older snapshots stay readable; removing them is left to the operator's
retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "snapshot-"
_ATTEMPT = "attempt-"


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _dirs(self, path: str, prefix: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(
            s.getPath().getName()
            for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)
        )

    def _committed_attempt(self, version: int) -> str | None:
        base = f"{self.path}/{_PREFIX}{version:012d}"
        for name in self._dirs(base, _ATTEMPT):
            fs, marker = self._fs(f"{base}/{name}/_SUCCESS")
            if fs.exists(marker):
                return f"{base}/{name}"
        return None

    def committed(self) -> list[int]:
        """Committed snapshot numbers, ascending."""
        versions = [int(n[len(_PREFIX):]) for n in self._dirs(self.path, _PREFIX)]
        return [v for v in versions if self._committed_attempt(v) is not None]

    def latest(self, before: int | None = None) -> int | None:
        versions = [v for v in self.committed() if before is None or v < before]
        return versions[-1] if versions else None

    def is_committed(self, version: int) -> bool:
        return self._committed_attempt(version) is not None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        if v is None:
            return None
        path = self._committed_attempt(v)
        return None if path is None else self.spark.read.parquet(path)

    def commit(self, df: DataFrame, version: int) -> None:
        """Write snapshot ``version`` as a new attempt folder."""
        df.write.parquet(f"{self.path}/{_PREFIX}{version:012d}/{_ATTEMPT}{uuid.uuid4().hex}")

    def next_version(self) -> int:
        v = self.latest()
        return 0 if v is None else v + 1


class BatchLog(SnapshotTable):
    """An append-only table made of one committed folder per batch id.

    ``write_once`` writes a batch's rows unless that batch is already
    committed, so a replayed micro-batch adds nothing; ``read`` unions the
    committed batches.
    """

    def write_once(self, batch_id: int, df: DataFrame) -> bool:
        if self.is_committed(batch_id):
            return False
        self.commit(df, batch_id)
        return True

    def read_all(self, schema=None) -> DataFrame | None:
        paths = [self._committed_attempt(v) for v in self.committed()]
        if not paths:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)
