"""Layered Parquet storage under the cluster's shared folder.

Jobs write their outputs below a workspace root. By default that root is the
session's ``spark.checkpoint.dir`` (the shared folder every executor can
reach); a caller may pass another root. Writes replace the previous output
through Spark's commit protocol, so a rerun leaves exactly one complete copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_DIR = "clinspark"


def workspace_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder that holds this package's stored tables."""
    if root:
        return root.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not shared:
        shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError(
            "no shared folder: set spark.checkpoint.dir for the session or pass a root"
        )
    return f"{shared.rstrip('/')}/{WORKSPACE_DIR}"


def work_path(spark: SparkSession, *parts: str, root: str | None = None) -> str:
    return "/".join([workspace_root(spark, root), *parts])


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` as Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sorted_table_sink(df: DataFrame, path: str, keys: list[str]) -> None:
    """Store a table ordered by ``keys``: range-partitioned, sorted within each
    part, so the part files read in sequence give the global order."""
    write_layer(df.orderBy(*keys), path)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
