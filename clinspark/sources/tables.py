"""Typed reads of the raw input tables.

Each table lives at ``<base_dir>/<name>.parquet`` and is always read with the
schema declared in :mod:`clinspark.schemas`, so ids stay text and types never
depend on the data. Column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from clinspark.schemas import RAW


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream.

    The folder is watched for files and folders named like the table
    (``<name>.parquet`` itself, its parts, or more beside it), so new deliveries
    become new micro-batches.
    """
    reader = spark.readStream.schema(RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
