"""Helpers shared by the job plans: table loading and output locations."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from clinspark.sources import read_layer, read_table, work_path, write_layer


def load(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def dataset_tag(base_dir: str) -> str:
    """A folder name for outputs derived from one input folder, so that runs
    over different inputs never overwrite each other. A hash of the whole path
    tells folders of the same name apart."""
    path = base_dir if "://" in base_dir else os.path.abspath(base_dir)
    path = path.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(path)) or "data"
    return f"{name}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def output_path(spark: SparkSession, base_dir: str, layer: str, name: str, root: str | None = None) -> str:
    return work_path(spark, dataset_tag(base_dir), layer, name, root=root)


def store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored table."""
    write_layer(df, path)
    return read_layer(spark, path)
