"""Scans and sinks: typed table reads, CSV at the edges, layered Parquet stores."""

from clinspark.sources.tables import read_table, read_tables, stream_table
from clinspark.sources.csv import csv_scan, csv_sink
from clinspark.sources.store import (
    read_layer,
    sorted_table_sink,
    work_path,
    workspace_root,
    write_layer,
)

__all__ = [
    "csv_scan",
    "csv_sink",
    "read_layer",
    "read_table",
    "read_tables",
    "sorted_table_sink",
    "stream_table",
    "work_path",
    "workspace_root",
    "write_layer",
]
