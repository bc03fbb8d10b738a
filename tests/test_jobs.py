"""Ingest, tabulation, analysis and export jobs: results against expected-result
SQL, stored layers, and reruns that leave the same outputs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from clinspark.plans import study
from clinspark.plans.common import output_path


def test_stored_adlb_is_ordered(spark, sf0001):
    """Part files read in name order give rows ordered by subject, parameter
    and date (missing dates first within a parameter)."""
    study.adam_adlb(spark, sf0001)
    path = output_path(spark, sf0001, "analysis", "ADLB")
    local = path.removeprefix("file:")
    parts = sorted(f for f in os.listdir(local) if f.endswith(".parquet"))
    keys = []
    for f in parts:
        t = pq.read_table(os.path.join(local, f), columns=["USUBJID", "PARAMCD", "LBDTC"])
        keys += [(u, p, d is not None, d or "") for u, p, d in zip(*[t[c].to_pylist() for c in t.column_names])]
    assert keys and keys == sorted(keys)
