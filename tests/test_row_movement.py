"""Rows of large tables are not sorted or shuffled where a small table can come to them."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from clinspark.operators.quality import with_membership
from clinspark.operators.sequence import sequence_number
from clinspark.sources.csv import csv_texts


@pytest.fixture()
def plan(spark):
    """The physical plan for tables that are too large to broadcast unasked."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    usual = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    for k, v in usual.items():
        spark.conf.set(k, v)


def _rows(spark) -> DataFrame:
    return spark.range(100).selectExpr("id % 3 AS g", "id AS x")


def test_numbering_sorts_rows_once(spark, plan):
    assert "SortMergeJoin" not in plan(sequence_number(_rows(spark), "g", "x", "n"))


def test_membership_needs_no_sort(spark, plan):
    assert "Sort" not in plan(with_membership(_rows(spark), _rows(spark), "x", "known"))


def test_csv_lines_are_not_joined_by_sorting(spark, plan, scratch_dir):
    with open(f"{scratch_dir}/t.csv", "w") as file:
        file.write('a,b\n1,"x\ny"\n')
    texts = csv_texts(spark, f"{scratch_dir}/t.csv")
    assert "SortMergeJoin" not in plan(texts)
    assert {r.record for r in texts.collect()} == {"a,b", '1,"x\ny"'}
