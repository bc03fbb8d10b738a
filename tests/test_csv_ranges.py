"""CSV files cut into many byte ranges, against Python's csv module."""

from __future__ import annotations

import csv
import os
import random

import pytest

from clinspark.sources.csv import csv_records, csv_texts
from pyspark.sql import types as T

FIELDS = ["plain", "", "two words", 'say "so"', "a,b", "one\ntwo", "\n", "\r\n", ' "" ', "é\n" * 40, "line\n" * 400, '",\n"']


@pytest.fixture()
def small_ranges(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "701")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_across_ranges(spark, scratch_dir, small_ranges, ending):
    rng = random.Random(6)
    want = []
    for part in range(3):
        rows = [[str(i), rng.choice(FIELDS), rng.choice(FIELDS)] for i in range(part * 1000, part * 1000 + 150)]
        with open(os.path.join(scratch_dir, f"{part}.csv"), "w", newline="") as file:
            csv.writer(file, lineterminator=ending).writerows([["id", "a", "b"], *rows])
        want += [(int(i), a or None, b or None) for i, a, b in rows]
    assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 8
    schema = T.StructType().add("id", "long").add("a", "string").add("b", "string")
    got = csv_records(spark, scratch_dir, schema).collect()
    assert {r.status for r in got} == {"loaded"}
    assert sorted((r.id, r.a, r.b) for r in got) == want


def test_header_and_empty_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.csv")
    with open(path, "w") as file:
        file.write('id,a\n\n1,x\n\n2,"y\n\nz"\n')
    assert sorted(tuple(r) for r in csv_texts(spark, path).collect()) == [("1,x", False), ('2,"y\n\nz"', False), ("id,a", True)]
    schema = T.StructType().add("id", "long").add("other", "string")
    with pytest.raises(Exception, match="the header should be id,other"):
        csv_records(spark, path, schema).collect()
