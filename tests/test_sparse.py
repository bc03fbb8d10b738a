"""Sparse features with many lab items, and their dictionary."""

from __future__ import annotations

import random

from clinspark.operators.sparse import feature_dictionary, sparse_vectors


def test_ten_thousand_names_keep_the_plan_short(spark):
    rng = random.Random(2)
    rows = {(f"a{rng.randrange(200)}", f"lab_mean_{i % 10_000}é" if i % 3 else f"lab_mean_{i % 10_000}") for i in range(20_000)}
    values = {k: rng.choice([1.0, -2.5]) for k in rows}
    entries = spark.createDataFrame([(*k, v) for k, v in values.items()], "admission_id string, name string, value double").repartition(5)
    stays = spark.createDataFrame([(f"a{i}",) for i in range(201)], "admission_id string")
    dictionary = feature_dictionary(entries).checkpoint()
    numbers = {r.name: r["index"] for r in dictionary.collect()}
    assert numbers == {n: i for i, n in enumerate(sorted({n for _, n in rows}))}
    vectors = sparse_vectors(stays, entries, dictionary)
    assert len(vectors._jdf.queryExecution().optimizedPlan().toString()) < 5000
    got = {r.admission_id: list(zip(r.indices, r["values"], strict=True)) for r in vectors.collect()}
    assert got == {f"a{i}": sorted((numbers[n], v) for (a, n), v in values.items() if a == f"a{i}") for i in range(201)}


def test_no_entries(spark):
    none = spark.createDataFrame([], "admission_id string, name string, value double")
    dictionary = feature_dictionary(none)
    stays = spark.createDataFrame([("a",)], "admission_id string")
    assert dictionary.count() == 0
    assert [tuple(r) for r in sparse_vectors(stays, none, dictionary).collect()] == [("a", [], [])]
