"""Approximate summaries stay within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinspark.plans import admission


def test_distinct_admissions_within_five_percent(spark, sf001):
    got = {r["itemid"]: (r["n_rows"], r["n_admissions"]) for r in admission.distinct_admissions_approx(spark, sf001).collect()}
    labs = spark.read.parquet(f"{sf001}/lab_results.parquet")
    exact = {r["itemid"]: (r["n"], r["d"]) for r in labs.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("admission_id").alias("d")).collect()}
    assert got.keys() == exact.keys()
    for k, (n, d) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - d) <= 0.05 * d


def test_quartiles_within_one_percent_of_rank(spark, sf001):
    got = {r["itemid"]: r for r in admission.lab_quantiles_approx(spark, sf001).collect()}
    labs = spark.read.parquet(f"{sf001}/lab_results.parquet").filter("value is not null")
    values = {}
    for r in labs.select("itemid", "value").collect():
        values.setdefault(r["itemid"], []).append(r["value"])
    for item, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[item]["n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[item][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
