"""Linked patient ids against a comparison of all pairs of forms."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import duckdb
import pytest

from clinspark.operators.linkage import linked_ids, persons
from clinspark.plans import identities
from clinspark.plans.common import output_path

FORMS = "patient_id string, given_name string, family_name string, dob date, postcode string, phone string"
# Totals of all pairs of forms of different ids.
ALL_PAIRS_SQL = """
WITH f AS (
  SELECT DISTINCT patient_id, nullif(lower(trim(given_name)), '') AS g, nullif(lower(trim(family_name)), '') AS n, dob,
    nullif(lower(trim(postcode)), '') AS z, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS t FROM forms)
SELECT a.patient_id, b.patient_id, max(total) FROM f a JOIN f b ON a.patient_id < b.patient_id, LATERAL (SELECT
  coalesce(CASE WHEN levenshtein(a.g, b.g) <= 1 THEN 4 WHEN levenshtein(a.g, b.g) > 1 THEN -10 END, 0)
  + coalesce(CASE WHEN levenshtein(a.n, b.n) <= 1 THEN 5 WHEN levenshtein(a.n, b.n) > 1 THEN -3 END, 0)
  + coalesce(CASE WHEN a.dob = b.dob THEN 6 WHEN a.dob <> b.dob THEN -5 END, 0)
  + coalesce(CASE WHEN a.z = b.z THEN 3 WHEN a.z <> b.z THEN -1 END, 0)
  + coalesce(CASE WHEN a.t = b.t THEN 6 WHEN a.t <> b.t THEN -1 END, 0) AS total)
WHERE total >= 11 GROUP BY 1, 2"""


def people(ids, pairs):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b, *_ in pairs:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_every_pattern_of_agreement(spark):
    """Made-up forms with few values, so that fields agree, differ and lack in all ways."""
    rng = random.Random(7)
    values = [["ann", "Anna ", "bob", "", None], ["lee", "leigh", "LEES", None], [dt.date(1950, 1, 1), dt.date(1951, 1, 1), None], ["GX1", "gx2", None], ["01-2", "012", "99", "-", None]]
    rows = [(f"p{i:03}", *rng.choice(list(itertools.product(*values)))) for i in range(160) for _ in range(2)]
    forms = spark.createDataFrame(rows, FORMS)
    con = duckdb.connect()
    con.register("forms", forms.toPandas())
    got = sorted(tuple(r) for r in linked_ids(forms).collect())
    assert got == sorted(con.sql(ALL_PAIRS_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_persons_of_the_registrations(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW forms AS SELECT * FROM read_parquet('{base}/registrations.parquet')")
    pairs = con.sql(ALL_PAIRS_SQL).fetchall()
    counts = dict(con.sql("SELECT patient_id, count(*) FROM forms GROUP BY 1").fetchall())
    low = people(counts, pairs)
    rows = identities.patient_linkage_job(spark, base).collect()
    assert len(rows) == len(counts)
    for r in rows:
        same = [i for i in low if low[i] == low[r.patient_id]]
        assert tuple(r) == (r.patient_id, low[r.patient_id], len(same), sum(counts[i] for i in same))
    stored = spark.read.parquet(output_path(spark, base, "identities", "linked_ids")).collect()
    assert sorted(map(tuple, stored)) == sorted(pairs)


def test_no_forms(spark):
    none = spark.createDataFrame([], FORMS)
    assert persons(none, linked_ids(none)).count() == 0
