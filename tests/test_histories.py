"""Latest known readings and overlapping stays, against SQL and plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clinspark.operators.histories import latest_known, overlaps
from clinspark.plans import histories, histories_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["lab_vitals_asof", "overlapping_stays"])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(histories, name)(spark, base), getattr(histories_sql, f"{name.upper()}_SQL"), base)


@pytest.mark.parametrize("width", [1, 7, 1024])
def test_latest_known_across_ranges(spark, width):
    rng = random.Random(width)
    read = {(rng.choice("ab"), rng.randrange(-60, 200)): (rng.choice([None, 1.5, 2.5]), rng.choice([None, 7])) for _ in range(40)}
    asked = [(rng.choice("abc"), rng.randrange(-70, 220)) for _ in range(200)] + [(None, 3), ("a", None)]
    readings = spark.createDataFrame([(*k, *v) for k, v in read.items()], "who string, at bigint, x double, y int")
    probes = spark.createDataFrame(asked, "who string, at bigint")
    got = {(r.who, r.at): (r.x, r.y) for r in latest_known(probes, readings, "who", "at", {"x": F.col("x"), "y": F.col("y")}, width).collect()}

    def latest(who, at, i):
        known = [(t, v[i]) for (w, t), v in read.items() if w == who and t <= at and v[i] is not None]
        return max(known)[1] if known else None

    assert got == {(w, t): (latest(w, t, 0), latest(w, t, 1)) for w, t in set(asked) if w is not None and t is not None}


def test_overlaps_of_short_long_and_open_stays(spark):
    rng = random.Random(1)
    begin = dt.datetime(1969, 12, 1)
    stays = []
    for i in range(120):
        start = begin + dt.timedelta(days=rng.randrange(900), hours=rng.choice([0, 5]))
        length = rng.choice([dt.timedelta(0), dt.timedelta(hours=19), dt.timedelta(days=8), dt.timedelta(days=64), dt.timedelta(days=700), None, dt.timedelta(days=-1)])
        stays.append((rng.choice("pq"), f"s{i}", start, None if length is None else start + length))
    df = spark.createDataFrame(stays, "who string, id string, a timestamp_ntz, b timestamp_ntz")
    got = [tuple(r) for r in overlaps(df, "who", "id", "a", "b").collect()]
    valid = sorted((s for s in stays if s[3] is None or s[3] >= s[2]), key=lambda s: (s[2], s[1]))
    want = []
    for i, x in enumerate(valid):
        for y in valid[i + 1 :]:
            end = min((e for e in (x[3], y[3]) if e is not None), default=None)
            if x[0] == y[0] and (end is None or y[2] < end):
                want.append((x[0], x[1], y[1], y[2], end))
    assert len(got) == len(want) and set(got) == set(want)
