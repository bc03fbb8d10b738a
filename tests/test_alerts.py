"""Live creatinine alerts, whatever arrives first, against a plain search."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from clinspark.plans import alerts, hospital
from clinspark.sources import read_table
from tests.deliveries import deliver, split_delivery


def plain_alerts(spark, folder):
    """Rises found over the whole table, each with a search for a later result."""
    table = read_table(spark, folder, "lab_results")
    times = {}
    for r in hospital.creatinine_results(table).collect():
        times.setdefault(r.admission_id, []).append(r.charttime)
    day = dt.timedelta(hours=24)
    return sorted(
        (*r, any(dt.timedelta(0) < t - r.charttime <= day for t in times[r.admission_id])) for r in hospital.creatinine_rises(table).collect()
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_restart_late_results_and_repeats(spark, odd_dir, backwards):
    feed = tempfile.mkdtemp(prefix="clinspark-feed-")
    pending = split_delivery(odd_dir, feed, {"lab_results": 4}, keep_first=2)
    if backwards:
        for k in range(2):
            os.utime(os.path.join(feed, f"lab_results-{k:03d}.parquet"), (1_000_000 - k, 1_000_000 - k))
    alerts.creatinine_alerts_live(spark, feed, files_per_batch=1)
    deliver(feed, pending)
    want = plain_alerts(spark, odd_dir)
    assert want and {r[-1] for r in want} == {True, False}
    for _ in range(2):
        got = alerts.creatinine_alerts_live(spark, feed, files_per_batch=1)
        assert got.columns == ["src_ord", "admission_id", "charttime", "value", "lowest_48h", "rise", "rechecked"]
        assert sorted(map(tuple, got.collect())) == want


def test_no_results(spark, odd_dir):
    feed = tempfile.mkdtemp(prefix="clinspark-feed-")
    read_table(spark, odd_dir, "lab_results").limit(0).write.parquet(f"{feed}/lab_results.parquet")
    assert alerts.creatinine_alerts_live(spark, feed).count() == 0
