"""Incremental queries: the stored result after every delivery equals the
query over the whole tables, whatever the batch split; a restart after part
of the feed neither loses nor repeats rows; replays change nothing."""

from __future__ import annotations

import os
import tempfile

import pytest

from clinspark.plans import models, streams, streams_sql
from clinspark.plans.common import output_path
from clinspark.sources.snapshots import SnapshotTable
from tests.deliveries import deliver, split_delivery
from tests.oracle import assert_same_rows

CASES = [
    ("admissions_upsert", {"admissions": 4}),
    ("lab_daily_counts_stream", {"lab_results": 3}),
    ("admission_lab_means_stream", {"lab_results": 3}),
    ("lb_stream_append", {"labs": 3}),
    ("adsl_merge_upsert", {"encounters": 2, "vitals": 3}),
    ("admission_features_upsert", {"admissions": 2, "diagnoses": 2, "lab_results": 2}),
]


def _sql(name):
    return getattr(streams_sql, f"{name.upper()}_SQL")


@pytest.mark.parametrize("name,parts", CASES, ids=[c[0] for c in CASES])
def test_split_feed_with_restart_matches_whole_tables(spark, odd_dir, name, parts):
    feed = tempfile.mkdtemp(prefix="clinspark-feed-")
    pending = split_delivery(odd_dir, feed, parts, keep_first=1)
    getattr(streams, name)(spark, feed)
    deliver(feed, pending)
    result = getattr(streams, name)(spark, feed)
    assert_same_rows(result, _sql(name), odd_dir)
    again = getattr(streams, name)(spark, feed)
    assert again.count() == result.count()


def test_files_that_wait_are_merged_once(spark, odd_dir):
    feed = tempfile.mkdtemp(prefix="clinspark-feed-")
    split_delivery(odd_dir, feed, {"admissions": 20})
    result = streams.admissions_upsert(spark, feed)
    assert_same_rows(result, streams_sql.ADMISSIONS_UPSERT_SQL, odd_dir)
    stored = SnapshotTable(spark, output_path(spark, feed, "incremental", "admissions_current"))
    assert stored.committed() == [0]


def test_lb_numbers_follow_the_source_order_whatever_arrives_first(spark, odd_dir):
    feed = tempfile.mkdtemp(prefix="clinspark-feed-")
    split_delivery(odd_dir, feed, {"labs": 4})
    for k in range(4):  # the last rows arrive first
        os.utime(os.path.join(feed, f"labs-{k:03d}.parquet"), (1_000_000 - k, 1_000_000 - k))
    result = streams.lb_stream_append(spark, feed, files_per_batch=1)
    assert_same_rows(result, streams_sql.LB_STREAM_APPEND_SQL, odd_dir)


def test_dedup_load_is_idempotent(spark, odd_dir):
    feed = tempfile.mkdtemp(prefix="clinspark-feed-")
    split_delivery(odd_dir, feed, {})
    first = streams.encounters_dedup_load(spark, feed)
    assert_same_rows(first, streams_sql.ENCOUNTERS_DEDUP_LOAD_SQL, odd_dir)
    second = streams.encounters_dedup_load(spark, feed)
    assert_same_rows(second, streams_sql.ENCOUNTERS_DEDUP_LOAD_SQL, odd_dir)


def test_scoring_stream_reuses_the_stored_model(spark, sf0001):
    feed = tempfile.mkdtemp(prefix="clinspark-feed-")
    pending = split_delivery(sf0001, feed, {"admissions": 3}, keep_first=1)
    # The model is fitted once on the whole admissions table and stored where
    # the feed's queries look for it.
    models.fit_mortality(spark, sf0001).fitted().save(spark, models.mortality_model_root(spark, feed))
    streams.score_admissions_stream(spark, feed)
    model_before = models.FittedMortality.load(spark, models.mortality_model_root(spark, feed))
    deliver(feed, pending)
    scores = streams.score_admissions_stream(spark, feed)
    model_after = models.FittedMortality.load(spark, models.mortality_model_root(spark, feed))
    assert model_before.model.coefficients == model_after.model.coefficients
    admissions = spark.read.parquet(os.path.join(sf0001, "admissions.parquet"))
    assert scores.count() == admissions.count()
    assert scores.filter("probability < 0 or probability > 1").count() == 0
    assert scores.filter("(probability > 0.5) != (prediction = 1)").count() == 0
    pairs = scores.select("src_ord").distinct().count()
    assert pairs == admissions.select("src_ord").distinct().count()
