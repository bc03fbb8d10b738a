"""How certain a model's AUC and feature importances are, by a Poisson bootstrap.

A row takes part in each resample as often as a Poisson draw with mean 1 says.
Draws come from the row's own hash, so all resamples are counted in one pass, in
any order and over any partitioning, and every measure sees the same resamples.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESAMPLES = 1000
BINS = 512  # scores are told apart to this share of their range in resamples
BUCKET = 10_000  # rows among which a feature is shuffled, about
_ROWS = 1024
_DRAWS = np.cumsum([1 / np.e / f for f in (1, 1, 2, 6, 24, 120, 720, 5040, 40320)])


def permuted_scores(rows: DataFrame, model, features: Sequence[str], label: str, seed: int) -> DataFrame:
    """Probability of class 1 for each row, as it is (``p0``) and with the i-th
    feature taken from another row (``p1``, ...): ``label, draw, p0, p1, ...``.

    Rows are dealt into random groups, and within each a feature's values move on
    by one row in random order. ``draw`` is the hash that stands for the row.
    """
    draw = F.xxhash64(F.lit(seed), *rows.columns)
    groups = F.lit(1 + rows.count() // BUCKET)
    ring = Window.partitionBy("group").orderBy("draw")
    all_ = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.struct(*features)
    dealt = rows.withColumn("draw", draw).withColumn("group", F.pmod(F.xxhash64("draw"), groups))
    scored = dealt.withColumn("other", F.coalesce(F.lead(own).over(ring), F.first(own).over(all_)))
    names = []
    for i, moved in enumerate([None, *features]):
        vector = array_to_vector(F.array(*(F.col(f"other.{f}" if f == moved else f).cast("double") for f in features)))
        names.append(f"p{i}")
        scored = model.transform(scored.withColumn("features", vector)).withColumn(names[-1], vector_to_array("probability")[1])
        scored = scored.drop("features", "rawPrediction", "probability", "prediction")
    return scored.select(F.col(label).cast("int").alias("label"), "draw", *names)


def poisson_weights(draw: np.ndarray, resamples: int = RESAMPLES) -> np.ndarray:
    """How often each row takes part in each resample: rows x resamples."""
    x = draw.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return np.searchsorted(_DRAWS, (x >> np.uint64(11)) * 2.0**-53, side="right").astype(np.uint8)


def resampled_auc(scores: DataFrame, measures: int, resamples: int = RESAMPLES) -> np.ndarray:
    """The AUC of each score column ``p0``, ``p1``, ... in each resample: measures x
    resamples; NaN where a resample has one class only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((measures, 2, BINS, resamples), np.int32)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                weights = poisson_weights(part.column("draw").to_numpy(), resamples)
                label = part.column("label").to_numpy()
                for i in range(measures):
                    place = np.minimum((part.column(f"p{i}").to_numpy() * BINS).astype(int), BINS - 1)
                    np.add.at(sums[i], (label, place), weights)
        for i in range(measures):
            yield pa.record_batch({"measure": pa.array([i], pa.int32()), "sums": pa.array([sums[i].tobytes()])})

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                own = total.setdefault(row["measure"], np.zeros((2, BINS, resamples)))
                own += np.frombuffer(row["sums"], np.int32).reshape(own.shape)
        for i, (negative, positive) in total.items():
            below = np.cumsum(negative, axis=0) - negative / 2
            classes = positive.sum(0) * negative.sum(0)
            auc = np.divide((positive * below).sum(0), classes, out=np.full(resamples, np.nan), where=classes > 0)
            yield pa.record_batch({"measure": pa.array([i], pa.int32()), "auc": pa.array([auc.tolist()])})

    counted = scores.mapInArrow(count, "measure int, sums binary").repartition("measure")
    out = np.full((measures, resamples), np.nan)
    for row in counted.mapInArrow(rank, "measure int, auc array<double>").collect():
        out[row.measure] = row.auc
    return out
