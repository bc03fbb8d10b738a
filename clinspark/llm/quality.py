"""Quality classifier: random Fourier features over document statistics.

Each text becomes a vector of statistics (lengths, shares of symbols, capitals
and digits, repetition). A Gaussian kernel over them is approximated by random
Fourier features, ridge weights come from normal equations that every partition
sums for itself, and isotonic regression on rows kept out of that fit turns the
raw scores into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 256
WIDTH = 3.0  # of the Gaussian kernel, in standard deviations of a statistic
RIDGE = 1e-5  # penalty per training row
BINS = 1000  # raw scores are told apart to a thousandth when calibrated

_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_LOWER = np.isin(np.arange(256), list(range(97, 123)))
_DIGIT = np.isin(np.arange(256), list(range(48, 58)))
_MARK = np.isin(np.arange(256), list(b".,;:'\"()-?"))
_CLASSES = np.stack([_BLANK, _UPPER, _LOWER, _DIGIT, _MARK, np.arange(256) > 127]).astype(np.float64)
STATISTICS = 14


def statistics(text: str | None) -> np.ndarray:
    """The statistics of one text; those of an empty text are all 0."""
    raw = text.encode("utf-8", "replace") if text else b""
    words = raw.split()
    if not words:
        return np.zeros(STATISTICS)
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    blank, upper, lower, digit, mark, wide = _CLASSES @ bytes_
    size, n = len(raw), len(words)
    letters = upper + lower + wide
    symbols = size - blank - letters - digit - mark
    lines = [x for x in raw.split(b"\n") if x.strip()]
    share = bytes_[bytes_ > 0] / size
    return np.array(
        [
            math.log1p(n),
            math.log(size / n),
            upper / max(1.0, upper + lower),
            math.sqrt(digit / size),
            math.sqrt(symbols / size),
            math.sqrt(mark / size),
            wide / size,
            blank / size,
            math.sqrt(sum(map(eq, words, words[1:])) / n),
            math.log(len(set(words))) / math.log(n + 1),
            len(set(lines)) / len(lines),
            math.log(size / len(lines)),
            math.sqrt(raw.count(b" | ") / n),
            float(-(share * np.log(share)).sum()),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Everything a task needs to score texts."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # calibration points: raw scores, ascending
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases) * math.sqrt(2 / len(self.phases))
        return np.hstack([z, np.ones((len(z), 1))])

    def raw_score(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(stats), self.raw, self.calibrated)


def statistics_column(text: str = "text") -> Column:
    """The statistics of a text column as ``array<double>``."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return measure.asNondeterministic()(text)


def fit_quality(docs: DataFrame, labels: DataFrame, seed: int = 7) -> QualityModel:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``quality`` 0 or 1) marks.

    All of them take part: four fifths in the ridge fit, the rest in the
    calibration. A document labelled twice counts with its higher label; null
    labels and ids count as none. Without any label every text scores 0.5.
    """
    marks = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = (
        docs.select("doc_id", statistics_column().alias("stats"))
        .join(marks, "doc_id")
        .select("stats", "label", (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) == 0).alias("calibrate"))
        .checkpoint()
    )
    sums = rows.agg(
        *(f(F.col("stats")[i]).alias(f"{n}{i}") for i in range(STATISTICS) for n, f in (("m", F.avg), ("s", F.stddev_pop)))
    ).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array([sums[f"m{i}"] or 0.0 for i in range(STATISTICS)]),
        np.array([sums[f"s{i}"] or 1.0 for i in range(STATISTICS)]),
        rng.normal(size=(STATISTICS, FEATURES)) / WIDTH,
        rng.uniform(0, 2 * math.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([0.0]),
        np.array([0.5]),
    )
    weights = _ridge(rows.where(~F.col("calibrate")), model)
    model = QualityModel(**{**model.__dict__, "weights": weights})
    raw, calibrated = _calibration(rows, model)
    return QualityModel(**{**model.__dict__, "raw": raw, "calibrated": calibrated})


def _ridge(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Solve the normal equations from one matrix row per partition and feature."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 3))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["stats"].to_numpy()))
                total += z.T @ np.hstack([z, batch[["label"]].to_numpy(), np.ones((len(z), 1))])
        yield pd.DataFrame({"row": range(FEATURES + 1), "sums": list(total)})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": part["row"][:1], "sums": [np.sum(part["sums"].to_list(), axis=0)]})

    schema = "row int, sums array<double>"
    parts = rows.select("stats", "label").mapInPandas(partial, schema).groupBy("row").applyInPandas(add, schema).collect()
    if not parts:
        return np.zeros(FEATURES + 1)
    total = np.array([r.sums for r in sorted(parts, key=lambda r: r.row)])
    seen = max(1.0, total[-1, -1])
    return np.linalg.solve(total[:, : FEATURES + 1] + RIDGE * seen * np.eye(FEATURES + 1), total[:, FEATURES + 1])


def _calibration(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression over counts per raw score; scores outside [-1, 2] join the ends."""

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw_score(np.stack(stats.to_numpy()))) if len(stats) else pd.Series([], dtype="float64")

    counts = (
        rows.where("calibrate")
        .select("label", F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw("stats"))) * BINS).alias("bin"))
        .groupBy("bin")
        .agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
        .orderBy("bin")
        .collect()
    )
    if not counts:
        return np.array([0.0]), np.array([0.5])
    return isotonic([r.bin / BINS for r in counts], [r.n for r in counts], [r.ones for r in counts])


def isotonic(x: list[float], n: list[float], ones: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours until the share of ones never falls with ``x``."""
    pools: list[list] = []  # first x, last x, rows, ones
    for at, rows, good in zip(x, n, ones, strict=True):
        pools.append([at, at, rows, good])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, last, rows, good = pools.pop()
            pools[-1][1:] = [last, pools[-1][2] + rows, pools[-1][3] + good]
    return (
        np.array([v for p in pools for v in (p[:1] if p[0] == p[1] else p[:2])]),
        np.array([p[3] / p[2] for p in pools for _ in ((0,) if p[0] == p[1] else (0, 1))]),
    )


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Probability, 0 to 1, that a text of ``docs`` is good; null and empty texts score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(shared.value.score(np.stack([statistics(t) for t in texts])))

    return score.asNondeterministic()(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Keep the documents that score at least ``least``; rows and columns stay as they are."""
    kept = docs.withColumn("_quality", quality_score(docs, fit_quality(docs, labels)))
    return kept.where(F.col("_quality") >= least).select(*docs.columns)
