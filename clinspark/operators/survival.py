"""Cox regression of times to an event, by Newton steps over risk sets.

A patient's risk set is everyone whose time is as long or longer. Its sums of
weights are running totals over the distinct times, so each step aggregates the
patients once per time, and works on as many rows as there are times.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 50
PRECISION = 1e-10


@dataclass(frozen=True)
class Effect:
    """The log hazard ratio of one covariate and its standard error; None if the
    covariate doesn't vary or nothing can be estimated."""

    covariate: str
    coefficient: float | None
    std_error: float | None


def cox_regression(patients: DataFrame, time: str, event: str, covariates: Sequence[str]) -> list[Effect]:
    """Fit the hazards of ``event`` (boolean) by ``time`` (whole days) with the
    partial likelihood of all ``covariates`` together; ties by Breslow.

    Covariates have no nulls. What reaches the driver is one row of sums per day
    with an end, a number that the length of follow-up bounds.
    """
    spread = [F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("scale"), F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in covariates]
    found = patients.agg(F.count_if(event).alias("events"), *spread).first()
    used = [c for c in covariates if found[c].low is not None and found[c].low != found[c].high and found.events]
    fitted: dict[str, tuple[float, float]] = {}
    if used:
        # Standardised values keep the exponentials small.
        rows = patients.select(time, event, *((F.col(c) - found[c].mean) / found[c].scale for c in used))
        rows = rows.toDF(time, event, *(f"x{i}" for i in range(len(used)))).checkpoint()
        beta, information = _maximum(rows, time, event, len(used))
        if beta is not None:
            errors = np.sqrt(np.diag(np.linalg.inv(information)))
            fitted = {c: (float(b) / found[c].scale, float(e) / found[c].scale) for c, b, e in zip(used, beta, errors, strict=True)}
    return [Effect(c, *fitted.get(c, (None, None))) for c in covariates]


def _maximum(rows: DataFrame, time: str, event: str, size: int) -> tuple[np.ndarray | None, np.ndarray | None]:
    """The coefficients with the largest partial likelihood, and the information there."""
    beta, best = np.zeros(size), -math.inf
    step = np.zeros(size)
    for _ in range(STEPS):
        likelihood, slope, information = _derivatives(rows, time, event, beta + step)
        if not likelihood >= best - PRECISION * abs(best):
            step /= 2
            continue
        beta, best = beta + step, likelihood
        if np.linalg.matrix_rank(information) < size:
            return None, None
        step = np.linalg.solve(information, slope)
        if np.abs(step).max() < PRECISION:
            return beta, information
    return beta, information


def _derivatives(rows: DataFrame, time: str, event: str, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The log partial likelihood at ``beta``, its slope and its negative curvature."""
    size = len(beta)
    x = [F.col(f"x{i}") for i in range(size)]
    score: Column = sum((float(b) * c for b, c in zip(beta, x, strict=True)), F.lit(0.0))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    weight = F.exp(score)
    sums = rows.groupBy(time).agg(
        F.count_if(event).alias("events"),
        F.coalesce(F.sum(F.when(F.col(event), score)), F.lit(0.0)).alias("score"),
        F.array(*(F.coalesce(F.sum(F.when(F.col(event), c)), F.lit(0.0)) for c in x)).alias("own"),
        F.array(F.sum(weight), *(F.sum(weight * c) for c in x), *(F.sum(weight * x[i] * x[j]) for i, j in pairs)).alias("risk"),
    )
    days = sorted(sums.collect(), key=lambda r: -r[time])
    events = np.array([r.events for r in days], float)
    risk = np.cumsum(np.array([r.risk for r in days]), axis=0)
    mean = risk[:, 1 : size + 1] / risk[:, :1]
    square = np.zeros((len(days), size, size))
    for k, (i, j) in enumerate(pairs):
        square[:, i, j] = square[:, j, i] = risk[:, size + 1 + k] / risk[:, 0]
    likelihood = sum(r.score for r in days) - float(events @ np.log(risk[:, 0]))
    slope = np.array([r.own for r in days]).sum(0) - events @ mean
    curve = square - mean[:, :, None] * mean[:, None, :]
    return likelihood, slope, np.tensordot(events, curve, axes=1)
