"""Numeric expressions: missing-value handling, change from baseline, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. Anything else is missing.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL, so that aggregates skip it like a missing value."""
    return F.when(~F.isnan(value), value)


def coerce_numeric(value: Column) -> Column:
    """Text or number to double; non-numeric text, NaN and NULL become NULL.

    A plain ``try_cast`` accepts ``'NaN'`` and ``'1d'``; the pattern guard
    rejects them.
    """
    text = value.cast("string")
    parsed = F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))
    return nan_to_null(parsed)


def change_from_baseline(aval: Column, base: Column) -> Column:
    """Absolute change ``AVAL - BASE``; NULL when either is missing."""
    return aval - base


def percent_change(aval: Column, base: Column) -> Column:
    """``100 * (AVAL - BASE) / BASE``; NULL when BASE is 0 or either is missing."""
    return F.when(base != 0, F.lit(100.0) * (aval - base) / base)


def clamp_min(value: Column, floor: float) -> Column:
    """Lower bound on a value; a missing value stays missing."""
    return F.when(value.isNotNull(), F.greatest(F.lit(floor), value))


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even, as Python's ``round`` does."""
    return F.bround(value, digits)


def truncate_to_long(value: Column) -> Column:
    """Truncate toward zero into a whole number."""
    return value.cast("long")
