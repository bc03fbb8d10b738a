"""Date and time expressions: ages, stay length, weekday flags, ISO text.

All of them take an explicit as-of date instead of reading the clock, and
give the same answer in any session time zone (timestamps are TIMESTAMP_NTZ).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _date_lit(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def iso_date_text(value: Column) -> Column:
    """Date to ``yyyy-MM-dd`` text; NULL stays NULL."""
    return F.date_format(value, "yyyy-MM-dd")


def iso_date_part(text: Column) -> Column:
    """The date part of ISO text (before any ``T``); malformed text gives NULL."""
    part = F.substring_index(text, "T", 1)
    return F.when(part.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(part, "yyyy-MM-dd"))


def age_completed_years(dob: Column, as_of: dt.date | str | Column) -> Column:
    """Birthdays passed by ``as_of``: month difference, less one if the day of
    month is not yet reached, over twelve, rounded down.

    Born 2000-02-29 gives 22 on 2023-02-28 and 23 on 2023-03-01.
    """
    d = _date_lit(as_of)
    months = (
        (F.year(d) - F.year(dob)) * 12
        + F.month(d)
        - F.month(dob)
        - F.when(F.dayofmonth(d) < F.dayofmonth(dob), 1).otherwise(0)
    )
    return F.floor(months / F.lit(12)).cast("long")


def age_fractional(dob: Column, as_of: dt.date | str | Column) -> Column:
    """Unrounded age: days from ``dob`` to ``as_of`` over 365.25."""
    return F.datediff(_date_lit(as_of), dob) / F.lit(365.25)


def age_at_admission(dob: Column, admittime: Column) -> Column:
    """Whole years at admission: days from ``dob`` to the admission date over
    365.25, truncated toward zero. NULL when either input is missing."""
    return (F.datediff(F.to_date(admittime), dob) / F.lit(365.25)).cast("long")


def length_of_stay_days(start: Column, end: Column, minimum: int = 1) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, at least ``minimum``.

    A missing end gives ``minimum``. The elapsed-time interval is used rather
    than a count of midnights, so a 26-hour stay is one day.
    """
    days = F.extract(F.lit("DAY"), end - start).cast("long")
    return F.when(end.isNull(), F.lit(minimum).cast("long")).otherwise(
        F.greatest(F.lit(minimum).cast("long"), days)
    )


def weekend_flag(ts: Column) -> Column:
    """1 when the timestamp falls on a Saturday or Sunday, else 0."""
    return F.when(F.weekday(ts).isin(5, 6), F.lit(1)).otherwise(F.lit(0)).cast("long")


def parse_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; malformed text fails the query (under ANSI mode) rather
    than becoming NULL. Use :func:`iso_date_part` for a lenient read."""
    return F.to_date(text, fmt)


def parse_timestamp(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to a time-zone-free timestamp; malformed text fails the query."""
    return F.to_timestamp_ntz(text, F.lit(fmt))
