"""Scalar column functions.

Raw day numbers count days since 1960-01-01 and arrive as doubles that may be
null, NaN or fractional. NaN is treated as null everywhere, and values that do
not fit a 32-bit integer become null instead of failing the job.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the raw day numbers.
SAS_EPOCH = datetime.date(1960, 1, 1)

# Length-of-stay buckets in days: (label, lowest day, highest day).
STAY_BUCKETS = [
    ("0", 0, 0),
    ("1-3", 1, 3),
    ("4-7", 4, 7),
    ("8-14", 8, 14),
    ("15-30", 15, 30),
    ("31-90", 31, 90),
    ("91-180", 91, 180),
    ("181-365", 181, 365),
    ("366+", 366, None),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, numeric: bool = True) -> Column:
    """True when the value is null, or NaN for a numeric column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def as_number(c: Column | str) -> Column:
    """The value with NaN turned into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def truncate_to_int(c: Column | str) -> Column:
    """Truncate toward zero to a 32-bit integer; null when NaN or out of range."""
    return as_number(c).try_cast("int")


def stay_duration(departure: Column | str, arrival: Column | str) -> Column:
    """Days stayed: raw departure minus raw arrival, truncated toward zero."""
    return truncate_to_int(_col(departure) - _col(arrival))


def sas_days_to_date(c: Column | str) -> Column:
    """1960-01-01 plus floor(day number) days; null for null, NaN or overflow."""
    days = F.floor(as_number(c)).try_cast("int")
    return F.date_add(F.lit(SAS_EPOCH), days)


def baseline_flag(score: Column | str, baseline: Decimal | float | None) -> Column:
    """'False' when the score is at most the baseline's, else 'True'.

    A null score falls through to 'True', and so does every score when the
    baseline itself is null; ties give 'False'.
    """
    return F.when(_col(score) <= F.lit(baseline), F.lit("False")).otherwise(F.lit("True"))


def day_of_week(d: Column | str) -> Column:
    """Weekday of a date, 1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(d))


def iso_midnight(d: Column | str) -> Column:
    """A date as ISO text at midnight, such as 2016-04-01T00:00:00."""
    return F.concat(_col(d).cast("string"), F.lit("T00:00:00"))


def age_band(age: Column | str, width: int = 10) -> Column:
    """Lower bound of the age band: floor(age / width) * width (-1 gives -10)."""
    return (F.floor(_col(age) / F.lit(width)) * F.lit(width)).cast("int")


def stay_bucket(duration: Column | str) -> Column:
    """Label of the fixed day bucket a length of stay falls in."""
    d = _col(duration)
    expr = None
    for label, low, high in STAY_BUCKETS:
        cond = d >= low if high is None else d.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
