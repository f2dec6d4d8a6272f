"""Trend counts from which nobody can tell whether a given traveller is among them.

Random noise hides what one traveller adds to the counts (differential
privacy). A traveller is in one bucket of each trend at most, so the noise of a
trend needs the scale trends / epsilon for the whole release to spend epsilon.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions import day_of_week

GENDERS = ("M", "F", "X", "U")
TRENDS = ("gender", "purpose", "weekday")


def laplace(scale: float, source: random.Random) -> float:
    """One draw from the Laplace distribution with mean 0."""
    uniform = source.random() - 0.5
    return -scale * math.copysign(math.log(1 - 2 * abs(uniform)), uniform) if abs(uniform) < 0.5 else laplace(scale, source)


def trend_counts(fact: DataFrame, visa_purposes: DataFrame) -> dict[tuple[str, str], int]:
    """Exact counts of every (trend, bucket), also where nobody is in it: the buckets never depend on the travellers."""
    labels = {row["id"]: row["visa"] for row in visa_purposes.collect()}
    buckets = [("gender", value) for value in GENDERS] + [("purpose", label) for label in dict.fromkeys(labels.values())]
    counts = dict.fromkeys(buckets + [("weekday", str(day)) for day in range(1, 8)], 0)
    combined = fact.groupBy("gender", "visa_type", day_of_week("arrival_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    sets = combined.groupingSets([["gender"], ["visa_type"], ["day"]], "gender", "visa_type", "day").agg(F.sum("n").alias("n"), F.grouping_id().alias("set"))
    # Other values are left out before anything is fetched, so there is one row per bucket.
    for row in sets.where(F.col("gender").isin(*GENDERS) | F.col("visa_type").isin(*labels) | F.col("day").isNotNull()).collect():
        trend, value = {3: ("gender", row["gender"]), 5: ("purpose", labels.get(row["visa_type"])), 6: ("weekday", str(row["day"]))}[row["set"]]
        if (trend, value) in counts:
            counts[trend, value] += row["n"]
    return counts


def add_noise(counts: dict[tuple[str, str], int], epsilon: float, source: random.Random | None = None) -> list[tuple[str, str, int]]:
    """The counts to publish: noisy, whole and never negative."""
    source = source or random.SystemRandom()
    return [(*bucket, max(0, round(n + laplace(len(TRENDS) / epsilon, source)))) for bucket, n in counts.items()]
