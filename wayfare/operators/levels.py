"""Levels of weekly traffic at each port of entry, and when they changed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions import as_number

LEAST_WEEKS = 4
EQUAL_COST = 1e-6


def cut_into_levels(counts: list[int], least: int = LEAST_WEEKS) -> list[tuple[int, int]]:
    """(first week, weeks) of each level in the cheapest cut of a series.

    A level of w weeks with s arrivals costs -s * ln(s / w), which is least
    where weeks are alike; every level after the first costs 2 * ln(weeks)
    more. Of cuts that cost the same, one with the fewest levels is taken.
    """
    n = len(counts)
    if n < 2 * least:
        return [(0, n)]
    before, penalty = np.concatenate(([0], np.cumsum(counts))), 2 * math.log(n)
    # best[end] = (cost, levels, start of the last level) of weeks 0 to end.
    best: list[tuple[float, int, int] | None] = [(-penalty, 0, 0)] + [None] * n
    for end in range(least, n + 1):
        for start in range(end - least + 1):
            if best[start] is None:
                continue
            total = int(before[end] - before[start])
            cost = best[start][0] + penalty - (total * math.log(total / (end - start)) if total else 0)
            found, now = (cost, best[start][1] + 1, start), best[end]
            if now is None or cost < now[0] - EQUAL_COST or (cost < now[0] + EQUAL_COST and found[1] < now[1]):
                best[end] = found
    levels, end = [], n
    while end:
        start = best[end][2]
        levels.append((start, end - start))
        end = start
    return levels[::-1]


def port_levels(arrivals: DataFrame) -> DataFrame:
    """One row per port and level: first day, weeks and arrivals.

    Weeks start with the earliest arrival day of all ports; an incomplete last
    week is left out. Arrivals are counted by port and week before any port is
    looked at, so its task gets one row per week, however busy it is.
    """
    day = F.floor(as_number("arrdate")).cast("long")
    first, last = arrivals.agg(F.min(day), F.max(day)).first()
    weeks = 0 if first is None else (last - first + 1) // 7
    week = F.floor((day - F.lit(first)) / 7).cast("int")
    counted = arrivals.groupBy("i94port", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))

    def levels(port: pd.DataFrame) -> pd.DataFrame:
        known = port[port["week"].notna() & (port["week"] < weeks)]
        counts = np.zeros(weeks, dtype=int)
        counts[known["week"].astype(int)] = known["n"]
        rows = [(port["i94port"].iloc[0], start * 7, length, int(counts[start : start + length].sum())) for start, length in cut_into_levels(counts.tolist())]
        return pd.DataFrame(rows, columns=["i94port", "after", "weeks", "arrivals"])

    found = counted.groupBy("i94port").applyInPandas(levels, "i94port string, after int, weeks int, arrivals bigint")
    first_day = F.date_add(F.lit("1960-01-01").cast("date"), F.lit(first).cast("int") + F.col("after"))
    return found.select("i94port", first_day.alias("first_day"), "weeks", "arrivals")
