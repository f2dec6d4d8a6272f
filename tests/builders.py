"""Small hand-built tables for behavioural tests.

All names, codes and scores here are made up for the tests.
"""

from __future__ import annotations

import math
from decimal import Decimal

from wayfare import schemas
from wayfare.sources.tables import Sources

NAN = math.nan


def raw_row(cicid, arrdate, depdate, i94res, i94bir, gender, i94visa, i94mode, airline, yr=2016.0, mon=4.0, dtadfile="20160401"):
    """One raw arrival row with the columns the jobs read; the rest are filler."""
    row = dict.fromkeys(schemas.RAW_ARRIVALS.names)
    row.update(
        cicid=cicid, arrdate=arrdate, depdate=depdate, i94res=i94res, i94bir=i94bir, gender=gender,
        i94visa=i94visa, i94mode=i94mode, airline=airline, i94yr=yr, i94mon=mon, dtadfile=dtadfile,
        i94port="XYZ", admnum=1.0, count=1.0, visatype="B2",
    )
    return tuple(row[n] for n in schemas.RAW_ARRIVALS.names)


# Edge rows: (row, outcome). Codes 101-104 are scored countries, 999 is not.
EDGE_ROWS = [
    (raw_row(1.0, 20545.0, 20552.0, 101.0, 34.0, "F", 2.0, 1.0, "A1"), "kept"),
    (raw_row(2.0, 20546.0, 20546.0, 102.0, 51.0, "M", 1.0, 3.0, None), "kept"),
    (raw_row(3.0, 20547.0, 20577.0, 104.0, 20.0, "X", 3.0, 9.0, None), "kept"),
    (raw_row(4.0, 20545.0, 20544.0, 101.0, 40.0, "M", 2.0, 1.0, "A1"), "negative_stay"),
    (raw_row(5.0, 20545.0, None, 101.0, 40.0, "M", 2.0, 1.0, "A1"), "missing_value"),
    (raw_row(6.0, 20545.0, 20550.0, 101.0, 40.0, None, 2.0, 1.0, "A1"), "missing_value"),
    (raw_row(7.0, 20545.0, 20550.0, 101.0, 40.0, "F", 2.0, 1.0, None), "mode_airline"),
    (raw_row(8.0, 20545.0, 20550.0, 101.0, 40.0, "F", 2.0, 2.0, "A1"), "mode_airline"),
    (raw_row(9.0, 20545.0, 20550.0, 101.0, 40.0, "F", 2.0, 5.0, None), "mode_airline"),
    (raw_row(10.0, 20545.0, 20550.0, 999.0, 40.0, "F", 2.0, 1.0, "A1"), "fact_only"),
    (raw_row(11.0, 20545.0, 20550.0, 101.0, 40.0, "F", 4.0, 1.0, "A1"), "fact_only"),
    (raw_row(None, 20574.0, 20575.0, 103.0, 0.0, "M", 2.0, 2.0, None), "kept"),
    (raw_row(13.0, NAN, 20575.0, 103.0, 30.0, "M", 2.0, 2.0, None), "missing_value"),
]

CODES = [(101, "Alpha"), (102, "Beta "), (103, "Gamma  "), (104, "Delta"), (596, "United States")]


def score_row(country, region, rank, happiness, economy):
    vals = [Decimal(happiness), None, None, None if economy is None else Decimal(economy)] + [None] * 6
    return (country, region, rank, *vals)


SCORES = [
    score_row("Alpha", "North", 2, "6.00000", "1.50000"),
    score_row("Beta", "North", 3, "5.00000", "1.00000"),
    score_row("Gamma", "South", 5, "4.00000", "1.20000"),
    score_row("Delta", "South", 1, "6.50000", "1.10000"),
    score_row("United States", "West", 3, "5.00000", "1.10000"),
]

MODES = [(1, "Air"), (2, "Sea"), (3, "Land"), (9, "Not Reported")]
VISAS = [(1, "Business"), (2, "Pleasure"), (3, "Student")]


def sources(spark, rows=None, codes=CODES, scores=SCORES) -> Sources:
    rows = [r for r, _ in EDGE_ROWS] if rows is None else rows
    return Sources(
        spark.createDataFrame(rows, schemas.RAW_ARRIVALS),
        spark.createDataFrame(codes, schemas.COUNTRY_CODES),
        spark.createDataFrame(scores, schemas.HAPPINESS_REPORT),
        spark.createDataFrame(MODES, schemas.TRAVEL_MODES),
        spark.createDataFrame(VISAS, schemas.VISA_PURPOSES),
    )
