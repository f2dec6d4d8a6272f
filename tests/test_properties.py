"""Property tests: the cleaning rules against a plain-Python statement of
them, and the latest-version merge against any order or split of batches.

The rows are generated for the tests.
"""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import raw_row
from wayfare import schemas
from wayfare.operators.cleaning import clean_arrivals
from wayfare.operators.records import latest_versions

NAN = math.nan
DAYS = st.sampled_from([None, NAN, 20545.0, 20545.5, 20546.0, 20544.0, 20600.25, -3.5, 0.0, 3e12])
CODES = st.sampled_from([None, NAN, 1.0, 2.0, 3.0, 9.0, 0.0, 4.0, 5.0, 1.5, -2.7, 3e9])
TEXT = st.sampled_from([None, "", "F", "M", "X", "f", "A1", "a1 ", "LONGER"])


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _trunc(v):
    if _missing(v):
        return None
    t = math.trunc(v)
    return t if -(2**31) <= t < 2**31 else None


def _date(v):
    if _missing(v):
        return None
    d = math.floor(v)
    if not -(2**31) <= d < 2**31:
        return None
    try:
        return datetime.date(1960, 1, 1) + datetime.timedelta(days=d)
    except OverflowError:
        return None


def expected_fact(rows):
    out = []
    names = schemas.RAW_ARRIVALS.names
    for row in rows:
        r = dict(zip(names, row))
        required = ["arrdate", "depdate", "i94res", "i94bir", "gender", "i94visa", "i94mode"]
        if any(_missing(r[c]) for c in required):
            continue
        air = r["i94mode"] == 1 and r["airline"] is not None
        other = r["i94mode"] in (2.0, 3.0, 9.0) and r["airline"] is None
        if not (air or other) or r["depdate"] - r["arrdate"] < 0:
            continue
        out.append((
            _trunc(r["cicid"]), _date(r["arrdate"]), _date(r["depdate"]), _trunc(r["i94res"]),
            _trunc(r["i94bir"]), r["gender"], _trunc(r["i94visa"]), _trunc(r["i94mode"]),
            r["airline"], _trunc(r["depdate"] - r["arrdate"]),
        ))
    return Counter(out)


ROW = st.builds(
    lambda cid, a, d, res, age, g, visa, mode, al: raw_row(cid, a, d, res, age, g, visa, mode, al),
    st.sampled_from([None, 1.0, 2.0, 3e10]), DAYS, DAYS, CODES, CODES, TEXT, CODES, CODES, TEXT,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=60))
def test_cleaning_matches_plain_python(spark, rows):
    df = spark.createDataFrame(rows, schemas.RAW_ARRIVALS)
    got = Counter(tuple(r) for r in clean_arrivals(df).collect())
    assert got == expected_fact(rows)


VERSION = st.builds(
    lambda cid, dt, dep, arr, age: raw_row(cid, arr, dep, 101.0, age, "F", 2.0, 1.0, "A1", dtadfile=dt),
    st.sampled_from([1.0, 2.0, 3.0]),
    st.sampled_from([None, "20160401", "20160402"]),
    st.sampled_from([None, NAN, 20550.0, 20551.0]),
    st.sampled_from([None, NAN, 20540.0, 20541.0]),
    st.sampled_from([None, 30.0, 31.0]),
)


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(VERSION, min_size=1, max_size=25), st.integers(0, 10_000))
def test_latest_versions_ignore_order_and_batches(spark, rows, seed):
    whole = sorted(_key(r) for r in latest_versions(spark.createDataFrame(rows, schemas.RAW_ARRIVALS)).collect())
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    cut = len(shuffled) // 2
    first = latest_versions(spark.createDataFrame(shuffled[:cut] or shuffled, schemas.RAW_ARRIVALS))
    second = spark.createDataFrame(shuffled[cut:], schemas.RAW_ARRIVALS).select(*first.columns)
    merged = latest_versions(first.unionByName(second).unionByName(first))
    assert sorted(_key(r) for r in merged.collect()) == whole
