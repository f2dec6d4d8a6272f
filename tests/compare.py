"""Multiset comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(records, columns, places: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in records)


def assert_same_rows(spark_df, reference, places: int = 6) -> None:
    """Spark DataFrame vs reference rows, as multisets.

    ``reference`` is (column names, list of row tuples), as DuckDB's cursor
    gives them, so NaN stays distinct from null.
    """
    cols = spark_df.columns
    ref_cols, ref_rows = reference
    assert list(ref_cols) == cols, (list(ref_cols), cols)
    got = rows_of([r.asDict() for r in spark_df.collect()], cols, places)
    want = rows_of([dict(zip(cols, r)) for r in ref_rows], cols, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
