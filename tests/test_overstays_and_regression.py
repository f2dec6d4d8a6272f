"""Overstay alerts across batches and restarts, and the regression of length of stay."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

import numpy as np
import pytest

from tests.builders import raw_row
from wayfare import schemas
from wayfare.operators.regression import explain_stay_length
from wayfare.streaming import arrivals as streams
from wayfare.streaming import overstays

DAY_ZERO = datetime.date(1960, 1, 1)


def record(cicid, filed, due, departure=None):
    """A made-up raw record; ``departure`` is a date or None."""
    left = float((departure - DAY_ZERO).days) if departure else None
    row = raw_row(cicid, 20545.0, left, 101.0, 30.0, "F", 2.0, 1.0, "A1", dtadfile=filed)
    return tuple(due if name == "dtaddto" else value for name, value in zip(schemas.RAW_ARRIVALS.names, row))


def april(day):
    return datetime.date(2016, 4, day)


# What lands, and who is overdue afterwards: record id -> (due, departed).
BATCHES = [
    ([record(1.0, "20160401", "04102016"), record(2.0, "20160401", "04102016"), record(3.0, "20160402", "D/S"),
      record(4.0, "20160402", "04052016", april(20)), record(5.0, "20160402", "13452016")], {}),
    # Only the clock moves, by a row without an id; number 4 has not left yet.
    ([record(None, "20160412", None)], {1.0: (april(10), None), 2.0: (april(10), None), 4.0: (april(5), None)}),
    # A departure in time, a copy, an older version that comes late, and a date that is none.
    ([record(2.0, "20160413", "04102016", april(9)), record(1.0, "20160401", "04102016"),
      record(1.0, "20160331", "D/S"), record(6.0, "20169999", "04112016")],
     {1.0: (april(10), None), 4.0: (april(5), None), 6.0: (april(11), None)}),
    # A longer permit withdraws an alert; the clock passes a departure.
    ([record(1.0, "20160421", "04252016")], {4.0: (april(5), april(20)), 6.0: (april(11), None)}),
    # The clock passes the new due date.
    ([record(7.0, "20160430", "D/S")],
     {1.0: (april(25), None), 4.0: (april(5), april(20)), 6.0: (april(11), None)}),
]


def _watch(spark, landing, paths):
    overstays.overstay_stream(streams.raw_arrival_stream(spark, landing, max_files_per_trigger=1), paths)
    found = overstays.open_alerts(spark, paths.output).collect()
    assert len({r["cicid"] for r in found}) == len(found)
    return {r["cicid"]: (r["due"], r["departed"]) for r in found}


def _land(spark, rows, landing):
    spark.createDataFrame(rows, schemas.RAW_ARRIVALS).coalesce(1).write.mode("append").parquet(landing)


def test_alerts_follow_the_clock_and_survive_restarts(spark):
    root = tempfile.mkdtemp(prefix="wayfare-overstays-")
    landing, paths = f"{root}/landing", streams.StreamPaths(f"{root}/out", f"{root}/checkpoint")
    for part, (rows, expected) in enumerate(BATCHES):
        _land(spark, rows, landing)
        assert _watch(spark, landing, paths) == expected, part
    # A restart without new files changes nothing, and each alert was raised once.
    assert _watch(spark, landing, paths) == BATCHES[-1][1]
    told = spark.read.parquet(f"{paths.output}/alerts").where("is_open").groupBy("cicid", "due").count()
    assert {r["count"] for r in told.collect()} == {1}


def test_order_of_records_does_not_matter(spark):
    root = tempfile.mkdtemp(prefix="wayfare-overstays-")
    landing, paths = f"{root}/landing", streams.StreamPaths(f"{root}/out", f"{root}/checkpoint")
    for rows, _ in reversed(BATCHES):
        _land(spark, rows, landing)
    assert _watch(spark, landing, paths) == BATCHES[-1][1]


def test_repeating_a_batch_writes_the_same_alerts(spark):
    out = tempfile.mkdtemp(prefix="wayfare-overstays-") + "/out"
    root = os.path.dirname(out)
    _land(spark, BATCHES[0][0] + BATCHES[1][0], f"{root}/landing")
    paths = streams.StreamPaths(out, f"{root}/checkpoint")
    first = _watch(spark, f"{root}/landing", paths)
    # A lost checkpoint makes the stream start over, from its first batch.
    assert _watch(spark, f"{root}/landing", streams.StreamPaths(out, f"{root}/other")) == first == BATCHES[1][1]


def test_no_records_give_no_alerts(spark):
    root = tempfile.mkdtemp(prefix="wayfare-overstays-")
    spark.createDataFrame([], schemas.RAW_ARRIVALS).write.parquet(f"{root}/landing")
    assert _watch(spark, f"{root}/landing", streams.StreamPaths(f"{root}/out", f"{root}/checkpoint")) == {}


def _documents(spark, n=400):
    """Made-up documents in which students stay longer."""
    random = np.random.RandomState(4)
    rows = []
    for _ in range(n):
        country = random.randint(8)
        visa = random.choice(["Business", "Pleasure", "Student"])
        stay = int(random.gamma(2, 30 if visa == "Student" else 5))
        rows.append((f"c{country}", int(random.randint(1, 90)), str(random.choice(["F", "M", "X"])), str(visa),
                     str(random.choice(["Air", "Sea"])), stay, Decimal(4 + country * country % 7) / 2,
                     None if country == 7 else Decimal(country) / 4 + 1))
    schema = ("country string, age int, gender string, visa string, mode string, duration int, "
              "happiness_score decimal(8,5), economy decimal(8,5)")
    return spark.createDataFrame(rows + rows[:50], schema)


def test_regression_equals_one_over_all_rows(spark):
    docs = _documents(spark)
    rows = [r for r in docs.collect() if r["economy"] is not None]
    columns = {"intercept": [1.0] * len(rows)}
    columns |= {name: [float(r[name]) for r in rows] for name in ("age", "happiness_score", "economy")}
    for label in ("gender", "visa", "mode"):
        for value in sorted({r[label] for r in rows})[1:]:
            columns[f"{label}={value}"] = [float(r[label] == value) for r in rows]
    x, y = np.array(list(columns.values())).T, np.log1p([r["duration"] for r in rows])
    effects = np.linalg.lstsq(x, y, rcond=None)[0]
    rest = y - x @ effects
    country = np.array([r["country"] for r in rows])
    sums = np.array([(x * rest[:, None])[country == c].sum(axis=0) for c in sorted(set(country))])
    bread = np.linalg.inv(x.T @ x)
    errors = np.sqrt(np.diag(bread @ sums.T @ sums @ bread))
    got = {r["term"]: (r["coefficient"], r["std_error"]) for r in explain_stay_length(docs).collect()}
    assert got.keys() == columns.keys()
    for name, effect, error in zip(columns, effects, errors):
        assert got[name] == pytest.approx((effect, error), rel=1e-6, abs=1e-9)


def test_regression_fails_on_dependent_terms(spark):
    docs = _documents(spark)
    with pytest.raises(ValueError, match="depend on each other"):
        explain_stay_length(docs.withColumn("economy", docs["happiness_score"]))
    with pytest.raises(ValueError, match="depend on each other"):
        explain_stay_length(docs.limit(0))


def test_the_stream_keeps_no_state_in_memory(spark):
    root = tempfile.mkdtemp(prefix="wayfare-overstays-")
    _land(spark, BATCHES[0][0], f"{root}/landing")
    raw = streams.raw_arrival_stream(spark, f"{root}/landing")
    query = overstays.overstay_stream(raw, streams.StreamPaths(f"{root}/out", f"{root}/checkpoint"))
    assert query.lastProgress["stateOperators"] == []
