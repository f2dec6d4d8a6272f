"""Record versions, deliveries of corrections, bulk files, extracts, survival and forecasts on made-up rows."""

from __future__ import annotations

import datetime
import json
import random
from pathlib import Path

import pytest

from tests.builders import raw_row, sources
from wayfare import schemas
from wayfare.operators import records
from wayfare.operators.analytics import stay_survival_curve
from wayfare.operators.forecast import forecast_port_arrivals
from wayfare.operators.records import latest_versions, repeat_rows, upsert_latest, version_history
from wayfare.operators.trends import trend_dashboard_all


def row(cicid, depdate=20550.0, gender="F", dtadfile="20160401", **more):
    return raw_row(cicid, 20545.0, depdate, 101.0, 30.0, gender, 2.0, 1.0, "A1", dtadfile=dtadfile, **more)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_ARRIVALS)


def test_history_names_changes_and_dates(spark):
    rows = [row(1.0), row(1.0), row(1.0, None, dtadfile=None), row(1.0, 20560.0, "M", "20160231"), row(None)]
    found = version_history(frame(spark, rows)).orderBy("version").collect()
    day = datetime.date(2016, 4, 1)
    assert [(r["version"], r["valid_from"], r["valid_to"], r["is_current"], r["changed"]) for r in found] == [
        (1, None, None, False, ""),
        (2, None, day, False, "depdate,dtadfile,gender"),
        (3, day, None, True, "depdate,dtadfile,gender"),
    ]


@pytest.mark.parametrize("job", ["distinct_with_counts", "latest_versions", "version_history", "changed_versions"])
def test_only_repeated_records_are_combined(spark, monkeypatch, job):
    rows = frame(spark, [row(float(i)) for i in range(200)] + [row(3.0), row(7.0, 20560.0), row(None)])
    split, found = records.by_repetition, []
    monkeypatch.setattr(records, "by_repetition", lambda given: found.append(split(given)) or found[-1])
    if job == "changed_versions":
        records.changed_versions(rows.selectExpr("*", "1 AS delivery"), 1)
    else:
        getattr(records, job)(rows)
    (once, others), = found
    assert {r["cicid"] for r in others.collect()} - {None} == {3.0, 7.0}
    assert once.count() == 198


def test_zero_has_one_sign_in_the_history(spark):
    rows = frame(spark, [row(1.0, -0.0), row(2.0, -0.0), row(2.0, -0.0)])
    for table in (version_history(rows), records.distinct_with_counts(rows)):
        assert [str(r["depdate"]) for r in table.collect()] == ["0.0", "0.0"]


def spoil(files):
    """Make files unreadable, to show that nothing reads them."""
    for file in files:
        file.write_text("spoilt")


def test_rows_repeat_by_their_count(spark):
    counted = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3)], "k string, n bigint")
    found = repeat_rows(counted, "n", "i", step=3).groupBy("k").agg({"i": "sum"}).collect()
    assert {r[0]: r[1] for r in found} == {"a": 28, "b": 1, "c": 6}


def test_survival_counts_those_still_present(spark):
    # Observation ends on 2016-04-11 (day 20555), ten days after arrival.
    rows = [row(1.0, 20547.0), row(2.0, 20550.0), row(3.0, None), row(4.0, 20999.0, dtadfile="20160411"), row(5.0, 20540.0)]
    s = sources(spark)
    found = stay_survival_curve(frame(spark, rows), s.visa_purposes).orderBy("days").collect()
    assert [tuple(r) for r in found] == [
        ("Pleasure", 2, 4, 1, pytest.approx(0.75)), ("Pleasure", 5, 3, 1, pytest.approx(0.5)),
    ]


def test_forecast_learns_weekdays_and_covers_every_port(spark):
    random.seed(3)
    rows = [
        (port, float(day)) for day in range(20454, 20654) for port, n in (("AAA", 12), ("BBB", 4))
        for _ in range(n * (3 if day % 7 < 2 else 1) + random.randrange(3))
    ]
    raw = spark.createDataFrame([*rows, ("CCC", None)], "i94port string, arrdate double")
    found = forecast_port_arrivals(raw)
    assert found.withheld.count() == found.ahead.count() == 3 * 28
    assert found.metrics["daily_total_error_predicted"] < 0.3 * found.metrics["daily_total_error_baseline"]
    short = forecast_port_arrivals(raw.where("arrdate > 20640 OR arrdate IS NULL"))
    assert short.withheld.where("predicted <> 0").isEmpty()
    assert forecast_port_arrivals(raw.limit(0)).withheld.isEmpty()
