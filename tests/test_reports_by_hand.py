"""Trends and reports over the four documents of the edge rows, with results worked out by hand.

The documents: a woman from Alpha (North) by air with A1, 7 days, on Friday; a
man from Beta (North) by land, 0 days, on Saturday; X from Delta (South), mode
not reported, 30 days, on Sunday; a man from Gamma (South) by sea, 1 day, on
Saturday. Beta ties with the baseline on happiness, Delta on economy.
"""

from __future__ import annotations

import pytest

from tests.builders import sources
from wayfare.operators import analytics, trends
from wayfare.plans.model import ArrivalModel

PURPOSES = [("Business", 1, 0.25), ("Pleasure", 2, 0.5), ("Student", 1, 0.25)]

EXPECTED = {
    trends.trend_gender: [("F", 1, 0.25), ("M", 2, 0.5), ("X", 1, 0.25)],
    trends.trend_purpose: [("Business", 1), ("Pleasure", 2), ("Student", 1)],
    trends.trend_weekday: [(1, 1), (6, 1), (7, 2)],
    trends.trend_airline: [("A1", 1, 0.25), ("NA", 3, 0.75)],
    trends.trend_avg_stay: [("Business", 1, 0.0), ("Pleasure", 2, 4.0), ("Student", 1, 30.0)],
    trends.trend_economy: [("False", 2), ("True", 2)],
    trends.trend_happier: [("False", 2), ("True", 2)],
    trends.trend_purpose_share: PURPOSES,
    analytics.gender_by_purpose: [
        ("Business", "M", 1, 1.0), ("Pleasure", "F", 1, 0.5), ("Pleasure", "M", 1, 0.5), ("Student", "X", 1, 1.0),
    ],
    analytics.weekday_by_purpose: [("Business", 7, 1), ("Pleasure", 6, 1), ("Pleasure", 7, 1), ("Student", 1, 1)],
    analytics.same_day_share_by_mode: [
        ("Air", 1, 0, 0.0), ("Land", 1, 1, 1.0), ("Not Reported", 1, 0, 0.0), ("Sea", 1, 0, 0.0),
    ],
    analytics.happy_economy_quadrant: [
        ("False", "False", 1, 0.25, 0.0), ("False", "True", 1, 0.25, 1.0),
        ("True", "False", 1, 0.25, 30.0), ("True", "True", 1, 0.25, 7.0),
    ],
    analytics.region_arrival_share: [("North", 2, 0.5, 3.5, 1, 2), ("South", 2, 0.5, 15.5, 1, 2)],
    analytics.top_airlines_per_country: [("Alpha", 1, "A1", 1, 1.0)],
    analytics.gender_share_by_airline: [("A1", "F", 1, 1.0)],
}


@pytest.fixture(scope="module")
def docs(spark):
    return ArrivalModel(sources(spark)).documents()


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(docs, report):
    assert sorted(map(tuple, report(docs).collect())) == EXPECTED[report]


def test_dashboard_holds_every_trend(docs):
    rows = {(r["trend"], r["bucket"]): (r["n"], r["share"], r["avg_duration"]) for r in trends.trend_dashboard_all(docs).collect()}
    assert rows == {
        ("gender", "F"): (1, 0.25, None), ("gender", "M"): (2, 0.5, None), ("gender", "X"): (1, 0.25, None),
        ("purpose", "Business"): (1, None, None), ("purpose", "Pleasure"): (2, None, None),
        ("purpose", "Student"): (1, None, None),
        ("weekday", "1"): (1, None, None), ("weekday", "6"): (1, None, None), ("weekday", "7"): (2, None, None),
        ("airline", "A1"): (1, 0.25, None), ("airline", "NA"): (3, 0.75, None),
        ("avg_stay", "Business"): (1, None, 0.0), ("avg_stay", "Pleasure"): (2, None, 4.0),
        ("avg_stay", "Student"): (1, None, 30.0),
        ("economy", "False"): (2, None, None), ("economy", "True"): (2, None, None),
        ("happier", "False"): (2, None, None), ("happier", "True"): (2, None, None),
        **{("purpose_share", name): (n, share, None) for name, n, share in PURPOSES},
    }
