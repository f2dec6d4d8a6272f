"""Cleaning, joining and enrichment on hand-built edge rows."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tests.builders import EDGE_ROWS, sources
from wayfare.functions import baseline_flag, sas_days_to_date, truncate_to_int
from wayfare.operators.cleaning import clean_arrivals, reject_arrivals
from wayfare.operators.enrich import MissingBaselineError, build_documents, fetch_baseline
from wayfare.operators.star import Star, build_happiness_dim
from wayfare.plans.model import ArrivalModel


def test_cleaning_keeps_and_rejects_by_rule(spark):
    s = sources(spark)
    fact_ids = sorted((r["id"] for r in clean_arrivals(s.arrivals).collect()), key=lambda v: (v is None, v))
    expected = [r[0] for r, outcome in EDGE_ROWS if outcome in ("kept", "fact_only")]
    assert fact_ids == sorted([None if v is None else int(v) for v in expected], key=lambda v: (v is None, v))
    reasons = {r["cicid"]: r["reason"] for r in reject_arrivals(s.arrivals).collect()}
    for row, outcome in EDGE_ROWS:
        if outcome in ("missing_value", "mode_airline", "negative_stay"):
            assert reasons[row[0]] == outcome


def test_documents_of_edge_rows(spark):
    docs = {r["id"]: r for r in ArrivalModel(sources(spark)).documents().collect()}
    assert set(docs) == {1, 2, 3, None}
    d1, d2, d3, dn = docs[1], docs[2], docs[3], docs[None]
    assert (d1["arrival_date"], d1["duration"], d1["visa"], d1["mode"], d1["airline"]) == (
        "2016-04-01T00:00:00", 7, "Pleasure", "Air", "A1")
    assert (d1["is_more_happy"], d1["is_better_economy"], d1["day"]) == ("True", "True", 6)
    # a tie with the baseline gives 'False'
    assert (d2["duration"], d2["mode"], d2["airline"], d2["is_more_happy"], d2["is_better_economy"], d2["day"]) == (
        0, "Land", "NA", "False", "False", 7)
    assert (d3["mode"], d3["is_more_happy"], d3["is_better_economy"], d3["day"]) == ("Not Reported", "True", "False", 1)
    # a padded code-book name still matches under rtrim and keeps its blanks
    assert (dn["country"], dn["arrival_date"], dn["duration"], dn["is_better_economy"], dn["day"]) == (
        "Gamma  ", "2016-04-30T00:00:00", 1, "True", 7)


def test_single_values(spark):
    df = spark.createDataFrame([(0.0,), (-0.5,), (3653.0,), (20513.0,), (None,), (math.nan,)], "d double")
    dates = [r[0] for r in df.select(sas_days_to_date("d")).collect()]
    assert dates == [datetime.date(1960, 1, 1), datetime.date(1959, 12, 31), datetime.date(1970, 1, 1),
                     datetime.date(2016, 2, 29), None, None]
    ints = spark.createDataFrame([(2.7,), (-0.5,), (math.nan,), (3e9,)], "x double")
    assert [r[0] for r in ints.select(truncate_to_int("x")).collect()] == [2, 0, None, None]
    flags = spark.createDataFrame([(None,), (1.0,), (2.0,)], "s double").select(baseline_flag("s", 1.0))
    assert [r[0] for r in flags.collect()] == ["True", "False", "True"]


def test_match_modes(spark):
    s = sources(spark, codes=[(1, "Alpha"), (2, "beta "), (3, " Gamma"), (4, "United States")])
    counts = {m: build_happiness_dim(s.country_codes, s.happiness_report, m).count()
              for m in ("exact", "rtrim", "normalized")}
    assert counts == {"exact": 2, "rtrim": 2, "normalized": 4}


def test_missing_baseline_fails_clearly(spark):
    s = sources(spark, codes=[(101, "Alpha")])
    star = Star.from_sources(s, clean_arrivals(s.arrivals))
    with pytest.raises(MissingBaselineError):
        fetch_baseline(star.happiness_dim)


def test_baseline_picks_lowest_id(spark):
    s = sources(spark, codes=[(700, "United States"), (596, "United States"), (101, "Alpha")])
    star = Star.from_sources(s, clean_arrivals(s.arrivals))
    assert fetch_baseline(star.happiness_dim).id == 596


def test_null_score_flags_true(spark):
    from tests.builders import SCORES, score_row
    scores = [r for r in SCORES if r[0] != "Alpha"] + [score_row("Alpha", "North", 2, "1.00000", None)]
    docs = ArrivalModel(sources(spark, scores=scores)).documents().where(F.col("id") == 1).collect()
    assert docs[0]["is_better_economy"] == "True" and docs[0]["economy"] is None


def test_documents_need_no_shuffle_for_star_joins(spark):
    s = sources(spark)
    star = Star.from_sources(s, clean_arrivals(s.arrivals))
    docs = build_documents(star.result(with_scores=True), fetch_baseline(star.happiness_dim))
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_cleaning_plan_has_no_shuffle_or_python(spark):
    from tests.conftest import data_dir
    from wayfare.sources.tables import read_table

    fact = clean_arrivals(read_table(spark, data_dir("sf0.001"), "arrivals"))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    for step in ("Exchange", "EvalPython", "PythonUDF", "MapInPandas"):
        assert step not in plan
    assert "PushedFilters: [IsNotNull(arrdate)" in plan or "IsNotNull(arrdate)" in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_plus_clean_rows_equal_raw_rows(spark, folder):
    from tests.conftest import data_dir
    from wayfare.operators.quality import quarantine_count_check
    from wayfare.sources.tables import read_table

    raw = read_table(spark, data_dir(folder), "arrivals")
    assert quarantine_count_check(raw, reject_arrivals(raw))
