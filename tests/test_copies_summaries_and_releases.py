"""Copies, lookups by day, summaries, weights, traffic levels, private releases and linked travellers, against plain Python.

All records, counts and names are made up for the tests, except where a table set is named.
"""

from __future__ import annotations

import datetime
import itertools
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, raw_row
from tests.conftest import data_dir
from wayfare import schemas
from wayfare.operators import copies, levels, linkage, privacy, summaries, weighting
from wayfare.operators.records import records_as_of, version_history
from wayfare.plans import queries as q


def compared(spark, old, new):
    return {r["id"]: (r["difference"], r["changed"]) for r in copies.compare_copies(spark, old, new, "id").collect()}


def test_copies_differ_exactly_where_they_were_changed(spark, tmp_path):
    rng = random.Random(2)
    schema = "id double, a double, b string, c string"
    old = {float(i): (rng.choice([None, NAN, 1.0]), rng.choice([None, "x"]), rng.choice([None, "x"])) for i in rng.sample(range(3_000_000), 400)}
    new, expected = dict(old), {}
    for i, key in enumerate(rng.sample(sorted(k for k in old if k < 1_000_000), 60)):
        if i % 3 == 0:
            del new[key]
            expected[key] = ("removed", "")
        else:
            a, b, c = old[key]
            new[key] = (a, c, b) if i % 3 == 1 else (5.0, b, c)
            changed = "b,c" if b != c else ""
            if i % 3 == 2 or changed:
                expected[key] = ("changed", "a" if i % 3 == 2 else changed)
    new[7.5] = (None, None, None)
    expected[7.5] = ("added", "")
    for name, rows in (("old", old), ("new", new)):
        copies.store_copy(spark.createDataFrame([(k, *v) for k, v in rows.items()], schema), "id", f"{tmp_path}/{name}")
    # Everything from 2 ** 20 on is equal, so no record there is read.
    for file in Path(tmp_path).glob("*/rows/part=[12]/*.parquet"):
        file.write_text("spoilt")
    assert compared(spark, f"{tmp_path}/old", f"{tmp_path}/new") == expected
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert compared(spark, f"{tmp_path}/new", f"{tmp_path}/old") == {k: (turned[d], c) for k, (d, c) in expected.items()}
    assert compared(spark, f"{tmp_path}/old", f"{tmp_path}/old") == {}


def test_records_are_found_as_of_any_day(spark):
    rng = random.Random(4)
    rows = [
        raw_row(rng.choice([1.0, 1.0, 2.0, 3.0]), 20545.0, float(rng.randrange(20550, 20999)), 101.0, 30.0, "F", 2.0, 1.0, "A1",
                dtadfile=rng.choice([None, "20160231", f"2016{rng.randrange(1, 13):02}10"]))
        for _ in range(80)
    ]
    history = version_history(spark.createDataFrame(rows, schemas.RAW_ARRIVALS))
    asked = [(float(i), datetime.date(2016, month, day)) for i in range(1, 5) for month in range(1, 13) for day in (9, 10)]
    found = records_as_of(history, spark.createDataFrame(asked * 2, "cicid double, as_of date")).collect()
    versions = history.collect()
    assert sorted((r["cicid"], r["as_of"]) for r in found) == asked
    for r in found:
        known = [v for v in versions if v["cicid"] == r["cicid"] and v["valid_from"] and v["valid_from"] <= r["as_of"]]
        best = max(known, key=lambda v: v["version"], default=None)
        assert tuple(r)[2:] == ((best["version"], best["dtadfile"], best["depdate"], best["gender"]) if best else (None,) * 4)


def test_spans_are_answered_within_the_stated_error(spark):
    rng = random.Random(5)
    rows = [(2015 + month // 12, month % 12 + 1, rng.randrange(1, 3), rng.randrange(6000), int(rng.expovariate(0.05))) for month in range(9, 15) for _ in range(3000)]
    fact = spark.createDataFrame(rows, "period_year int, period_month int, visa_type int, id int, duration int")
    found = summaries.answer_spans(summaries.summarize_by_period(fact)).collect()
    assert len(found) == 21 * 2
    for r in found:
        inside = [row for row in rows if (r["from_year"], r["from_month"]) <= row[:2] <= (r["to_year"], r["to_month"]) and row[2] == r["visa_type"]]
        stays, ids = [row[4] for row in inside], len({row[3] for row in inside})
        assert r["n"] == len(inside) and abs(r["records"] - ids) <= 0.05 * ids
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert sum(stay <= value for stay in stays) >= (share - 0.01) * len(stays)
            assert sum(stay >= value for stay in stays) >= (0.99 - share) * len(stays)


def test_weighted_trends_match_the_raw_totals(spark, tmp_path):
    folder = data_dir("sf0.01")
    found = {r["bucket"]: r["n"] for r in q.reweight_trends(spark, folder, f"{tmp_path}/w").where("trend = 'purpose'").collect()}
    raw = spark.read.parquet(f"{folder}/arrivals.parquet").where("arrdate IS NOT NULL AND NOT isnan(arrdate) AND i94mode IN (1, 2, 3, 9)")
    names = {1.0: "Business", 2.0: "Pleasure", 3.0: "Student"}
    totals = {names[r["i94visa"]]: r["count"] for r in raw.groupBy("i94visa").count().collect() if r["i94visa"] in names}
    assert found == {name: pytest.approx(n, rel=1e-5) for name, n in totals.items()}


def test_weights_that_cannot_exist_fail():
    cells = [(1, "a", "x", 5), (2, "b", "x", 5)]
    assert weighting.rake(cells, [(1, "a", "x", 10), (2, "b", "x", 15), (3, "a", "x", 99)]) == [(1, "a", "x", 2.0), (2, "b", "x", 3.0)]
    with pytest.raises(weighting.WeightsNotFound):
        weighting.rake(cells, [(1, "b", "x", 10), (1, "a", "x", 5), (2, "b", "x", 1)], rounds=50)


def cheapest_cut(counts):
    n, best = len(counts), None
    for cuts in (c for k in range(n // 4) for c in itertools.combinations(range(4, n - 3), k)):
        edges = [0, *cuts, n]
        if all(b - a >= 4 for a, b in itertools.pairwise(edges)):
            sums = [(sum(counts[a:b]), b - a) for a, b in itertools.pairwise(edges)]
            cost = sum(-s * math.log(s / w) for s, w in sums if s) + 2 * math.log(n) * len(cuts)
            best = min(best or (cost, edges), (cost, edges))
    return best


@pytest.mark.parametrize("seed", range(25))
def test_levels_equal_trying_every_cut(seed):
    rng = random.Random(seed)
    counts = [rng.randrange(*rng.choice([(0, 2), (3, 9), (20, 40)])) if rng.random() < 0.3 else seed % 7 * (i // 6) for i in range(rng.randrange(8, 17))]
    found = levels.cut_into_levels(counts)
    cost = sum(-s * math.log(s / w) for start, w in found if (s := sum(counts[start : start + w]))) + 2 * math.log(len(counts)) * (len(found) - 1)
    assert cost == pytest.approx(cheapest_cut(counts)[0], abs=1e-5) and sum(w for _, w in found) == len(counts)


def test_a_shift_in_traffic_is_found_at_its_port(spark):
    rows = [("AAA", float(day)) for day in range(20454, 20654) for _ in range(9 if day >= 20454 + 70 else 3)] + [("BBB", NAN), ("BBB", 20500.0)]
    found = levels.port_levels(spark.createDataFrame(rows, "i94port string, arrdate double")).orderBy("i94port", "first_day").collect()
    start = datetime.date(2016, 1, 1)
    assert [tuple(r) for r in found] == [
        ("AAA", start, 10, 210), ("AAA", start + datetime.timedelta(70), 18, 1134), ("BBB", start, 28, 1),
    ]


def test_private_counts_have_the_stated_noise_and_are_released_once(spark, tmp_path):
    draws = [privacy.laplace(3.0, source) for source in [random.Random(1)] for _ in range(40_000)]
    assert abs(sum(draws) / len(draws)) < 0.1 and sum(map(abs, draws)) / len(draws) == pytest.approx(3.0, rel=0.03)
    folder = data_dir("sf0.001")
    first = sorted(q.release_private_trends(spark, folder, target=f"{tmp_path}/p").collect())
    assert first == sorted(q.release_private_trends(spark, folder, target=f"{tmp_path}/p").collect()) and len(first) == 14
    exact = {tuple(r)[:2]: r["n"] for r in q.release_private_trends(spark, folder, epsilon=1e9, target=f"{tmp_path}/p").collect()}
    fact = [r for r in q.upsert_latest_records(spark, folder).collect()]
    assert sum(n for (trend, _), n in exact.items() if trend == "weekday") <= len(fact)
    assert all(abs(n - exact[trend, bucket]) <= 75 for trend, bucket, n in first)


def test_travellers_are_found_without_their_documents(spark, tmp_path):
    folder = data_dir("sf0.01")
    lists = spark.read.parquet(f"{folder}/passenger_lists.parquet")
    found = q.link_repeat_travellers(spark, folder, f"{tmp_path}/t")
    measured = linkage.measure_links(found, lists)
    assert measured["recall"] >= 0.93 and measured["precision"] >= 0.97 and found.count() == lists.count()
    assert found.where("traveller > passenger_id").isEmpty()
    assert linkage.link_travellers(lists.limit(0)).travellers.isEmpty()


def test_groups_follow_long_chains(spark):
    rng = random.Random(8)
    order = rng.sample(range(40), 40)
    links = [*itertools.pairwise(order[:25]), *itertools.pairwise(order[25:35])]
    entries = spark.createDataFrame([(i,) for i in range(40)], "entry long")
    found = dict(map(tuple, linkage.lowest_in_group(entries, spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: min(part) for part in (order[:25], order[25:35], *[[i] for i in order[35:]]) for i in part}


def test_an_export_leaves_the_users_views_alone(spark):
    spark.createDataFrame([(1,)], "mine int").createOrReplaceTempView("result")
    folder = data_dir("sf0.001")
    rows = q.export_query_delimited(spark, folder, "SELECT r.id, v.mine FROM {result} r CROSS JOIN result v")
    assert rows.columns == ["id", "mine"] and rows.count() == q.export_query_delimited(spark, folder).count()
    assert spark.table("result").columns == ["mine"]
    spark.catalog.dropTempView("result")


def test_the_null_profile_reads_its_table_once(spark, capsys):
    q.raw_null_profile(spark, data_dir("sf0.001")).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_random_pairs_are_formed_without_shuffling_pairs(spark, capsys):
    n = 60_000
    pairs = linkage.random_pairs(spark.range(n).withColumnRenamed("id", "entry"), n)
    entries = pairs.select(F.col("a.entry").alias("one"), F.col("b.entry").alias("other"))
    found = entries.count()
    assert entries.where("one < other").distinct().count() == found
    assert 0.9 < found / (n * linkage.STRANGERS) < 1.1
    capsys.readouterr()
    pairs.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("hashpartitioning(key" in line for line in shuffles)
