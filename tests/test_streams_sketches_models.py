"""Streaming restarts, sketch accuracy and clustering laws."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import raw_row
from tests.conftest import data_dir
from wayfare import schemas
from wayfare.operators import sketches
from wayfare.operators.cleaning import clean_arrivals
from wayfare.plans.model import ArrivalModel
from wayfare.sources.tables import Sources
from wayfare.streaming import arrivals as streams


def scratch() -> str:
    return tempfile.mkdtemp(prefix="wayfare-stream-")


def _land(spark, df, landing: str, part: int) -> None:
    """Write one batch with Spark, then land its single file in the folder."""
    stage = os.path.join(os.path.dirname(landing), f"stage{part:03d}")
    df.coalesce(1).write.mode("overwrite").parquet(stage)
    (name,) = [f for f in os.listdir(stage) if f.endswith(".parquet")]
    os.makedirs(landing, exist_ok=True)
    os.replace(os.path.join(stage, name), os.path.join(landing, f"batch{part:03d}.parquet"))


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_stream_clean_restarts_without_loss_or_duplicates(spark):
    raw = Sources.from_folder(spark, data_dir("sf0.001")).arrivals
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    root = scratch()
    landing = os.path.join(root, "landing")
    paths = streams.StreamPaths(os.path.join(root, "fact"), os.path.join(root, "ckpt"))
    for i, part in enumerate(parts):
        _land(spark, part, landing, i)
        # a new query each time: a stop and restart between files
        streams.clean_stream(streams.raw_arrival_stream(spark, landing, file_glob="*.parquet"), paths)
    # a restart with nothing new adds nothing
    streams.clean_stream(streams.raw_arrival_stream(spark, landing), paths)
    got = streams.read_stream_output(spark, paths.output, schema=schemas.FACT)
    assert _rows(got) == _rows(clean_arrivals(raw))


def test_stream_dedupe_and_counts_match_batch(spark):
    s = Sources.from_folder(spark, data_dir("odd"))
    root = scratch()
    landing = os.path.join(root, "landing")
    for i, part in enumerate(s.arrivals.randomSplit([1.0, 1.0], seed=5)):
        _land(spark, part, landing, i)
    paths = streams.StreamPaths(os.path.join(root, "distinct"), os.path.join(root, "ckpt"))
    streams.dedupe_stream(streams.raw_arrival_stream(spark, landing, max_files_per_trigger=1), paths)
    got = streams.read_stream_output(spark, paths.output)
    want = s.arrivals.dropDuplicates().select(*streams.DEDUPE_OUTPUT)
    assert got.count() == want.count()
    counts = streams.StreamPaths(os.path.join(root, "counts"), os.path.join(root, "ckpt2"))
    streams.trend_counts_stream(streams.raw_arrival_stream(spark, landing, max_files_per_trigger=1), s, counts)
    table = {(r["trend"], r["bucket"]): r["n"] for r in streams.read_stream_output(spark, counts.output).collect()}
    docs = ArrivalModel(s).documents()
    gender = {("gender", r["gender"]): r["count"] for r in docs.groupBy("gender").count().collect()}
    assert all(table[k] == v for k, v in gender.items())
    assert sum(v for (t, _), v in table.items() if t == "purpose") == docs.count()


def test_approx_quantiles_within_rank_error(spark):
    docs = ArrivalModel.from_folder(spark, data_dir("sf0.001")).documents().cache()
    approx = {r["country"]: r for r in sketches.approx_duration_quantiles(docs).collect()}
    by_country: dict[str, list[int]] = {}
    for r in docs.select("country", "duration").collect():
        by_country.setdefault(r["country"], []).append(r["duration"])
    for country, durations in by_country.items():
        n = len(durations)
        assert approx[country]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = approx[country][col]
            below = sum(d < v for d in durations) / n
            at_or_below = sum(d <= v for d in durations) / n
            assert below - 0.01 <= q <= at_or_below + 0.01


def test_approx_distinct_within_tolerance(spark):
    raw = Sources.from_folder(spark, data_dir("sf0.001")).arrivals
    est = {r["i94res"]: r for r in sketches.approx_distinct_per_country(raw).collect()}
    exact = raw.where(F.col("i94res").isNotNull()).groupBy("i94res").agg(
        F.count_distinct("airline").alias("a"), F.count_distinct("admnum").alias("m"), F.count(F.lit(1)).alias("rows")
    )
    for r in exact.collect():
        e = est[r["i94res"]]
        assert e["rows"] == r["rows"]
        for exact_n, got in ((r["a"], e["airlines_est"]), (r["m"], e["admissions_est"])):
            assert abs(got - exact_n) <= (2 if exact_n < 40 else 0.05 * exact_n)


def test_heavy_hitters_are_exact_and_complete(spark):
    raw = Sources.from_folder(spark, data_dir("odd")).arrivals
    got = {(r["dimension"], r["value"]): r["n_est"] for r in sketches.heavy_hitters(raw, {"port": "i94port", "airline": "airline"}).collect()}
    n = raw.count()
    for dim, col in (("port", "i94port"), ("airline", "airline")):
        for r in raw.where(F.col(col).isNotNull()).groupBy(col).count().collect():
            if r["count"] >= 0.01 * n:
                assert got[(dim, r[col])] == r["count"]
            elif r["count"] < 0.005 * n:
                assert (dim, r[col]) not in got


def test_sampled_shares_within_stated_bound(spark):
    docs = ArrivalModel.from_folder(spark, data_dir("sf0.01")).documents().cache()
    n = docs.count()
    true = {("purpose", r["visa"]): r["count"] / n for r in docs.groupBy("visa").count().collect()}
    est = {(r["trend"], r["bucket"]): r["share_est"] for r in sketches.sampled_trend_shares(docs, 0.05).collect()}
    for key, p in true.items():
        assert abs(est.get(key, 0.0) - p) <= sketches.share_error_bound(p, 0.05, n)


def test_daily_counts_drop_records_later_than_the_watermark(spark):
    d0 = 20545.0  # 2016-04-01
    first = [raw_row(float(i), d0 + i, d0 + i + 3, 101.0, 30.0, "F", 2.0, 1.0, "A1") for i in range(21)]
    # day d0 + 2 again, but only after events up to d0 + 20 were seen: too late
    late = [raw_row(100.0, d0 + 2, d0 + 5, 101.0, 30.0, "F", 2.0, 1.0, "A1")]
    later = [raw_row(101.0, d0 + 40, d0 + 41, 101.0, 30.0, "F", 2.0, 1.0, "A1")]
    root = scratch()
    landing = os.path.join(root, "landing")
    _land(spark, spark.createDataFrame(first, schemas.RAW_ARRIVALS), landing, 0)
    _land(spark, spark.createDataFrame(later, schemas.RAW_ARRIVALS), landing, 1)
    _land(spark, spark.createDataFrame(late, schemas.RAW_ARRIVALS), landing, 2)
    paths = streams.StreamPaths(os.path.join(root, "daily"), os.path.join(root, "ckpt"))
    streams.daily_counts_stream(streams.raw_arrival_stream(spark, landing, max_files_per_trigger=1), paths, "7 days")
    days = {r["day"]: r["n"] for r in streams.read_stream_output(spark, paths.output).collect()}
    import datetime
    start = datetime.date(2016, 4, 1)
    assert days[start + datetime.timedelta(days=2)] == 1
    assert all(days[start + datetime.timedelta(days=i)] == 1 for i in range(21) if start + datetime.timedelta(days=i) in days)
    assert start + datetime.timedelta(days=40) not in days  # still open


def test_stream_trend_counts_survive_a_restart(spark):
    s = Sources.from_folder(spark, data_dir("sf0.001"))
    root = scratch()
    landing = os.path.join(root, "landing")
    paths = streams.StreamPaths(os.path.join(root, "counts"), os.path.join(root, "ckpt"))
    for i, part in enumerate(s.arrivals.randomSplit([1.0, 1.0], seed=9)):
        _land(spark, part, landing, i)
        # a new query per landed file: the totals must continue from the state
        streams.trend_counts_stream(streams.raw_arrival_stream(spark, landing), s, paths)
    table = {(r["trend"], r["bucket"]): r["n"] for r in streams.read_stream_output(spark, paths.output).collect()}
    docs = ArrivalModel(s).documents()
    want = {("weekday", str(r["day"])): r["count"] for r in docs.groupBy("day").count().collect()}
    want.update({("airline", r["airline"]): r["count"] for r in docs.groupBy("airline").count().collect()})
    assert all(table[k] == v for k, v in want.items())
    assert sum(v for (t, _), v in table.items() if t == "gender") == docs.count()


def test_daily_counts_match_batch_in_any_time_zone(spark):
    from wayfare.plans import queries as q

    folder = data_dir("sf0.001")
    fact = clean_arrivals(Sources.from_folder(spark, folder).arrivals)
    exact = {r["arrival_date"]: r["count"] for r in fact.groupBy("arrival_date").count().collect()}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        days = {r["day"]: r["n"] for r in q.stream_daily_counts_watermark(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days and all(exact[d] == n for d, n in days.items())


def test_stream_publish_restarts_without_loss_or_duplicates(spark):
    s = Sources.from_folder(spark, data_dir("sf0.001"))
    root = scratch()
    landing = os.path.join(root, "landing")
    paths = streams.StreamPaths(os.path.join(root, "documents"), os.path.join(root, "ckpt"))
    for i, part in enumerate(s.arrivals.randomSplit([1.0, 1.0], seed=13)):
        _land(spark, part, landing, i)
        streams.publish_stream(streams.raw_arrival_stream(spark, landing), s, paths)
    streams.publish_stream(streams.raw_arrival_stream(spark, landing), s, paths)
    got = streams.read_stream_output(spark, paths.output, "json", schemas.DOCUMENT)
    assert _rows(got) == _rows(ArrivalModel(s).documents())


def test_small_tables_are_replaced_without_gathering_the_work_in_one_task(spark, tmp_path):
    out = str(tmp_path / "counts")
    for rows in (5, 80):
        batch = spark.range(0, rows, numPartitions=5).withColumn("task", F.spark_partition_id())
        streams.replace_small_table(batch, out)
    assert [name.endswith(".parquet") for name in os.listdir(out) if name.startswith("part-")] == [True]
    stored = spark.read.parquet(out)
    assert stored.count() == 80
    assert stored.select("task").distinct().count() == 5
