"""Storing queries keep their target's state; checks come before any overwrite."""

from __future__ import annotations

import pytest

from tests.builders import  raw_row, sources
from wayfare.operators.quality import CheckFailed, check_unique_keys
from wayfare.plans import queries
from wayfare.sources.delimited import read_delimited, write_delimited

STREAMS = ["stream_clean_arrivals", "stream_publish_documents", "stream_trend_counts", "stream_dedupe_records",
           "stream_daily_counts_watermark"]


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """The same tables with arrivals as one file and as a folder of part files."""
    folders = []
    rows = [raw_row(float(i), 20545.0 + i % 40, 20560.0 + i % 40, 101.0, 30.0, "F", 2.0, 1.0, "A1") for i in range(90)]
    for files in (1, 4):
        folder = tmp_path_factory.mktemp("layout")
        s = sources(spark, rows)
        for name in ("country_codes", "happiness_report", "travel_modes", "visa_purposes"):
            getattr(s, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        if files == 1:
            s.arrivals.coalesce(1).write.parquet(f"{folder}/whole")
            next((folder / "whole").glob("part-*.parquet")).rename(folder / "arrivals.parquet")
        else:
            s.arrivals.repartition(files).write.parquet(f"{folder}/arrivals.parquet")
        folders.append(str(folder))
    return folders


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_a_file_and_a_folder_alike(spark, layouts, name):
    file_rows, folder_rows = (sorted(map(str, getattr(queries, name)(spark, f).collect())) for f in layouts)
    assert file_rows and file_rows == folder_rows


def test_stream_resumes_at_its_target(spark, layouts, tmp_path):
    for _ in range(2):
        assert queries.stream_clean_arrivals(spark, layouts[1], target=f"{tmp_path}/stream").count() == 90


def test_all_repeated_ids_are_stored(spark):
    ids = spark.range(30).union(spark.range(30))
    with pytest.raises(CheckFailed, match="30 found") as failure:
        check_unique_keys({"mode_dim": ids})
    path = str(failure.value).split("listed in ")[1].split(",")[0]
    assert {r["id"] for r in spark.read.parquet(path).collect()} == set(range(30))


def test_text_like_the_null_marker_survives_an_export(spark, tmp_path):
    rows = [("\\N", 1), ("\\\\N", 2), (None, 3), ("", 4), ("a\\b", 5), ("\\", 6), ('"\\N"', 7)]
    df = spark.createDataFrame(rows, "t string, n int")
    write_delimited(df, f"{tmp_path}/out")
    assert sorted(map(tuple, read_delimited(spark, f"{tmp_path}/out", df.schema).collect()), key=lambda r: r[1]) == rows
