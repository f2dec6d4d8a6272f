"""Round trips of sinks, reruns, period overwrites and failing checks."""

from __future__ import annotations

import datetime
import os
import tempfile
from glob import glob

import pytest

from tests.builders import sources
from wayfare import schemas
from wayfare.operators.quality import CheckFailed, check_has_rows, check_unique_keys
from wayfare.operators.records import distinct_with_counts, latest_versions, upsert_latest
from wayfare.sources.delimited import load_delimited, read_delimited, write_delimited


def scratch() -> str:
    return tempfile.mkdtemp(prefix="wayfare-io-")


# Labelled rows made up for the tests, with delimiters, quotes, line breaks,
# padding, empty text and a null carrier in their text values.
TRICKY = [
    (1, datetime.date(2016, 4, 1), datetime.date(2016, 4, 2), 5, 30, "F", "Pleasure", "Air", "A1 ", 1, "Comma, Land", "R"),
    (2, datetime.date(2016, 4, 1), datetime.date(2016, 4, 1), 5, 30, "M", "Business", "Sea", None, 0, 'Quote "Q"', "  lead"),
    (3, datetime.date(2016, 4, 1), datetime.date(2016, 4, 3), 5, 30, "X", "Student", "Land", "", 2, "Line\nbreak", "pipe|x"),
]


@pytest.mark.parametrize("sep", [",", "|"])
def test_delimited_round_trip_keeps_every_value(spark, sep):
    df = spark.createDataFrame(TRICKY, schemas.RESULT)
    out = os.path.join(scratch(), "export")
    write_delimited(df.repartition(3), out, sep=sep)
    back = read_delimited(spark, out, schemas.RESULT, sep=sep)
    assert sorted(back.collect()) == sorted(df.collect())
    # rerun replaces the folder's contents
    write_delimited(df, out, sep=sep)
    assert read_delimited(spark, out, schemas.RESULT, sep=sep).count() == 3


def test_empty_table_and_duplicate_keys_fail(spark):
    empty = spark.createDataFrame([], schemas.TRAVEL_MODES)
    with pytest.raises(CheckFailed):
        check_has_rows({"mode_dim": empty})
    dup = spark.createDataFrame([(1, "Air"), (1, "Sea")], schemas.TRAVEL_MODES)
    with pytest.raises(CheckFailed):
        check_unique_keys({"mode_dim": dup})


def test_upsert_is_idempotent_and_order_free(spark):
    from tests.builders import raw_row
    rows = [
        raw_row(1.0, 20545.0, 20550.0, 101.0, 30.0, "F", 2.0, 1.0, "A1", dtadfile="20160401"),
        raw_row(1.0, 20545.0, 20560.0, 101.0, 30.0, "F", 2.0, 1.0, "A1", dtadfile="20160402"),
        raw_row(2.0, 20545.0, None, 101.0, 30.0, "F", 2.0, 1.0, "A1", dtadfile="20160401"),
        raw_row(2.0, 20545.0, 20549.0, 101.0, 30.0, "F", 2.0, 1.0, "A1", dtadfile="20160401"),
        raw_row(3.0, 20545.0, 20549.0, 101.0, 30.0, "F", 2.0, 1.0, "A1", dtadfile=None),
    ]
    df = spark.createDataFrame(rows, schemas.RAW_ARRIVALS)
    whole = sorted(tuple(r) for r in latest_versions(df).collect())
    assert [r[schemas.RAW_ARRIVALS.names.index("depdate")] for r in whole] == [20560.0, 20549.0, 20549.0]
    table = os.path.join(scratch(), "current")
    upsert_latest(spark, table, df.limit(2))
    upsert_latest(spark, table, spark.createDataFrame(rows[2:], schemas.RAW_ARRIVALS))
    again = upsert_latest(spark, table, df)
    assert sorted(tuple(r) for r in again.collect()) == whole


def test_distinct_rows_treat_nan_and_null_as_equal(spark):
    from tests.builders import raw_row
    r = raw_row(1.0, float("nan"), None, 101.0, 30.0, "F", 2.0, 1.0, None)
    df = spark.createDataFrame([r, r, r], schemas.RAW_ARRIVALS)
    out = distinct_with_counts(df).collect()
    assert len(out) == 1 and out[0]["occurrences"] == 3


def test_upsert_rewrites_only_touched_blocks(spark):
    from tests.builders import raw_row
    table = os.path.join(scratch(), "current")
    first = [raw_row(float(i), 20545.0, 20550.0, 101.0, 30.0, "F", 2.0, 1.0, "A1") for i in (1, 2, 1_500_000)]
    upsert_latest(spark, table, spark.createDataFrame(first, schemas.RAW_ARRIVALS))
    newer = [raw_row(2.0, 20545.0, 20560.0, 101.0, 30.0, "F", 2.0, 1.0, "A1", dtadfile="20160405")]
    stored = upsert_latest(spark, table, spark.createDataFrame(newer, schemas.RAW_ARRIVALS))
    blocks = [sorted(glob(os.path.join(table, "records", f"delivery={n}", "cicid_block=*"))) for n in (1, 2)]
    assert [[os.path.basename(b) for b in found] for found in blocks] == [["cicid_block=0", "cicid_block=1"], ["cicid_block=0"]]
    deps = {r["cicid"]: r["depdate"] for r in stored.collect()}
    assert deps == {1.0: 20550.0, 2.0: 20560.0, 1_500_000.0: 20550.0}


def test_lookup_file_load_with_several_header_lines(spark):
    folder = scratch()
    for name, body in (("a.csv", "title\nid,visa\n1,Business\n2,\n"), ("b.csv", "title\nid,visa\n3,Student\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    df = load_delimited(spark, folder, schemas.VISA_PURPOSES, header_lines=2)
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Business"), (2, None), (3, "Student")]
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as f:
        f.write("title\nid,visa\nx,Bad\n")
    with pytest.raises(Exception):
        load_delimited(spark, folder, schemas.VISA_PURPOSES, header_lines=2).collect()
