"""Alerts for travellers who are still here after their admitted-until date.

Versions of a record may come in any order, and copies change nothing. The
clock is the latest filing date seen in any row. Each micro-batch stores four
tables, each in a folder of its own, so that repeating a batch after a stop
writes the same rows again:

- ``records``: the latest version of every record that the batch delivered,
  with every due date that it ever had;
- ``watched``: these travellers, one row for each of their due dates, sorted by it;
- ``alerts``: alerts raised, restated or withdrawn;
- ``clock``: the clock after the batch. A batch counts once this is stored.

Records are kept on disk, not in the memory of a streaming state, and only
those delivered more than once are shuffled with their columns.
When the clock moves on, only the stretch of due dates that it passes is read
from ``watched``. As a traveller is filed under old due dates as well, the last
row under any of them is up to date.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfare import schemas
from wayfare.functions import sas_days_to_date
from wayfare.operators.analytics import admitted_until
from wayfare.operators.records import by_repetition, filing_day, restored, version_fields
from wayfare.streaming.arrivals import StreamPaths, run_stream

_TABLES = {
    "records": ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.RAW_ARRIVALS) + ", dues array<date>",
    "watched": "cicid double, due date, departure date, filed_under date",
    "alerts": "cicid double, due date, departure date, is_open boolean",
    "clock": "clock date",
}


def latest_records(raw: DataFrame, earlier: DataFrame) -> DataFrame:
    """The latest version of every record id in ``raw``, and in ``dues`` every due date that it ever had.

    ``earlier`` holds such rows of earlier batches. Rows without a record id are left out.
    """
    new = raw.where(F.col("cicid").isNotNull()).withColumns({"dues": F.array(admitted_until()), "_new": F.lit(True)})
    once, others = by_repetition(new.unionByName(earlier.select(*raw.columns, "dues", F.lit(False).alias("_new"))))
    combined = (
        others.join(others.where("_new").select("cicid").distinct(), "cicid", "left_semi")
        .withColumn("_due", F.explode_outer("dues")).groupBy(F.col("cicid").alias("_id"))
        .agg(F.max(F.struct(*version_fields(raw))).alias("_v"), F.collect_set("_due").alias("dues"))
    )
    return once.where("_new").drop("_new").unionByName(combined.select(*restored("_v", raw), "dues"))


def _read(spark: SparkSession, out: str, table: str) -> DataFrame:
    return spark.read.schema(f"{_TABLES[table]}, batch bigint").parquet(f"{out}/{table}")


def _last_state(alerts: DataFrame) -> DataFrame:
    """The last thing said about each traveller: ``cicid`` and ``alert``."""
    return alerts.groupBy("cicid").agg(F.max_by(F.struct("is_open", "due", "departure"), "batch").alias("alert"))


def _overdue(today: datetime.date | None) -> Column:
    late = F.col("departure").isNull() | (F.col("departure") > F.col("due"))
    return F.coalesce((F.col("due") < F.lit(today).cast("date")) & late, F.lit(False))


def _last_watched(watched: DataFrame) -> DataFrame:
    """Due date and departure of each traveller in their last row; most have only one."""
    once, others = by_repetition(watched)
    last = others.groupBy("cicid").agg(F.max_by(F.struct("due", "departure"), "batch").alias("now")).select("cicid", "now.*")
    return once.select("cicid", "due", "departure").unionByName(last)


def _update_alerts(raw: DataFrame, batch: int, out: str) -> None:
    spark = raw.sparkSession
    earlier = _read(spark, out, "records").where(F.col("batch") < batch)
    latest_records(raw, earlier).write.mode("overwrite").parquet(f"{out}/records/batch={batch}")
    states = _read(spark, out, "records").where(F.col("batch") == batch).select(
        "cicid", admitted_until().alias("due"), sas_days_to_date("depdate").alias("departure"), F.explode_outer("dues").alias("filed_under")
    )
    states.sortWithinPartitions("filed_under").write.mode("overwrite").parquet(f"{out}/watched/batch={batch}")

    watched = _read(spark, out, "watched").where(F.col("batch") <= batch)
    new = F.col("batch") == batch
    before = _read(spark, out, "clock").where(F.col("batch") < batch).agg(F.max("clock")).first()[0]
    filed = raw.agg(F.max(filing_day())).first()[0]
    today = max((day for day in (before, filed) if day), default=None)

    passed = F.col("filed_under") < F.lit(today).cast("date")
    if before:
        passed &= F.col("filed_under") >= F.lit(before)
    found = _last_watched(watched.where(new | passed)).withColumn("is_open", _overdue(today))
    known = _last_state(_read(spark, out, "alerts").where(F.col("batch") < batch))
    same = F.struct("is_open", "due", "departure").eqNullSafe(F.col("alert"))
    news = found.join(known, "cicid", "left").where(F.when(F.col("is_open"), ~same).otherwise(F.col("alert.is_open")))
    news.select("cicid", "due", "departure", "is_open").write.mode("overwrite").parquet(f"{out}/alerts/batch={batch}")
    spark.createDataFrame([(today,)], _TABLES["clock"]).coalesce(1).write.mode("overwrite").parquet(f"{out}/clock/batch={batch}")


def overstay_stream(raw: DataFrame, paths: StreamPaths, once: bool = True) -> StreamingQuery:
    """Keep the alerts under ``paths.output`` up to date with a stream of raw arrivals."""
    for table, columns in _TABLES.items():  # so that the tables can be read before the first batch
        raw.sparkSession.createDataFrame([], columns).write.mode("ignore").parquet(f"{paths.output}/{table}/batch=-1")
    writer = (
        raw.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda rows, batch: _update_alerts(rows, batch, paths.output))
    )
    return run_stream(writer, once)


def open_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One row per overdue traveller; ``departed`` is null for those who are still here."""
    last, today = _read(spark, out, "clock").agg(F.max("batch"), F.max("clock")).first()
    alerts = _last_state(_read(spark, out, "alerts").where(F.col("batch") <= F.lit(last))).where("alert.is_open")
    left = F.when(F.col("alert.departure") <= F.lit(today).cast("date"), F.col("alert.departure"))
    return alerts.select("cicid", "alert.due", left.alias("departed"))
