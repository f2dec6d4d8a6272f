"""A fact stored so that filters on arrival day or on country read few files.

Days are cut into slabs with about the same number of rows, and each slab into
files by country. A day then lies in one slab, and a country in about one file
of each. Spark skips whole files by the stored ranges.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DAY, COUNTRY, FILE = "arrival_date", "arrival_country", "file_number"


def _shares(counts: DataFrame, order: str, *within: str) -> DataFrame:
    """Which share of the rows comes before each value of ``order``, and the value's own share."""
    group = Window.partitionBy(*within)
    before = F.sum("n").over(group.orderBy(order)) - F.col("n")
    total = F.sum("n").over(group)
    return counts.select(*within, order, (before / total).alias("before"), (F.col("n") / total).alias("own"))


def _with_files(fact: DataFrame, files: int) -> DataFrame:
    slabs = round(math.sqrt(files))
    by_day = _shares(fact.groupBy(DAY).agg(F.count(F.lit(1)).alias("n")), DAY)
    day_slab = by_day.select(DAY, F.floor((F.col("before") + F.col("own") / 2) * slabs).cast("int").alias("slab"))
    # One row a day, and then one for each slab and country: small, whatever the fact holds.
    slabbed = fact.join(F.broadcast(day_slab), fact[DAY].eqNullSafe(day_slab[DAY])).drop(day_slab[DAY])
    countries = _shares(slabbed.groupBy("slab", COUNTRY).agg(F.count(F.lit(1)).alias("n")), COUNTRY, "slab")
    same = slabbed["slab"].eqNullSafe(countries["slab"]) & slabbed[COUNTRY].eqNullSafe(countries[COUNTRY])
    placed = slabbed.join(F.broadcast(countries), same).drop(countries["slab"], countries[COUNTRY])
    # A country with very many rows is spread over several files by a hash of the row.
    spread = F.pmod(F.xxhash64(*fact.columns), F.lit(1 << 20)) / F.lit(float(1 << 20))
    first = F.floor(F.col("slab") * files / slabs)
    here = F.floor((F.col("slab") + 1) * files / slabs) - first
    number = first + F.least(F.floor((F.col("before") + F.col("own") * spread) * here), here - 1)
    return placed.select(*fact.columns, number.cast("int").alias(FILE))


def write_clustered(fact: DataFrame, path: str, files: int = 64) -> None:
    """Store the fact in ``files`` files and their ranges beside it, replacing earlier ones."""
    placed = _with_files(fact, files).repartition(files, FILE)
    placed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(FILE).parquet(f"{path}/rows")
    stored = fact.sparkSession.read.parquet(f"{path}/rows")
    name = F.concat_ws("/", F.slice(F.split(F.input_file_name(), "/"), -2, 2))
    ranges = stored.select("*", name.alias("file")).groupBy("file", FILE).agg(
        F.count(F.lit(1)).alias("rows"), F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"),
        F.min(COUNTRY).alias("low_country"), F.max(COUNTRY).alias("high_country"),
    )
    ranges.coalesce(1).write.mode("overwrite").parquet(f"{path}/files")


def file_ranges(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its name, rows, and the days and countries it spans."""
    return spark.read.parquet(f"{path}/files").drop(FILE)


def read_clustered(spark: SparkSession, path: str, day: datetime.date | None = None, country: int | None = None) -> DataFrame:
    """The stored fact, or only the rows of a day, of a country or of both. Files that can't hold any aren't opened."""
    wanted: Column = F.lit(True)
    files: Column = F.lit(True)
    for value, column, low, high in ((day, DAY, "first_day", "last_day"), (country, COUNTRY, "low_country", "high_country")):
        if value is not None:
            wanted, files = wanted & (F.col(column) == F.lit(value)), files & F.lit(value).between(F.col(low), F.col(high))
    numbers = [row[0] for row in spark.read.parquet(f"{path}/files").where(files).select(FILE).distinct().collect()]
    return spark.read.parquet(f"{path}/rows").where(F.col(FILE).isin(numbers) & wanted).drop(FILE)
