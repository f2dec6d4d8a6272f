"""Differences between two stored copies of a table, found by a tree of checksums.

Each copy is stored with checksums of its key ranges at several levels, every
range holding 256 of the next level. A comparison starts at the widest ranges
and goes on only inside those that differ. Records are read and joined only for
the smallest ranges that differ, so two nearly equal copies cost little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys in a range, from the widest level to the smallest. Files are partitioned by PART_KEYS.
RANGE_KEYS = (1 << 28, 1 << 20, 1 << 12)
PART_KEYS = 1 << 20


def _range(key: str, size: int) -> Column:
    return F.floor(F.col(key) / F.lit(float(size))).cast("long")


def _checksums(columns: list[str]) -> list[Column]:
    """Two independent digests of each row, combined so that the order of rows doesn't matter."""
    # A null leaves a hash as it is, so which values are null is hashed as well.
    nulls = F.concat_ws("", *[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.bit_xor(F.xxhash64(F.lit(seed), *columns, nulls)).alias(f"digest{seed}") for seed in (1, 2)]


def store_copy(table: DataFrame, key: str, path: str) -> None:
    """Store a table and the checksums of its ranges under ``path``, replacing earlier ones.

    ``key`` is a numeric column without nulls and unique in the table.
    """
    spark = table.sparkSession
    parts = table.withColumn("part", _range(key, PART_KEYS))
    parts.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(f"{path}/rows")
    stored = spark.read.schema(table.schema).parquet(f"{path}/rows")
    level = len(RANGE_KEYS) - 1
    sums = stored.groupBy(_range(key, RANGE_KEYS[level]).alias("range")).agg(F.count(F.lit(1)).alias("n"), *_checksums(table.columns))
    while True:
        # Each level is summed up from the one below, so the rows are read once.
        sums.write.mode("overwrite").parquet(f"{path}/checksums/level={level}")
        if level == 0:
            return
        below, level = spark.read.schema(sums.schema).parquet(f"{path}/checksums/level={level}"), level - 1
        up = F.floor(F.col("range") / F.lit(RANGE_KEYS[level] // RANGE_KEYS[level + 1])).cast("long")
        sums = below.groupBy(up.alias("range")).agg(
            F.sum("n").alias("n"), F.bit_xor("digest1").alias("digest1"), F.bit_xor("digest2").alias("digest2")
        )


def differing_ranges(spark: SparkSession, old: str, new: str) -> DataFrame:
    """The smallest key ranges in which two stored copies differ."""
    differing = None
    for level, size in enumerate(RANGE_KEYS):
        sides = [spark.read.parquet(f"{path}/checksums/level={level}") for path in (old, new)]
        if differing is not None:
            up = F.floor(F.col("range") / F.lit(RANGE_KEYS[level - 1] // size)).cast("long")
            above = differing.withColumnRenamed("range", "above")
            sides = [side.join(above, up == F.col("above"), "left_semi") for side in sides]
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("n", "digest1", "digest2")]
        differing = sides[0].alias("a").join(sides[1].alias("b"), "range", "full").where(~(same[0] & same[1] & same[2])).select("range")
    return differing


def compare_copies(spark: SparkSession, old: str, new: str, key: str) -> DataFrame:
    """One row per key that two copies under ``old`` and ``new`` hold differently.

    ``difference`` is added, removed or changed, and ``changed`` names the
    columns whose values differ. Null equals null and NaN equals NaN.
    """
    ranges = differing_ranges(spark, old, new)
    ratio = F.lit(PART_KEYS // RANGE_KEYS[-1])
    parts = ranges.select(F.floor(F.col("range") / ratio).cast("long").alias("part")).distinct()
    sides = []
    for path in (old, new):
        rows = spark.read.parquet(f"{path}/rows")
        # By part first: partition pruning then leaves whole files unread. There is one part for a million keys.
        rows = rows.join(F.broadcast(parts), "part", "left_semi").withColumn("range", _range(key, RANGE_KEYS[-1]))
        sides.append(rows.join(ranges, "range", "left_semi").drop("range", "part").withColumn("there", F.lit(True)))
    others = [c for c in sides[0].columns if c not in (key, "there")]
    changes = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in others]
    both = sides[0].alias("a").join(sides[1].alias("b"), key, "full")
    difference = F.when(F.col("a.there").isNull(), "added").when(F.col("b.there").isNull(), "removed").otherwise("changed")
    return both.select(key, difference.alias("difference"), F.concat_ws(",", *changes).alias("changes")).select(
        key, "difference", F.when(F.col("difference") == "changed", F.col("changes")).otherwise("").alias("changed")
    ).where("difference <> 'changed' OR changed <> ''")
