"""Sharding by sampled splitters: near-equal shards from a range partition.

A sample of keys, drawn with odds in proportion to record size, gives
quantile boundaries that cut the key space into ranges of similar weight.
Ranges that came out too heavy are subdivided. Exact totals per range then
say where each shard begins, and a running sum inside each range places every
record, so shard sizes differ by about one record however the sample fell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.common import Stages

#: Records that one range should hold. More records give more ranges, up to
#: MOST_RANGES, which bounds the table of range totals; ranges grow beyond that.
RANGE_RECORDS = 100_000
MOST_RANGES = 20_000

#: Ranges for each shard at least, however small the table is.
SHARD_RANGES = 4

#: Sampled keys per range on average.
SAMPLES_PER_RANGE = 50

#: A record counts its text's bytes plus this.
RECORD_OVERHEAD = 8


def _range_of(key: Column, splitters: Column) -> Column:
    """How many splitters are at most the key, by binary search; 0 for a null key."""
    steps = F.array(*[F.lit(1 << bit) for bit in range(MOST_RANGES.bit_length(), -1, -1)])
    return F.aggregate(
        steps, F.lit(0),
        lambda low, step: F.when(F.try_element_at(splitters, low + step) <= key, low + step).otherwise(low),
    )


def _splitters(records: DataFrame, ranges: int, total: int) -> list:
    """Quantile boundaries of a size-weighted key sample. The sample's size follows ``ranges`` alone."""
    odds = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    draw = F.pmod(F.xxhash64("record", "text_crc32"), F.lit(1 << 30)) / F.lit(1 << 30)
    keys = F.array_sort(F.collect_list("key"))
    every = F.filter(keys, lambda _, place: place % SAMPLES_PER_RANGE == SAMPLES_PER_RANGE - 1)
    return records.where(draw < odds).agg(F.array_distinct(every)).first()[0]


def shard_by_size(
    docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``shard`` (from 0) and ``slot`` (gapless from 0 in its shard) for every row of ``docs``.

    Records stay in id order across shards, except inside a range that holds
    over twice its records (one id may fill it alone): that one is dealt out by
    record. A null text has no bytes; repeated ids and rows are records of
    their own. An empty table gives an empty result.
    """
    stages = Stages(docs.sparkSession, "shards")
    text = F.col(text_column)
    records = stages.write(
        docs.select(
            F.col(id_column).alias("key"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            F.monotonically_increasing_id().alias("record"),
        ),
        "records",
    )
    count, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(MOST_RANGES, max(SHARD_RANGES * shards, count // RANGE_RECORDS))
    splitters = F.lit(_splitters(records, ranges, total)).cast(f"array<{records.schema['key'].dataType.simpleString()}>")

    ranged = records.withColumn("range", _range_of(F.col("key"), splitters))
    weights = ranged.groupBy("range").agg((1 + F.count("*") / F.lit(2 * RANGE_RECORDS)).cast("int").alias("parts"))
    divided = ranged.join(F.broadcast(weights), "range").withColumn(
        "part", F.pmod(F.xxhash64("record"), F.col("parts")).cast("int")
    )
    # At most MOST_RANGES rows and one more for every 2 * RANGE_RECORDS records of an overfull range.
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = divided.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range", "part").orderBy("key", "record")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = 2 * (F.col("bytes_before") + running) - F.col("size")
    placed = stages.write(
        divided.join(F.broadcast(starts), ["range", "part"]).select(
            "key", "size", "text_crc32",
            F.least(F.floor(middle / F.lit(2 * max(total, 1)) * shards), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
        ),
        "placed",
    )
    stages.drop(records)
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("key").alias(id_column), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
