"""Exact de-duplication by distributed radix partitioning, most significant bytes first.

Texts are split into groups by their first bytes. Groups of one are done;
the others are split by their next bytes, eight times as many each round,
until every group is a single text or has no bytes left. Texts that share a
last group are equal byte for byte, so no digest decides anything. Every
round counts groups before it moves texts, and only texts that still share
all bytes so far go on. The texts of a large group are dealt out to many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import Stages, text_or_empty

FIRST_BYTES = 64
GROWTH = 8

#: The longest value that Spark holds.
MOST_BYTES = (1 << 31) - 1

#: Texts of one group that a task should get.
TASK_TEXTS = 1000

#: Groups that are dealt out to several tasks, largest first. Any other holds at most this fraction of all texts.
DEALT_GROUPS = 1000


def without_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Every row with the columns of its group, or nulls; ``rows`` has ``record`` and ``groups`` the group's size ``n``.

    Each task that gets texts of a large group gets a copy of the group's row.
    """
    place = F.xxhash64(*keys).alias("place")  # only chooses tasks, so two groups may share one
    large = groups.where(F.col("n") > TASK_TEXTS).orderBy(F.desc("n")).limit(DEALT_GROUPS)
    parts = F.broadcast(large.groupBy(place).agg(F.ceil(F.max("n") / TASK_TEXTS).cast("int").alias("parts")))
    all_parts = F.coalesce("parts", F.lit(1))
    dealt = rows.select("*", place).join(parts, "place", "left").withColumn("part", F.pmod("record", all_parts).cast("int"))
    copied = groups.select("*", place).join(parts, "place", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), all_parts - 1))
    )
    # Groups grow with the texts, so they are never broadcast, however few they are now.
    return dealt.drop("place", "parts").join(copied.drop("place", "parts").hint("merge"), [*keys, "part"], "left")


def group_equal_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_rows: bool = False
) -> DataFrame:
    """Equal texts and the one that stays, one row per row of ``docs``.

    Texts are equal when they are the same without white space; a null text is
    empty. The longest original text stays, then the smallest id; of fully
    repeated rows exactly one has ``kept`` true. ``with_rows`` adds the whole
    input row as the column ``row``.
    """
    stages = Stages(docs.sparkSession, "equal-texts")
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]) if with_rows else F.lit(None).cast("int")
    rows = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"), row.alias("row"),
        F.monotonically_increasing_id().alias("record"),
    )
    bare = without_whitespace(F.col("text")).cast("binary")
    first = F.substring(bare, 1, FIRST_BYTES)
    shared = stages.write(rows.groupBy(first.alias("group")).agg(F.count("*").alias("n")).where("n > 1"), "first-groups")
    more = F.col("n").isNotNull()
    state = stages.write(
        _join_groups(rows.withColumn("group", first), shared, ["group"]).select(
            "id", "row", F.length("text").alias("n_chars"), F.sha2(bare, 256).alias("text_sha256"),
            F.when(more, F.col("group")).alias("group"),
            F.when(more, F.substring(bare, FIRST_BYTES + 1, MOST_BYTES)).alias("rest"), "record",
        ),
        "first-bytes",
    )
    done = [state.where("group is null").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256", "row",
    )]
    active, width = state.where("group is not null"), FIRST_BYTES * GROWTH
    while not active.isEmpty():
        split = active.select("id", "row", "n_chars", "text_sha256", "record", "group", "rest").withColumns({
            "digit": F.substring("rest", 1, width), "ended": F.octet_length("rest") <= width,
        })
        best = F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id"), F.col("record")))
        keys = ["group", "digit", "ended"]
        groups = stages.write(
            split.groupBy(*keys).agg(F.count("*").alias("n"), F.min("record").alias("next_group"), best.alias("best"))
            .where("n > 1"),
            f"groups-by-{width}-bytes",
        )
        finished = F.col("n").isNull() | F.col("ended")
        state = stages.write(
            _join_groups(split, groups, keys).select(
                "id", "row", "n_chars", "text_sha256", "record", F.coalesce("n", F.lit(1)).cast("long").alias("n"),
                F.coalesce("best.id", F.when(F.col("n").isNull(), F.col("id"))).alias("keep_id"),
                F.coalesce("best.record", "record").alias("keep_record"),
                F.when(~finished, F.col("next_group")).alias("group"),
                F.when(~finished, F.substring("rest", width + 1, MOST_BYTES)).alias("rest"),
            ),
            f"next-{width}-bytes",
        )
        done.append(state.where("group is null").select(
            "id", "keep_id", F.col("n").alias("group_size"),
            (F.col("record") == F.col("keep_record")).alias("kept"), "text_sha256", "row",
        ))
        active, width = state.where("group is not null"), width * GROWTH
    found = reduce(DataFrame.unionByName, done).withColumnRenamed("id", id_column)
    return found if with_rows else found.drop("row")


def drop_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return group_equal_texts(docs, id_column, text_column, with_rows=True).where("kept").select("row.*")
