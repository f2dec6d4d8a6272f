"""Record-level maintenance of raw arrivals: removing re-delivered copies,
keeping the latest version of each record id, and listing all its versions.

Most ids are delivered once. Such rows are told apart first and stay where they
are; only the others are shuffled.

Copies and older versions are removed by aggregations: a record id or a
repeated row that holds a large share of the data is combined inside each task
before the shuffle, so no task ever receives all copies of a hot key. Only the
history needs a window, over the distinct versions of an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions import as_number
from wayfare.sources import deliveries


def _rows() -> Column:
    """Count of rows, nulls included."""
    return F.count(F.lit(1))


# Raw columns that reports on the current version of each record id return.
CURRENT_COLUMNS = [
    "cicid",
    "i94yr",
    "i94mon",
    "i94res",
    "arrdate",
    "depdate",
    "i94bir",
    "gender",
    "i94visa",
    "i94mode",
    "airline",
    "dtadfile",
]
# Bits of the map that marks repeated record ids: a million words of 64 at most.
REPEAT_BITS = 1 << 26
# Columns that the version history adds.
VERSION_COLUMNS = ["version", "valid_from", "valid_to", "is_current", "changed"]


def split_by_ids(records: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose record id is not among ``ids``, and the others, with those without an id.

    A broadcast bitmap marks the ids. Another id may share its bit with one of
    them, and is then among the others. No row is shuffled.
    """
    place = F.pmod(F.xxhash64("cicid"), F.lit(REPEAT_BITS))
    word, bit = F.floor(place / 64).cast("int"), (place % 64).cast("int")
    words = ids.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits")
    )
    marked = records.join(F.broadcast(words), word == F.col("_word"), "left")
    apart = F.col("cicid").isNotNull() & (F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 0)
    return marked.where(apart).select(*records.columns), marked.where(~apart).select(*records.columns)


def by_repetition(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose record id occurs once, and the others, with those without an id.

    Only the ids are shuffled to tell. A few ids that occur once may be among the others.
    """
    repeated = records.where(F.col("cicid").isNotNull()).groupBy("cicid").agg(_rows().alias("_n")).where("_n > 1")
    return split_by_ids(records, repeated)


def _one_zero(rows: DataFrame) -> DataFrame:
    """The rows with -0.0 as 0.0, as grouping by a column gives it."""
    return rows.select(*[(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in rows.dtypes])


def distinct_with_counts(raw: DataFrame, count_name: str = "occurrences") -> DataFrame:
    """One row per distinct raw row (null equals null, NaN equals NaN) with
    the number of times it was delivered."""
    once, others = by_repetition(raw)
    counted = others.groupBy(*raw.columns).agg(_rows().alias(count_name))
    return _one_zero(once).withColumn(count_name, F.lit(1).cast("bigint")).unionByName(counted)


def repeat_rows(counted: DataFrame, count_name: str, number_name: str | None = None, step: int = 100_000) -> DataFrame:
    """Turn each row into as many rows as its count says, numbered from 1 if asked.

    Counts are cut into steps first, so that no array is longer than ``step``.
    """
    n, first = F.col(count_name), F.col("_first")
    return (
        counted.withColumn("_first", F.explode(F.sequence(F.lit(1).cast("bigint"), n, F.lit(step).cast("bigint"))))
        .withColumn("_number", F.explode(F.sequence(first, F.least(first + step - 1, n))))
        .withColumns({number_name: F.col("_number")} if number_name else {})
        .drop(count_name, "_first", "_number")
    )


def repeated_record_report(distinct_rows: DataFrame, count_name: str = "occurrences") -> DataFrame:
    """Per record id seen in more than one row: rows, distinct rows and copies.

    Takes the output of ``distinct_with_counts``. A null id forms one group.
    """
    return (
        distinct_rows.groupBy("cicid")
        .agg(F.sum(count_name).cast("bigint").alias("rows"), _rows().alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select("cicid", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("copies"))
    )


def version_fields(records: DataFrame) -> list[Column]:
    """Ordering of the versions of one record, ascending: filing date, then
    departure, then arrival, then every remaining column in table order, so
    that the pick never depends on input order. Null ranks lowest, then NaN.

    Each number gives two fields, its value and whether it is NaN, from which
    the value can be restored.
    """
    lead = ["dtadfile", "depdate", "arrdate"]
    types = dict(records.dtypes)
    fields = []
    for c in lead + [c for c in records.columns if c not in lead]:
        if types[c] == "double":
            fields += [as_number(c).alias(c), F.isnan(c).alias(f"{c}_nan")]
        else:
            fields.append(F.col(c))
    return fields


def restored(version: str, records: DataFrame) -> list[Column]:
    """The columns of ``records`` from a struct of version fields."""
    return [
        (F.when(F.col(f"{version}.{name}_nan"), F.lit(float("nan"))).otherwise(F.col(f"{version}.{name}"))
         if kind == "double" else F.col(f"{version}.{name}")).alias(name)
        for name, kind in records.dtypes
    ]


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per non-null record id: its latest version, columns unchanged.

    The pick is a ``max`` over the version fields, an associative aggregate, so
    merging rows in any order or in several batches gives the same table, and
    merging a batch again changes nothing.
    """
    once, others = by_repetition(records.where(F.col("cicid").isNotNull()))
    return once.unionByName(
        others.groupBy(F.col("cicid").alias("_id"))
        .agg(F.max(F.struct(*version_fields(records))).alias("_v"))
        .select(*restored("_v", records))
    )


def changed_versions(records: DataFrame, number: int) -> DataFrame:
    """What delivery ``number`` changed: records as they were (``change`` -1) and as they are now (1).

    ``records`` holds all deliveries up to this one, numbered in the column
    ``delivery``. Only record ids that it delivers are looked at, and ids whose
    latest version stays the same give no rows.
    """
    raw = records.drop(deliveries.NUMBER)
    once, others = by_repetition(records)
    new = once.where(F.col(deliveries.NUMBER) == number).select(*raw.columns, F.lit(1).alias("change"))
    delivered = others.where(F.col(deliveries.NUMBER) == number).select("cicid").distinct()
    version = F.struct(*version_fields(raw))
    both = others.join(delivered, "cicid", "left_semi").groupBy(F.col("cicid").alias("_id")).agg(
        F.max(F.when(F.col(deliveries.NUMBER) < number, version)).alias("_before"), F.max(version).alias("_after")
    )
    states = F.array(
        F.struct(F.lit(-1).alias("change"), F.col("_before").alias("_v")), F.struct(F.lit(1).alias("change"), F.col("_after").alias("_v"))
    )
    return new.unionByName(
        both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select(F.explode(states).alias("_state"))
        .select("_state.*").where(F.col("_v").isNotNull()).select(*restored("_v", raw), "change")
    )


def current_rows(table: DataFrame, current: DataFrame) -> DataFrame:
    """The rows of a table that still hold, if every delivery adds rows for the records that it changed.

    ``current`` has one row per delivery and record id that it changed, also
    where the table got none. Only rows of the last such delivery hold.
    """
    changed = current.groupBy("cicid").agg(F.max(deliveries.NUMBER).alias("_last"), _rows().alias("_n")).where("_n > 1").drop("_n")
    once, others = split_by_ids(table, changed)
    last = F.coalesce("_last", deliveries.NUMBER) == F.col(deliveries.NUMBER)
    return once.unionByName(others.join(changed, "cicid", "left").where(last).select(*table.columns))


def filing_day() -> Column:
    """The day a record was filed; null for text that is no real date."""
    return F.when(F.col("dtadfile").rlike("^[0-9]{8}$"), F.try_to_date("dtadfile", "yyyyMMdd"))


def version_history(records: DataFrame) -> DataFrame:
    """Every distinct version of each record id, numbered from oldest to latest.

    A version is valid from its filing date up to, not including, the next
    version's. ``changed`` names the columns that differ from the version
    before. Rows without a record id are left out.
    """
    columns = records.columns
    once, others = by_repetition(records.where(F.col("cicid").isNotNull()))
    versions = others.distinct()
    order = Window.partitionBy("cicid").orderBy(*version_fields(versions))
    filed = filing_day()
    numbered = versions.select(
        "*",
        F.row_number().over(order).alias("version"),
        filed.alias("valid_from"),
        F.lead(filed).over(order).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(order).alias("is_current"),
        F.lag(F.struct(*columns)).over(order).alias("_before"),
    )
    changes = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in columns]
    changed = F.when(F.col("version") > 1, F.concat_ws(",", *changes)).otherwise(F.lit(""))
    only = _one_zero(once).select(
        "*", F.lit(1).alias("version"), filed.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"), F.lit("").alias("changed"),
    )
    return only.unionByName(numbered.withColumn("changed", changed).drop("_before"))


def records_as_of(history: DataFrame, questions: DataFrame) -> DataFrame:
    """What each record said on a given day, one row per distinct question (cicid, as_of).

    ``history`` comes from ``version_history``. The answer is the highest
    version filed by that day; all of its columns are null where there is none.
    Versions and questions are first reduced to one per record and day, so a
    record with very many of both still gives a short sequence.
    """
    answer = F.struct("version", "dtadfile", "depdate", "gender")
    filed = history.where("cicid IS NOT NULL AND valid_from IS NOT NULL").groupBy("cicid", F.col("valid_from").alias("as_of")).agg(
        F.max(answer).alias("answer")
    )
    asked = questions.select("cicid", "as_of").distinct().withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("cicid").orderBy("as_of").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Versions have numbers in order of their dates, so the greatest so far is the latest.
    found = filed.unionByName(asked, allowMissingColumns=True).withColumn("answer", F.max("answer").over(so_far))
    return found.where("asked").select("cicid", "as_of", "answer.*")


def store_latest(spark: SparkSession, root: str, batch: DataFrame, block_size: int = deliveries.ID_BLOCK_SIZE) -> DataFrame:
    """Keep a delivery and bring the table ``current`` under ``root`` up to date with it.

    Returns the blocks of record ids that were rewritten; the others were not read.
    """
    number = deliveries.last_delivery(spark, f"{root}/records") + 1
    deliveries.store_delivery(batch, root, number, block_size)
    touched = deliveries.touched_blocks(spark, root, number)
    latest = latest_versions(deliveries.records_in_reach(spark, root, number, batch.schema).drop(deliveries.NUMBER))
    deliveries.replace_blocks(latest, touched, f"{root}/current", block_size)
    return touched


def upsert_latest(
    spark: SparkSession, table_path: str, batch: DataFrame, block_size: int = deliveries.ID_BLOCK_SIZE
) -> DataFrame:
    """Merge a batch of raw records into the stored table of latest versions, which is returned.

    Only the blocks of record ids that the batch touches are read and written
    anew. A merge that stopped is put right by repeating it.
    """
    store_latest(spark, table_path, batch, block_size)
    return deliveries.read_blocks(spark, f"{table_path}/current", batch.schema).select(*batch.columns)
