"""Data-quality checks and audits of the raw arrivals, lookups and tables.

Checks that guard a load return a small report and raise when it fails, so a
failed check stops every later step. Audits over the raw arrivals aggregate
per value inside each task before anything is shuffled or joined to a lookup.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions import sas_days_to_date, truncate_to_int
from wayfare.operators.cleaning import is_complete, keep_clean, mode_matches_airline
from wayfare.operators.star import MATCH_MODES, Star, name_key
from wayfare.session import run_folder


log = logging.getLogger(__name__)


def _rows() -> Column:
    """Count of rows, nulls included."""
    return F.count(F.lit(1))


class CheckFailed(ValueError):
    """A data-quality check found a problem that must stop the run."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count and passed = row_count > 0."""
    return _union(
        [
            df.agg(_rows().alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed")
            )
            for name, df in tables.items()
        ]
    )


def raise_if_failed(report: DataFrame, what: str, flag: str = "passed") -> DataFrame:
    """Log a (small) report, then raise ``CheckFailed`` when any row has
    ``flag`` false."""
    rows = [r.asDict() for r in report.collect()]
    for r in rows:
        log.info("%s: %s", what, r)
    failed = [r for r in rows if not r[flag]]
    if failed:
        raise CheckFailed(f"{what} failed for {failed}")
    return report


def fail_on_rows(report: DataFrame, what: str) -> DataFrame:
    """Raise when a report of offenders has rows, after storing it in full."""
    if not report.isEmpty():
        path = run_folder(report.sparkSession, "failed-check")
        report.write.parquet(path)
        stored = report.sparkSession.read.parquet(path)
        first = stored.first().asDict()
        raise CheckFailed(f"{what}: {stored.count()} found, all listed in {path}, such as {first}")
    return report


def check_has_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Count every table and raise when any is empty; returns the report."""
    report = table_row_counts(tables).cache()
    raise_if_failed(report, "non-empty table check")
    return report


def duplicate_keys(dimensions: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """(dimension, id, occurrences) for every id occurring more than once."""
    return _union(
        [
            df.groupBy(F.col(key).alias("id"))
            .agg(_rows().alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("dimension"), "id", "occurrences")
            for name, df in dimensions.items()
        ]
    )


def check_unique_keys(dimensions: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Raise when any dimension repeats an id; returns the (empty) report."""
    return fail_on_rows(duplicate_keys(dimensions, key), "duplicate dimension keys")


def text_length_violations(columns: list[tuple[str, str, DataFrame, int]]) -> DataFrame:
    """Text values longer than their column allows.

    ``columns`` lists (table_name, column_name, frame, limit). Length counts
    Unicode characters, trailing blanks included. Values are filtered before
    they are grouped, so only offending values are shuffled.
    """
    tables: dict[str, tuple[DataFrame, list[Column]]] = {}
    for table, column, df, limit in columns:
        value = F.col(column).cast("string")
        offender = F.when(F.length(value) > limit, F.struct(F.lit(column).alias("column_name"), value.alias("value")))
        tables.setdefault(table, (df, []))[1].append(offender)
    return _union([
        # All columns of a table in one scan; only offending values leave it.
        df.select(F.explode(F.array_compact(F.array(*offenders))).alias("v"))
        .groupBy("v.column_name", "v.value")
        .agg(_rows().alias("rows"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", F.length("value").alias("length"), "rows")
        for table, (df, offenders) in tables.items()
    ])


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Missing-value profile of every raw column.

    Per column: rows, nulls, NaNs (numbers only), blanks (text that is empty or
    only blanks) and distinct non-null values, NaN counted as one value.

    One scan turns the table into (column, number, text) and counts each value;
    everything else follows from those counts. Each task counts its own values
    before the shuffle, so frequent values cost nothing.
    """
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    cells = []
    for field in raw.schema.fields:
        numeric = isinstance(field.dataType, T.NumericType)
        number, text = (F.col(field.name).cast("double"), no_text) if numeric else (no_number, F.col(field.name).cast("string"))
        cells.append(F.struct(F.lit(field.name).alias("column_name"), number.alias("number"), text.alias("text")))
    values = raw.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.column_name", "cell.number", "cell.text").agg(_rows().alias("n"))
    number, text, n = F.col("number"), F.col("text"), F.col("n")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0)).cast("bigint")

    missing = number.isNull() & text.isNull()
    return values.groupBy("column_name").agg(
        F.sum(n).alias("rows"), total(missing).alias("nulls"), total(F.isnan(number)).alias("nans"),
        total(F.rtrim(text) == "").alias("blanks"), F.count_if(~missing).alias("distinct_values"),
    )


def code_domain_check(raw: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """Raw code values outside their lookup, with the rows carrying each.

    ``known`` maps a raw column to a lookup frame with an ``id`` column. A
    value is known only when it equals an id exactly. Combinations of the
    columns are counted in one scan and then split by column, so the anti-join
    meets one row per distinct value.
    """
    combinations = raw.groupBy(*known).agg(_rows().alias("rows"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in known])
    counts = (
        combinations.select(F.explode(pairs).alias("p"), "rows")
        .select("p.*", "rows")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    ids = _union([
        lookup.select(F.lit(column).alias("column_name"), F.col("id").cast("double").alias("value")).distinct()
        for column, lookup in known.items()
    ])
    return counts.join(ids, ["column_name", "value"], "left_anti")


def late_filed_arrivals(raw: DataFrame) -> DataFrame:
    """Rows filed in a later period than their month of arrival, per month pair."""
    d = sas_days_to_date("arrdate")
    fy, fm = truncate_to_int("i94yr"), truncate_to_int("i94mon")
    ay, am = F.year(d), F.month(d)
    late = (ay < fy) | ((ay == fy) & (am < fm))
    return (
        raw.where(F.col("arrdate").isNotNull() & ~F.isnan("arrdate") & late)
        .select(fy.alias("filed_year"), fm.alias("filed_month"), ay.alias("arrival_year"), am.alias("arrival_month"))
        .groupBy("filed_year", "filed_month", "arrival_year", "arrival_month")
        .agg(_rows().alias("rows"))
    )


def unmatched_country_codes(fact: DataFrame, happiness_dim: DataFrame, codes: DataFrame) -> DataFrame:
    """Residence codes of fact rows with no scored country, and the rows each loses."""
    per_code = fact.groupBy("arrival_country").agg(_rows().alias("lost_arrivals"))
    scored_ids = happiness_dim.select(F.col("id").alias("arrival_country")).distinct()
    names = codes.select(F.col("id").alias("arrival_country"), F.col("country").alias("code_name"))
    return (
        per_code.join(scored_ids, "arrival_country", "left_anti")
        .join(names, "arrival_country", "left")
        .select("arrival_country", "code_name", "lost_arrivals")
    )


def name_match_report(codes: DataFrame, scores: DataFrame) -> DataFrame:
    """Which score-file names match the code book under each matching mode.

    Matching under ``exact`` implies ``rtrim``, which implies ``normalized``,
    so one join on the loosest key finds every candidate pair.
    """
    loose = "normalized"
    c = codes.select(
        F.col("country").alias("_code_name"), name_key("country", loose).alias("_k")
    )
    s = scores.select("country", name_key("country", loose).alias("_k"))
    pairs = s.join(c, "_k", "left")
    rt = MATCH_MODES["rtrim"]
    exact = F.col("_code_name").isNotNull() & (F.col("_code_name") == F.col("country"))
    rtrim = F.col("_code_name").isNotNull() & (rt(F.col("_code_name")) == rt(F.col("country")))
    return pairs.groupBy("country").agg(
        F.coalesce(F.max(exact), F.lit(False)).alias("exact"),
        F.coalesce(F.max(rtrim), F.lit(False)).alias("rtrim"),
        F.max(F.col("_code_name").isNotNull()).alias("normalized"),
        F.sum(F.when(rtrim, 1).otherwise(0)).cast("bigint").alias("codes_rtrim"),
    )


FUNNEL_STAGES = ["raw", "complete", "mode_airline", "fact", "joined", "documents"]


def cleaning_funnel_counts(raw: DataFrame, star: Star) -> DataFrame:
    """Rows surviving each stage from raw arrivals to published documents.

    One scan of the raw arrivals: rows are counted per (stage reached, codes);
    the joined count multiplies each code group by its dimension matches, so
    the join meets a few hundred grouped rows instead of the fact. Every
    labelled arrival becomes one document.
    """
    complete = is_complete()
    mode_ok = complete & mode_matches_airline()
    fact_ok = mode_ok & ((F.col("depdate") - F.col("arrdate")) >= 0)
    staged = raw.select(
        F.coalesce(complete, F.lit(False)).alias("c1"),
        F.coalesce(mode_ok, F.lit(False)).alias("c2"),
        F.coalesce(fact_ok, F.lit(False)).alias("c3"),
        F.when(fact_ok, F.col("i94res").try_cast("int")).alias("arrival_country"),
        F.when(fact_ok, F.col("i94visa").try_cast("int")).alias("visa_type"),
        F.when(fact_ok, F.col("i94mode").try_cast("int")).alias("mode"),
    )
    groups = staged.groupBy("c1", "c2", "c3", "arrival_country", "visa_type", "mode").agg(_rows().alias("k"))
    hd = star.happiness_dim.groupBy(F.col("id").alias("arrival_country")).agg(_rows().alias("hm"))
    vd = star.visa_dim.groupBy(F.col("id").alias("visa_type")).agg(_rows().alias("vm"))
    md = star.mode_dim.groupBy(F.col("id").alias("mode")).agg(_rows().alias("mm"))
    matched = (
        groups.join(hd, "arrival_country", "left")
        .join(vd, "visa_type", "left")
        .join(md, "mode", "left")
        .select(
            "*",
            F.when(F.col("c3"), F.col("k") * F.col("hm") * F.col("vm") * F.col("mm")).alias("j"),
        )
    )

    def total(cond: Column | None, value: str = "k") -> Column:
        v = F.col(value) if cond is None else F.when(cond, F.col(value))
        return F.coalesce(F.sum(v), F.lit(0)).cast("bigint")

    totals = matched.agg(
        total(None).alias("raw"),
        total(F.col("c1")).alias("complete"),
        total(F.col("c2")).alias("mode_airline"),
        total(F.col("c3")).alias("fact"),
        total(None, "j").alias("joined"),
    ).withColumn("documents", F.col("joined"))
    rows = []
    for i, stage in enumerate(FUNNEL_STAGES):
        dropped = F.lit(0) if i == 0 else F.col(FUNNEL_STAGES[i - 1]) - F.col(stage)
        rows.append(
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(stage).alias("stage"),
                F.col(stage).alias("rows"),
                dropped.cast("bigint").alias("dropped"),
            )
        )
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def quarantine_count_check(raw: DataFrame, rejected: DataFrame) -> bool:
    """True when rejected rows plus clean rows equal the raw rows."""
    return rejected.count() + keep_clean(raw).count() == raw.count()
