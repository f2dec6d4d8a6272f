"""The eight dashboard trends over published documents, plus the long table
that holds them all and the gender x purpose x mode cube.

Every trend is a grouped count. Spark aggregates partially inside each task
before the shuffle, so only one row per group and task crosses the network
no matter how skewed a group is. Shares divide by a total taken over the
handful of grouped rows, never over the documents themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Trends of the long dashboard table: name -> (document column, has share,
# has average stay).
DASHBOARD_TRENDS = {
    "gender": ("gender", True, False),
    "purpose": ("visa", False, False),
    "weekday": ("day", False, False),
    "airline": ("airline", True, False),
    "avg_stay": ("visa", False, True),
    "economy": ("is_better_economy", False, False),
    "happier": ("is_more_happy", False, False),
    "purpose_share": ("visa", True, False),
}


def share_of_total(n: Column | str = "n", *partition: str) -> Column:
    """n divided by the sum of n over the (grouped) rows of its partition."""
    n = F.col(n) if isinstance(n, str) else n
    return (n / F.sum(n).over(Window.partitionBy(*partition))).cast("double")


def count_by(docs: DataFrame, *keys: str) -> DataFrame:
    return docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def trend_gender(docs: DataFrame) -> DataFrame:
    """Documents and their share per gender, compared byte for byte."""
    return count_by(docs, "gender").withColumn("share", share_of_total())


def trend_purpose(docs: DataFrame) -> DataFrame:
    """Documents per purpose of visit."""
    return count_by(docs, "visa")


def trend_weekday(docs: DataFrame) -> DataFrame:
    """Documents per weekday of arrival, 1 Sunday to 7 Saturday."""
    return count_by(docs, "day")


def trend_airline(docs: DataFrame) -> DataFrame:
    """Documents and share per carrier; non-air arrivals form the 'NA' group."""
    return count_by(docs, "airline").withColumn("share", share_of_total())


def trend_avg_stay(docs: DataFrame) -> DataFrame:
    """Documents and mean days stayed per purpose of visit."""
    return docs.groupBy("visa").agg(
        F.count(F.lit(1)).alias("n"), F.avg("duration").cast("double").alias("avg_duration")
    )


def trend_economy(docs: DataFrame) -> DataFrame:
    """Documents from countries with a stronger economy than the baseline, and the rest."""
    return count_by(docs, "is_better_economy")


def trend_happier(docs: DataFrame) -> DataFrame:
    """Documents from countries happier than the baseline, and the rest."""
    return count_by(docs, "is_more_happy")


def trend_purpose_share(docs: DataFrame) -> DataFrame:
    """Documents and their share per purpose of visit."""
    return count_by(docs, "visa").withColumn("share", share_of_total())


def trend_totals(docs: DataFrame, by: tuple[str, ...] = (), weight: Column | None = None) -> DataFrame:
    """Documents (``n``) and days stayed (``days``) per trend and bucket, from one aggregation.

    One grouping-sets aggregation over the six grouped columns reads the
    documents once; the purpose, purpose-share and average-stay trends share
    the purpose grouping. ``bucket`` is the group value as text. With ``by``
    (for example the filing period), every trend is computed within each value
    of those columns, which lead the output. ``weight`` says how much each
    document counts, 1 by default and -1 for one that is taken back.
    """
    group_cols = ["gender", "visa", "day", "airline", "is_better_economy", "is_more_happy"]
    sets = [[*[F.col(b) for b in by], F.col(c)] for c in group_cols]
    one = F.lit(1) if weight is None else weight
    # Aggregate by the full combination first: the grouping sets then expand
    # a few hundred thousand combination rows instead of every document.
    combos = docs.groupBy(*by, *group_cols).agg(F.sum(one).alias("_n"), F.sum(one * F.col("duration")).alias("_d"))
    agg = combos.groupingSets(sets, *by, *group_cols).agg(
        F.sum("_n").alias("n"),
        F.sum("_d").alias("days"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id sets bit (n - 1 - i) for each column i that is NOT grouped,
    # so the set grouping only column i has every bit but that one.
    full = (1 << len(group_cols)) - 1
    gid_of = {c: full ^ (1 << (len(group_cols) - 1 - i)) for i, c in enumerate(group_cols)}
    trends_of: dict[str, list[str]] = {}
    for trend, (col, _, _) in DASHBOARD_TRENDS.items():
        trends_of.setdefault(col, []).append(trend)
    names = bucket = None
    for col, trends in trends_of.items():
        hit = F.col("_gid") == gid_of[col]
        arr = F.array(*[F.lit(t) for t in trends])
        val = F.col(col).cast("string")
        names = F.when(hit, arr) if names is None else names.when(hit, arr)
        bucket = F.when(hit, val) if bucket is None else bucket.when(hit, val)
    return agg.select(*by, F.explode(names).alias("trend"), bucket.alias("bucket"), "n", "days")


def trend_table(totals: DataFrame, by: tuple[str, ...] = (), with_days: bool = False) -> DataFrame:
    """The dashboard's table (trend, bucket, n, share, avg_duration) from ``trend_totals``.

    ``with_days`` keeps the days stayed too, so that the table can be added to later.
    """
    with_share = [t for t, (_, s, _) in DASHBOARD_TRENDS.items() if s]
    with_avg = [t for t, (_, _, a) in DASHBOARD_TRENDS.items() if a]
    return totals.select(
        *by,
        "trend",
        "bucket",
        "n",
        F.when(F.col("trend").isin(*with_share), share_of_total("n", "trend", *by)).alias("share"),
        F.when(F.col("trend").isin(*with_avg), (F.col("days") / F.col("n")).cast("double")).alias("avg_duration"),
        *(["days"] if with_days else []),
    )


def trend_dashboard_all(docs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """All eight trends as one table, optionally within each value of the columns ``by``."""
    return trend_table(trend_totals(docs, by), by)


def arrivals_cube(docs: DataFrame) -> DataFrame:
    """Counts over every subset of {gender, visa, mode}, with subtotals.

    ``level`` names the grouped columns joined by '+' (gender, visa, mode
    order), or 'total' for the grand total; other columns are null.
    """
    cols = ["gender", "visa", "mode"]
    # Count each combination first, then build the cube from those counts.
    combos = docs.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    cube = combos.cube(*cols).agg(
        F.sum("_n").alias("n"), *[F.grouping(c).alias(f"_g_{c}") for c in cols]
    )
    parts = [F.when(F.col(f"_g_{c}") == 0, F.lit(c)) for c in cols]
    level = F.concat_ws("+", *parts)
    return cube.select(
        F.when(level == "", F.lit("total")).otherwise(level).alias("level"),
        *cols,
        "n",
    )
