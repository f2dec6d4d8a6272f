"""Analytic reports over the labelled arrivals and their documents.

Each report first aggregates the arrivals down to a few rows per group (the
partial aggregate runs inside each task, so hot countries or carriers never
concentrate raw rows in one task). Windows, ranks, calendars and running
totals then work on those grouped rows only: their size is bounded by the
number of countries, carriers, purposes or calendar days, not by the data.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions import SAS_EPOCH, age_band, as_number, stay_bucket, truncate_to_int
from wayfare.operators.enrich import Baseline
from wayfare.operators.trends import share_of_total
from wayfare.session import checkpoint_root


def _rows() -> Column:
    """Count of rows, nulls included."""
    return F.count(F.lit(1))


def _avg(c: str) -> Column:
    return F.avg(c).cast("double")


def gender_by_purpose(docs: DataFrame) -> DataFrame:
    """Documents per (purpose, gender), with each gender's share within its purpose."""
    return (
        docs.groupBy("visa", "gender")
        .agg(_rows().alias("n"))
        .withColumn("share_in_visa", share_of_total("n", "visa"))
    )


def weekday_by_purpose(docs: DataFrame) -> DataFrame:
    """Documents per (purpose, weekday of arrival)."""
    return docs.groupBy("visa", "day").agg(_rows().alias("n"))


def _top_k(counts: DataFrame, part: str, item: str, k: int, rank_name: str, share_name: str) -> DataFrame:
    w = Window.partitionBy(part).orderBy(F.col("n").desc(), F.col(item).asc())
    return (
        counts.withColumn(share_name, share_of_total("n", part))
        .withColumn(rank_name, F.row_number().over(w))
        .where(F.col(rank_name) <= k)
    )


def top_airlines_per_country(docs: DataFrame, k: int = 3) -> DataFrame:
    """For each country, its k carriers with the most air arrivals.

    Ties are broken by carrier text in byte order; the share is of the
    country's air documents.
    """
    counts = docs.where(F.col("mode") == "Air").groupBy("country", "airline").agg(_rows().alias("n"))
    return _top_k(counts, "country", "airline", k, "rank_in_country", "share_in_country").select(
        "country", "rank_in_country", "airline", "n", "share_in_country"
    )


def top_countries_per_purpose(docs: DataFrame, k: int = 10) -> DataFrame:
    """For each purpose of visit, the k countries sending the most arrivals."""
    counts = docs.groupBy("visa", "country").agg(_rows().alias("n"))
    return _top_k(counts, "visa", "country", k, "rank_in_visa", "share_in_visa").select(
        "visa", "rank_in_visa", "country", "n", "share_in_visa"
    )


def stay_length_buckets(docs: DataFrame) -> DataFrame:
    """Histogram of length of stay per purpose in fixed day buckets."""
    return (
        docs.groupBy("visa", stay_bucket("duration").alias("bucket"))
        .agg(_rows().alias("n"))
        .withColumn("share_in_visa", share_of_total("n", "visa"))
    )


def age_band_by_gender(docs: DataFrame) -> DataFrame:
    """Documents and mean stay per (ten-year age band, gender)."""
    return docs.groupBy(age_band("age").alias("age_band"), "gender").agg(
        _rows().alias("n"), _avg("duration").alias("avg_duration")
    )


def region_arrival_share(docs: DataFrame) -> DataFrame:
    """Per region: documents, share, mean stay, happier arrivals and countries.

    Aggregated in two levels, (region, country) then region, so the distinct
    country count needs no extra pass.
    """
    per_country = docs.groupBy("region", "country").agg(
        _rows().alias("n"),
        F.sum("duration").alias("dur"),
        F.sum(F.when(F.col("is_more_happy") == "True", 1).otherwise(0)).alias("happier"),
    )
    return (
        per_country.groupBy("region")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("dur") / F.sum("n")).cast("double").alias("avg_duration"),
            F.sum("happier").cast("bigint").alias("happier"),
            F.count(F.col("country")).alias("countries"),
        )
        .withColumn("share", share_of_total())
        .select("region", "n", "share", "avg_duration", "happier", "countries")
    )


def _per_country(docs: DataFrame) -> DataFrame:
    """Documents, stay and scores per country name (greatest score if several)."""
    return docs.groupBy("country").agg(
        _rows().alias("n"),
        F.sum("duration").alias("dur"),
        F.max("happiness_score").alias("happiness_score"),
        F.max("economy").alias("economy"),
        F.coalesce(F.max_by("is_more_happy", "happiness_score"), F.max("is_more_happy")).alias(
            "is_more_happy"
        ),
        F.coalesce(F.max_by("is_better_economy", "economy"), F.max("is_better_economy")).alias(
            "is_better_economy"
        ),
    )


def countries_ranked_by_arrivals(docs: DataFrame) -> DataFrame:
    """Countries ranked by documents (equal counts share a rank), with scores and flags."""
    w = Window.orderBy(F.col("n").desc())
    return _per_country(docs).select(
        "country",
        "n",
        F.rank().over(w).cast("int").alias("arrival_rank"),
        "happiness_score",
        "economy",
        "is_more_happy",
        "is_better_economy",
    )


def happiness_vs_stay_correlation(docs: DataFrame) -> DataFrame:
    """Pearson correlation across countries between a score and mean stay.

    Each country counts once. Null when fewer than two countries have the
    score or when either side has no variance.
    """
    pc = _per_country(docs).select(
        "happiness_score", "economy", (F.col("dur") / F.col("n")).alias("mean_stay")
    )
    aggs = []
    for s in ("happiness_score", "economy"):
        ok = F.col(s).isNotNull()
        x = F.when(ok, F.col(s))
        y = F.when(ok, F.col("mean_stay"))
        aggs += [
            F.count(x).alias(f"{s}_n"),
            F.var_pop(x).alias(f"{s}_vx"),
            F.var_pop(y).alias(f"{s}_vy"),
            F.corr(x, y).alias(f"{s}_r"),
        ]
    stats = pc.agg(*aggs)
    rows = []
    for s in ("happiness_score", "economy"):
        valid = (F.col(f"{s}_n") >= 2) & (F.col(f"{s}_vx") > 0) & (F.col(f"{s}_vy") > 0)
        rows.append(
            F.struct(
                F.lit(s).alias("score"),
                F.col(f"{s}_n").alias("countries"),
                F.when(valid, F.col(f"{s}_r")).cast("double").alias("pearson"),
            )
        )
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duration_quantiles_by_purpose(docs: DataFrame) -> DataFrame:
    """Exact minimum, quartiles, median and maximum of stay per purpose.

    The value at fraction q is the smallest duration d with at least q of the
    purpose's documents at or below d. Durations are first counted per
    (purpose, duration), so the running totals cover distinct durations only.
    """
    counts = docs.groupBy("visa", "duration").agg(_rows().alias("c"))
    w = Window.partitionBy("visa").orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("visa"))
    )

    def at(num: int, den: int) -> Column:
        # smallest d with cum / n >= num / den, in integer arithmetic
        return F.min(F.when(F.col("cum") * den >= F.col("n") * num, F.col("duration")))

    return cum.groupBy("visa").agg(
        F.first("n").alias("n"),
        F.min("duration").alias("min_duration"),
        at(1, 4).alias("p25"),
        at(1, 2).alias("p50"),
        at(3, 4).alias("p75"),
        F.max("duration").alias("max_duration"),
    )


def _without_gaps(counts: DataFrame, key: str, date: str, step: str) -> DataFrame:
    """Add the missing days (or months) between each key's first and last, with n = 0."""
    interval = F.expr(f"INTERVAL 1 {step}")
    following = F.lead(date).over(Window.partitionBy(key).orderBy(date))
    return (
        counts.withColumn("_until", F.coalesce((following - interval).cast("date"), F.col(date)))
        .withColumn("_each", F.explode(F.sequence(F.col(date), F.col("_until"), interval)))
        .select(key, F.col("_each").alias(date), F.when(F.col("_each") == F.col(date), F.col("n")).otherwise(0).alias("n"))
    )


def visitors_present_per_day(result: DataFrame) -> DataFrame:
    """Daily arrivals, departures and visitors present, over the whole period.

    A visitor is present from the arrival day up to the day before departure;
    a same-day visitor is present on the arrival day. Rows are counted per pair
    of days first; only those counts become dated events (arrive, depart,
    leave). Days without events repeat the number present from the day before.
    """
    pairs = result.groupBy("arrival_date", "departure_date").agg(_rows().alias("n"))
    same_day = F.col("departure_date") <= F.col("arrival_date")
    leave = F.when(same_day, F.date_add("arrival_date", 1)).otherwise(F.col("departure_date"))
    n, none = F.col("n"), F.lit(0).cast("bigint")

    def event(day: Column, arrivals: Column, departures: Column, change: Column) -> Column:
        return F.struct(
            day.alias("day"), arrivals.alias("arrivals"), departures.alias("departures"), change.alias("change")
        )

    events = F.array(
        event(F.col("arrival_date"), n, none, n),
        event(F.col("departure_date"), none, n, none),
        event(leave, none, none, -n),
    )
    daily = (
        pairs.select(F.explode(events).alias("e")).select("e.*")
        .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("arrivals", "departures", "change")])
    )
    in_order = Window.orderBy("day")
    last = F.max(F.when(F.col("departures") > 0, F.col("day"))).over(Window.partitionBy())
    until = F.least(F.date_sub(F.lead("day").over(in_order), 1), F.col("last"))
    filled = (
        daily.withColumn("present", F.sum("change").over(in_order))
        .withColumn("last", last)
        .withColumn("until", until)
        .where(F.col("day") <= F.col("last"))
        .withColumn("each", F.explode(F.sequence("day", "until")))
    )
    first = F.col("each") == F.col("day")
    return filled.select(
        F.col("each").alias("day"),
        F.when(first, F.col("arrivals")).otherwise(none).alias("arrivals"),
        F.when(first, F.col("departures")).otherwise(none).alias("departures"),
        "present",
    )


def daily_arrivals_rolling_week(result: DataFrame) -> DataFrame:
    """Daily arrivals per mode, gaps filled with 0, with trailing 7-day total and mean."""
    daily = result.groupBy("mode", F.col("arrival_date").alias("day")).agg(_rows().alias("n"))
    w = Window.partitionBy("mode").orderBy("day").rowsBetween(-6, 0)
    return (
        _without_gaps(daily, "mode", "day", "DAY")
        .withColumn("week_total", F.sum("n").over(w).cast("bigint"))
        .withColumn("week_avg", (F.col("week_total") / F.lit(7)).cast("double"))
    )


def monthly_arrivals_change(result: DataFrame) -> DataFrame:
    """Arrivals per (country, month) with the change from the previous month.

    Months without arrivals between a country's first and last month are
    filled with 0 so the previous month is always the calendar one.
    """
    monthly = result.groupBy("country", F.trunc("arrival_date", "month").alias("month")).agg(_rows().alias("n"))
    w = Window.partitionBy("country").orderBy("month")
    filled = _without_gaps(monthly, "country", "month", "MONTH")
    prev = F.lag("n").over(w)
    return (
        filled.withColumn("prev_n", prev)
        .withColumn("change", F.col("n") - F.col("prev_n"))
        .withColumn(
            "pct_change",
            F.when(F.col("prev_n") != 0, (F.col("change") / F.col("prev_n")).cast("double")),
        )
    )


def baseline_gap_per_country(happiness_dim: DataFrame, result: DataFrame, baseline: Baseline) -> DataFrame:
    """Each dimension row's exact score gaps to the baseline, with its arrivals."""
    arrivals = result.groupBy(F.col("arrival_country").alias("id")).agg(_rows().alias("arrivals"))

    def gap(c: str, b: Decimal | None) -> Column:
        base = F.lit(b).cast("decimal(8,5)")
        return (F.col(c) - base).cast("decimal(9,5)")

    return (
        happiness_dim.join(arrivals, "id", "left")
        .select(
            "id",
            "country",
            gap("happiness_score", baseline.happiness_score).alias("happiness_gap"),
            gap("economy", baseline.economy).alias("economy_gap"),
            F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
        )
    )


def economy_decile_arrivals(happiness_dim: DataFrame, scored_result: DataFrame, bands: int = 10) -> DataFrame:
    """Arrivals and mean stay per band of equally many countries by economy.

    Countries are the distinct (country, economy) pairs of the dimension with
    a known economy, ordered by economy then name; the i-th of N (from 0) is
    in band floor(bands * i / N) + 1.
    """
    countries = happiness_dim.where(F.col("economy").isNotNull()).select("country", "economy").distinct()
    order = Window.orderBy(F.col("economy").asc(), F.col("country").asc())
    ranked = countries.withColumn("_i", F.row_number().over(order) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy())
    )
    banded = ranked.withColumn("band", (F.floor(F.col("_i") * bands / F.col("_n")) + 1).cast("int"))
    per_pair = scored_result.groupBy("country", "economy").agg(_rows().alias("n"), F.sum("duration").alias("dur"))
    joined = banded.join(per_pair, ["country", "economy"], "left")
    return joined.groupBy("band").agg(
        F.count(F.lit(1)).alias("countries"),
        F.min("economy").alias("min_economy"),
        F.max("economy").alias("max_economy"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.sum("dur") / F.sum("n")).cast("double").alias("avg_duration"),
    )


def happy_economy_quadrant(docs: DataFrame) -> DataFrame:
    """Documents, share and mean stay per (happier, stronger economy) pair."""
    return (
        docs.groupBy("is_more_happy", "is_better_economy")
        .agg(_rows().alias("n"), _avg("duration").alias("avg_duration"))
        .withColumn("share", share_of_total())
        .select("is_more_happy", "is_better_economy", "n", "share", "avg_duration")
    )


def same_day_share_by_mode(docs: DataFrame) -> DataFrame:
    """Per travel mode: documents, same-day visits and their share."""
    return (
        docs.groupBy("mode")
        .agg(_rows().alias("n"), F.sum(F.when(F.col("duration") == 0, 1).otherwise(0)).cast("bigint").alias("same_day"))
        .withColumn("same_day_share", (F.col("same_day") / F.col("n")).cast("double"))
    )


def gender_share_by_airline(docs: DataFrame) -> DataFrame:
    """Gender mix of air passengers per carrier."""
    return (
        docs.where(F.col("mode") == "Air")
        .groupBy("airline", "gender")
        .agg(_rows().alias("n"))
        .withColumn("share_in_airline", share_of_total("n", "airline"))
    )


def rank_countries_by_score(happiness_report: DataFrame) -> DataFrame:
    """Recompute the happiness rank (ties share a rank, null scores get none)
    and flag rows whose reported rank disagrees."""
    w = Window.orderBy(F.col("happiness_score").desc_nulls_last())
    computed = F.when(F.col("happiness_score").isNotNull(), F.rank().over(w)).cast("int")
    return (
        happiness_report.select(
            "country",
            "happiness_score",
            F.col("happiness_rank").alias("reported_rank"),
            computed.alias("computed_rank"),
        )
        .withColumn(
            "rank_agrees",
            F.coalesce(F.col("reported_rank") == F.col("computed_rank"), F.lit(False)),
        )
    )


def admitted_until(c: str = "dtaddto") -> Column:
    """The admitted-until date from its MMddyyyy text; null for 'D/S'
    (duration of status) and for text that is not such a date."""
    text = F.col(c)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "MMddyyyy"))


def overstay_report(scored_with_limit: DataFrame) -> DataFrame:
    """Per purpose: arrivals with a dated admission limit, and those who left after it.

    Takes labelled arrivals with an ``admitted_until`` column. Arrivals
    admitted for the duration of their status (no date) are counted apart.
    """
    over = F.datediff("departure_date", "admitted_until")
    dated = F.col("admitted_until").isNotNull()
    return (
        scored_with_limit.groupBy("visa")
        .agg(
            _rows().alias("arrivals"),
            F.count_if(~dated).alias("duration_of_status"),
            F.count_if(dated).alias("dated"),
            F.count_if(dated & (over > 0)).alias("overstays"),
            F.avg(F.when(dated & (over > 0), over)).cast("double").alias("avg_overstay_days"),
            F.max(F.when(dated & (over > 0), over)).alias("max_overstay_days"),
        )
        .withColumn(
            "overstay_share",
            F.when(F.col("dated") > 0, (F.col("overstays") / F.col("dated")).cast("double")),
        )
        .select(
            "visa", "arrivals", "duration_of_status", "dated", "overstays", "overstay_share",
            "avg_overstay_days", "max_overstay_days",
        )
    )


def port_traffic_by_month(raw: DataFrame) -> DataFrame:
    """Raw arrival records per port of entry and filing month, with the port's
    share of that month and its rank (1 = busiest, ties share a rank)."""
    counts = raw.groupBy(
        truncate_to_int("i94yr").alias("period_year"),
        truncate_to_int("i94mon").alias("period_month"),
        F.col("i94port").alias("port"),
    ).agg(_rows().alias("n"))
    w = Window.partitionBy("period_year", "period_month").orderBy(F.col("n").desc())
    return counts.withColumn("share", share_of_total("n", "period_year", "period_month")).withColumn(
        "rank_in_month", F.rank().over(w).cast("int")
    )


def destination_state_share(labelled: DataFrame) -> DataFrame:
    """Per destination state (raw i94addr text, null as its own group):
    labelled arrivals, their share, mean stay and distinct carriers.

    Takes labelled arrivals carrying a ``state`` column. Aggregated first per
    (state, carrier), so the carrier count needs no second pass.
    """
    per_pair = labelled.groupBy("state", "airline").agg(_rows().alias("n"), F.sum("duration").alias("dur"))
    return (
        per_pair.groupBy("state")
        .agg(
            F.sum("n").cast("bigint").alias("n"),
            (F.sum("dur") / F.sum("n")).cast("double").alias("avg_duration"),
            F.count("airline").alias("airlines"),
        )
        .withColumn("share", share_of_total())
        .select("state", "n", "share", "avg_duration", "airlines")
    )


def visa_class_mix(labelled: DataFrame) -> DataFrame:
    """Visa classes (raw visatype) per purpose of visit, with each class's
    share within the purpose and the number of purposes the class appears
    under (above 1 means the class and purpose codes disagree somewhere)."""
    counts = labelled.groupBy("visa", "visatype").agg(_rows().alias("n"))
    return counts.withColumn("share_in_visa", share_of_total("n", "visa")).withColumn(
        "purposes", F.count(F.lit(1)).over(Window.partitionBy("visatype"))
    )


def stay_survival_curve(latest: DataFrame, visa_purposes: DataFrame) -> DataFrame:
    """Share of travellers still present after each number of days, per purpose.

    Takes the latest version of each record. The product-limit estimate counts
    travellers without a departure up to the end of observation (the latest
    real filing date) as present until then. One row per purpose and number of
    days after which someone left; travellers with a negative stay are left out.
    """
    filed = F.when(F.col("dtadfile").rlike("^[0-9]{8}$"), F.try_to_date("dtadfile", "yyyyMMdd"))
    per_day = (
        latest.where(as_number("arrdate").isNotNull())
        .groupBy(
            F.col("i94visa").alias("id"),
            F.floor("arrdate").alias("arrived"),
            F.floor(as_number("depdate")).alias("left"),
        )
        .agg(_rows().alias("n"), F.max(filed).alias("filed"))
        .join(visa_purposes.select(F.col("id").cast("double").alias("id"), "visa"), "id")
    )
    # The end is known only after all rows are read: keep the counts, not the rows.
    checkpoint_root(latest.sparkSession)
    per_day = per_day.checkpoint(eager=True)
    end = F.lit(per_day.agg(F.datediff(F.max("filed"), F.lit(SAS_EPOCH))).first()[0]).cast("bigint")
    departed = F.coalesce(F.col("left") <= end, F.lit(False))
    stays = (
        per_day.groupBy("visa", (F.when(departed, F.col("left")).otherwise(end) - F.col("arrived")).alias("days"))
        .agg(F.sum("n").alias("n"), F.sum(F.when(departed, F.col("n")).otherwise(0)).alias("departed"))
        .where(F.col("days") >= 0)
    )
    longest_first = Window.partitionBy("visa").orderBy(F.col("days").desc())
    shortest_first = Window.partitionBy("visa").orderBy("days")
    return (
        stays.withColumn("at_risk", F.sum("n").over(longest_first))
        .where(F.col("departed") > 0)
        .withColumn("still_present", F.product(1 - F.col("departed") / F.col("at_risk")).over(shortest_first))
        .select("visa", F.col("days").cast("int").alias("days"), "at_risk", "departed", "still_present")
    )
