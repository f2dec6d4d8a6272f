"""Named queries: each takes a session and the folder holding the arrival
tables and returns a DataFrame.

Reports are lazy plans over the source tables, so Catalyst prunes every scan
to the columns a report needs. Queries whose job is to store something
(tables, exports, documents, period partitions, model files) take a ``target``
folder: a second call with the same one replaces, merges with or resumes what
lies there. Without it they write under a fresh folder of the session's
checkpoint root. They return what they stored, read back.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare import schemas
from wayfare.functions import sas_days_to_date, truncate_to_int
from wayfare.operators import (
    analytics, copies, forecast, levels, linkage, privacy, quality, records, regression, release, sketches, summaries, trends, weighting,
)
from wayfare.operators.cleaning import clean_arrivals_with_period, keep_clean, reject_arrivals, to_fact_columns
from wayfare.operators.enrich import baseline_rows, fetch_baseline
from wayfare.operators.star import Star, build_happiness_dim, name_key
from wayfare.plans.model import ArrivalModel
from wayfare.session import checkpoint_root, is_missing_path, run_folder
from wayfare.sources import layout
from wayfare.sources.delimited import export_query, read_delimited, write_delimited
from wayfare.sources.tables import Sources, read_table
from wayfare.streaming import arrivals as streams
from wayfare.streaming import overstays

log = logging.getLogger(__name__)


def _model(spark: SparkSession, folder: str) -> ArrivalModel:
    return ArrivalModel.from_folder(spark, folder)


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).documents()


# --- the cleaned fact, the star schema and the documents -------------------


def build_happiness_dim_table(spark: SparkSession, folder: str, match: str = "rtrim", target: str | None = None) -> DataFrame:
    """Build and store the country-score dimension; fail when it is empty."""
    s = Sources.from_folder(spark, folder)
    out = target or run_folder(spark, "happiness_dim")
    dim = build_happiness_dim(s.country_codes, s.happiness_report, match)
    quality.check_has_rows({"happiness_dim": dim})
    dim.write.mode("overwrite").parquet(out)
    return spark.read.schema(schemas.HAPPINESS_DIM).parquet(out)


def export_result_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the result rows as headerless CSV and read the folder back."""
    out = target or run_folder(spark, "export")
    write_delimited(_model(spark, folder).result(), out, sep=",")
    return read_delimited(spark, out, schemas.RESULT, sep=",")


def export_query_delimited(spark: SparkSession, folder: str, query: str | None = None, sep: str = "|", target: str | None = None) -> DataFrame:
    """Export a query over the star tables as delimited text, read back.

    ``query`` names the star tables in braces: ``{immigration_fact}``,
    ``{happiness_dim}``, ``{mode_dim}``, ``{visa_dim}`` and ``{result}``. It may
    use the session's own tables and views too, and leaves them as they are.
    The default query selects every result row.
    """
    star = _model(spark, folder).star()
    tables = {
        "immigration_fact": star.fact, "happiness_dim": star.happiness_dim, "mode_dim": star.mode_dim,
        "visa_dim": star.visa_dim, "result": star.result(),
    }
    rows = spark.sql(query or "SELECT * FROM {result}", **tables)
    return export_query(spark, rows, target or run_folder(spark, "export_query"), sep=sep)


def baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The baseline country's scores; fails clearly when it is missing."""
    hd = _model(spark, folder).star().happiness_dim
    fetch_baseline(hd)
    return baseline_rows(hd)


# --- dashboard trends --------------------------------------------------------


def trend_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and their share per gender; codes other than M and F stay separate."""
    return trends.trend_gender(_docs(spark, folder))


def trend_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per purpose of visit."""
    return trends.trend_purpose(_docs(spark, folder))


def trend_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per weekday of arrival, 1 Sunday to 7 Saturday."""
    return trends.trend_weekday(_docs(spark, folder))


def trend_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and share per carrier; non-air arrivals form the 'NA' group."""
    return trends.trend_airline(_docs(spark, folder))


def trend_avg_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and mean days stayed per purpose of visit."""
    return trends.trend_avg_stay(_docs(spark, folder))


def trend_economy(spark: SparkSession, folder: str) -> DataFrame:
    """Documents from countries with a stronger economy than the baseline, and the rest."""
    return trends.trend_economy(_docs(spark, folder))


def trend_happier(spark: SparkSession, folder: str) -> DataFrame:
    """Documents from countries happier than the baseline, and the rest."""
    return trends.trend_happier(_docs(spark, folder))


def trend_purpose_share(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and their share per purpose of visit."""
    return trends.trend_purpose_share(_docs(spark, folder))


def trend_dashboard_all(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All eight trends in one pass, stored as the dashboard's trend table."""
    out = target or run_folder(spark, "dashboard")
    trends.trend_dashboard_all(_docs(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def arrivals_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Document counts over every combination of gender, purpose and mode, with subtotals."""
    return trends.arrivals_cube(_docs(spark, folder))


# --- analytic reports ----------------------------------------------------------


def gender_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per (purpose, gender) with each gender's share within its purpose."""
    return analytics.gender_by_purpose(_docs(spark, folder))


def weekday_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per (purpose, weekday of arrival)."""
    return analytics.weekday_by_purpose(_docs(spark, folder))


def top_airlines_per_country(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k carriers bringing the most air arrivals from each country."""
    return analytics.top_airlines_per_country(_docs(spark, folder), k)


def top_countries_per_purpose(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k countries sending the most arrivals for each purpose."""
    return analytics.top_countries_per_purpose(_docs(spark, folder), k)


def stay_length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of stay length per purpose in fixed day buckets."""
    return analytics.stay_length_buckets(_docs(spark, folder))


def age_band_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and mean stay per (ten-year age band, gender)."""
    return analytics.age_band_by_gender(_docs(spark, folder))


def region_arrival_share(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, share, mean stay, happier arrivals and countries per region."""
    return analytics.region_arrival_share(_docs(spark, folder))


def countries_ranked_by_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked by arrivals, with their scores and baseline flags."""
    return analytics.countries_ranked_by_arrivals(_docs(spark, folder))


def happiness_vs_stay_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation across countries between each score and mean stay."""
    return analytics.happiness_vs_stay_correlation(_docs(spark, folder))


def duration_quantiles_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Exact minimum, quartiles, median and maximum stay per purpose."""
    return analytics.duration_quantiles_by_purpose(_docs(spark, folder))


def happy_economy_quadrant(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, share and mean stay per (happier, stronger economy) pair."""
    return analytics.happy_economy_quadrant(_docs(spark, folder))


def same_day_share_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Share of same-day visits per travel mode."""
    return analytics.same_day_share_by_mode(_docs(spark, folder))


def gender_share_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Gender mix of air passengers per carrier."""
    return analytics.gender_share_by_airline(_docs(spark, folder))


def explain_stay_length(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each trait of arrivals goes with length of stay, the others held equal."""
    return regression.explain_stay_length(_docs(spark, folder))


def visitors_present_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily arrivals, departures and visitors present over the whole period."""
    return analytics.visitors_present_per_day(_model(spark, folder).result())


def daily_arrivals_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Daily arrivals per mode with a trailing seven-day total and mean."""
    return analytics.daily_arrivals_rolling_week(_model(spark, folder).result())


def monthly_arrivals_change(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per country and month with the change from the previous month."""
    return analytics.monthly_arrivals_change(_model(spark, folder).result())


def baseline_gap_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored country's exact score gaps to the baseline, with its arrivals."""
    star = _model(spark, folder).star()
    return analytics.baseline_gap_per_country(
        star.happiness_dim, star.result(), fetch_baseline(star.happiness_dim)
    )


def economy_decile_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals and mean stay per band of equally many countries by economy."""
    star = _model(spark, folder).star()
    return analytics.economy_decile_arrivals(star.happiness_dim, star.result(with_scores=True))


def overstay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per purpose, arrivals who departed after their admitted-until date."""
    s = Sources.from_folder(spark, folder)
    fact = to_fact_columns(keep_clean(s.arrivals), [analytics.admitted_until().alias("admitted_until")])
    scored = Star.from_sources(s, fact).result()
    return analytics.overstay_report(scored)


def _labelled_with(spark: SparkSession, folder: str, extra: dict[str, str]) -> DataFrame:
    """Labelled arrivals carrying extra raw columns (raw name -> new name)."""
    s = Sources.from_folder(spark, folder)
    fact = to_fact_columns(keep_clean(s.arrivals), [F.col(c).alias(a) for c, a in extra.items()])
    return Star.from_sources(s, fact).result()


def destination_state_share(spark: SparkSession, folder: str) -> DataFrame:
    """Where labelled arrivals are headed, by declared destination state."""
    return analytics.destination_state_share(_labelled_with(spark, folder, {"i94addr": "state"}))


def visa_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Visa classes per purpose of visit among labelled arrivals."""
    return analytics.visa_class_mix(_labelled_with(spark, folder, {"visatype": "visatype"}))


def port_traffic_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Raw arrival records per port of entry and filing month."""
    return analytics.port_traffic_by_month(Sources.from_folder(spark, folder).arrivals)


def rank_countries_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """The happiness ranking recomputed, flagging rows whose reported rank differs."""
    return analytics.rank_countries_by_score(Sources.from_folder(spark, folder).happiness_report)


# --- raw-record maintenance and data quality ------------------------------------


def cluster_fact_layout(spark: SparkSession, folder: str, files: int = 64, target: str | None = None) -> DataFrame:
    """Store the fact by arrival day and country; return what each file holds."""
    out = target or run_folder(spark, "clustered_fact")
    layout.write_clustered(to_fact_columns(keep_clean(Sources.from_folder(spark, folder).arrivals)), out, files)
    return layout.file_ranges(spark, out)


def upsert_latest_records(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the raw arrivals into a current table of the latest record versions."""
    out = target or run_folder(spark, "current")
    current = records.upsert_latest(spark, out, Sources.from_folder(spark, folder).arrivals)
    return current.select(*records.CURRENT_COLUMNS)


def record_version_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store every version of each record with its dates and changes."""
    out = target or run_folder(spark, "versions")
    records.version_history(Sources.from_folder(spark, folder).arrivals).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*records.CURRENT_COLUMNS, *records.VERSION_COLUMNS)


def records_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """What was on file about each traveller on the day of departure."""
    raw = Sources.from_folder(spark, folder).arrivals
    left = raw.select("cicid", sas_days_to_date("depdate").alias("as_of")).where("cicid IS NOT NULL AND as_of IS NOT NULL")
    return records.records_as_of(records.version_history(raw), left)


def compare_table_copies(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Records that the latest filing period added to or changed in the table of current records."""
    root, raw = target or run_folder(spark, "copies"), Sources.from_folder(spark, folder).arrivals
    last = raw.agg(F.max(F.struct("i94yr", "i94mon"))).first()[0] or {"i94yr": None, "i94mon": None}
    earlier = raw.where(~(F.col("i94yr").eqNullSafe(last["i94yr"]) & F.col("i94mon").eqNullSafe(last["i94mon"])))
    for name, table in (("old", earlier), ("new", raw)):
        copies.store_copy(records.latest_versions(table).select(records.CURRENT_COLUMNS), "cicid", f"{root}/{name}")
    return copies.compare_copies(spark, f"{root}/old", f"{root}/new", "cicid")


def reweight_trends(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The dashboard trends corrected for arrivals that have no document; the weights are stored."""
    m, out = _model(spark, folder), target or run_folder(spark, "weights")
    s, docs = m.sources, m.documents()
    cells = [tuple(row) for row in weighting.document_cells(docs).collect()]
    totals = [tuple(row) for row in weighting.raw_totals(s.arrivals, s.visa_purposes, s.travel_modes).collect()]
    weights = spark.createDataFrame(weighting.rake(cells, totals), "month int, visa string, mode string, weight double")
    weights.coalesce(1).write.mode("overwrite").parquet(out)
    weighted = weighting.with_month(docs).join(F.broadcast(spark.read.parquet(out)), list(weighting.MARGINS))
    return trends.trend_table(trends.trend_totals(weighted, weight=F.col("weight")))


def port_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of weekly traffic at each port of entry, with the day each one began."""
    return levels.port_levels(Sources.from_folder(spark, folder).arrivals)


def release_private_trends(spark: SparkSession, folder: str, epsilon: float = 1.0, target: str | None = None) -> DataFrame:
    """Noisy trend counts of all travellers, stored with the privacy budget they spend.

    New noise for the same travellers would spend more, so a release is kept
    under a digest of the counted data and returned when they are unchanged.
    By default all releases share a folder under the checkpoint root.
    """
    s = Sources.from_folder(spark, folder)
    fact = to_fact_columns(keep_clean(records.latest_versions(s.arrivals)))
    digest = fact.agg(F.count(F.lit(1)), *[F.bit_xor(F.xxhash64(F.lit(seed), *fact.columns)) for seed in (1, 2)]).first()
    name = hashlib.sha256(repr((*digest, epsilon)).encode()).hexdigest()[:32]
    out = f"{target or checkpoint_root(spark) + '/private_trends'}/{name}"
    schema = "trend string, bucket string, n bigint, epsilon double"
    try:
        released = spark.read.schema(schema).parquet(out)
    except Exception as error:
        if not is_missing_path(error):
            raise
        noisy = privacy.add_noise(privacy.trend_counts(fact, s.visa_purposes), epsilon)
        spark.createDataFrame([(*row, epsilon) for row in noisy], schema).coalesce(1).write.parquet(out)
        released = spark.read.schema(schema).parquet(out)
    return released.drop("epsilon")


def link_repeat_travellers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The traveller behind every passenger entry.

    The learnt weights of evidence and every linked pair with its probability
    are stored, and recall and precision by travel documents, which the linkage
    never sees.
    """
    root = target or run_folder(spark, "travellers")
    lists = read_table(spark, folder, "passenger_lists")
    linked = linkage.link_travellers(lists)
    weights = spark.createDataFrame(linked.weights, "evidence string, agreement string, one_person double, strangers double")
    for name, table in {"weights": weights.coalesce(1), "links": linked.links, "travellers": linked.travellers}.items():
        table.write.mode("overwrite").parquet(f"{root}/{name}")
    found = spark.read.schema("passenger_id bigint, traveller bigint").parquet(f"{root}/travellers")
    _store_metrics(spark, linkage.measure_links(found, lists), f"{root}/metrics")
    return found


def _latest_model(spark: SparkSession, folder: str) -> ArrivalModel:
    """The arrival model over the latest version of each record."""
    s = Sources.from_folder(spark, folder)
    latest = records.latest_versions(s.arrivals)
    return ArrivalModel(Sources(latest, s.country_codes, s.happiness_report, s.travel_modes, s.visa_purposes))


def release_anonymous_extract(spark: SparkSession, folder: str, k: int = 10, target: str | None = None) -> DataFrame:
    """Store an extract in which every traveller looks like at least k - 1 others,
    and beside it how many rows each level released or suppressed (level null)."""
    root = target or run_folder(spark, "extract")
    levels = release.anonymity_levels(_latest_model(spark, folder).result(), k)
    levels.write.mode("overwrite").parquet(f"{root}/groups")
    levels = spark.read.parquet(f"{root}/groups")
    release.release_rows(levels).write.mode("overwrite").parquet(f"{root}/extract")
    report = levels.groupBy("level").agg(F.sum("n").alias("rows"))
    report.write.mode("overwrite").parquet(f"{root}/report")
    suppressed = spark.read.parquet(f"{root}/report").where("level IS NULL").first()
    log.info("suppressed rows: %s", suppressed["rows"] if suppressed else 0)
    return spark.read.parquet(f"{root}/extract")


def stay_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of travellers still present after each number of days, per purpose."""
    s = Sources.from_folder(spark, folder)
    return analytics.stay_survival_curve(records.latest_versions(s.arrivals), s.visa_purposes)


def dedupe_raw_arrivals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the de-duplicated raw table and report repeated record ids."""
    out = target or run_folder(spark, "arrivals_distinct")
    records.distinct_with_counts(Sources.from_folder(spark, folder).arrivals).write.mode("overwrite").parquet(out)
    return records.repeated_record_report(spark.read.parquet(out))


def quarantine_rejected_arrivals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store every rejected raw row with the first rule it fails."""
    out = target or run_folder(spark, "quarantine")
    reject_arrivals(Sources.from_folder(spark, folder).arrivals).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cleaning_funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving each stage, from raw arrivals to published documents."""
    m = _model(spark, folder)
    return quality.cleaning_funnel_counts(m.sources.arrivals, m.star())


def unmatched_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Residence codes of cleaned arrivals with no scored country, and the rows lost."""
    m = _model(spark, folder)
    star = m.star()
    return quality.unmatched_country_codes(star.fact, star.happiness_dim, m.sources.country_codes)


def name_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which score-file names match the code book under each matching mode."""
    s = Sources.from_folder(spark, folder)
    return quality.name_match_report(s.country_codes, s.happiness_report)


def validate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report repeated dimension ids; fail the run when any exists."""
    star = _model(spark, folder).star()
    return quality.check_unique_keys(
        {"happiness_dim": star.happiness_dim, "mode_dim": star.mode_dim, "visa_dim": star.visa_dim}
    )


def raw_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, blanks and distinct values of every raw column."""
    return quality.raw_null_profile(Sources.from_folder(spark, folder).arrivals)


def code_domain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw mode, purpose and residence codes outside their lookups, with row counts."""
    s = Sources.from_folder(spark, folder)
    return quality.code_domain_check(
        s.arrivals, {"i94mode": s.travel_modes, "i94visa": s.visa_purposes, "i94res": s.country_codes}
    )


def late_filed_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows filed in a later period than their month of arrival."""
    return quality.late_filed_arrivals(Sources.from_folder(spark, folder).arrivals)


# --- sketches and samples ---------------------------------------------------------


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of stay per country, in one pass."""
    return sketches.approx_duration_quantiles(_docs(spark, folder))


def approx_distinct_airlines_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct carriers and admission numbers per residence code."""
    return sketches.approx_distinct_per_country(Sources.from_folder(spark, folder).arrivals)


def approx_heavy_hitter_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Ports and carriers holding at least one percent of raw arrivals."""
    return sketches.heavy_hitters(
        Sources.from_folder(spark, folder).arrivals, {"port": "i94port", "airline": "airline"}
    )


def sampled_trend_shares(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    """Purpose and gender shares estimated from a Bernoulli sample of documents."""
    return sketches.sampled_trend_shares(_docs(spark, folder), fraction)


# --- period runs ---------------------------------------------------------------------


# --- streaming jobs over the arrivals file as it lands ----------------------------


def _stream_paths(spark: SparkSession, name: str, target: str | None) -> streams.StreamPaths:
    root = target or run_folder(spark, name)
    return streams.StreamPaths(f"{root}/out", f"{root}/_checkpoint")


def _raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    # A pattern, so that the table may be one file or a folder of part files.
    return streams.raw_arrival_stream(spark, f"{folder.rstrip('/')}/arrivals.parque[t]")


def stream_clean_arrivals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean arrivals as they land, appending to the fact exactly once."""
    paths = _stream_paths(spark, "stream_fact", target)
    streams.clean_stream(_raw_stream(spark, folder), paths)
    return streams.read_stream_output(spark, paths.output, schema=schemas.FACT)


def stream_publish_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish documents as arrivals land, exactly once."""
    paths = _stream_paths(spark, "stream_documents", target)
    streams.publish_stream(_raw_stream(spark, folder), Sources.from_folder(spark, folder), paths)
    return streams.read_stream_output(spark, paths.output, "json", schemas.DOCUMENT)


def stream_trend_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Running dashboard counts by gender, purpose, weekday and airline."""
    paths = _stream_paths(spark, "stream_trends", target)
    streams.trend_counts_stream(_raw_stream(spark, folder), Sources.from_folder(spark, folder), paths)
    return streams.read_stream_output(spark, paths.output)


def stream_dedupe_records(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Pass each distinct raw arrival row downstream once."""
    paths = _stream_paths(spark, "stream_dedupe", target)
    streams.dedupe_stream(_raw_stream(spark, folder), paths)
    return streams.read_stream_output(spark, paths.output)


def stream_daily_counts_watermark(spark: SparkSession, folder: str, lateness: str = "7 days", target: str | None = None) -> DataFrame:
    """Daily arrival counts, each day final after the lateness allowance."""
    paths = _stream_paths(spark, "stream_daily", target)
    streams.daily_counts_stream(_raw_stream(spark, folder), paths, lateness)
    return streams.read_stream_output(spark, paths.output)


def alert_overstays(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Travellers still here after their admitted-until date, by alerts raised and withdrawn as records land."""
    paths = _stream_paths(spark, "stream_overstays", target)
    overstays.overstay_stream(_raw_stream(spark, folder), paths)
    return overstays.open_alerts(spark, paths.output)


# --- learning ------------------------------------------------------------------------


def _store_metrics(spark: SparkSession, metrics: dict[str, float], path: str) -> None:
    """Log test metrics and store them as one JSON row beside the model."""
    log.info("model metrics: %s", metrics)
    row = {k: float(v) for k, v in metrics.items()}
    spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").json(path)


def forecast_port_arrivals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Forecast of the last four weeks per port beside what came; the model, its
    errors and a forecast for the four weeks ahead are stored."""
    root = target or run_folder(spark, "port_forecast")
    found = forecast.forecast_port_arrivals(Sources.from_folder(spark, folder).arrivals, f"{root}/model")
    if found.metrics:
        _store_metrics(spark, found.metrics, f"{root}/metrics")
    found.ahead.write.mode("overwrite").parquet(f"{root}/ahead")
    return found.withheld
