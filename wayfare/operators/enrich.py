"""Enrichment: compare each labelled arrival with a baseline country and
shape it as a flat search document.

The baseline is one row of the country-score dimension (by default the
United States). It is fetched once, as a single row, and inlined into the
projection as literals, so the flags are plain column expressions that Spark
constant-folds; no join or cross product with the fact is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions import baseline_flag, day_of_week, iso_midnight

BASELINE_COUNTRY = "United States"

DOCUMENT_COLUMNS = [
    "id",
    "arrival_date",
    "departure_date",
    "age",
    "gender",
    "visa",
    "mode",
    "airline",
    "duration",
    "country",
    "region",
    "happiness_score",
    "economy",
    "is_more_happy",
    "is_better_economy",
    "day",
]


class MissingBaselineError(ValueError):
    """Raised when the dimension has no row for the baseline country."""


@dataclass(frozen=True)
class Baseline:
    id: int
    country: str
    happiness_score: Decimal | None
    economy: Decimal | None


def baseline_rows(happiness_dim: DataFrame, country: str = BASELINE_COUNTRY) -> DataFrame:
    """The dimension row named exactly ``country``, lowest id first, at most one."""
    return (
        happiness_dim.where(F.col("country") == F.lit(country))
        .select("id", "country", "happiness_score", "economy")
        .orderBy(F.col("id").asc_nulls_last())
        .limit(1)
    )


def fetch_baseline(happiness_dim: DataFrame, country: str = BASELINE_COUNTRY) -> Baseline:
    """Fetch the baseline scores; fail clearly when the country is absent."""
    rows = baseline_rows(happiness_dim, country).collect()
    if not rows:
        raise MissingBaselineError(
            f"no row named {country!r} in the country-score dimension; "
            "every arrival is compared with it, so the job cannot continue"
        )
    r = rows[0]
    return Baseline(r["id"], r["country"], r["happiness_score"], r["economy"])


def fill_missing_text(df: DataFrame, value: str = "NA") -> DataFrame:
    """Replace nulls in every text column with ``value``; empty text stays."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.na.fill(value, subset=text_cols) if text_cols else df


def build_documents(scored_result: DataFrame, baseline: Baseline) -> DataFrame:
    """One flat document per labelled arrival that carries its scores.

    Null text (a non-air arrival's airline) becomes 'NA'. Dates become
    midnight ISO text, scores become doubles after the comparisons, and the
    two flags say whether the country beats the baseline ('False' on a tie,
    'True' for a null score). ``day`` is the weekday, 1 Sunday to 7 Saturday.
    Extra columns of ``scored_result`` (such as a filing period) follow.
    """
    filled = fill_missing_text(scored_result)
    base = set(DOCUMENT_COLUMNS) | {"arrival_country"}
    extra = [c for c in scored_result.columns if c not in base]
    return filled.select(
        F.col("id"),
        iso_midnight("arrival_date").alias("arrival_date"),
        iso_midnight("departure_date").alias("departure_date"),
        F.col("age"),
        F.col("gender"),
        F.col("visa"),
        F.col("mode"),
        F.col("airline"),
        F.col("duration"),
        F.col("country"),
        F.col("region"),
        F.col("happiness_score").cast("double").alias("happiness_score"),
        F.col("economy").cast("double").alias("economy"),
        baseline_flag("happiness_score", baseline.happiness_score).alias("is_more_happy"),
        baseline_flag("economy", baseline.economy).alias("is_better_economy"),
        day_of_week("arrival_date").alias("day"),
        *[F.col(c) for c in extra],
    )
