"""Cleaning rules that turn raw arrival records into the arrival fact.

A raw row survives when

1. none of arrdate, depdate, i94res, i94bir, gender, i94visa, i94mode is
   null (NaN counts as null); cicid and airline may be null,
2. it is an air arrival (mode 1) with a carrier, or a sea, land or
   not-reported arrival (modes 2, 3, 9) without one; unknown modes fail,
3. it does not depart before it arrives (same-day stays survive).

Rows dropped here never reach the star schema or the documents, so every
trend describes only completed, consistent stays. All rules are plain column
predicates: the cleaning runs in one stage with no shuffle, and the null
tests reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions import is_missing, sas_days_to_date, stay_duration, truncate_to_int

# Raw column -> fact column, in fact order (duration is derived).
RAW_TO_FACT = [
    ("cicid", "id"),
    ("arrdate", "arrival_date"),
    ("depdate", "departure_date"),
    ("i94res", "arrival_country"),
    ("i94bir", "age"),
    ("gender", "gender"),
    ("i94visa", "visa_type"),
    ("i94mode", "mode"),
    ("airline", "airline"),
]

# Raw columns that must be present; all numeric except gender.
REQUIRED_NUMERIC = ["arrdate", "depdate", "i94res", "i94bir", "i94visa", "i94mode"]
REQUIRED_TEXT = ["gender"]

AIR_MODE = 1
NON_AIR_MODES = (2, 3, 9)

# Rejection reasons, in the order the rules are tested.
REASONS = ("missing_value", "mode_airline", "negative_stay")

FACT_COLUMNS = [new for _, new in RAW_TO_FACT] + ["duration"]


def is_complete() -> Column:
    """Every required raw column is present and not NaN."""
    cond = None
    for c in REQUIRED_NUMERIC:
        term = ~is_missing(c)
        cond = term if cond is None else cond & term
    for c in REQUIRED_TEXT:
        cond = cond & F.col(c).isNotNull()
    return cond


def mode_matches_airline(mode: str = "i94mode", airline: str = "airline") -> Column:
    """Air rows carry a carrier; sea, land and not-reported rows carry none."""
    m, a = F.col(mode), F.col(airline)
    return ((m == AIR_MODE) & a.isNotNull()) | (m.isin(*NON_AIR_MODES) & a.isNull())


def stay_not_negative(arrival: str = "arrdate", departure: str = "depdate") -> Column:
    """Departure is not before arrival, compared on the raw day numbers."""
    return (F.col(departure) - F.col(arrival)) >= 0


def rejection_reason() -> Column:
    """The first rule a raw row fails, or null when it passes all of them."""
    return (
        F.when(~is_complete(), F.lit(REASONS[0]))
        .when(~mode_matches_airline(), F.lit(REASONS[1]))
        .when(~stay_not_negative(), F.lit(REASONS[2]))
    )


def keep_clean(raw: DataFrame) -> DataFrame:
    """Raw rows that pass every rule, with their raw columns unchanged."""
    return raw.where(is_complete() & mode_matches_airline() & stay_not_negative())


def to_fact_columns(clean: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Project clean raw rows to the ten fact columns (plus ``extra``)."""
    return clean.select(
        truncate_to_int("cicid").alias("id"),
        sas_days_to_date("arrdate").alias("arrival_date"),
        sas_days_to_date("depdate").alias("departure_date"),
        truncate_to_int("i94res").alias("arrival_country"),
        truncate_to_int("i94bir").alias("age"),
        F.col("gender"),
        truncate_to_int("i94visa").alias("visa_type"),
        truncate_to_int("i94mode").alias("mode"),
        F.col("airline"),
        stay_duration("depdate", "arrdate").alias("duration"),
        *(extra or []),
    )


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """The ten-column arrival fact: one row per raw row passing every rule.

    Repeated raw rows stay repeated; gender and airline are copied byte for
    byte. Codes are not checked against the lookups here: unknown codes are
    dropped later by the inner joins of the star schema.
    """
    return to_fact_columns(keep_clean(raw))


def clean_arrivals_with_period(raw: DataFrame) -> DataFrame:
    """The fact plus the filing period (period_year, period_month) of each row."""
    return to_fact_columns(
        keep_clean(raw),
        [
            truncate_to_int("i94yr").alias("period_year"),
            truncate_to_int("i94mon").alias("period_month"),
        ],
    )


def reject_arrivals(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning rejects, with the first rule it fails."""
    cols = [src for src, _ in RAW_TO_FACT]
    return (
        raw.select(*cols, rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )
