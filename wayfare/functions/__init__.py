"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from wayfare.functions.columns import (
    SAS_EPOCH,
    age_band,
    as_number,
    baseline_flag,
    day_of_week,
    is_missing,
    iso_midnight,
    sas_days_to_date,
    stay_bucket,
    stay_duration,
    truncate_to_int,
)

__all__ = [
    "SAS_EPOCH",
    "age_band",
    "as_number",
    "baseline_flag",
    "day_of_week",
    "is_missing",
    "iso_midnight",
    "sas_days_to_date",
    "stay_bucket",
    "stay_duration",
    "truncate_to_int",
]
