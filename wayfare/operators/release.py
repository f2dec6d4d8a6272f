"""Traveller-level extracts in which nobody stands out.

Each released row describes its traveller only as far as at least k travellers
share the description (k-anonymity). Detail is given up step by step, and rows
that stay rare at the coarsest step are suppressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions import age_band
from wayfare.operators.records import repeat_rows

EXTRACT_COLUMNS = [
    "month", "country", "region", "age_from", "age_to", "gender", "visa", "mode", "level", "duration",
]


def anonymity_levels(result: DataFrame, k: int = 10) -> DataFrame:
    """Count equal travellers and give each group its level of detail.

    Level 1 keeps the age, 2 a ten-year age band, 3 drops the country, 4 the age
    as well. A row is released at the first level where at least k rows not yet
    released share its description; level null means suppressed. Rows are
    counted by description and stay first, so the windows meet one row per
    combination of values, however many travellers share it.
    """
    month = F.trunc("arrival_date", "month")
    groups = result.groupBy(month.alias("month"), "country", "region", "age", "gender", "visa", "mode", "duration").agg(
        F.count(F.lit(1)).alias("n")
    )
    band = age_band("age")
    always = {c: F.col(c) for c in ("month", "region", "gender", "visa", "mode")}
    no_text, no_age = F.lit(None).cast("string"), F.lit(None).cast("int")
    levels = [
        {**always, "country": F.col("country"), "age_from": F.col("age"), "age_to": F.col("age")},
        {**always, "country": F.col("country"), "age_from": band, "age_to": band + 9},
        {**always, "country": no_text, "age_from": band, "age_to": band + 9},
        {**always, "country": no_text, "age_from": no_age, "age_to": no_age},
    ]
    groups = groups.withColumn("level", F.lit(None).cast("int"))
    for level, description in enumerate(levels, 1):
        alike = Window.partitionBy(*description.values())
        waiting = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(alike)
        groups = groups.withColumn("_alike", waiting).withColumn(
            "level", F.when(F.col("level").isNull() & (F.col("_alike") >= k), level).otherwise(F.col("level"))
        )

    def at_level(name: str):
        value = F.lit(None)
        for level, description in enumerate(levels, 1):
            value = F.when(F.col("level") == level, description[name]).otherwise(value)
        return value.alias(name)

    return groups.select(*[at_level(c) for c in EXTRACT_COLUMNS[:8]], "level", "duration", "n")


def release_rows(levels: DataFrame) -> DataFrame:
    """One row per released traveller."""
    return repeat_rows(levels.where(F.col("level").isNotNull()), "n").select(*EXTRACT_COLUMNS)
