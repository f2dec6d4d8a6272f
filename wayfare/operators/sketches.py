"""Approximate and sampled summaries, each computed in one pass.

- Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary
  per group): memory per group is fixed by the accuracy, not by group size.
- Distinct counts use HyperLogLog++ (``approx_count_distinct``): a few
  kilobytes per group, merged across tasks.
- Heavy hitters are exact counts: the candidate values (ports, carriers)
  number in the thousands, so a partial aggregate per task shrinks the data
  to one row per value before the shuffle, which beats a sketch on both
  accuracy and cost. Rows are counted per (port, carrier) combination in one
  scan, and each combination then counts under both dimensions.
- Sampled shares keep each document independently with a fixed probability
  (Bernoulli sampling, ``DataFrame.sample``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.trends import share_of_total


def _rows() -> Column:
    """Count of rows, nulls included."""
    return F.count(F.lit(1))


def approx_duration_quantiles(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country: documents and approximate p50, p90 and p99 of stay.

    ``accuracy`` bounds the rank error to n / accuracy per country.
    """
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        docs.groupBy("country")
        .agg(_rows().alias("n"), q.alias("_q"))
        .select(
            "country",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_distinct_per_country(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per residence code: exact rows and estimated distinct carriers and admissions."""
    return (
        raw.where(F.col("i94res").isNotNull())
        .groupBy("i94res")
        .agg(
            _rows().alias("rows"),
            F.approx_count_distinct("airline", rsd).alias("airlines_est"),
            F.approx_count_distinct("admnum", rsd).alias("admissions_est"),
        )
    )


def heavy_hitters(raw: DataFrame, dimensions: dict[str, str], min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, per dimension.

    ``dimensions`` maps a dimension name to a raw text column; null values are
    not candidates. The total row count comes from the same scan: every row
    contributes one row-count entry.
    """
    names = list(dimensions)
    # Count each combination of the candidate columns first; only those
    # combination rows are then expanded into (dimension, value) pairs.
    combos = raw.groupBy(*dimensions.values()).agg(_rows().alias("_n"))
    pairs = F.array(
        F.struct(F.lit("_rows").alias("dimension"), F.lit(None).cast("string").alias("value")),
        *[F.struct(F.lit(n).alias("dimension"), F.col(c).alias("value")) for n, c in dimensions.items()],
    )
    counts = (
        combos.select(F.explode(pairs).alias("p"), "_n")
        .where((F.col("p.dimension") == "_rows") | F.col("p.value").isNotNull())
        .groupBy("p.dimension", "p.value")
        .agg(F.sum("_n").alias("n_est"))
    )
    total = F.max(F.when(F.col("dimension") == "_rows", F.col("n_est"))).over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where((F.col("dimension").isin(*names)) & (F.col("n_est") >= F.col("_total") * F.lit(min_share)))
        .select("dimension", "value", "n_est")
    )


def sampled_trend_shares(docs: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Purpose and gender shares estimated from a Bernoulli sample of documents."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = docs.sample(withReplacement=False, fraction=fraction, seed=seed)
    pairs = F.array(
        F.struct(F.lit("purpose").alias("trend"), F.col("visa").alias("bucket")),
        F.struct(F.lit("gender").alias("trend"), F.col("gender").alias("bucket")),
    )
    return (
        sample.select(F.explode(pairs).alias("p"))
        .groupBy("p.trend", "p.bucket")
        .agg(_rows().alias("sampled"))
        .withColumn("share_est", share_of_total("sampled", "trend"))
    )


def share_error_bound(p: float, fraction: float, n_docs: int) -> float:
    """The stated 99% error bound of a sampled share: 3 standard errors + 0.001."""
    return 3 * math.sqrt(p * (1 - p) / (fraction * n_docs)) + 0.001
