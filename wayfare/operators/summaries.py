"""Small summaries of each filing period that answer questions about any span of periods.

A summary holds a count and two sketches: one estimates distinct record ids,
the other quantiles of the length of stay. Both can be merged, so a span is
answered from the summaries of its periods, and the fact is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.sources.periods import PERIOD_COLUMNS

#: 2^14 registers estimate distinct values to about 0.8 %; quantiles are off by about 0.2 % of the rows.
DISTINCT_BITS = 14
QUANTILE_SIZE = 1600


def summarize_by_period(fact: DataFrame) -> DataFrame:
    """One summary per filing period and purpose code of a fact with period columns."""
    return fact.groupBy(*PERIOD_COLUMNS, "visa_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("id", F.lit(DISTINCT_BITS)).alias("ids"),
        F.kll_sketch_agg_bigint(F.col("duration").cast("bigint"), F.lit(QUANTILE_SIZE)).alias("durations"),
    )


def answer_spans(summaries: DataFrame) -> DataFrame:
    """For every span of stored periods and purpose code: rows, distinct records, median and 90th percentile of stay."""
    period = F.struct(*PERIOD_COLUMNS)
    periods = summaries.select(period.alias("p")).distinct()
    spans = periods.select(F.col("p").alias("first")).join(periods.select(F.col("p").alias("last")), F.col("first") <= F.col("last"))
    inside = summaries.withColumn("p", period).join(F.broadcast(spans), F.col("p").between(F.col("first"), F.col("last")))
    merged = inside.groupBy("first", "last", "visa_type").agg(
        F.sum("n").alias("n"), F.hll_union_agg("ids").alias("ids"), F.kll_merge_agg_bigint("durations", F.lit(QUANTILE_SIZE)).alias("durations")
    )
    year, month = PERIOD_COLUMNS
    return merged.select(
        F.col(f"first.{year}").alias("from_year"), F.col(f"first.{month}").alias("from_month"),
        F.col(f"last.{year}").alias("to_year"), F.col(f"last.{month}").alias("to_month"), "visa_type", "n",
        F.hll_sketch_estimate("ids").alias("records"),
        *[F.kll_sketch_get_quantile_bigint("durations", F.lit(q)).cast("double").alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))],
    )
