"""Forecast of the daily arrivals at each port of entry.

All ports share one calendar: the total of a day follows the weekday and the
season, which a Poisson regression learns from past totals. A port's part of it
is its share of all past arrivals, which is far steadier than its own short
daily series.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions import SAS_EPOCH, as_number
from wayfare.session import checkpoint_root

HORIZON_DAYS = 28
#: With a shorter history the season cannot be learned; recent means are used.
LEAST_HISTORY_DAYS = 56

_YEAR = "2 * pi() * day_number / 365.25"
_FEATURES = {
    **{f"weekday_{i}": f"CAST(pmod(day_number, 7) = {i} AS DOUBLE)" for i in range(1, 7)},
    "sin_1": f"sin({_YEAR})",
    "cos_1": f"cos({_YEAR})",
    "sin_2": f"sin(2 * {_YEAR})",
    "cos_2": f"cos(2 * {_YEAR})",
}


@dataclass
class PortForecast:
    """Forecasts of the withheld days beside what came, and of the days ahead."""

    withheld: DataFrame
    ahead: DataFrame
    metrics: dict[str, float]


def fit_calendar(totals: DataFrame) -> PipelineModel:
    """Learn daily totals (day_number, n) from weekday and season."""
    features = ", ".join(f"{text} AS {name}" for name, text in _FEATURES.items())
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {features} FROM __THIS__"),
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="n", predictionCol="total", regParam=1e-6),
    ]).fit(totals)


def _forecast(counts: DataFrame, first: int, last: int, model_path: str | None) -> DataFrame:
    """Port forecasts for the HORIZON_DAYS after ``last``, from the days up to it."""
    spark = counts.sparkSession
    past = F.when(F.col("day_number") <= last, F.col("n"))
    recent = F.when(F.col("day_number").between(last - HORIZON_DAYS + 1, last), F.col("n"))
    ports = counts.groupBy("i94port").agg(
        F.coalesce(F.sum(past), F.lit(0)).alias("past"),
        (F.coalesce(F.sum(recent), F.lit(0)) / HORIZON_DAYS).alias("baseline"),
    )
    days = F.sequence(*[F.lit(d).cast("bigint") for d in (last + 1, last + HORIZON_DAYS)])
    ports = ports.select("*", F.explode(days).alias("day_number"))
    if last - first + 1 < LEAST_HISTORY_DAYS:
        return ports.select("i94port", "day_number", "baseline", F.col("baseline").alias("predicted"))
    arrived = counts.where(F.col("day_number") <= last).groupBy("day_number").agg(F.sum("n").alias("n"))
    totals = spark.range(first, last + 1).withColumnRenamed("id", "day_number").join(arrived, "day_number", "left").na.fill(0)
    model = fit_calendar(totals)
    if model_path:
        model.write().overwrite().save(model_path)
    ahead = model.transform(spark.range(last + 1, last + HORIZON_DAYS + 1).withColumnRenamed("id", "day_number"))
    everything = arrived.agg(F.sum("n")).first()[0]
    return ports.join(ahead.select("day_number", "total"), "day_number").select(
        "i94port", "day_number", "baseline", (F.col("total") * F.col("past") / everything).alias("predicted")
    )


def forecast_port_arrivals(raw: DataFrame, model_path: str | None = None) -> PortForecast:
    """Forecast the last four weeks from the days before, and the four weeks ahead.

    Every port has a row for each day. Rows without an arrival day do not count
    as arrivals. The metrics are mean absolute errors beside those of each
    port's mean over the four weeks before. The saved model knows all days.
    """
    checkpoint_root(raw.sparkSession)
    number = F.floor(as_number("arrdate")).alias("day_number")
    counts = raw.groupBy("i94port", number).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    first, last = counts.agg(F.min("day_number"), F.max("day_number")).first()
    day = F.date_add(F.lit(SAS_EPOCH), F.col("day_number").cast("int")).alias("day")
    if last is None:  # no arrival day at all
        empty = counts.where(F.lit(False)).select("i94port", day, F.col("n").alias("actual"), F.lit(0.0).alias("predicted"))
        return PortForecast(empty, empty.drop("actual"), {})
    tested = (
        _forecast(counts, first, last - HORIZON_DAYS, None)
        .join(counts, ["i94port", "day_number"], "left")
        .select("i94port", day, F.coalesce("n", F.lit(0)).alias("actual"), "predicted", "baseline")
        .checkpoint(eager=True)
    )
    errors = {}
    daily = tested.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("actual", "predicted", "baseline")])
    for name, rows in (("daily_total", daily), ("port_day", tested)):
        for forecast in ("predicted", "baseline"):
            errors[f"{name}_error_{forecast}"] = rows.agg(F.avg(F.abs(F.col("actual") - F.col(forecast)))).first()[0]
    ahead = _forecast(counts, first, last, model_path).select("i94port", day, "predicted")
    return PortForecast(tested.drop("baseline"), ahead, errors)
