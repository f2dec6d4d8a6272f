"""Weights that make the published documents describe all arrivals.

Cleaning and unscored countries remove more arrivals of some kinds than of
others. Raking gives every document a weight, so that weighted documents match
the raw records by month of arrival, purpose and mode of travel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions import sas_days_to_date

MARGINS = ("month", "visa", "mode")


class WeightsNotFound(ValueError):
    """The documents cannot be weighted to match the raw totals."""


def raw_totals(arrivals: DataFrame, visa_purposes: DataFrame, travel_modes: DataFrame) -> DataFrame:
    """Raw records per month of arrival (1 to 12), purpose and mode, where all three are known."""
    visas = visa_purposes.select(F.col("id").cast("double").alias("i94visa"), "visa")
    modes = travel_modes.select(F.col("id").cast("double").alias("i94mode"), "mode")
    counts = arrivals.groupBy(F.month(sas_days_to_date("arrdate")).alias("month"), "i94visa", "i94mode").agg(F.count(F.lit(1)).alias("n"))
    labelled = counts.where("month IS NOT NULL").join(visas, "i94visa").join(modes, "i94mode")
    return labelled.groupBy(*MARGINS).agg(F.sum("n").alias("n"))


def document_cells(documents: DataFrame) -> DataFrame:
    """Documents per month of arrival, purpose and mode."""
    return with_month(documents).groupBy(*MARGINS).agg(F.count(F.lit(1)).alias("n"))


def with_month(documents: DataFrame) -> DataFrame:
    return documents.withColumn("month", F.month(F.substring("arrival_date", 1, 10).cast("date")))


def rake(cells: list[tuple], totals: list[tuple], tolerance: float = 1e-6, rounds: int = 10_000) -> list[tuple]:
    """(month, visa, mode, weight) for every cell of (month, visa, mode, n).

    Both lists have at most twelve months times purposes times modes. Totals
    whose month, purpose or mode no cell has are left out. Raises
    WeightsNotFound when some total can't be matched to within ``tolerance``.
    """
    values = [{cell[margin] for cell in cells} for margin in range(3)]
    totals = [total for total in totals if all(total[margin] in values[margin] for margin in range(3))]
    counts = np.array([cell[3] for cell in cells], dtype=float)
    places, wanted = [], []
    for margin in range(3):
        names = sorted(values[margin])
        places.append(np.array([names.index(cell[margin]) for cell in cells], dtype=int))
        wanted.append(np.array([sum(total[3] for total in totals if total[margin] == name) for name in names], dtype=float))
    weights = np.ones(len(cells))
    for _ in range(rounds):
        for place, want in zip(places, wanted):
            weights *= (want / np.maximum(np.bincount(place, counts * weights, len(want)), 1e-300))[place]
        found = [np.bincount(place, counts * weights, len(want)) for place, want in zip(places, wanted)]
        if all(np.all(np.abs(have - want) <= tolerance * want) for have, want in zip(found, wanted)):
            return [(*cell[:3], float(weight)) for cell, weight in zip(cells, weights)]
    raise WeightsNotFound("the documents can't be weighted to match the raw totals by month, purpose and mode")
