"""Lazy building blocks shared by the jobs and queries: the cleaned fact, the
star schema, the labelled result and the search documents, all derived from
one set of sources without writing anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.cleaning import clean_arrivals
from wayfare.operators.enrich import Baseline, build_documents, fetch_baseline
from wayfare.operators.star import Star
from wayfare.sources.tables import Sources


@dataclass
class ArrivalModel:
    """Sources plus the derived fact, star schema, result and documents."""

    sources: Sources
    match: str = "rtrim"

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, match: str = "rtrim") -> "ArrivalModel":
        return cls(Sources.from_folder(spark, folder), match)

    def fact(self) -> DataFrame:
        return clean_arrivals(self.sources.arrivals)

    def star(self, fact: DataFrame | None = None) -> Star:
        return Star.from_sources(self.sources, self.fact() if fact is None else fact, self.match)

    def result(self, with_scores: bool = False) -> DataFrame:
        return self.star().result(with_scores=with_scores)

    def baseline(self) -> Baseline:
        return fetch_baseline(self.star().happiness_dim)

    def documents(self, fact: DataFrame | None = None) -> DataFrame:
        star = self.star(fact)
        return build_documents(star.result(with_scores=True), fetch_baseline(star.happiness_dim))
