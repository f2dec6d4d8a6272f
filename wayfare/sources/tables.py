"""Readers for the arrival tables stored as Parquet, with declared schemas.

A folder holds one Parquet file or folder per table, named ``<table>.parquet``.
Declaring the schema means Spark never infers types, and lets the scan read
only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare import schemas
from wayfare.session import is_missing_path
from wayfare.sources.delimited import load_delimited

TABLE_SCHEMAS = {
    "arrivals": schemas.RAW_ARRIVALS,
    "country_codes": schemas.COUNTRY_CODES,
    "happiness_report": schemas.HAPPINESS_REPORT,
    "travel_modes": schemas.TRAVEL_MODES,
    "visa_purposes": schemas.VISA_PURPOSES,
    "passenger_lists": schemas.PASSENGER_LISTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the arrival tables from ``folder`` with its declared schema.

    A lookup without a Parquet file is read from ``<table>.csv``: comma
    separated, with one header line and the columns in the schema's order.
    """
    try:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
    except Exception as error:
        if name in ("arrivals", "passenger_lists") or not is_missing_path(error):
            raise
        return load_delimited(spark, f"{folder.rstrip('/')}/{name}.csv", TABLE_SCHEMAS[name])


class Sources:
    """The five inputs of the arrival jobs.

    Built from DataFrames, or from a folder with ``from_folder``, in which
    case each table is opened only when a job first uses it.
    """

    def __init__(
        self,
        arrivals: DataFrame | None = None,
        country_codes: DataFrame | None = None,
        happiness_report: DataFrame | None = None,
        travel_modes: DataFrame | None = None,
        visa_purposes: DataFrame | None = None,
        *,
        spark: SparkSession | None = None,
        folder: str | None = None,
    ):
        self._frames = {
            "arrivals": arrivals,
            "country_codes": country_codes,
            "happiness_report": happiness_report,
            "travel_modes": travel_modes,
            "visa_purposes": visa_purposes,
        }
        self._spark, self._folder = spark, folder

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        return cls(spark=spark, folder=folder)

    def _get(self, name: str) -> DataFrame:
        if self._frames[name] is None:
            if self._folder is None:
                raise ValueError(f"no {name} table given")
            self._frames[name] = read_table(self._spark, self._folder, name)
        return self._frames[name]

    @property
    def arrivals(self) -> DataFrame:
        return self._get("arrivals")

    @property
    def country_codes(self) -> DataFrame:
        return self._get("country_codes")

    @property
    def happiness_report(self) -> DataFrame:
        return self._get("happiness_report")

    @property
    def travel_modes(self) -> DataFrame:
        return self._get("travel_modes")

    @property
    def visa_purposes(self) -> DataFrame:
        return self._get("visa_purposes")
