"""Reading warehouse tables over a database connection in parallel.

A plain JDBC read is a single task. ``read_jdbc_table`` splits the read into
``num_partitions`` range queries on a numeric column, with bounds taken from
the table itself when not given, so each executor pulls its own slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest value of ``column``, fetched as one pushed-down query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties).collect()[0]
    lo = 0 if row["lo"] is None else int(row["lo"])
    hi = lo if row["hi"] is None else int(row["hi"])
    return lo, hi


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a whole table; range-partitioned when ``partition_column`` is set.

    Rows outside the bounds are still read (by the first and last slices);
    the bounds only decide how the range is split.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if not partition_column:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        lower_bound, upper_bound = jdbc_bounds(spark, url, table, partition_column, props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=max(upper_bound, lower_bound + 1),
        numPartitions=num_partitions,
        properties=props,
    )
