"""Delimited text in and out: loading lookup files and exporting tables.

Writers quote any field holding the delimiter, a quote or a line break,
double embedded quotes, keep leading and trailing blanks, and write null as a
marker distinct from empty text, so every export reads back to the same rows
with ``read_delimited``. Readers always take a declared schema and bind
columns by position; malformed fields fail the job instead of becoming null.
With the default marker ``\\N``, text that starts with a backslash is written
with one more, so that no text looks like the marker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Null marker written for missing values; empty text stays empty.
NULL_MARKER = "\\N"


def _writer(df: DataFrame, sep: str, header: bool, null_value: str, mode: str):
    if len(sep) != 1:
        raise ValueError("the delimiter must be one character")
    return (
        df.write.mode(mode)
        .option("sep", sep)
        .option("header", header)
        .option("nullValue", null_value)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss")
    )


def _change_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with every text column changed."""
    return df.withColumns({f.name: change(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, T.StringType)})


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = False,
    null_value: str = NULL_MARKER,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` as delimited part files; ``overwrite`` replaces the folder.

    With ``partition_by``, only the partitions present in ``df`` are replaced.
    """
    if null_value == NULL_MARKER:
        df = _change_text(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = _writer(df, sep, header, null_value, mode)
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    header: bool = False,
    null_value: str = NULL_MARKER,
) -> DataFrame:
    """Read delimited files with a declared schema, columns bound by position.

    ``header`` skips the first line of every file. A UTF-8 byte-order mark
    before the header is ignored with it. Quoted fields may span lines.
    """
    found = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("enforceSchema", True)
        .option("nullValue", null_value)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    if null_value != NULL_MARKER:
        return found
    return _change_text(found, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(c))


def load_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    header_lines: int = 1,
) -> DataFrame:
    """Load a lookup source file: ``header_lines`` header lines skipped in
    every file, fields bound to ``schema`` by position, empty fields read as
    null, malformed fields failing the load.

    Zero or one header line uses the CSV reader directly. More header lines
    are dropped per file from the whole file's text, which suits lookup-sized
    files (each file is one value) whose fields hold no line breaks.
    """
    if header_lines < 0:
        raise ValueError("header_lines must be zero or more")
    if header_lines <= 1:
        return read_delimited(spark, path, schema, sep=sep, header=header_lines == 1, null_value="")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    lines = (
        spark.read.text(path, wholetext=True)
        .select(F.explode(F.slice(F.split("value", "\r?\n"), header_lines + 1, 1 << 30)).alias("line"))
        .where(F.col("line") != "")
    )
    options = {"sep": sep, "mode": "FAILFAST", "nullValue": "", "quote": '"', "escape": '"'}
    return lines.select(F.from_csv("line", ddl, options).alias("r")).select("r.*")


def export_table(spark: SparkSession, table: str, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Export every row of a catalog table as headerless delimited files."""
    write_delimited(spark.table(table), path, sep=sep, mode=mode)


def export_query(spark: SparkSession, query: str | DataFrame, path: str, sep: str = "|", mode: str = "overwrite") -> DataFrame:
    """Export the rows of a SQL query (or DataFrame) as headerless delimited
    text, then return the folder read back with the query's schema."""
    df = spark.sql(query) if isinstance(query, str) else query
    write_delimited(df, path, sep=sep, mode=mode)
    return read_delimited(spark, path, df.schema, sep=sep)
