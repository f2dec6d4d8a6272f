"""Shared pieces of the corpus operators: Arrow batches, staged tables, files."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wayfare
from wayfare.session import run_folder

#: Text bytes that one Python step handles at a time; a longer text is a step of its own.
SLICE_BYTES = 4 << 20

#: The bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


PACKAGE_FILE = "wayfare-package.zip"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, once per session, so that they need not have it installed."""
    context = spark.sparkContext
    if any(path.endswith(PACKAGE_FILE) for path in context.listFiles):
        return
    root = Path(wayfare.__file__).parent
    target = Path(tempfile.mkdtemp(prefix="wayfare-package-")) / PACKAGE_FILE
    with zipfile.ZipFile(target, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    context.addPyFile(str(target))


def text_or_empty(text_column: str = "text") -> Column:
    return F.coalesce(F.col(text_column), F.lit(""))


def slices(batch: pa.RecordBatch, text_index: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text."""
    sizes = pc.binary_length(batch.column(text_index)).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if total and total + (size or 0) > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    columns_of: Callable[[list[str]], Sequence[Sequence[Any]]],
    schema: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One output row per document: its id, then what ``columns_of`` gives for the texts.

    ``schema`` declares the columns after the id. Only the id and the text are
    read, so other columns of ``docs`` can have any name. A null text is empty.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    full = f"{id_column} {docs.schema[id_column].dataType.simpleString()}, {schema}"
    arrow = arrow_schema(full)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = columns_of(part.column(1).to_pylist())
                arrays = [part.column(0)]
                arrays += [pa.array(values, field.type) for values, field in zip(found, list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return rows.mapInArrow(convert, full)


def transform_rows(
    docs: DataFrame, transform: Callable[[pa.RecordBatch, list[str]], pa.RecordBatch], text_column: str = "text"
) -> DataFrame:
    """Whole rows changed or dropped in view of their texts; a null text counts as empty.

    ``transform`` gets some rows and their texts and returns rows of the same columns.
    """
    ship_package(docs.sparkSession)
    place = docs.columns.index(text_column)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, place):
                yield transform(part, [text or "" for text in part.column(place).to_pylist()])

    return docs.mapInArrow(convert, docs.schema)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


class Stages:
    """Intermediate tables of one run, written below the shared checkpoint folder.

    A written table cuts the lineage, so a lost executor costs only the step
    at work. ``drop`` removes a table that this object wrote and that no
    later step reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = run_folder(spark, name)
        self._paths: dict[int, str] = {}

    def write(self, frame: DataFrame, name: str) -> DataFrame:
        path = f"{self._folder}/{name}-{uuid.uuid4().hex[:8]}"
        frame.write.parquet(path)
        stored = self._spark.read.schema(frame.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, *frames: DataFrame) -> None:
        jvm = self._spark.sparkContext._jvm
        for frame in frames:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(frame)))
            files = path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
            files.delete(path, True)


@lru_cache(maxsize=8)
def read_bytes(path: str) -> bytes:
    """A tokenizer file. The driver reads it and ships it, so executors need no copy."""
    return Path(path).read_bytes()
