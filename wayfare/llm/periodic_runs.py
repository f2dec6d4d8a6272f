"""Periodic runs: stretches of text in which some words repeat over and over.

A run is a stretch of words with smallest period p that lasts at least four
periods and six words, and that no neighbouring word continues. Periods are
searched by octave, from 2^k to 2^(k+1) words. For each octave, a text is cut
into overlapping tiles, larger ones for longer periods. In a tile, boundaries
stand so close that every run of the octave crosses one, and two Z-functions
at a boundary tell for all periods at once how far words repeat after it and
before it. Tiles are solved independently, in any task. The fragments are then
shuffled by text and period and joined where they touch.

Most text has no such runs: a tile is made only where, over three periods,
every three words in a row return soon enough.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.common import WHITESPACE, Stages, arrow_schema, map_texts, ship_package

MIN_WORDS, MIN_PERIODS = 6, 4

#: Words between the first and the last boundary of a tile, or one boundary if they stand further apart.
TILE_WORDS = 4096

WORD = re.compile(f"[^{WHITESPACE}]+")

TILES = "tiles array<struct<octave int, first int, count int, start int, words array<int>>>"
RUN = "struct<start:bigint,period:bigint,length:bigint>"


def z_function(values: Sequence[int]) -> list[int]:
    """For each place, how many values from there on equal the first ones."""
    n = len(values)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def cut_tiles(words: list[str]) -> list[dict]:
    """The tiles of a text that may hold a run, with words as numbers.

    ``octave`` is k for periods from 2^k, ``first`` the first of ``count``
    boundaries and ``start`` the place of the tile's first word.
    """
    n = len(words)
    if n < MIN_WORDS:
        return []
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int32)
    # Two triples may get one number by chance; that only gives a tile without a run.
    wide = codes.astype(np.int64)
    triples = (wide[:-2] * 1_000_003 + wide[1:-1]) * 1_000_003 + wide[2:]
    order = np.argsort(triples, kind="stable")
    again = triples[order[1:]] == triples[order[:-1]]
    if not again.any():
        return []
    returns_in = np.full(len(triples), n)
    returns_in[order[:-1][again]] = np.diff(order)[again]

    tiles, octave = [], 0
    while MIN_PERIODS << octave <= n:
        spacing = 2 << octave
        soon = np.concatenate(([False], returns_in < spacing, [False]))
        edges = np.flatnonzero(soon[1:] != soon[:-1])
        least = max((MIN_PERIODS - 1) << octave, MIN_WORDS - 1 if octave == 0 else 0)
        for begin, end in zip(edges[::2].tolist(), (edges[1::2] + 2).tolist()):
            if end - begin < least:
                continue
            reach = max(TILE_WORDS, spacing)
            for first in range(-(-begin // spacing) * spacing, end, reach):
                start = max(0, first - spacing)
                last = min(end, first + reach)
                tiles.append({
                    "octave": octave, "first": first, "count": -(-(last - first) // spacing), "start": start,
                    "words": codes[start : last + 2 * spacing],
                })
        octave += 1
    return tiles


def solve_tile(octave: int, first: int, count: int, start: int, words: list[int]) -> Iterator[tuple[int, int, int]]:
    """(period, begin, end) of stretches in which each word equals the one a period later."""
    spacing = 2 << octave
    open_ones: dict[int, tuple[int, int]] = {}
    for at in range(first - start, first - start + count * spacing, spacing):
        after = words[at : at + spacing]
        before = words[max(0, at - spacing) : at][::-1]
        forward = z_function(words[at : at + 2 * spacing])
        backward = z_function([*before, -1, *after[::-1], *before])
        for period in range(spacing // 2, min(spacing, len(after), len(forward))):
            ahead, behind = forward[period], min(backward[len(before) + 1 + len(after) - period], len(before))
            if ahead + behind < period:
                continue
            begin, end = start + at - behind, start + at + ahead
            if period in open_ones and begin <= open_ones[period][1]:
                begin, end = open_ones[period][0], max(end, open_ones[period][1])
            elif period in open_ones:
                yield (period, *open_ones[period])
            open_ones[period] = (begin, end)
    for period, (begin, end) in open_ones.items():
        yield period, begin, end


def without_repeats(words: list[str], runs: list[dict]) -> str:
    """The text with only the first period of every run."""
    kept = np.ones(len(words), dtype=bool)
    for run in runs:
        kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return " ".join(word for word, stays in zip(words, kept.tolist()) if stays)


def _join_fragments(fragments: DataFrame) -> DataFrame:
    """Runs (record, start, length, period) from the fragments of all tiles."""
    order = Window.partitionBy("record", "period").orderBy("begin", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("begin") > reached).cast("int"), F.lit(1))
    length = F.max("end") - F.min("begin") + F.col("period")
    runs = (
        fragments.withColumn("apart", apart).withColumn("island", F.sum("apart").over(order))
        .groupBy("record", "period", "island").agg(F.min("begin").alias("start"), length.alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period")))
    )
    # A run repeats at every multiple of its period too.
    return runs.groupBy("record", "start", "length").agg(F.min("period").alias("period"))


def _runs_by_text(docs: DataFrame, id_column: str, text_column: str, with_text: bool) -> DataFrame:
    """id, runs (array, by start and period) and the text without repeats, or only its SHA-256."""
    spark = docs.sparkSession
    ship_package(spark)
    stages = Stages(spark, "periodic-runs")

    def prepare(texts: list[str]) -> list[list]:
        columns = [[], [], [], []]
        for text in texts:
            words = WORD.findall(text)
            tiles, plain = cut_tiles(words), " ".join(words)
            digest = hashlib.sha256(plain.encode()).hexdigest()
            # Only texts with tiles are needed again.
            for column, value in zip(columns, (digest, plain if tiles or with_text else None, bool(tiles), tiles)):
                column.append(value)
        return columns

    rows = docs.select(F.struct(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("record")).alias("row"),
                       F.col(text_column).alias("text"))
    schema = f"digest string, text string, open boolean, {TILES}"
    texts = stages.write(map_texts(rows, prepare, schema, "row"), "texts").select("row.id", "row.record", "digest", "text", "open", "tiles")

    fragment_schema = "record long, period long, begin long, end long"
    fragment_arrow = arrow_schema(fragment_schema)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                found = [(row["record"], *one) for one in solve_tile(**row["tile"])]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], schema=fragment_arrow)

    tiles = texts.where("open").select("record", F.explode("tiles").alias("tile"))
    # Dealt out by tile, so that a very long text keeps many tasks busy.
    fragments = tiles.repartition("record", "tile.octave", "tile.first").mapInArrow(solve, fragment_schema)
    one = F.struct("start", "period", "length")
    runs = _join_fragments(fragments).groupBy("record").agg(F.array_sort(F.collect_list(one)).alias("runs"))

    found_schema = f"id {docs.schema[id_column].dataType.simpleString()}, digest string, text string, runs array<{RUN}>"
    found_arrow = arrow_schema(found_schema)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["runs"]:
                    row["text"] = without_repeats(row["text"].split(" "), row["runs"])
                    row["digest"] = hashlib.sha256(row["text"].encode()).hexdigest()
                if not with_text:
                    row["text"] = None
                yield pa.RecordBatch.from_pylist([row], found_arrow)

    opened = texts.where("open").drop("tiles", "open").join(runs.hint("merge"), "record", "left").select("id", "digest", "text", "runs")
    none = F.array().cast(f"array<{RUN}>")
    closed = texts.where("NOT open").select("id", "digest", "text", none.alias("runs"))
    return closed.unionByName(opened.mapInArrow(shorten, found_schema).withColumn("runs", F.coalesce("runs", none)))


def find_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per run: the text's id, ``start`` (words from 0), ``length`` in words and ``period``.

    A null or empty text has no runs, nor has an empty table. Repeated ids
    give the runs of each of their rows. Other columns are not read.
    """
    found = _runs_by_text(docs, id_column, text_column, with_text=False)
    return found.select(F.col("id").alias(id_column), F.explode("runs").alias("run")).select(
        id_column, "run.start", "run.length", "run.period"
    )


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and text of every row of ``docs``, with one period of each run and one blank between words."""
    return _runs_by_text(docs, id_column, text_column, with_text=True).select(F.col("id").alias(id_column), F.col("text").alias(text_column))


def summarize_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: number of runs, the longest one, and digests of all runs and of the text without repeats."""
    found = _runs_by_text(docs, id_column, text_column, with_text=False)
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period")
    )))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        F.col("id").alias(id_column), F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.col("digest").alias("collapsed_sha256"),
    )
