"""Passages that repeat across documents, word for word.

Texts are cut into chunks where their content says so, not at fixed places. A
gear hash rolls over the bytes, and every window of words is cut at the place
where that hash is least. Neighbouring windows mostly share their cut, and
together they are a chunk, which overlaps the next one so that no window falls
between the two. An insertion changes only the chunks around it, so equal
stretches give equal chunks in any document and at any offset.

Chunks are then de-duplicated by digest. Where all chunks with the same cut are
equal, so are their windows. Only where they differ, which is near the ends of
passages, single windows are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import Stages, arrow_schema, ship_package, slices, text_or_empty
from wayfare.llm.shingles import byte_digests, word_starts

PLACE = "start int, stop int, word int, last_word int"

#: Bytes that the rolling hash looks back on, and its random number for each byte value.
GEAR_BYTES = 32
GEAR = np.random.RandomState(11).randint(0, 1 << 32, 256, dtype=np.uint32)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some bytes start and end."""
    return word_starts(data), len(data) - word_starts(data[::-1])[::-1]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: shifted left by one bit, plus the number of the new byte.

    Bytes leave the 32-bit hash after as many steps. Instead of one step at a
    time, the hashes of twice as many bytes are built from those of half.
    """
    hashes, width = GEAR[data], 1
    while width < GEAR_BYTES:
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint32(width))
        width *= 2
    return hashes


def cut_chunks(data: np.ndarray, width: int) -> list[np.ndarray]:
    """The chunks of a text: place, digest of the words before the cut, and digest of the whole chunk.

    A chunk is a run of windows of ``width`` words with the same cut. The cut
    lies behind half a window at least, so that the hash sees nothing before
    the window, even if each word is one letter.
    """
    starts, ends = word_bounds(data)
    count, half = len(starts) - width + 1, (width + 1) // 2
    if count < 1:
        return [np.zeros(0, np.int64)] * 6
    hashes = gear_hashes(data)[ends[half - 1 :] - 1]
    cuts = np.lib.stride_tricks.sliding_window_view(hashes, width - half + 1).argmin(axis=1) + np.arange(count)
    first = np.append(0, np.flatnonzero(np.diff(cuts)) + 1)
    last = np.append(first[1:], count) + width - 2
    before_cut = byte_digests(data, starts[cuts[first]], ends[cuts[first] + half - 1])
    chunks = byte_digests(data, starts[first], ends[last])
    return [starts[first], ends[last], first, last, before_cut.view(np.int64), chunks.view(np.int64)]


def single_windows(data: np.ndarray, width: int, first: list[int], last: list[int]) -> list[np.ndarray]:
    """Place and digest of each window that lies between a first and a last word."""
    starts, ends = word_bounds(data)
    places = np.unique(np.concatenate([np.arange(a, b - width + 2) for a, b in zip(first, last)]))
    places = places[places <= len(starts) - width]
    begin, end = starts[places], ends[places + width - 1]
    return [begin, end, places, places + width - 1, byte_digests(data, begin, end).view(np.int64)]


def _rows_of_texts(rows: DataFrame, make: Callable[..., list[np.ndarray]], columns: str) -> DataFrame:
    """The rows that ``make`` gives for each text and the columns behind it, after the text's id."""
    ship_package(rows.sparkSession)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {columns}"
    arrow = arrow_schema(schema)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [make(np.frombuffer(text.encode(), np.uint8), *more)
                         for text, *more in zip(*(column.to_pylist() for column in part.columns[1:]))]
                owners = part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
                arrays = [owners, *map(np.concatenate, zip(*found))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a).cast(f.type) for a, f in zip(arrays, arrow)], schema=arrow
                )

    return rows.mapInArrow(convert, schema)


def _held_elsewhere(stages: Stages, rows: DataFrame, key: str, *more) -> DataFrame:
    """Rows whose key two or more documents have, with the smallest id among these.

    The groups are stored first: Spark can then split the rows of a very common key among tasks.
    """
    groups = rows.groupBy(key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), *more)
    groups = stages.write(groups.where("first_id < last_id").drop("last_id"), f"{key}-groups")
    return rows.join(groups.hint("merge"), key)


def _joined(places: list[list]) -> list[list]:
    """Overlapping places, in order of their start, made one."""
    result: list[list] = []
    for start, stop, word, last_word, first_id in places:
        if result and start <= result[-1][1]:
            whole = result[-1]
            whole[1], whole[3], whole[4] = max(whole[1], stop), max(whole[3], last_word), min(whole[4], first_id)
        else:
            result.append([start, stop, word, last_word, first_id])
    return result


def cut_passages(places: list[list], owner) -> list[tuple]:
    """Passages of one document, cut where text that an earlier document holds begins or ends."""
    places = sorted(places, key=lambda p: p[:2])
    gone = _joined([p for p in places if p[4] != owner])
    result, at = [], 0
    for start, stop, word, last_word, _ in _joined(places):
        while at < len(gone) and gone[at][0] < stop:
            g, at = gone[at], at + 1
            if g[0] > start:
                result.append((start, g[0], g[2] - word, owner, True))
            result.append((g[0], g[1], g[3] - g[2] + 1, g[4], False))
            start, word = g[1], g[3] + 1
        if start < stop:
            result.append((start, stop, last_word - word + 1, owner, True))
    return result


def find_repeated_passages(
    docs: DataFrame, least_words: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Passages of which another document holds every ``least_words`` words in a row.

    One row per place where one occurs; ``start`` and ``stop`` are byte offsets
    in the UTF-8 text. ``kept`` marks text that would stay: a word goes only
    where a document with a smaller id holds it in the same stretch, and a
    passage is cut into several rows where that changes. ``first_id`` is the
    smallest id of a document that holds part of the row. Null and empty texts
    have none. Rows that repeat an id count as one document.
    """
    if least_words <= GEAR_BYTES:
        raise ValueError(f"passages need more than {GEAR_BYTES} words")
    stages = Stages(docs.sparkSession, "passages")
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    chunks = stages.write(
        _rows_of_texts(texts, lambda data: cut_chunks(data, least_words), f"{PLACE}, cut long, chunk long"), "chunks"
    )
    differ = (F.min("chunk") != F.max("chunk")).alias("differ")
    shared = stages.write(_held_elsewhere(stages, chunks, "cut", differ).drop("cut", "chunk"), "shared")
    open_chunks = shared.where("differ").groupBy(F.col("id").alias("owner")).agg(
        F.collect_list(F.struct("word", "last_word")).alias("open")
    )
    open_texts = texts.join(open_chunks, F.col("id").eqNullSafe(F.col("owner"))).select(
        "id", "text", "open.word", "open.last_word"
    )
    windows = stages.write(
        _rows_of_texts(open_texts, lambda data, a, b: single_windows(data, least_words, a, b), f"{PLACE}, window long"),
        "windows",
    )
    places = shared.where("not differ").drop("differ").unionByName(_held_elsewhere(stages, windows, "window").drop("window"))
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"{id_column} {id_type}, start long, stop long, n_words long, first_id {id_type}, kept boolean"
    arrow = arrow_schema(schema)

    def cut(table: pa.Table) -> pa.Table:
        owner = table["id"][0].as_py()
        names = ("start", "stop", "word", "last_word", "first_id")
        rows = cut_passages([list(p) for p in zip(*(table[name].to_pylist() for name in names))], owner)
        columns = zip(*((owner, *row) for row in rows))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return places.groupBy("id").applyInArrow(cut, schema)
