"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. Three letters in a row
are bound into one vector: the first letter's vector rotated twice, times the
second's rotated once, times the third's. A text is the bundle (sum) of its
letter triples, a language the bundle of its training texts, and a text gets
the language whose profile has the largest cosine with it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import arrow_schema, map_texts, ship_package, slices, text_or_empty, transform_rows

DIMENSIONS = 1024
SEED = 20_160_401

#: Letter classes: 0 is the gap between words, 1 to 26 are a to z, other letters share the rest.
CLASSES = 40

#: Cells of the count matrix (texts x distinct triples) that one step holds.
MOST_CELLS = 8_000_000


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    letters = np.array([c for c in range(sys.maxunicode + 1) if chr(c).isalpha()])
    classes[letters] = 27 + letters % (CLASSES - 27)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return classes


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.RandomState(SEED).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))


def triple_vectors(triples: np.ndarray) -> np.ndarray:
    """Bound vectors of letter triples, given as base-CLASSES numbers."""
    letters = _letter_vectors()
    first, second, third = triples // CLASSES**2, triples // CLASSES % CLASSES, triples % CLASSES
    bound = np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]
    return bound.astype(np.float32)


def triple_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter triples of some texts, and a matrix of counts (text x triple)."""
    lowered = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = _letter_classes()[codes].astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), list(map(len, lowered)))
    keep = classes != 0
    keep[1:] |= classes[:-1] != 0  # one gap between words, however wide
    keep[:1] = True
    keep[1:] |= owner[1:] != owner[:-1]
    classes, owner = classes[keep], owner[keep]
    triples = (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:]
    inside = (owner[:-2] == owner[2:]) & (triples != 0)
    triples, owner = triples[inside], owner[:-2][inside]
    seen = np.flatnonzero(np.bincount(triples, minlength=CLASSES**3))
    place = np.zeros(CLASSES**3, np.int64)
    place[seen] = np.arange(len(seen))
    cells = np.bincount(owner * len(seen) + place[triples], minlength=len(texts) * len(seen))
    return seen, cells.reshape(len(texts), len(seen)).astype(np.float32)


def _in_steps(texts: list[str]) -> Iterator[slice]:
    """Ranges of texts whose count matrix stays small, even for very many short texts."""
    start = size = 0
    for row, text in enumerate(texts):
        size += len(text) + 2
        if row > start and (row - start + 1) * min(size, CLASSES**3) > MOST_CELLS:
            yield slice(start, row)
            start, size = row, len(text) + 2
    if texts:
        yield slice(start, len(texts))


@dataclass(frozen=True)
class Profiles:
    """Languages and their unit vectors, one row each."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    def identify(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The nearest language and its cosine (at least 0) per text; ``und`` without letters."""
        names, scores = [], []
        for step in _in_steps(texts):
            seen, counts = triple_counts(texts[step])
            bundles = counts @ triple_vectors(seen)
            if not self.languages:
                names += ["und"] * len(counts)
                scores += [0.0] * len(counts)
                continue
            lengths = np.linalg.norm(bundles, axis=1)
            cosines = bundles @ self.vectors.T / np.maximum(lengths, 1e-9)[:, None]
            best = cosines.argmax(axis=1)
            lettered = counts.sum(axis=1) > 0
            names += [self.languages[b] if ok else "und" for b, ok in zip(best, lettered)]
            scores += np.where(lettered, cosines.max(axis=1).clip(0, 1), 0).astype(float).tolist()
        return names, scores


def fit_profiles(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> Profiles:
    """Profiles from every labelled text; rows with a null language or text do not count.

    Each text weighs the same whatever its length. A task returns one vector
    per language, so what reaches the driver is languages x DIMENSIONS numbers.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(language_column).alias("language"), text_or_empty(text_column).alias("text"))
    schema = "language string, bundle array<double>"
    arrow = arrow_schema(schema)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                languages, texts = (column.to_pylist() for column in part.columns)
                for step in _in_steps(texts):
                    seen, counts = triple_counts(texts[step])
                    counts /= np.maximum(np.linalg.norm(counts, axis=1), 1e-9)[:, None]
                    names = np.array(languages[step])
                    present = sorted(set(languages[step]))
                    by_language = np.stack([counts[names == name].sum(axis=0) for name in present])
                    for name, vector in zip(present, by_language @ triple_vectors(seen)):
                        sums[name] = sums.get(name, 0) + vector.astype(float)
        arrays = [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    parts = rows.where(F.col("language").isNotNull()).mapInArrow(bundle, schema)
    totals = (
        parts.select("language", F.posexplode("bundle").alias("place", "value"))
        .groupBy("language", "place").agg(F.sum("value").alias("value"))
        .groupBy("language").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("places"))
        .orderBy("language").collect()
    )
    found = {row["language"]: np.array([place["value"] for place in row["places"]]) for row in totals}
    found = {name: vector / length for name, vector in found.items() if (length := np.linalg.norm(vector))}
    vectors = np.array(list(found.values()), np.float32).reshape(len(found), DIMENSIONS)
    return Profiles(tuple(found), vectors)


def identify_languages(
    docs: DataFrame, profiles: Profiles, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    A null or empty text, or one without a letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    return map_texts(docs, lambda texts: shared.value.identify(texts), "lang_pred string, score double",
                     id_column, text_column)


#: Texts with fewer letters may score low by chance in their own language.
JUDGED_LETTERS = 60


def keep_identified(docs: DataFrame, profiles: Profiles, least_score: float = 0.1, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has letters and resembles a known language.

    Running text scores far above ``least_score``. One with fewer than
    JUDGED_LETTERS letters is too short to judge and stays. Without any profile
    nothing can be told apart and all rows stay.
    """
    if not profiles.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def keep(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        languages, scores = shared.value.identify(texts)
        stays = [
            name != "und" and (score >= least_score or sum(map(str.isalpha, text)) < JUDGED_LETTERS)
            for name, score, text in zip(languages, scores, texts)
        ]
        return rows.filter(pa.array(stays, pa.bool_()))

    return transform_rows(docs, keep, text_column)
