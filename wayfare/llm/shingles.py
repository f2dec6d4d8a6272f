"""Sets of hashed word shingles, and signatures of their minima."""

from __future__ import annotations

import numpy as np

WORDS = 5

_UPPER = bytes(range(65, 91))
_LOWERED = bytes.maketrans(_UPPER, _UPPER.lower())
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.RandomState(7)
_BYTE_CODES = _RANDOM.randint(1, 1 << 62, 256).astype(np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that powers of it can be undone
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACES = (_RANDOM.randint(1, 1 << 62, WORDS).astype(np.uint64) << np.uint64(1)) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where the words of some bytes start."""
    inside = ~_SPACES[data]
    inside[1:] &= _SPACES[data[:-1]]
    return np.flatnonzero(inside)


def byte_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit digests of spans of some bytes, whatever their place in them."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_STEP, len(data)), out=running[1:])
    shifted = (running[ends] - running[starts]) * _powers(_STEP_BACK, len(data) + 1)[starts]
    return mix(shifted + (ends - starts).astype(np.uint64))


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles, lower-cased in A-Z.

    Fewer words make one shingle together; a text without words has none.
    """
    data = np.frombuffer(text.encode().translate(_LOWERED), np.uint8)
    starts = word_starts(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    ends = len(data) - word_starts(data[::-1])[::-1]
    words = byte_digests(data, starts, ends)
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for place in range(width):
        total += words[place : place + count] * _PLACES[place]
    return np.unique(mix(total))


def minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest of the set's values under each of many hash functions, in 32 bits."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(smallest, (values[start : start + 1024, None] * factors).min(axis=0), out=smallest)
    return smallest
