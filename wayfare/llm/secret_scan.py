"""Secret scan: fixed patterns, then guess cost of values in credential contexts.

Patterns find assignments, access keys and long hexadecimal runs. They stop at
special characters and know few names, so every credential context (also a
login line, a connection string, a bearer header) is searched again. These
hold placeholders as often as secrets; there a value counts as a secret when
an attacker would need many guesses. The cost is the cheapest segmentation of
the value into known words, dates, repeats, keyboard walks and brute-force
spans, found by dynamic programming. Words are ranked by how many documents
of the corpus use them, so that ordinary prose is cheap in any language.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from math import log10
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import Stages, arrow_schema, map_texts, ship_package, slices, text_or_empty, transform_rows

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Words that must occur in the lower-cased text for ASSIGN to match at all.
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Contexts whose value is judged by its guess cost; the group that matched is the value.
#: In a URL, only what stands between the user and an @ is a password, not a port or a path.
#: A value reaches to white space, a quote, a markup tag or the next parameter of a list. Names may have prefixes
#: (DB_PASS); a value that is itself a name before a colon is left to that name.
CONTEXTS = re.compile(
    r"""(?:(?:password|passwd|secret|token|api[_-]?key|access_?key"""
    r"""|(?<![a-z0-9])(?:pwd|pass|passphrase|passcode|credentials?|private_?key|client_?key|auth|pin))"""
    r"""(?:["']?\s{0,3}[:=]{1,2}>?\s{0,3}["']?|\s{1,3}is\s{1,3}["']?)|\bbearer\s{1,3})(?!\w{1,40}:\s)"""
    r"""((?:[^\s"'<&;,]|<(?!/?[a-z][a-z0-9]{0,15}[\s/>])|[&;,](?!\s?[\w.-]{1,40}=)){6,})"""
    r"""|\b[a-z][a-z0-9+]{1,20}://[^\s:/@]{0,60}:([^\s"'<>/]{6,})(?=@)""",
    re.I | re.A,
)
CONTEXT_HINTS = ("pwd", "pass", "secret", "token", "api", "access", "credential", "private", "client", "auth", "pin",
                 "bearer", "://")

#: Signs behind a value that belong to the sentence or code around it.
CLOSING = ".,;:)]}"

#: Values that cost at least 10 to this power of guesses are secrets.
SECRET_LOG10_GUESSES = 9.0

#: Common parts of passwords and placeholders, most frequent first.
COMMON_WORDS = """password admin login user guest root test example changeme secret default welcome letmein master
hello dragon monkey shadow sunshine princess football baseball superman batman summer winter spring autumn love
access server database system office home computer internet service account private public access123 pass word
your my the here none null true false value token key placeholder sample demo temp temporary dummy""".split()

LEET = str.maketrans("013457@$!", "oleastasi")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz",
            "1qaz2wsx3edc4rfv5tgb6yhn7ujm")
DATE = re.compile(r"(?:19|20)\d\d(?:([-/._]?)(?:0\d|1[0-2])\1(?:[0-2]\d|3[01]))?|(?:[0-2]\d|3[01])([-/._]?)(?:0\d|1[0-2])\2(?:19|20)\d\d")

#: Words of the corpus that can be ranked: runs of letters.
WORD = re.compile(r"[^\W\d_]{3,}")
LONGEST_WORD = 30

#: Most words that are ranked and sent to the workers, a few megabytes.
MOST_WORDS = 200_000

WORD_RANKS = {word: rank for rank, word in reversed(list(enumerate(COMMON_WORDS, 1)))}


def _brute_force(char: str) -> float:
    """log10 of the choices for one character of its class."""
    if char.isdigit():
        return 1.0
    return log10(26) if char.isalpha() and char.isascii() else log10(33)


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """In how many documents each word occurs outside credential contexts.

    Values in such contexts are left out, so that copies of a document do not
    make its secrets known words.
    """
    ship_package(docs.sparkSession)
    schema = "word string, n long"
    arrow = arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                counts: Counter[str] = Counter()
                for text in part.column(0).to_pylist():
                    if any(hint in text.lower() for hint in CONTEXT_HINTS):
                        text = CONTEXTS.sub(" ", ASSIGN.sub(" ", text))
                    counts.update({word for word in WORD.findall(text.lower()) if len(word) <= LONGEST_WORD})
                arrays = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    rows = docs.select(text_or_empty(text_column).alias("text")).mapInArrow(count, schema)
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def rank_words(docs: DataFrame, text_column: str = "text") -> dict[str, int]:
    """Ranks of the words that two or more documents use, the most frequent first.

    At most about MOST_WORDS words are fetched, whatever the size of the corpus.
    They are chosen by steps of frequency, a tenth apart; of the step in which
    the limit falls, an even part is taken.
    """
    counts = Stages(docs.sparkSession, "secret-words").write(count_words(docs, text_column).where("n > 1"), "counts")
    step = F.floor(F.log("n") * 10)
    chosen, room = F.lit(False), MOST_WORDS
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        part = F.pmod(F.xxhash64("word"), F.lit(row["count"])) < room
        chosen = F.when(step == row["step"], part).otherwise(chosen) if row["count"] > room else chosen | (step == row["step"])
        room -= row["count"]
        if room <= 0:
            break
    frequent = counts.where(chosen).collect()
    ranks = {row["word"]: rank for rank, row in enumerate(sorted(frequent, key=lambda r: (-r["n"], r["word"])), 1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in WORD_RANKS.items()}


def log10_guesses(value: str, ranks: Mapping[str, int] = WORD_RANKS) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs.

    Time is linear in the length: words, dates and walks have a longest form,
    and a run of one character or block is taken as a whole.
    """
    n, lower = len(value), value.lower()
    plain = lower.translate(LEET)
    best = [0.0] + [float("inf")] * n

    def offer(start: int, end: int, cost: float) -> None:
        best[end] = min(best[end], best[start] + cost)

    run_ends = [0] * n
    for start in range(n - 1, -1, -1):
        same = start + 1 < n and value[start + 1] == value[start]
        run_ends[start] = run_ends[start + 1] if same else start + 1
    for start in range(n):
        offer(start, start + 1, _brute_force(value[start]))
        for end in range(start + 3, min(n, start + LONGEST_WORD) + 1):
            if rank := ranks.get(lower[start:end]) or ranks.get(plain[start:end]):
                changed = lower[start:end] not in ranks
                cased = value[start:end] != lower[start:end]
                offer(start, end, log10(rank * (1 + changed) * (1 + cased) + 1))
        if found := DATE.match(value, start):
            digits = found.end() - start
            offer(start, found.end(), log10(130) if digits == 4 else log10(130 * 366 * 4))
        if run_ends[start] - start >= 3:
            offer(start, run_ends[start], _brute_force(value[start]) + log10(run_ends[start] - start))
        for width in range(2, 9):
            block, end = value[start : start + width], start + width
            if value.startswith(block, end) and (start < width or value[start - width : start] != block):
                while value.startswith(block, end):
                    end += width
                offer(start, end, sum(map(_brute_force, block)) + log10((end - start) // width))
        for row in KEY_ROWS:
            at = row.find(lower[start])
            for step in (1, -1) if at >= 0 else ():
                end, key = start + 1, at + step
                while end < n and 0 <= key < len(row) and row[key] == lower[end]:
                    end, key = end + 1, key + step
                for stop in range(start + 3, end + 1):
                    offer(start, stop, log10(4 * 47 * (stop - start)))
    return best[n]


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Pattern matches by start, then kind in the order assign, access, hex."""
    lower = text.lower()
    found = []
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    kinds = ("assign", "access", "hex")
    return [Span(kinds[kind], start, end) for start, kind, end in sorted(found)]


def guessed_spans(text: str, taken: list[Span], ranks: Mapping[str, int] = WORD_RANKS) -> list[Span]:
    """Values in credential contexts that cost at least the threshold to guess, without what is ``taken``.

    Where a pattern found only part of such a value, the rest is a span of its own.
    """
    lower = text.lower()
    if not any(hint in lower for hint in CONTEXT_HINTS):
        return []
    found = []
    for match in CONTEXTS.finditer(text):
        start, end = match.span(match.lastindex)
        if log10_guesses(text[start:end], ranks) < SECRET_LOG10_GUESSES:
            continue
        inside = [s for s in taken if s.start < end and start < s.end]
        for span in [*inside, Span("", end, end)]:
            if text[start : span.start].strip(CLOSING):
                found.append(Span("guess", start, span.start))
            start = max(start, span.end)
    return found


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan_text(text: str, ranks: Mapping[str, int] = WORD_RANKS) -> tuple[int, int, int, str, str, int, float]:
    base = base_spans(text)
    guessed = guessed_spans(text, base, ranks)
    spans = sorted(base + guessed, key=lambda s: s.start)  # stable: base kinds keep their order
    values = [ASSIGN.match(text, s.start)[2] for s in base if s.kind == "assign"]
    values += [text[s.start : s.end] for s in guessed]
    kinds = [s.kind for s in base]
    return (
        kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
        hashlib.sha256(join_spans(base).encode()).hexdigest(), join_spans(spans),
        len(guessed), max((log10_guesses(value, ranks) for value in values), default=0.0),
    )


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every text, one row per row of ``docs``.

    Spans are ``kind:start:end`` in code points, end exclusive. ``n_guess``
    counts the spans found by guess cost and ``log10_guesses`` is the cost of
    the strongest credential value. A null or empty text has no secrets.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_words(docs, text_column))
    return map_texts(
        docs, lambda texts: list(zip(*(scan_text(text, ranks.value) for text in texts))),
        "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
        "n_guess long, log10_guesses double",
        id_column, text_column,
    )


def redact(text: str, ranks: Mapping[str, int] = WORD_RANKS) -> str:
    """The text with each secret replaced by its kind in brackets; overlapping ones become one."""
    base = base_spans(text)
    parts, done = [], 0
    for kind, start, end in sorted(base + guessed_spans(text, base, ranks), key=lambda s: s.start):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts replaced; null texts stay null."""
    place = docs.columns.index(text_column)
    ranks = docs.sparkSession.sparkContext.broadcast(rank_words(docs, text_column))

    def clean(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        known = rows.column(place).is_valid().to_pylist()
        cleaned = [redact(text, ranks.value) if ok else None for text, ok in zip(texts, known)]
        return rows.set_column(place, rows.schema.field(place), pa.array(cleaned, rows.schema.field(place).type))

    return transform_rows(docs, clean, text_column)
