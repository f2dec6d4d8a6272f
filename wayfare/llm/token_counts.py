"""Token counts by looking up pre-token lengths, without moving a pre-token.

The number of tokens of a text is the sum over its pre-tokens, and few
distinct pre-tokens make up most of any corpus. A heavy-hitter sketch over
the whole corpus finds them, merged from one small summary per task; their
exact lengths go to the workers as one compact table. A worker encodes any
other pre-token once and remembers it. The table decides speed only: every
length comes from the tokenizer library itself.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.llm.common import map_texts, read_bytes, text_or_empty

#: Entries of the broadcast table and of the sketch behind it. Both bound memory, not results.
FREQUENT = 16_384
TRACKED = 65_536

#: Tasks that merge the sketches of all others.
GROUPS = 256

#: Distinct rare pre-tokens whose lengths a worker remembers before it starts afresh.
CACHE_SIZE = 500_000


class TokenLengths(dict):
    """Lengths of pre-tokens for a tokenizer that lower-cases and splits by a pattern.

    As a dict it is the second tier, the worker's cache; ``frequent`` is the
    first. The file must normalise with NFC, white space folding and lower
    case, and split by one pattern, as word-level BPE files with word ends do.
    """

    def __init__(self, tokenizer_file: bytes, frequent: dict[str, int] | None = None):
        super().__init__(frequent or {})
        self.frequent = frequent or {}
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        layout = json.loads(tokenizer_file)
        steps = [step["type"] for step in layout["normalizer"]["normalizers"]]
        first = layout["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or not (first["type"] == "Split" and first["invert"]):
            raise ValueError("token lengths need a tokenizer that lower-cases and splits by one pattern")
        self.split = regex.compile(first["pattern"]["Regex"])
        special = [regex.escape(t["content"]) for t in layout["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHE_SIZE:
            self.clear()
            self.update(self.frequent)
        length = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 100:
            self[piece] = length
        return length

    def pieces(self, text: str) -> list[str]:
        if not text.isascii():
            # The tokenizer lower-cases letter by letter: a final sigma stays the plain one.
            text = unicodedata.normalize("NFC", text).replace("\N{GREEK CAPITAL LETTER SIGMA}", "σ")
        return self.split.findall(text.lower())

    def count(self, text: str) -> int:
        """Tokens of a text; the tokenizer's special strings count as one token each."""
        parts = self.special.split(text) if self.special and "<|" in text else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces(part))) for part in parts)


@lru_cache(maxsize=2)
def _worker_lengths(tokenizer_file: bytes, frequent: tuple[tuple[str, int], ...]) -> TokenLengths:
    return TokenLengths(tokenizer_file, dict(frequent))


def frequent_pieces(docs: DataFrame, text_column: str = "text", most: int = FREQUENT) -> list[str]:
    """The most frequent lower-case words of the whole corpus.

    Each task sums up its words in one sketch; the sketches meet in GROUPS
    tasks, whose candidates are then added up.
    """
    group = F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("part")
    words = docs.select(group, F.explode(F.split(F.lower(text_or_empty(text_column)), r"[^\p{L}]+")).alias("word"))
    top = words.where("word != ''").groupBy("part").agg(F.expr(f"approx_top_k(word, {most}, {TRACKED})").alias("top"))
    counts = top.select(F.explode("top").alias("t")).groupBy("t.item").agg(F.sum("t.count").alias("count"))
    return [row["item"] for row in counts.orderBy(F.desc("count"), "item").limit(most).collect()]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokens of every text and whether they exceed ``limit``, one row per row of ``docs``.

    Begin and end tokens are not added and nothing is cut. A null or empty
    text has no tokens.
    """
    file = read_bytes(tokenizer_path)
    lengths = TokenLengths(file)
    frequent = tuple((piece, lengths[piece]) for piece in frequent_pieces(docs, text_column))
    shared = docs.sparkSession.sparkContext.broadcast((file, frequent))

    def columns(texts: list[str]):
        count = _worker_lengths(*shared.value).count
        tokens = list(map(count, texts))
        return [len(text.encode()) for text in texts], tokens, [n > limit for n in tokens]

    return map_texts(docs, columns, "n_bytes long, n_tokens long, over_limit boolean", id_column, text_column)
