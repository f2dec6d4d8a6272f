"""Exact byte-level BPE without replaying merges over the text.

A token sequence is the BPE encoding of its bytes exactly when every pair of
neighbours is: encoding the two tokens' bytes alone gives the same two tokens.
Each prefix thus has one valid encoding. The encoder takes the longest token
at each position, checks it against its left neighbour, and steps back when
nothing fits; a position left behind is never entered again, so the time is
linear. An Aho-Corasick automaton over the vocabulary, with bytes mapped to
Latin-1 characters, finds the tokens at all positions in one pass.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import regex
from pyspark.sql import DataFrame

from wayfare.llm.common import map_texts, read_bytes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space as the pattern's \s means it; Python's own \s also takes \x1c to \x1f.
SPACES = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Distinct pre-tokens whose ids a worker remembers before it starts afresh.
CACHE_SIZE = 400_000


def _compile(pattern: str):
    """The split pattern for any text, and a faster form for ASCII texts."""
    exact = (pattern.replace(r"[^\s", rf"[^{SPACES}").replace(r"\S", rf"[^{SPACES}]").replace(r"\s", f"[{SPACES}]"))
    narrow = exact.replace(SPACES, r"\t-\r\x20")
    for inside, letters in ((r"\p{L}", "A-Za-z"), (r"\p{N}", "0-9")):
        narrow = re.sub(rf"(\[[^\]]*){re.escape(inside)}", rf"\g<1>{letters}", narrow)
        narrow = narrow.replace(inside, f"[{letters}]")
    return regex.compile(exact), re.compile(narrow)


class ByteBpe(dict):
    """Encoder and decoder for one rank file. As a dict it holds the ids of pre-tokens seen."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        pairs = map(bytes.split, rank_file.splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.decimals = {rank: str(rank) for rank in self.tokens}
        self.split, self.split_ascii = _compile(pattern)
        self.automaton = ahocorasick.Automaton()
        self.shorter = {}
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
            prefixes = (self.ranks.get(token[:end]) for end in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((prefix for prefix in prefixes if prefix is not None), None)
        self.automaton.make_automaton()
        self.halves = lru_cache(maxsize=None)(self._halves)  # at most one entry per token
        self.neighbours = lru_cache(maxsize=500_000)(self._neighbours)

    def merge(self, data: bytes, parts_left: int = 1) -> list[int]:
        """Replay the merges, lowest rank first, until few parts are left; for short inputs."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            if (lowest := min(ranks)) == len(self.ranks):
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _halves(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a byte or a token that no merge makes."""
        parts = self.merge(self.tokens[rank], 2)
        return tuple(parts) if len(parts) == 2 and self.merge(self.tokens[rank]) == [rank] else None

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when they stand side by side.

        Goes back in time from the finished pair, undoing the later merge at
        the border each step, and looks for a merge across the border that
        would have come before the one just undone. Of equal merges the left
        one comes first.
        """
        if any(self.halves(t) is None and len(self.tokens[t]) > 1 for t in (left, right)):
            return False
        undone = len(self.ranks)
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < undone:
                return False
            if left > right and (parts := self.halves(left)):
                undone, left = left, parts[1]
            elif parts := self.halves(right):
                undone, right = right + 1, parts[0]
            elif parts := self.halves(left):
                undone, left = left, parts[1]
            else:
                return True

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one pre-token."""
        if (whole := self.ranks.get(piece)) is not None:
            return (whole,)
        longest = [0] * len(piece)
        for last, (rank, length) in self.automaton.iter(piece.decode("latin-1")):
            longest[last + 1 - length] = rank  # a longer match ends later and replaces a shorter one
        path: list[int] = []
        left_behind = bytearray(len(piece) + 1)
        tokens, shorter, neighbours = self.tokens, self.shorter, self.neighbours
        at, rank = 0, longest[0]
        while at < len(piece):
            while rank is not None:
                end = at + len(tokens[rank])
                if not left_behind[end] and (not path or neighbours(path[-1], rank)):
                    path.append(rank)
                    at = end
                    rank = longest[at] if at < len(piece) else None
                    break
                rank = shorter[rank]
            else:
                left_behind[at] = 1
                dropped = path.pop()
                at -= len(tokens[dropped])
                rank = shorter[dropped]
        return tuple(path)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= CACHE_SIZE:
            self.clear()
        ids = self.encode_piece(piece.encode())
        if len(piece) <= 100:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        split = self.split_ascii if text.isascii() else self.split
        return list(chain.from_iterable(map(self.__getitem__, split.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """One encoder per worker process, kept between tasks with what it has seen."""
    return ByteBpe(rank_file, pattern)


def round_trip(
    docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per row of ``docs``.

    A null or empty text has no tokens; its digests are those of no bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(rank_path))

    def columns(texts: list[str]):
        bpe = encoder(shared.value, pattern)
        rows = []
        for text in texts:
            ids = bpe.encode(text)
            decimal = " ".join(map(bpe.decimals.__getitem__, ids))
            rows.append((len(ids), hashlib.sha256(decimal.encode()).hexdigest(),
                         hashlib.sha256(bpe.decode(ids)).hexdigest()))
        return list(zip(*rows))

    return map_texts(docs, columns, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_column, text_column)


def encode_texts(
    docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The ids of every text as an array column ``ids``; a null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(rank_path))
    return map_texts(docs, lambda texts: [list(map(encoder(shared.value, pattern).encode, texts))],
                     "ids array<int>", id_column, text_column)
