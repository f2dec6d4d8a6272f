"""Packing token sequences under several limits at once.

Every sequence has a limit on tokens, on segments (pieces of documents) and on
loss-bearing tokens, so a piece and the free room of a sequence are vectors.
A piece goes to the open sequence where the dot product of its demand and the
free room, both relative to the limits, is largest. Pieces may be cut: when
nothing fits and enough sequences are open, the fullest one is filled with
the start of the piece. Each task packs its own documents, so nothing is
shuffled and at most one sequence per task stays short.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.byte_bpe import SPLIT_PATTERN
from wayfare.llm.common import arrow_schema, read_bytes, ship_package, slices, text_or_empty

#: Sequences that a task holds open at once.
MOST_OPEN = 16


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


@dataclass
class Piece:
    """Consecutive tokens of one document.

    ``running_loss`` counts the loss-bearing tokens up to each token; None when all of them are.
    """

    name: tuple[Any, ...]
    start: int
    ids: np.ndarray
    running_loss: np.ndarray | None
    doc_tokens: int

    @property
    def loss(self) -> int:
        if self.running_loss is None:
            return len(self.ids)
        return int(self.running_loss[-1]) if len(self.ids) else 0

    def within_loss(self, most: int) -> int:
        """How many of the first tokens bear at most so much loss."""
        return most if self.running_loss is None else int(np.searchsorted(self.running_loss, most, side="right"))

    def cut(self, at: int) -> tuple[Piece, Piece]:
        before = after = None
        if self.running_loss is not None:
            before, after = self.running_loss[:at], self.running_loss[at:] - self.running_loss[at - 1]
        head = Piece(self.name, self.start, self.ids[:at], before, self.doc_tokens)
        return head, Piece(self.name, self.start + at, self.ids[at:], after, self.doc_tokens)


@dataclass
class Sequence:
    limits: Limits
    pieces: list[Piece] = field(default_factory=list)
    tokens: int = 0
    loss: int = 0

    def room_for(self, piece: Piece) -> int:
        """How many of the piece's first tokens fit."""
        if len(self.pieces) >= self.limits.segments:
            return 0
        within_loss = piece.within_loss(self.limits.loss_tokens - self.loss)
        return min(len(piece.ids), self.limits.tokens - self.tokens, within_loss)

    def match(self, piece: Piece) -> float:
        """Dot product of the piece's demand and the free room, relative to the limits."""
        most = self.limits
        return (
            len(piece.ids) * (most.tokens - self.tokens) / most.tokens**2
            + (most.segments - len(self.pieces)) / most.segments**2
            + piece.loss * (most.loss_tokens - self.loss) / most.loss_tokens**2
        )

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.tokens += len(piece.ids)
        self.loss += piece.loss

    @property
    def full(self) -> bool:
        return self.tokens >= self.limits.tokens or len(self.pieces) >= self.limits.segments


class Packer:
    """Packs pieces one by one; ``add`` and ``finish`` give the sequences that are complete."""

    def __init__(self, limits: Limits, most_open: int = MOST_OPEN):
        self.limits, self.most_open = limits, most_open
        self.open: list[Sequence] = []

    def add(self, piece: Piece) -> Iterator[Sequence]:
        while len(piece.ids):
            fitting = [s for s in self.open if s.room_for(piece) == len(piece.ids)]
            if fitting:
                chosen = max(fitting, key=lambda s: s.match(piece))
            elif len(self.open) < self.most_open:
                chosen = Sequence(self.limits)
                self.open.append(chosen)
            else:
                chosen = max(self.open, key=lambda s: s.tokens)
            if room := chosen.room_for(piece):
                head, piece = piece.cut(room)
                chosen.add(head)
            if chosen.full or not room:
                self.open.remove(chosen)
                yield chosen

    def finish(self) -> Iterator[Sequence]:
        """Pack what is still open again, one sequence after the other."""
        rest = sorted((p for s in self.open for p in s.pieces), key=lambda p: -len(p.ids))
        self.open, self.most_open = [], 1
        for piece in rest:
            yield from self.add(piece)
        yield from self.open
        self.open = []


def _byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabulary files use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


@lru_cache(maxsize=2)
def fast_encoder(tokenizer_file: bytes) -> tiktoken.Encoding:
    """A byte-level tokenizer file as a faster encoder that gives the same ids.

    Valid where ids follow merge order, as in files made by BPE training; the
    file's special strings keep their own ids wherever a text holds them.
    """
    layout = json.loads(tokenizer_file)
    letters = _byte_letters()
    special = {token["content"]: token["id"] for token in layout["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): rank
             for token, rank in layout["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _loss_after(prompt: int, tokens: int) -> np.ndarray | None:
    """Running count of loss-bearing tokens when the first ``prompt`` bear none."""
    return np.maximum(np.arange(1, tokens + 1) - prompt, 0) if prompt > 0 else None


def _pack(
    rows: DataFrame, pieces: Callable[[Iterator[pa.RecordBatch]], Iterator[Piece]], names: str, limits: Limits, with_ids: bool
) -> DataFrame:
    """One row per packed piece: its name in the columns ``names``, then its place; every task packs its own rows."""
    schema = (
        f"{names}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
        "loss_tokens long" + ", ids array<int>" * with_ids
    )
    arrow = arrow_schema(schema)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        packer = Packer(limits)
        for piece in pieces(batches):
            yield from packer.add(piece)
        yield from packer.finish()

    def table(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        first_id = TaskContext.get().partitionId() << 33
        for number, sequence in enumerate(sequences(batches)):
            offset = 0
            for p in sequence.pieces:
                row = (*p.name, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens,
                       first_id + number, offset, p.loss)
                found.append((*row, p.ids.tolist()) if with_ids else row)
                offset += len(p.ids)
            if len(found) >= 10_000:
                yield table(found)
                found = []
        if found:
            yield table(found)

    return rows.mapInArrow(convert, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    limits: Limits = Limits(),
    end_id: int = 0,
    prompt_column: str | None = None,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every token of every text in exactly one piece; one row per piece.

    ``end_id`` follows each text, so a null or empty text still has one token.
    ``prompt_column`` counts a text's first tokens that bear no loss (null: 0).
    ``start`` and ``offset`` place the piece in its document and its sequence;
    ``with_ids`` adds the ids themselves.
    """
    ship_package(docs.sparkSession)
    prompt = F.coalesce(F.col(prompt_column).cast("long"), F.lit(0)) if prompt_column else F.lit(0)
    rows = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"), prompt.alias("prompt"))
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = fast_encoder(shared.value).encode_to_numpy
        for batch in batches:
            for part in slices(batch):
                for doc, text, prompt_tokens in zip(*(column.to_pylist() for column in part.columns)):
                    ids = np.append(encode(text, allowed_special="all"), end_id).astype("<u4")
                    yield Piece((doc,), 0, ids, _loss_after(prompt_tokens, len(ids)), len(ids))

    return _pack(rows, pieces, f"{id_column} {docs.schema[id_column].dataType.simpleString()}", limits, with_ids)


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    limits: Limits = Limits(loss_tokens=512),
    loss_role: str = "assistant",
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Conversations (conv_id, turn, role, text) packed for training on the turns of one role.

    A turn is its role, a line feed, its text and ``end_id``; only the text and
    the end of turns by ``loss_role`` bear loss. Consecutive turns of a
    conversation form examples of at most ``limits.tokens`` tokens; a longer
    turn is an example of its own and may be cut. One row per piece, named by
    the conversation, the example's first turn and its number of turns. Null
    roles and texts count as empty; repeated turns are packed each time.
    Turns are dealt out by ranges, so one very long conversation takes many tasks.
    """
    ship_package(turns.sparkSession)
    columns = ["conv_id", "turn", text_or_empty().alias("text"), text_or_empty("role").alias("role")]
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*columns).repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "text", "turn", "role")
    shared = turns.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, Any, np.ndarray, np.ndarray]]:
        encode = fast_encoder(shared.value).encode_to_numpy
        for batch in batches:
            for part in slices(batch):
                for conversation, text, turn, role in zip(*(column.to_pylist() for column in part.columns)):
                    head, body = encode(f"{role}\n", allowed_special="all"), encode(text, allowed_special="all")
                    ids = np.concatenate([head, body, [end_id]]).astype("<u4")
                    yield conversation, turn, ids, (np.arange(len(ids)) >= len(head)) & (role == loss_role)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        held: list[tuple] = []
        tokens = 0
        for turn in encoded(batches):
            if held and (turn[0] != held[0][0] or tokens + len(turn[2]) > limits.tokens):
                yield example(held)
                held, tokens = [], 0
            held.append(turn)
            tokens += len(turn[2])
        if held:
            yield example(held)

    def example(held: list[tuple]) -> Piece:
        ids, bears_loss = (np.concatenate([turn[i] for turn in held]) for i in (2, 3))
        return Piece((*held[0][:2], len(held)), 0, ids, np.cumsum(bears_loss), len(ids))

    names = ", ".join(f"{new} {turns.schema[old].dataType.simpleString()}" for new, old in (("conv_id", "conv_id"), ("first_turn", "turn")))
    return _pack(rows, pieces, f"{names}, n_turns long", limits, with_ids)
