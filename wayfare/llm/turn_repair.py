"""Repair of conversations whose turns break the role grammar.

A conversation may start with a system turn; then user and assistant take
turns, and the assistant has the last word. A shift-reduce parser for this
grammar reads a conversation's roles while it may also delete a turn, give it
another role or insert an empty one, each at a price. All parses advance
together on a graph-structured stack: where two have the same stack top,
everything to come costs them the same, so only the lesser (cost, audit)
stays. The audit has one letter per edit: Keep, Rerole, Delete, Insert.

A conversation may hold a large part of all turns, so it is cut into blocks.
A block is parsed once from each stack top that it may start with, and its
table of costs is all that one task needs to choose the best way through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import Stages, arrow_schema, ship_package

RELABEL, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5

#: What a turn may suffer from; only the first that applies counts.
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

ROLES = {"u": "user", "a": "assistant"}

#: Stack tops: nothing read, a system turn, an open question, complete exchanges.
START, SYSTEM, ASKED, DONE = range(4)
SHIFT = {START: {"s": SYSTEM, "u": ASKED}, SYSTEM: {"u": ASKED}, ASKED: {"a": None}, DONE: {"u": ASKED}}
ACCEPTING = (START, DONE)

#: Turns that a block holds at most.
BLOCK_TURNS = 500

Stack = tuple[int, Any]
Heads = dict[int, tuple[int, str, Stack]]


def _shift(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of this role, reduced; None where the grammar has no such turn."""
    top, below = stack
    if role not in SHIFT[top]:
        return None
    if SHIFT[top][role] is not None:
        return SHIFT[top][role], stack
    # user assistant -> exchange; exchanges exchange -> exchanges
    return below if below[0] == DONE else (DONE, below)


def _keep_best(heads: Heads, cost: int, audit: str, stack: Stack | None) -> bool:
    """Merge a parse into the heads; False where its stack top is reached better already."""
    if stack is None or (stack[0] in heads and heads[stack[0]][:2] <= (cost, audit)):
        return False
    heads[stack[0]] = (cost, audit, stack)
    return True


def _insert_turns(heads: Heads) -> Heads:
    """The heads with every turn that may be inserted here."""
    heads, open_heads = dict(heads), list(heads.values())
    while open_heads:
        cost, audit, stack = open_heads.pop()
        for role in ROLES:
            more = (cost + INSERT, audit + "I", _shift(stack, role))
            if _keep_best(heads, *more):
                open_heads.append(more)
    return heads


@lru_cache(maxsize=20_000)
def parse_block(turns: tuple[tuple[str, str], ...]) -> tuple[tuple[int, int, int, str], ...]:
    """(stack top before, top after, cost, audit) of the best edits of some (role initial, fault) turns.

    Turns are inserted only before one that stays, never before a deleted one:
    that comes to the same, and the audit that reads D first ranks first.
    """
    table = []
    for top in SHIFT:
        stack = (top, (START, None)) if top != START else (START, None)
        heads: Heads = {top: (0, "", stack)}
        for initial, fault in turns:
            after: Heads = {}
            for cost, audit, stack in heads.values():
                _keep_best(after, cost + DELETE, audit + "D", stack)
            if fault not in (BLANK, DUPLICATE):
                price = CUT_SHORT if fault == TRUNCATED else 0
                for cost, audit, stack in _insert_turns(heads).values():
                    _keep_best(after, cost + price, audit + "K", _shift(stack, initial))
                    for role in ROLES:
                        _keep_best(after, cost + price + RELABEL, audit + "R", _shift(stack, role))
            heads = after
        table += [(top, end, cost, audit) for end, (cost, audit, _) in heads.items()]
    return tuple(table)


#: Cost and audit of the turns to insert at the end, so that it may end there.
CLOSING = {top: _insert_turns({top: (0, "", (top, (START, None)) if top else (START, None))}) for top in SHIFT}
CLOSING = {top: min(heads[end][:2] for end in ACCEPTING if end in heads) for top, heads in CLOSING.items()}


def choose_edits(tables: Iterator[tuple[int, list[dict]]]) -> Iterator[tuple[int, int, int, str]]:
    """(block, stack top before it, cost, audit) of the best way through the blocks of one conversation.

    Audits so far are compared by their rank among the open ways: they hold as
    many edits of given turns and end with one, so none begins another.
    """
    heads = {START: (0, 0, None)}
    for block, table in tables:
        best = {}
        for way in table:
            if way["before"] in heads:
                cost, rank, link = heads[way["before"]]
                key = (cost + way["cost"], rank, way["audit"])
                if way["after"] not in best or key < best[way["after"]][0]:
                    best[way["after"]] = (key, (link, block, way["before"], way["cost"], way["audit"]))
        ranks = {key: rank for rank, key in enumerate(sorted({key[1:] for key, _ in best.values()}))}
        heads = {top: (key[0], ranks[key[1:]], link) for top, (key, link) in best.items()}
    top = min(heads, key=lambda top: (heads[top][0] + CLOSING[top][0], heads[top][1]))
    link, (more_cost, more_audit) = heads[top][2], CLOSING[top]
    while link:
        link, block, before, cost, audit = link
        yield block, before, cost + more_cost, audit + more_audit
        more_cost, more_audit = 0, ""


def apply_edits(turns: list[dict], before: int, audit: str) -> list[dict]:
    """The turns with their edits: ``edit``, ``turn``, ``role``, ``text``. Deleted turns are listed too."""
    given, stack, edited = iter(turns), (before, (START, None)) if before else (START, None), []
    for edit in audit:
        turn = {"turn": None, "text": ""} if edit == "I" else next(given)
        if edit != "D":
            # Only one role can come next, except at the start, where a kept turn says which.
            initial = turn["role"][:1] if edit == "K" else "a" if stack[0] == ASKED else "u"
            stack = _shift(stack, initial)
        role = turn["role"] if edit in "KD" else ROLES[initial]
        edited.append({"edit": edit, "turn": turn["turn"], "role": role, "text": turn["text"]})
    return edited


BLOCKS = "block long, initials string, faults string, ways array<struct<before int, after int, cost long, audit string>>"
TURNS = "turns array<struct<turn long, role string, text string>>"
EDITED = "edited array<struct<edit string, turn long, role string, text string>>"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, Iterator[dict]]]:
    """The sorted rows of a task by conversation, as a stream."""
    rows = (row for batch in batches for part in range(0, batch.num_rows, 100) for row in batch.slice(part, 100).to_pylist())
    return groupby(rows, key=lambda row: row["conv"])


def _emit(rows: Iterator[dict], schema: pa.Schema, size: int = 100) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _edited_blocks(turns: DataFrame) -> DataFrame:
    """Blocks of consecutive turns with their edits: conv, block, initials, faults, cost, audit, edited."""
    spark = turns.sparkSession
    ship_package(spark)
    stages = Stages(spark, "turn-repair")
    conv = f"conv {turns.schema['conv_id'].dataType.simpleString()}"
    rows = turns.select(
        F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("record"),
    ).withColumn("digest", F.sha2("text", 256))
    rows = stages.write(rows, "turns")
    place = F.struct(F.col("turn").isNotNull(), "turn", "record")
    firsts = rows.groupBy("conv", "role", "digest").agg(F.min(place).alias("first"))
    same = [F.col(f"r.{key}").eqNullSafe(F.col(f"f.{key}")) for key in ("conv", "role", "digest")]
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    marked = rows.alias("r").join(firsts.alias("f").hint("merge"), same).select(
        "r.conv", "r.turn", "r.role", "r.text", "r.record",
        F.when(last == "", BLANK).when(F.col("first.record") != F.col("record"), DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise("").alias("fault"),
    )
    # By range, so that a conversation with very many turns is dealt out to many tasks.
    ordered = marked.repartitionByRange("conv", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions(
        "conv", "turn", "role", "text", "record"
    )
    block_schema = f"{conv}, {BLOCKS}, {TURNS}"
    block_arrow = arrow_schema(block_schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32

        def blocks() -> Iterator[dict]:
            number = first
            for conversation, run in _runs(batches):
                for _, part in groupby(enumerate(run), key=lambda one: one[0] // BLOCK_TURNS):
                    part = [row for _, row in part]
                    shape = tuple((row["role"][:1], row["fault"]) for row in part)
                    yield {
                        "conv": conversation, "block": number, "turns": part,
                        "initials": "".join(initial or " " for initial, _ in shape),
                        "faults": "".join(fault[:1] or "-" for _, fault in shape),
                        "ways": [dict(zip(("before", "after", "cost", "audit"), way)) for way in parse_block(shape)],
                    }
                    number += 1

        return _emit(blocks(), block_arrow)

    blocks = stages.write(ordered.mapInArrow(cut, block_schema), "blocks")

    choice_schema = "block long, before int, cost long, audit string"
    choice_arrow = arrow_schema(choice_schema)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (edits for _, run in _runs(batches) for edits in choose_edits((row["block"], row["ways"]) for row in run))
        return _emit((dict(zip(choice_arrow.names, edits)) for edits in chosen), choice_arrow)

    chosen = blocks.select("conv", "block", "ways").repartition("conv").sortWithinPartitions("conv", "block")
    chosen = chosen.mapInArrow(choose, choice_schema)
    edited_schema = f"{conv}, block long, initials string, faults string, cost long, audit string, {EDITED}"
    edited_arrow = arrow_schema(edited_schema)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for _, run in _runs(batches) for row in run)
        return _emit((row | {"edited": apply_edits(row["turns"], row["before"], row["audit"])} for row in rows), edited_arrow)

    return blocks.drop("ways").join(chosen.hint("merge"), "block").mapInArrow(edit, edited_schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) and every inserted one, with its edit.

    Returns conv_id, ``place`` (ascending in the conversation, with gaps), edit
    (K, R, D or I), turn, role and text; without the rows of edit D, each
    conversation follows the grammar. Turns stand in order of their number,
    null first, then of role and text. Blank and repeated turns are always
    deleted; one that breaks off in a sentence may stay at a price. A null role
    or text is empty. Other columns are not read; an empty table gives no rows.
    """
    return _edited_blocks(turns).select(
        F.col("conv").alias("conv_id"), "block", F.posexplode("edited").alias("at", "one")
    ).select("conv_id", F.struct("block", "at").alias("place"), "one.edit", "one.turn", "one.role", "one.text")


REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def summarize_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: faults, missing turn numbers, cost and audit of the repair, digest of the result.

    The digest covers ``role:text`` of the repaired turns, one per line. Its
    task reads a conversation block by block, so that long ones take no more memory.
    """
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}"
    arrow = arrow_schema(schema)

    def report(conversation: Any, run: Iterator[dict]) -> dict:
        faults = {fault[0]: 0 for fault in (BLANK, DUPLICATE, TRUNCATED)}
        first_turn = last_turn = None
        previous, distinct, illegal, cost, audits = "", 0, 0, 0, []
        digest, separator = hashlib.sha256(), ""
        for row in run:
            cost += row["cost"]
            audits.append(row["audit"])
            for fault in faults:
                faults[fault] += row["faults"].count(fault)
            chain = previous + row["initials"]
            illegal += sum(chain[i : i + 2] not in ("su", "ua", "au") for i in range(len(chain) - 1))
            previous = chain[-1]
            for one in row["edited"]:
                if one["turn"] is not None and one["turn"] != last_turn:
                    first_turn = one["turn"] if first_turn is None else first_turn
                    last_turn, distinct = one["turn"], distinct + 1
                if one["edit"] != "D":
                    digest.update(f"{separator}{one['role']}:{one['text']}".encode())
                    separator = "\n"
        gaps = 0 if last_turn is None else last_turn - first_turn + 1 - distinct
        values = [conversation, gaps, *faults.values(), illegal, cost, "".join(audits), digest.hexdigest()]
        return dict(zip(arrow.names, values))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emit((report(conversation, run) for conversation, run in _runs(batches)), arrow)

    blocks = _edited_blocks(turns).repartition("conv").sortWithinPartitions("conv", "block")
    return blocks.mapInArrow(summarize, schema)
