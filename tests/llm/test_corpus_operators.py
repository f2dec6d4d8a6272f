"""Operators over whole corpora, against brute force on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import data_dir
from wayfare.llm import exact_dedup, near_dedup, passages, sharding
from wayfare.llm.queries import read_documents

WORDS = [f"w{i}" for i in range(400)]


def prose(draw: random.Random, count: int) -> list[str]:
    return [draw.choice(WORDS) for _ in range(count)]


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up texts: copies with a few words changed, exact copies, short, blank, null and long ones."""
    draw = random.Random(3)
    rows = []
    for _ in range(12):
        base = prose(draw, draw.randint(60, 160))
        for _ in range(10):
            words = list(base)
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            rows.append(" ".join(words))
    rows += [rows[0].replace(" ", "\n"), rows[0].upper(), "", None, "  ", "one two", "one two", "x" * 70, "x" * 64, "x" * 64]
    rows += ["y" * 600 + end for end in ("", "a", "b", "a")]
    return [(i, text) for i, text in enumerate(rows)]


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(zip(*(words[i:] for i in range(5)))) if len(words) >= 5 else frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, copies, percent):
    found = near_dedup.group_near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"), percent).collect()
    sets = {i: shingles(text) for i, text in copies}
    smallest = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert len(links) > 50
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), smallest[i]) for i in sets
    }


def test_large_buckets_are_tiled_without_loss(spark, copies, monkeypatch):
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    whole = sorted(near_dedup.group_near_duplicates(docs).collect())
    monkeypatch.setattr(near_dedup, "TILE", 3)
    assert sorted(near_dedup.group_near_duplicates(docs).collect()) == whole


def test_near_copies_dealt_to_different_tiles_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 1)  # two texts that share a bucket are often dealt to different tiles
    draw = random.Random(5)
    texts = [prose(draw, 100) for _ in range(20)]
    rows = [(2 * i + j, " ".join(words[j:])) for i, words in enumerate(texts) for j in (0, 1)]
    found = near_dedup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i, _ in rows}


@pytest.mark.parametrize("task_texts", [1, 1000])
def test_equal_texts_equal_brute_force(spark, copies, monkeypatch, task_texts):
    monkeypatch.setattr(exact_dedup, "TASK_TEXTS", task_texts)  # 1 deals every group out to several tasks
    rows = [*copies, copies[3], (None, "one\ttwo   "), (None, None)]
    found = exact_dedup.group_equal_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), i is None, i))
    expected = Counter((i, min(g)[2], len(g)) for g in groups.values() for *_, i in g)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)


def test_dropping_copies_keeps_all_columns(spark, copies):
    docs = spark.createDataFrame([(i, t, "a") for i, t in [*copies, copies[3]]], "doc_id long, text string, n string")
    kept = exact_dedup.drop_equal_texts(docs)
    assert kept.schema.names == docs.schema.names
    assert kept.count() == len({"".join((t or "").split()) for _, t in copies})
    assert near_dedup.drop_near_duplicates(kept).count() < kept.count()


def test_a_large_group_of_near_copies_costs_in_proportion(spark, monkeypatch):
    """Counts what the tiles get, as groups grow beyond a tile."""
    draw = random.Random(12)
    monkeypatch.setattr(near_dedup, "TILE", 25)
    base, tiled, repartition = prose(draw, 200), [], type(spark.range(1)).repartition

    def counted(frame, *keys):
        if keys == ("key", "low", "high"):
            tiled.append(frame.count())
        return repartition(frame, *keys)

    monkeypatch.setattr(type(spark.range(1)), "repartition", counted)
    for count in (100, 200):
        rows = [(i, " ".join(base[:i % 190] + [f"x{i}"] + base[i % 190 + 1 :])) for i in range(count)]
        docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS stay", "2 AS id", "3 AS kept")
        assert near_dedup.drop_near_duplicates(docs).collect()[0]["doc_id"] == 0
    assert len(tiled) == 4 and sum(tiled[2:]) <= 2.6 * sum(tiled[:2])


def test_shared_passages_are_found_at_any_offset(spark):
    draw = random.Random(9)
    passage = prose(draw, 60)
    rows = [(i, " ".join(prose(draw, 100 + i))) for i in range(30)]
    rows += [(i, " ".join(prose(draw, i) + passage + prose(draw, 80))) for i in range(30, 40)]
    rows += [(40, None), (41, ""), (42, "z" * 5000)]
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts, whole = dict(rows), set(passage)
    pieces: dict[int, list] = {}
    for r in found:
        pieces.setdefault(r["doc_id"], []).append(r)
    assert sorted(pieces) == list(range(30, 40))
    for i, parts in pieces.items():
        largest = max(parts, key=lambda r: r["n_words"])  # a word beside the passage may be shared by other documents
        shared = texts[i].encode()[largest["start"] : largest["stop"]].decode()
        assert len(set(shared.split()) & whole) >= 25 and largest["kept"] == (i == 30)


def test_passages_are_exactly_the_stretches_that_one_other_document_holds(spark):
    draw = random.Random(8)
    numbers = [[str(draw.randrange(100)) for _ in range(51)] for _ in range(20)]  # short words
    phrases = [[f"p{i}x{k}" for k in range(12)] for i in range(6)]
    texts = [prose(draw, 70 + i % 7) + passage + prose(draw, 30) for i, passage in enumerate(numbers * 2)]
    texts += [sum(phrases, []), *(prose(draw, 30) + phrase + prose(draw, 30) for phrase in phrases)]  # each part elsewhere
    texts += [prose(draw, 9) + ["la"] * 60 + prose(draw, 9) for _ in range(2)]
    texts += [texts[0][:90] + prose(draw, 5) + texts[1][20:], texts[2][5:54]]
    windows = [{tuple(t[i : i + 50]): i for i in range(len(t) - 49)} for t in texts]
    expected = {}
    for i, text in enumerate(texts):
        others = set().union(*(w for k, w in enumerate(windows) if k != i))
        covered = {j + k for j in range(len(text) - 49) if tuple(text[j : j + 50]) in others for k in range(50)}
        if covered:
            expected[i] = len(covered)
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = Counter()
    for r in passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["doc_id"]] += r["n_words"]
        assert len(rows[r["doc_id"]][1][r["start"] : r["stop"]].split()) == r["n_words"]
    assert found == expected and len(expected) == 43


def test_an_insertion_changes_only_the_chunks_around_it():
    draw = random.Random(6)
    words = prose(draw, 3000)
    changed = words[:1500] + ["inserted"] + words[1500:]
    before, after = (
        set(passages.cut_chunks(np.frombuffer(" ".join(text).encode(), np.uint8), 50)[5].tolist()) for text in (words, changed)
    )
    assert len(before) > 100 and len(before - after) <= 8 and len(after - before) <= 8


def test_the_rolling_hash_equals_its_definition():
    data = np.frombuffer(b"any bytes that are a little longer than the hash looks back", np.uint8)
    rolled, expected = 0, []
    for byte in data:
        rolled = ((rolled << 1) + int(passages.GEAR[byte])) % (1 << 32)
        expected.append(rolled)
    assert passages.gear_hashes(data).tolist() == expected


def test_dropping_repeated_passages_loses_no_text(spark):
    draw = random.Random(4)
    passage = [f"passage{i}" for i in range(80)]
    rows = [(1, prose(draw, 50) + passage[30:45] + prose(draw, 50))]  # holds a small part of the passage
    rows += [(i, prose(draw, 40 + i) + passage + prose(draw, 60)) for i in (2, 3)]
    rows = [(i, " ".join(words)) for i, words in rows]
    left = {i: text.encode() for i, text in rows}
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in sorted(found, key=lambda r: -r["start"]):
        if not r["kept"]:
            left[r["doc_id"]] = left[r["doc_id"]][: r["start"]] + b" " + left[r["doc_id"]][r["stop"] :]
    assert set(passage) <= set(b" ".join(left.values()).decode().split())
    assert len(left[3]) < len(rows[2][1]) - 500


@pytest.mark.parametrize("range_records", [2, 100_000])
def test_shards_have_near_equal_bytes(spark, copies, monkeypatch, range_records):
    monkeypatch.setattr(sharding, "RANGE_RECORDS", range_records)
    rows = [*copies, *[(5, "again")] * 80, (None, "no id")]  # one id holds many records
    found = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()
    assert len(found) == len(rows)
    size, slots = Counter(), {}
    for r in found:
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(size) == set(range(6)) and max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for operator in (near_dedup.group_near_duplicates, exact_dedup.group_equal_texts, passages.find_repeated_passages):
        assert operator(empty).count() == 0
    assert sharding.shard_by_size(empty, 4).count() == 0


def test_near_duplicates_of_the_smallest_tables(spark):
    docs = read_documents(spark, data_dir("sf0.001"))
    found = near_dedup.group_near_duplicates(docs)
    assert found.count() == docs.count() and found.where("kept").count() < docs.count()
