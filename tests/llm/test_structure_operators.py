"""Licences, conversation repair and periodic runs against brute force. All texts and turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from wayfare.llm import license_rules, license_scan, periodic_runs, turn_repair

# --- licences ---------------------------------------------------------------------

LICENSED = [
    (1, "Released under the MIT License."),
    (2, None),
    (3, ""),
    (4, "GNU General Public License, version 3 or later. cc by cc by CC-BY-SA 4.0"),
    (5, "GPLv3 and Apache-2.0, SPDX-License-Identifier: MIT"),
    (5, "the mit licence; the mit license"),
    (None, "Émit license, mit\nlicense " + "x " * 50_000 + "apache license"),
]


def test_licences_by_label_place_and_overlap(spark):
    docs = spark.createDataFrame(LICENSED, "doc_id int, text string").selectExpr("*", "1 AS words", "2 AS record", "3 AS id")
    found = license_scan.summarize_licenses(license_scan.find_licenses(docs)).collect()
    assert len(found) == len(LICENSED)
    labels = sorted((row["doc_id"] or 0, row["n_words"], row["base_labels"], row["labels"]) for row in found)
    assert labels == [
        (0, 50_006, "apache,mit", "apache,mit"), (1, 5, "mit", "mit"), (2, 0, "", ""), (3, 0, "", ""),
        (4, 17, "cc-by,gpl", "cc-by,cc-by-sa-4.0,gpl,gpl-3.0"), (5, 6, "mit", "mit"), (5, 9, "", "apache-2.0,gpl-3.0,mit"),
    ]
    # The general name lies inside the exact one, so only the exact one stays.
    assert next(row for row in found if row["doc_id"] == 4)["findings"] == ["gpl-3.0:0:8", "cc-by:8:10", "cc-by:10:12", "cc-by-sa-4.0:12:17"]
    assert license_scan.find_licenses(docs.limit(0)).isEmpty()


def test_phrases_are_counted_as_a_plain_search_does(spark):
    random.seed(5)
    words = ["gnu", "general", "public", "license", "Apache", "cc", "by", "MIT", "License,", "café", "2"]
    texts = [" ".join(random.choices(words, k=60)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in license_scan.summarize_licenses(license_scan.find_licenses(docs)).collect():
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row["doc_id"]].lower())
        starts = [
            i for i in range(len(plain)) for phrase in license_rules.PHRASES if plain[i:][: len(phrase.split())] == phrase.split()
        ]
        assert (row["n_base"], row["first_word"], row["last_word"]) == (len(starts), min(starts, default=None), max(starts, default=None))


def test_every_rule_starts_with_its_keyword():
    rules = license_rules.build_rules()
    assert len(rules) > 300
    for rule in rules:
        # The keyword is a whole first word, whatever optional words follow.
        assert re.match(rf"{rule.keyword}( |\(|$)", rule.pattern), rule


# --- conversation repair --------------------------------------------------------------


def cheapest(turns):
    """(cost, audit) by trying all edits of a few (initial, fault) turns with up to two inserts in each gap."""
    inserts = ["", "u", "a", "ua", "au"]
    options = []
    for initial, fault in turns:
        price = 5 if fault == turn_repair.TRUNCATED else 0
        kept = [(price, "K", initial), (price + 1, "R", "u"), (price + 1, "R", "a")]
        options.append([(2, "D", "")] + (kept if fault not in (turn_repair.BLANK, turn_repair.DUPLICATE) else []))
    best = None
    for gaps in itertools.product(inserts, repeat=len(turns) + 1):
        for edits in itertools.product(*options):
            roles = gaps[0] + "".join(edit[2] + gap for edit, gap in zip(edits, gaps[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(gaps[0]) + "".join(edit[1] + "I" * len(gap) for edit, gap in zip(edits, gaps[1:]))
                found = (5 * len("".join(gaps)) + sum(edit[0] for edit in edits), audit)
                best = min(best or found, found)
    return best


@pytest.mark.parametrize("seed", range(40))
def test_repairs_cost_what_trying_everything_finds(seed):
    rng = random.Random(seed)
    faults = ["", "", "", turn_repair.BLANK, turn_repair.DUPLICATE, turn_repair.TRUNCATED]
    turns = tuple((rng.choice("suuaat"), rng.choice(faults)) for _ in range(rng.randrange(4 if seed else 5)))
    expected = cheapest(turns)
    for cut in range(len(turns) + 1):  # in one block or two
        blocks = [part for part in (turns[:cut], turns[cut:]) if part]
        tables = [[dict(zip(("before", "after", "cost", "audit"), way)) for way in turn_repair.parse_block(part)] for part in blocks]
        edits = list(turn_repair.choose_edits(enumerate(tables)))[::-1]
        assert (sum(edit[2] for edit in edits), "".join(edit[3] for edit in edits)) == expected


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."),
    (2, 1, "user", "One."), (2, 2, "user", "One."), (2, 3, "user", " \n"), (2, 7, "assistant", "no end"),
    (3, None, None, None), (4, 1, "assistant", "Late!"), (4, 1, "assistant", "Late!"), (4, 0, "user", "First?"),
]


def test_repairs_leave_turns_that_follow_the_grammar(spark, monkeypatch):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS conv", "2 AS block")
    for size in (500, 1):
        monkeypatch.setattr(turn_repair, "BLOCK_TURNS", size)
        found = {row["conv_id"]: row[1:] for row in turn_repair.summarize_repairs(turns).collect()}

        def digest(text):
            return hashlib.sha256(text.encode()).hexdigest()

        assert found == {
            1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Hello.\nassistant:Hi.")),
            2: (3, 1, 1, 1, 2, 8, "DDDD", digest("")),
            3: (0, 1, 0, 0, 0, 2, "D", digest("")),
            4: (0, 0, 1, 0, 1, 2, "KKD", digest("user:First?\nassistant:Late!")),
        }
    rows = turn_repair.repair_conversations(turns).where("edit <> 'D'").orderBy("conv_id", "place").collect()
    assert [(row["conv_id"], row["role"]) for row in rows] == [
        (1, "system"), (1, "user"), (1, "assistant"), (4, "user"), (4, "assistant"),
    ]
    assert turn_repair.summarize_repairs(turns.limit(0)).isEmpty()


# --- periodic runs -----------------------------------------------------------------------


def all_runs(words):
    """(start, length, period) by comparing every word with the one a period later."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i < n - period:
            if words[i] != words[i + period]:
                i += 1
                continue
            start = i
            while i < n - period and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(6, 4 * period):
                found.setdefault((start, i - start + period), period)
    return sorted((start, period, length) for (start, length), period in found.items())


def made_text(rng):
    words = []
    while len(words) < rng.choice([0, 5, 40, 300]):
        unit = rng.choices("abcd" if rng.random() < 0.5 else [f"w{i}" for i in range(200)], k=rng.randrange(1, 12))
        words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 90)]
    return words


def test_runs_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(11)
    texts = [made_text(rng) for _ in range(150)] + [["a"] * 5, ["a"] * 6, ["a"] * 9000, [*"ab"] * 3000 + [*"abc"] * 3000, []]
    docs = spark.createDataFrame([(i, " \n".join(words)) for i, words in enumerate(texts)] + [(None, None)], "doc_id int, text string")
    docs = docs.selectExpr("*", "1 AS record", "2 AS runs")
    for tile in (4096, 16):
        monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
        found = {}
        for row in periodic_runs.find_periodic_runs(docs).collect():
            found.setdefault(row["doc_id"], []).append((row["start"], row["period"], row["length"]))
        for i, words in enumerate(texts):
            if len(words) <= 9000:
                expected = all_runs(words) if len(words) < 1000 else [(0, 1, 9000)]
                assert sorted(found.get(i, [])) == expected, words[:50]
    summary = {row["doc_id"]: row for row in periodic_runs.summarize_runs(docs).collect()}
    collapsed = {row["doc_id"]: row["text"] for row in periodic_runs.collapse_runs(docs).collect()}
    assert len(summary) == len(collapsed) == len(texts) + 1
    for i, words in enumerate(texts[:152]):
        runs = all_runs(words)
        dropped = {at for start, period, length in runs for at in range(start + period, start + length)}
        kept = " ".join(word for at, word in enumerate(words) if at not in dropped)
        lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        longest = min(runs, key=lambda run: (-run[2], run[0], run[1]), default=(None, None, None))
        row = summary[i]
        assert (row["n_runs"], row["start"], row["period"], row["length"]) == (len(runs), *longest)
        assert row["exponent_milli"] == (1000 * longest[2] // longest[1] if runs else None)
        assert collapsed[i] == kept and row["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert periodic_runs.summarize_runs(docs.limit(0)).isEmpty()
