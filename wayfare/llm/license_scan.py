"""Licence detection by ordered signature rules.

Hundreds of patterns would be slow on every text, so a word of the text first
has to be the keyword of some rule. Only the few words that follow such a
place are then matched, and only with that keyword's rules. Findings often
overlap ("GNU General Public License" inside "GNU General Public License,
version 3"): one that lies inside another falls, and of two in the same place
the rule that ranks first stays.

Everything runs on built-in functions. A text is read once; findings, not
texts, are shuffled.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.license_rules import build_rules

#: Words that a rule may look at, its keyword included.
REACH = 24

#: Runs of these separate words. All other characters, accented letters included, belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _rules_by_keyword() -> tuple[list[str], Column]:
    """The keywords, and a constant map from each to its rules."""
    found = defaultdict(list)
    for rank, rule in enumerate(build_rules()):
        found[rule.keyword].append(
            {"rank": rank, "label": rule.label, "pattern": f"^{rule.pattern}(?= )", "score": rule.score, "phrase": rule.phrase}
        )
    schema = "map<string, array<struct<rank int, label string, pattern string, score double, phrase boolean>>>"
    return list(found), F.from_json(F.lit(json.dumps(found)), schema)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``phrases`` and ``findings``.

    Both are arrays of (start, end, label, score), with words counted from 0
    and ``end`` exclusive, in order of place. ``phrases`` holds every place of
    the fixed phrases, ``findings`` what stays after overlaps are settled.
    A null text has no words. Repeated ids keep rows of their own, an empty
    table gives an empty result, and other columns of ``docs`` are not read.
    """
    keywords, rules = _rules_by_keyword()
    # lower() turns no letter outside A-Z into one that a fixed phrase has.
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text_column, F.lit(""))), SEPARATORS, " "))
    texts = docs.select(
        F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("record"),
        F.when(plain != "", F.split(plain, " ")).otherwise(F.array().cast("array<string>")).alias("words"),
    )
    places = F.array_compact(F.transform("words", lambda word, i: F.when(word.isin(keywords), i)))
    sites = F.transform(places, lambda i: F.struct(
        i.alias("start"), F.concat(F.array_join(F.slice("words", i + 1, F.lit(REACH)), " "), F.lit(" ")).alias("ahead"),
    ))
    found = texts.select("id", "record", F.size("words").cast("long").alias("n_words"), F.explode_outer(sites).alias("site"))
    own_rules = F.try_element_at(rules, F.substring_index("site.ahead", " ", 1))
    matches = F.transform(F.filter(own_rules, lambda rule: F.regexp_like("site.ahead", rule["pattern"])), lambda rule: F.struct(
        rule["rank"].alias("rank"), rule["label"].alias("label"), rule["score"].alias("score"),
        rule["phrase"].alias("phrase"), F.regexp_substr("site.ahead", rule["pattern"]).alias("found"),
    ))
    found = found.select("id", "record", "n_words", F.col("site.start").alias("start"), F.explode_outer(matches).alias("m"))
    found = found.select(
        "id", "record", "n_words", F.col("start").cast("long").alias("start"), "m.rank", "m.label", "m.score", "m.phrase",
        (F.col("start") + F.size(F.split("m.found", " "))).cast("long").alias("end"),
    )
    # In this order, whatever contains a finding comes before it.
    order = Window.partitionBy("record").orderBy("start", F.desc("end"), "rank")
    covered = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    one = F.when(F.col("rank").isNotNull(), F.struct("start", "end", "label", "score"))
    return (
        found.withColumn("stays", F.coalesce(covered < F.col("end"), F.lit(True)))
        .groupBy("record", "id", "n_words")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("phrase"), one))).alias("phrases"),
            F.array_sort(F.collect_list(F.when(F.col("stays"), one))).alias("findings"),
        )
        .select(F.col("id").alias(id_column), "n_words", "phrases", "findings")
    )


def summarize_licenses(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``find_licenses`` in one line per text: counts, labels and the surest finding's score."""
    phrases, findings = F.col("phrases"), F.col("findings")
    labels = F.array_union(phrases["label"], findings["label"])
    return found.select(
        id_column, "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"), F.array_max(phrases["start"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(phrases["label"])), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.coalesce(F.array_max(findings["score"]), F.lit(0.0)).alias("score"),
        F.transform(findings, lambda one: F.concat_ws(":", one["label"], one["start"], one["end"])).alias("findings"),
    )
