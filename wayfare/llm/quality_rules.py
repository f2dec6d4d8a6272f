"""Rule ledger: every quality rule evaluated once, policies applied afterwards.

``rule_ledger`` measures each document once and stores which rules it fails as
bits of one number, beside the measurements. A policy is a named, versioned
set of rules; applying one, comparing versions or asking what a rule costs
(``rule_ablation``) then works on the bits alone and never rereads a text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import WHITESPACE, map_texts

SYMBOLS = "#*$%&|<>"

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def _rules() -> dict[str, Column]:
    """Each rule's failure condition over the measurements, in bit order.

    Append new rules at the end: stored ledgers keep their meaning.
    """
    words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "too_few_words": words < 50,
        "repeated_windows": 100 * F.col("n_repeat_words") > 50 * words,
        "too_many_words": words > 10_000_000,
        "short_words": chars < 2 * words,
        "long_words": chars > 20 * words,
        "symbol_heavy": 10 * F.col("n_symbols") > 3 * chars,
        "duplicate_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    }


BASE_RULES = ("too_few_words", "repeated_windows")


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them goes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        order = list(_rules())
        return sum(1 << order.index(rule) for rule in self.rules)


POLICIES = {
    "v1": Policy("v1", BASE_RULES),
    "v2": Policy("v2", (*BASE_RULES, "too_many_words", "short_words", "long_words",
                        "symbol_heavy", "duplicate_lines")),
}


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """The measurements of MEASURES for one text."""
    words = text.encode().split()  # bytes split at exactly the six ASCII separators
    chars = len(text) - sum(map(text.count, WHITESPACE))
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        covered_to = 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeated += start + 3 - max(start, covered_to)
                covered_to = start + 3
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measurements and ``failed_rules`` bits, one row per row of ``docs``.

    A null or empty text has no words and fails ``too_few_words``; repeated
    rows stay repeated; an empty table gives an empty ledger.
    """
    measured = map_texts(docs, lambda texts: list(zip(*map(measure, texts))), MEASURES, id_column, text_column)
    bits = [F.when(fails, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(_rules().values())]
    return measured.withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def store_ledger(docs: DataFrame, root: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the ledger of ``docs`` under ``root`` and the ablation of every policy beside it; return the ledger as stored."""
    made = rule_ledger(docs, id_column, text_column)
    made.write.mode("overwrite").parquet(f"{root}/ledger")
    ledger = docs.sparkSession.read.schema(made.schema).parquet(f"{root}/ledger")
    effects = [rule_ablation(ledger, policy).withColumn("policy", F.lit(policy.version)) for policy in POLICIES.values()]
    reduce(DataFrame.unionByName, effects).coalesce(1).write.mode("overwrite").parquet(f"{root}/ablation")
    return ledger


def passes(policy: Policy) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def rule_ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes.

    One aggregation over the stored bits; dropping the rule from the policy
    would bring back exactly ``only_this_rule`` documents.
    """
    order = list(_rules())
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy.mask))
    counts = ledger.groupBy(failed.alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).cast("long").alias("bit"))
                      for r in policy.rules])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        counts.withColumn("r", F.explode(rules))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("failing"),
             F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0))
             .alias("only_this_rule"))
    )
