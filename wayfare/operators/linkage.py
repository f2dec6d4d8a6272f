"""Which passenger entries are trips of the same traveller, although names and dates are misspelt.

Probabilistic record linkage: entries that share enough to be compared at all
become pairs, each pair is described by how well names, birth date, gender and
citizenship agree, and expectation-maximisation learns from the pairs
themselves how much each kind of agreement tells. What it is worth among
strangers comes from pairs drawn at random. No known pairs are needed. Pairs
that are very likely one person are linked, and linked entries form a traveller.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import run_folder

EVIDENCE = ("names", "birth_date", "gender", "citizenship")

#: A pair counts as one person from this probability on.
LEAST_PROBABILITY = 0.9

#: Strangers that each profile is compared with, about.
STRANGERS = 20


@dataclass
class Linked:
    """``travellers`` (passenger_id, traveller), ``links`` between entries, and the learnt ``weights``."""

    travellers: DataFrame
    links: DataFrame
    weights: list[tuple[str, str, float, float]]


def _profiles(lists: DataFrame) -> DataFrame:
    """Entries that say the same, with blanks and case aside, as one profile: ``entry`` is its lowest passenger_id."""
    def plain(name: str) -> Column:
        return F.trim(F.regexp_replace(F.lower(F.coalesce(name, F.lit(""))), " +", " "))

    fields = {
        "given": plain("given_name"), "family": plain("family_name"),
        "birth_date": F.trim("birth_date"), "gender": F.upper(F.trim("gender")), "citizenship": F.col("citizenship"),
    }
    return lists.select("passenger_id", *[value.alias(name) for name, value in fields.items()])


def _blocking_keys() -> Column:
    """Keys of which two entries of one person share at least one, unless nearly everything is wrong.

    Each is so selective that even frequent names or dates alone never meet.
    """
    words, names = F.col("words"), F.array_join("words", " ")
    by_date = F.transform(words, lambda word: F.concat_ws("|", F.lit("d"), "birth_date", word))
    by_name = [
        F.concat_ws("|", F.lit(kind), names, F.col("citizenship").cast("string"), part)
        for kind, part in (("y", F.substring("birth_date", 1, 4)), ("m", F.substring("birth_date", 5, 4)))
    ]
    known = F.when(F.col("birth_date").isNotNull(), F.concat(by_date, F.array(*by_name))).otherwise(F.array().cast("array<string>"))
    # Pairs by names and citizenship alone are kept only where a birth date is missing.
    undated = F.concat_ws("|", F.lit("u"), names, F.col("citizenship").cast("string"))
    return F.array_distinct(F.concat(known, F.array(undated)))


def _agreement() -> dict[str, Column]:
    """How well the sides a and b of a pair agree, by kind of evidence; null where it is unknown.

    A family name alone is no agreement of names: relatives share it, and
    twins the birth date too. A given name alone is, since family names change.
    """
    def side(name: str) -> tuple[Column, Column]:
        return F.col(f"a.{name}"), F.col(f"b.{name}")

    (given_a, given_b), (family_a, family_b), (words_a, words_b) = side("given"), side("family"), side("words")
    whole = F.concat_ws(" ", given_a, family_a)
    typos = F.least(
        F.levenshtein(whole, F.concat_ws(" ", given_b, family_b)), F.levenshtein(whole, F.concat_ws(" ", family_b, given_b))
    )
    names = (
        F.when(words_a == words_b, "same").when(typos <= 3, "misspelt")
        .when((F.size(F.array_except(words_a, words_b)) == 0) | (F.size(F.array_except(words_b, words_a)) == 0), "one more")
        .when(F.arrays_overlap(F.split(given_a, " "), F.split(given_b, " ")), "given name")
        .otherwise("other")
    )
    date_a, date_b = side("birth_date")
    date = F.when(date_a == date_b, "same").when(F.levenshtein(date_a, date_b) <= 2, "misspelt").when(date_a != date_b, "other")
    found = {"names": names, "birth_date": date}
    for name in ("gender", "citizenship"):
        one, other = side(name)
        found[name] = F.when(one == other, "same").when(one != other, "other")
    return found


def learn_weights(
    pairs: list[tuple], strangers: list[tuple], all_pairs: float, rounds: int = 1000
) -> tuple[list[tuple[str, str, float, float]], float]:
    """What each agreement tells, from (names, birth_date, gender, citizenship, pairs) counts.

    ``pairs`` counts the pairs that may be one person, ``strangers`` pairs drawn
    at random, and ``all_pairs`` is the number of pairs of entries there are.
    Returns (evidence, agreement, its share among pairs of one person, its
    share among strangers), and the share of all pairs that are one person.
    Unknown values tell nothing. There are at most 180 patterns, however many pairs.
    """
    values = [sorted({pattern[i] for pattern in [*pairs, *strangers]} - {None}) for i in range(len(EVIDENCE))]

    def shares(patterns: list[tuple], counts: np.ndarray) -> list[np.ndarray]:
        """Per kind of evidence, how often each agreement occurs; 1 for unknown ones, which come last."""
        tables = []
        for i, names in enumerate(values):
            sums = np.array([sum(n for p, n in zip(patterns, counts) if p[i] == name) for name in names]) + 0.1
            tables.append(np.append(sums / sums.sum(), 1.0))
        return tables

    apart = shares(strangers, np.array([pattern[-1] for pattern in strangers], dtype=float))
    codes = [np.array([names.index(p[i]) if p[i] is not None else len(names) for p in pairs]) for i, names in enumerate(values)]
    n = np.array([pattern[-1] for pattern in pairs], dtype=float)
    one = np.full(len(pairs), 0.5)
    for _ in range(rounds):
        share = min(float((n * one).sum()) / all_pairs, 0.5)
        together = shares(pairs, n * one)
        odds = np.log(share / (1 - share)) + sum(np.log(m[code] / u[code]) for code, m, u in zip(codes, together, apart))
        after = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(after - one).max() < 1e-9:
            break
        one = after
    weights = [
        (kind, name, float(m[i]), float(u[i])) for kind, names, m, u in zip(EVIDENCE, values, together, apart) for i, name in enumerate(names)
    ]
    return weights, share


def _probability(weights: list[tuple[str, str, float, float]], share: float) -> Column:
    log_odds = F.lit(float(np.log(share / (1 - share))))
    for kind in EVIDENCE:
        weight = F.lit(0.0)
        for name, m, u in [row[1:] for row in weights if row[0] == kind]:
            weight = F.when(F.col(kind) == name, float(np.log(m / u))).otherwise(weight)
        log_odds += weight
    return 1 / (1 + F.exp(-log_odds))


def _stored(frame: DataFrame) -> DataFrame:
    """The frame as a table in shared storage, so that its real size is known and lost executors cost no more than one step."""
    path = run_folder(frame.sparkSession, "linkage")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def lowest_in_group(entries: DataFrame, links: DataFrame) -> DataFrame:
    """(entry, lowest): the lowest entry that links (a, b) lead to from each entry, itself included.

    Every round takes the lowest label among neighbours and then that label's
    own label, so long chains shorten quickly. Each round is stored.
    """
    both = _stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _stored(both.groupBy(F.col("a").alias("entry")).agg(F.least("a", F.min("b")).alias("lowest")))
    while True:
        near = both.join(labels, F.col("b") == F.col("entry")).groupBy("a").agg(F.min("lowest").alias("near"))
        lower = labels.join(near, F.col("entry") == F.col("a")).select("entry", "lowest", F.least("lowest", "near").alias("next"))
        jump = labels.select(F.col("entry").alias("next"), F.col("lowest").alias("far"))
        after = _stored(lower.join(jump, "next", "left").select("entry", "lowest", F.least("next", "far").alias("next")))
        labels = after.select("entry", F.col("next").alias("lowest"))
        if after.where("next < lowest").isEmpty():
            return entries.join(labels, "entry", "left").select("entry", F.coalesce("lowest", "entry").alias("lowest"))


def random_pairs(profiles: DataFrame, count: int) -> DataFrame:
    """Each of ``count`` profiles as side a or b with about STRANGERS others.

    Profiles meet whole, by one key each, so that the pairs, far more than the
    profiles, need no shuffle. Comparing them takes long, which many tasks share.
    """
    keyed = profiles.withColumn("key", F.pmod(F.xxhash64("entry"), F.lit(1 + count // (2 * STRANGERS))))
    return _met(keyed.repartition(1 + count // 50_000, "key"))


def _met(keyed: DataFrame) -> DataFrame:
    return keyed.alias("a").join(keyed.alias("b"), "key").where(F.col("a.entry") < F.col("b.entry"))


def link_travellers(lists: DataFrame) -> Linked:
    """Find the traveller of every entry: the lowest passenger_id among those judged to be one person.

    Uses names, birth_date, gender and citizenship; each may be null. Entries
    that say the same are one profile, so a frequent traveller gives no pairs.
    """
    fields = ["given", "family", "birth_date", "gender", "citizenship"]
    rows = _profiles(lists)
    words = F.array_sort(F.filter(F.split(F.concat_ws(" ", "given", "family"), " "), lambda word: word != ""))
    profiles = _stored(
        rows.groupBy(*fields).agg(F.min("passenger_id").alias("entry"), F.count(F.lit(1)).alias("n")).withColumn("words", words)
    )
    named = profiles.where(F.size("words") > 0)
    count, entries = named.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    def compared(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a.entry").alias("a"), F.col("b.entry").alias("b"), *[value.alias(name) for name, value in _agreement().items()])

    def patterns(pairs: DataFrame, n: Column) -> list[tuple]:
        return [tuple(row) for row in pairs.groupBy(*EVIDENCE).agg(n.alias("n")).orderBy(*EVIDENCE).collect()]

    keyed = named.select("entry", F.explode(_blocking_keys()).alias("key"), F.col("birth_date").isNull().alias("undated"))
    dated = ~F.col("key").startswith("u|")
    pairs = _met(keyed).where(dated | F.col("a.undated") | F.col("b.undated"))
    pairs = pairs.select(F.col("a.entry").alias("a_entry"), F.col("b.entry").alias("b_entry")).distinct()
    for side in "ab":
        pairs = pairs.join(named.alias(side), F.col(f"{side}_entry") == F.col(f"{side}.entry"))
    candidates = _stored(compared(pairs))
    alike = [F.lit("same").alias("names"), *[F.when(F.col(name).isNotNull(), "same").alias(name) for name in EVIDENCE[1:]]]
    repeats = patterns(named.where("n > 1").select("n", *alike), F.sum(F.col("n") * (F.col("n") - 1) / 2))
    near = patterns(candidates, F.count(F.lit(1))) + repeats
    strangers = patterns(compared(random_pairs(named, count)), F.count(F.lit(1)))
    weights, share = learn_weights(near, strangers, entries * (entries - 1) / 2) if near else ([], 0.5)
    links = candidates.withColumn("probability", _probability(weights, share)).where(F.col("probability") >= LEAST_PROBABILITY)
    groups = lowest_in_group(profiles.select("entry"), links)
    same = [F.col(f"r.{name}").eqNullSafe(F.col(f"p.{name}")) for name in fields]
    found = rows.alias("r").join(profiles.join(groups, "entry").alias("p"), same).select("passenger_id", F.col("lowest").alias("traveller"))
    return Linked(found, links, weights)


def measure_links(travellers: DataFrame, documents: DataFrame) -> dict[str, float]:
    """Recall and precision over pairs of entries that both have a travel document, without forming the pairs."""
    known = travellers.join(documents.where("document_no IS NOT NULL").select("passenger_id", "document_no"), "passenger_id")
    pairs = F.coalesce(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.lit(0.0))
    found = {
        name: known.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(pairs).first()[0]
        for name, keys in {"right": ["traveller", "document_no"], "linked": ["traveller"], "true": ["document_no"]}.items()
    }
    return {"recall": found["right"] / max(found["true"], 1), "precision": found["right"] / max(found["linked"], 1)}
