"""How strongly each trait of an arrival goes with length of stay, the others held equal.

A least-squares regression from sums of products. Spark adds these up per
country in one pass; what reaches the driver is a small matrix for each scored
country, however many arrivals there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Traits used as numbers, and traits of which every value but the first gets a term.
NUMBERS = ("age", "happiness_score", "economy")
LABELS = ("gender", "visa", "mode")

_TARGET = "target"

#: Terms count as dependent when the scaled matrix has a singular value below this share of the largest.
_DEPENDENT = 1e-10


def product_sums(docs: DataFrame) -> DataFrame:
    """Sums of products per country and pair of terms (country, a, b, total), over documents with both scores.

    Equal documents are counted first, so that few rows are multiplied out.
    """
    stay = F.log1p(F.col("duration").cast("double"))
    cells = docs.where("happiness_score IS NOT NULL AND economy IS NOT NULL").groupBy("country", *NUMBERS, *LABELS).agg(
        F.count(F.lit(1)).alias("n"), F.avg(stay).alias("stay")
    )

    def term(name, value):
        return F.struct(name.alias("name"), value.cast("double").alias("value"))

    terms = [term(F.lit("intercept"), F.lit(1)), *(term(F.lit(name), F.col(name)) for name in NUMBERS)]
    terms += [term(F.concat(F.lit(f"{name}="), F.col(name)), F.lit(1)) for name in LABELS]
    both = cells.select("country", "n", F.array(*terms).alias("terms"), term(F.lit(_TARGET), F.col("stay")).alias("stay"))
    pairs = both.select("country", "n", "terms", "stay", F.explode("terms").alias("a")).select(
        "country", "n", "a", F.explode(F.concat("terms", F.array("stay"))).alias("b")
    )
    total = F.sum(F.col("n") * F.col("a.value") * F.col("b.value"))
    return pairs.groupBy("country", F.col("a.name").alias("a"), F.col("b.name").alias("b")).agg(total.alias("total"))


def explain_stay_length(docs: DataFrame) -> DataFrame:
    """Coefficient and standard error of every term for ln(1 + days stayed).

    The errors allow for arrivals of one country being alike. Of each label
    the first value is the base and has no term. Fails when the terms depend
    on each other, as they do without documents.
    """
    sums = product_sums(docs).collect()
    names = {row["a"] for row in sums}
    bases = {min((n for n in names if n.startswith(f"{label}=")), default=None) for label in LABELS}
    terms = sorted(names - bases)
    place = {name: i for i, name in enumerate([*terms, _TARGET])}
    countries = {name: i for i, name in enumerate(sorted({row["country"] for row in sums}))}
    products = np.zeros((len(countries), len(terms), len(terms) + 1))
    for row in sums:
        if row["a"] in place and row["b"] in place:
            products[countries[row["country"]], place[row["a"]], place[row["b"]]] = row["total"]

    whole = products.sum(axis=0)
    scale = np.sqrt(np.diag(whole))
    if not len(terms) or not scale.all() or np.linalg.cond(whole[:, :-1] / np.outer(scale, scale)) > 1 / _DEPENDENT:
        raise ValueError("the terms depend on each other, so their effects can't be told apart")
    inverse = np.linalg.inv(whole[:, :-1] / np.outer(scale, scale)) / np.outer(scale, scale)
    effects = inverse @ whole[:, -1]
    scores = products[:, :, -1] - products[:, :, :-1] @ effects
    errors = np.sqrt(np.diag(inverse @ (scores.T @ scores) @ inverse))
    rows = [(name, float(effect), float(error)) for name, effect, error in zip(terms, effects, errors)]
    return docs.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double")
