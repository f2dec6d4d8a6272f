"""The star schema: the country-score dimension and the joins of the fact to
its three dimensions.

Dimensions are small lookups (hundreds of rows) while the fact grows with the
data. Each dimension is broadcast only after its row count is checked against
a bound; above the bound the join falls back to a shuffle join that adaptive
execution can still re-plan. Broadcasting also makes the skew of the fact
irrelevant: a residence code holding a large share of all rows never meets a
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.cleaning import FACT_COLUMNS
from wayfare.sources.tables import Sources

# Name-matching modes of the country join.
MATCH_MODES: dict[str, Callable[[Column], Column]] = {
    "exact": lambda c: c,
    "rtrim": F.rtrim,
    "normalized": lambda c: F.lower(F.trim(c)),
}

# Largest dimension broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def name_key(c: Column | str, match: str) -> Column:
    """The comparison key of a country name under a matching mode."""
    if match not in MATCH_MODES:
        raise ValueError(f"unknown match mode {match!r}; use one of {sorted(MATCH_MODES)}")
    return MATCH_MODES[match](F.col(c) if isinstance(c, str) else c)


def broadcast_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it.

    The count runs on the small side only; a dimension that outgrows the
    bound is joined by shuffle instead of exhausting executor memory.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def count_rows(frames: list[DataFrame]) -> list[int]:
    """Row counts of several (small) frames, computed in one job."""
    if not frames:
        return []
    tagged = [f.select(F.lit(i).alias("_frame")) for i, f in enumerate(frames)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    counts = {r["_frame"]: r["n"] for r in union.groupBy("_frame").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [counts.get(i, 0) for i in range(len(frames))]


def broadcast_all_bounded(
    frames: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS, bounds: list[int | None] | None = None
) -> list[DataFrame]:
    """``broadcast_bounded`` for several small frames.

    ``bounds`` may give a proven upper bound on a frame's rows; frames without
    one are counted, all in one job.
    """
    bounds = list(bounds) if bounds is not None else [None] * len(frames)
    unknown = [i for i, b in enumerate(bounds) if b is None]
    for i, n in zip(unknown, count_rows([frames[i] for i in unknown])):
        bounds[i] = n
    return [F.broadcast(f) if b <= max_rows else f for f, b in zip(frames, bounds)]


def build_happiness_dim(
    codes: DataFrame, scores: DataFrame, match: str = "rtrim", broadcast_scores: bool | None = None
) -> DataFrame:
    """Attach each country code to its country's scores by matching names.

    ``match`` is ``exact`` (byte for byte), ``rtrim`` (trailing blanks ignored
    on both sides, the default) or ``normalized`` (both ends trimmed and lower
    case). One row per matching (code, score) pair; unmatched rows on either
    side are absent. The name is the code book's, exactly as written.
    """
    c = codes.select(F.col("id"), F.col("country"), name_key("country", match).alias("_key"))
    s = scores.select(
        name_key("country", match).alias("_key"),
        F.col("region"),
        F.col("happiness_score"),
        F.col("economy"),
    )
    if broadcast_scores is None:
        s = broadcast_bounded(s)
    elif broadcast_scores:
        s = F.broadcast(s)
    return c.join(s, "_key", "inner").select(
        "id", "country", "region", "happiness_score", "economy"
    )


def mode_dim(travel_modes: DataFrame) -> DataFrame:
    return travel_modes.select(F.col("id"), F.col("mode"))


def visa_dim(visa_purposes: DataFrame) -> DataFrame:
    return visa_purposes.select(F.col("id"), F.col("visa"))


@dataclass(frozen=True)
class Star:
    """The cleaned fact and its three dimensions."""

    fact: DataFrame
    happiness_dim: DataFrame
    mode_dim: DataFrame
    visa_dim: DataFrame
    # Proven upper bounds on the rows of the three dimensions, when known.
    row_bounds: tuple[int | None, int | None, int | None] = (None, None, None)

    @classmethod
    def from_sources(cls, sources: Sources, fact: DataFrame, match: str = "rtrim") -> "Star":
        """The star of ``fact`` over the lookups, with its three dimensions and
        the scores counted in one job."""
        codes, scores = sources.country_codes, sources.happiness_report
        modes, visas = sources.travel_modes, sources.visa_purposes
        joined = build_happiness_dim(codes, scores, match, broadcast_scores=False)
        n_countries, n_scores, n_modes, n_visas = count_rows([joined, scores, modes, visas])
        return cls(
            fact,
            build_happiness_dim(codes, scores, match, broadcast_scores=n_scores <= BROADCAST_MAX_ROWS),
            mode_dim(modes),
            visa_dim(visas),
            (n_countries, n_modes, n_visas),
        )

    def result(self, with_scores: bool = False, bounded: bool = True) -> DataFrame:
        """Labelled arrivals: the fact inner-joined to its three dimensions.

        A fact row matching k rows of a dimension appears k times; fact rows
        with an unknown country, purpose or mode code are absent. With
        ``with_scores`` the country's happiness_score and economy follow.
        """
        dims = [
            self.happiness_dim.select(
                F.col("id").alias("_hd_id"),
                "country",
                "region",
                "happiness_score",
                "economy",
            ),
            self.mode_dim.select(F.col("id").alias("_md_id"), F.col("mode").alias("_mode_label")),
            self.visa_dim.select(F.col("id").alias("_vd_id"), F.col("visa")),
        ]
        hd, md, vd = broadcast_all_bounded(dims, bounds=list(self.row_bounds)) if bounded else dims
        f = self.fact
        joined = (
            f.join(hd, f["arrival_country"] == hd["_hd_id"], "inner")
            .join(vd, f["visa_type"] == vd["_vd_id"], "inner")
            .join(md, f["mode"] == md["_md_id"], "inner")
        )
        cols = [
            f["id"],
            f["arrival_date"],
            f["departure_date"],
            f["arrival_country"],
            f["age"],
            f["gender"],
            F.col("visa"),
            F.col("_mode_label").alias("mode"),
            f["airline"],
            f["duration"],
            F.col("country"),
            F.col("region"),
        ]
        extra = [c for c in f.columns if c not in FACT_COLUMNS]
        if with_scores:
            cols += [F.col("happiness_score"), F.col("economy")]
        cols += [f[c] for c in extra]
        return joined.select(*cols)
