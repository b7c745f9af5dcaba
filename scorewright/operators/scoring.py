"""Scoring and percentile banding."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.columns import band_from_cutoffs
from scorewright.functions.scorecard import SCORECARD_FIELDS, SCORECARD_SCHEMA, Scorecard
from scorewright.operators.quantiles import exact_quantiles, global_quantiles, same_group


@dataclass(frozen=True)
class Cutoffs:
    low: float | None
    high: float | None


def score(silver: DataFrame, card: Scorecard, name: str = "risk_score") -> DataFrame:
    return silver.withColumn(name, card.score())


def fit_cutoffs(scored: DataFrame, card: Scorecard, score_col: str = "risk_score") -> Cutoffs:
    """The scorecard's band percentiles of the non-null scores (exact)."""
    lo, hi = global_quantiles(scored, score_col, [card.band_p_low, card.band_p_high])
    return Cutoffs(lo, hi)


def band(scored: DataFrame, cutoffs: Cutoffs, score_col: str = "risk_score",
         name: str = "risk_band") -> DataFrame:
    return scored.withColumn(name, band_from_cutoffs(score_col, cutoffs.low, cutoffs.high))


def score_and_band(silver: DataFrame, card: Scorecard, cutoffs: Cutoffs | None = None
                   ) -> tuple[DataFrame, Cutoffs]:
    """Score with the scorecard and band at its percentiles, fitted on these
    rows unless given."""
    scored = score(silver, card)
    if cutoffs is None:
        cutoffs = fit_cutoffs(scored, card)
    return band(scored, cutoffs), cutoffs


def multi_scorecard_scores(silver: DataFrame, cards: list[Scorecard],
                           keep: list[str] = ("target",)) -> DataFrame:
    """One row per (input row, scorecard) with that scorecard's score.

    The scorecard table is small and fixed, so it is sent to the rows, which are
    read once. All scorecards share one expression over the joined weights: one
    expression for each would make the generated code too long to be compiled.
    """
    table = silver.sparkSession.createDataFrame([tuple(c.as_dict()[f] for f in SCORECARD_FIELDS) for c in cards], SCORECARD_SCHEMA)
    joined = silver.crossJoin(F.broadcast(table))
    return joined.select(*keep, "scorecard", Scorecard(*[F.col(f) for f in SCORECARD_FIELDS]).score().alias("risk_score"))


def fit_cutoffs_per_scorecard(scores: DataFrame, cards: list[Scorecard]) -> dict[str, Cutoffs]:
    """Each scorecard's band percentiles of its own scores, in one set of
    passes with the scorecard as quantile group."""
    probs = sorted({p for c in cards for p in (c.band_p_low, c.band_p_high)})
    res = exact_quantiles(scores, "risk_score", probs, by=["scorecard"])
    out = {}
    for c in cards:
        qs = res.get((c.scorecard,))
        if qs is None:
            out[c.scorecard] = Cutoffs(None, None)
        else:
            out[c.scorecard] = Cutoffs(qs[probs.index(c.band_p_low)], qs[probs.index(c.band_p_high)])
    return out


def band_per_scorecard(scores: DataFrame, cutoffs: dict[str, Cutoffs]) -> DataFrame:
    """Band the stacked scores of :func:`multi_scorecard_scores`, each with
    its scorecard's cut-offs, which are joined by its name."""
    limits = scores.sparkSession.createDataFrame([(name, c.low, c.high) for name, c in cutoffs.items()],
                                                 "scorecard string, _low double, _high double")
    joined = scores.join(F.broadcast(limits), same_group(scores, limits, ["scorecard"]), "left")
    return (joined.select(*[scores[c] for c in scores.columns], "_low", "_high")
            .withColumn("risk_band", band_from_cutoffs("risk_score", F.col("_low"), F.col("_high"))).drop("_low", "_high"))
