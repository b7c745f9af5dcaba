"""Reasons for a score: the terms that lift an applicant above the norm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.scorecard import Scorecard
from scorewright.operators.quantiles import exact_quantiles

REASONS = ["leverage", "tenure", "ext_source_2", "ext_source_3", "employment_anomaly"]  # in the order of a scorecard's terms
LEAST_EXCESS = 0.000001  # points; smaller differences are rounding


def with_reasons(rows: DataFrame, card: Scorecard) -> DataFrame:
    """Add ``reasons``: the terms of the score above their median over all
    rows, the largest excess first and equal ones in the order of the terms.
    NULL terms are never a reason; rows without any get an empty list."""
    points = [term * F.lit(weight) for (_, term), weight in zip(card.terms(), card.weights())]
    stacked = rows.select(F.posexplode(F.array(*points)).alias("term", "points"))
    medians = exact_quantiles(stacked, "points", [0.5], by=["term"])
    above = [F.struct((F.lit(medians[i,][0]) - p).alias("below"), F.lit(i).alias("term"), F.lit(name).alias("name"))
             for i, (name, p) in enumerate(zip(REASONS, points)) if (i,) in medians]
    found = F.filter(F.array(*above), lambda r: r["below"] < -LEAST_EXCESS) if above else F.array().cast("array<struct<name:string>>")
    return rows.withColumn("reasons", F.transform(F.sort_array(found), lambda r: r["name"]))
