"""Population stability of a score across groups such as application months.

The population stability index compares the share of a group's scores in
each bin with the share of the reference population in the same bin:

    psi = sum over bins of (a - e) * ln(a / e)

where ``a`` is the group's share and ``e`` the reference share, each floored
at ``PSI_FLOOR`` so an empty bin contributes a finite amount. The bins are cut
at exact quantiles of the reference (deciles by default), so every reference
bin holds about the same share and a shift shows in any part of the range.

Binning is a literal-comparison expression; the per-group bin counts are one
grouped aggregate, combined map-side, so a group that holds a third of all
rows costs one partial row per task. The reference counts are the sums of the
group counts, so no second scan is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.columns import col
from scorewright.operators.quantiles import global_quantiles

# Share floor that keeps an empty bin from making the index infinite.
PSI_FLOOR = 1e-4
# Conventional reading of the index: below 0.1 stable, below 0.25 a shift to
# watch, from 0.25 on a population shift.
PSI_WATCH = 0.1
PSI_SHIFT = 0.25

DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def bin_index(score: str | Column, edges: list[float]) -> Column:
    """0 .. len(edges): the number of edges strictly below the score, so a
    score equal to an edge falls into the lower bin."""
    s = col(score)
    out = F.lit(0)
    for e in edges:
        out = out + F.when(s > F.lit(float(e)), 1).otherwise(0)
    return out


def stability_label(psi: Column) -> Column:
    return (F.when(psi.isNull(), F.lit(None).cast("string"))
            .when(psi < PSI_WATCH, "stable").when(psi < PSI_SHIFT, "watch").otherwise("shift"))


def psi_by_group(df: DataFrame, score: str, group: str | Column, group_name: str,
                 probs: list[float] = DECILES) -> DataFrame:
    """One row per group: ``group_name, scored, psi, stability``.

    The reference population is every non-null score of ``df``; the bin edges
    are its exact quantiles at ``probs``. Rows with a NULL score are left out.
    """
    s = F.col(score).cast("double")
    used = df.where(s.isNotNull() & ~F.isnan(s)).select(col(group).alias(group_name), s.alias("_s"))
    edges = [e for e in global_quantiles(used, "_s", probs) if e is not None]
    n_bins = len(edges) + 1
    b = bin_index("_s", edges)
    counts = used.groupBy(group_name).agg(
        F.count(F.lit(1)).alias("scored"),
        *[F.count(F.when(b == i, 1)).alias(f"_b{i}") for i in range(n_bins)])
    totals = counts.agg(F.sum("scored").alias("n"),
                        *[F.sum(f"_b{i}").alias(f"_b{i}") for i in range(n_bins)]).first()
    if totals is None or not totals["n"]:
        return counts.select(group_name, F.col("scored").cast("long"),
                             F.lit(None).cast("double").alias("psi"),
                             F.lit(None).cast("string").alias("stability"))
    psi = None
    for i in range(n_bins):
        expected = max(totals[f"_b{i}"] / totals["n"], PSI_FLOOR)
        actual = F.greatest(F.col(f"_b{i}") / F.col("scored"), F.lit(PSI_FLOOR))
        term = (actual - F.lit(expected)) * F.log(actual / F.lit(expected))
        psi = term if psi is None else psi + term
    return (counts.select(group_name, F.col("scored").cast("long"), psi.alias("psi"))
            .withColumn("stability", stability_label(F.col("psi"))))
