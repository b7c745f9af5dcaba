"""Exact area under the ROC curve per group, without a per-group window.

The area is the Mann-Whitney statistic: over all (default, non-default)
pairs of a group, the share where the default has the higher score, ties
counting one half. With the rows reduced to (group, score) counts of
defaults and non-defaults, it is

    sum over scores s of pos(s) * (neg below s + neg(s) / 2) / (P * N).

"neg below s" is a running total along the score order, which is built over
range partitions so that no group is gathered in one task. All counts are
integers, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.columns import col
from scorewright.operators.running import with_earlier


def auc_by_group(df: DataFrame, score: str, label: str, group: str | Column, group_name: str,
                 partitions: int | None = None) -> DataFrame:
    """One row per group: ``group_name, applicants, defaults, auc``.

    Rows with a NULL or NaN score or a NULL label are left out; ``auc`` is
    NULL unless the group has both defaults and non-defaults.
    """
    s = F.col(score).cast("double")
    y = F.col(label).cast("long")
    used = df.where(s.isNotNull() & ~F.isnan(s) & y.isNotNull()).select(
        col(group).alias(group_name), s.alias("_s"), y.alias("_y"))
    per_score = used.groupBy(group_name, "_s").agg(
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col("_y") == 1, 0).otherwise(1)).cast("long").alias("_neg"))
    pairs = with_earlier(per_score, group_name, "_s", ["_neg"], partitions=partitions).select(
        group_name, "_pos", "_neg",
        (F.col("_pos").cast("double") * (F.col("earlier__neg").cast("double") + F.col("_neg") / F.lit(2.0))).alias("_won"))
    totals = pairs.groupBy(group_name).agg(F.sum("_pos").alias("defaults"), F.sum("_neg").alias("_n"),
                                           F.sum("_won").alias("_won"))
    both = (F.col("defaults") > 0) & (F.col("_n") > 0)
    return totals.select(
        group_name, (F.col("defaults") + F.col("_n")).cast("long").alias("applicants"),
        F.col("defaults").cast("long"),
        F.when(both, F.col("_won") / (F.col("defaults").cast("double") * F.col("_n").cast("double"))).alias("auc"))
