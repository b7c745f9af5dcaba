"""Isotonic calibration: a monotone map from score to observed default rate.

The fit is the pool-adjacent-violators result on rows sorted by score. Rows
with one score value start as one block; adjacent blocks whose default rates
decrease with the score are pooled until the rates never decrease. Only a
strict decrease pools, so two neighbouring blocks with equal rates stay
apart. Pooling violators in any order gives the same blocks, which is what
lets the work be split:

1. Rows are reduced to one (score, rows, defaults) triple per distinct score
   by a grouped aggregate. It is combined map-side, so a score value shared
   by a third of all rows costs one row per task before the shuffle.
2. The triples are range-partitioned by score and sorted; every partition
   pools its own violators with a stack in one streaming pass
   (``mapInPandas``), keeping only its blocks.
3. The blocks of consecutive partitions are pooled again in groups of
   ``fanout`` partitions (``applyInPandas``), level by level, until one group
   is left. Inside a group only the seams between partitions can violate.

This is the plan of Spark's own ``IsotonicRegression`` (parallel pooling,
then a merge of the pooled blocks), with exact integer rate comparisons and
the strict pooling rule. The last level holds the surviving blocks, which are
the fit itself; their number does not grow with repeated scores.

Rates are compared as ``d1 * n2 > d2 * n1`` on Python integers, so no
rounding can merge or split blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "score_min double, score_max double, applicants long, defaults long"
_LEVEL_SCHEMA = "_part long, " + BLOCK_SCHEMA


def pool_blocks(blocks, stack: list[list] | None = None) -> list[list]:
    """Pool adjacent violators of blocks given in ascending score order.

    ``blocks`` yields ``[score_min, score_max, rows, defaults]``; the result
    is the pooled list in the same order. ``stack`` is an already pooled
    prefix to continue from.
    """
    stack = stack if stack is not None else []
    for smin, smax, n, d in blocks:
        cur = [smin, smax, int(n), int(d)]
        while stack and stack[-1][3] * cur[2] > cur[3] * stack[-1][2]:
            prev = stack.pop()
            cur = [prev[0], cur[1], prev[2] + cur[2], prev[3] + cur[3]]
        stack.append(cur)
    return stack


def _pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool one sorted range partition; the rows arrive in score order."""
    part = None
    stack: list[list] = []
    for b in batches:
        if b.empty:
            continue
        part = int(b["_part"].iloc[0])
        rows = zip(b["score_min"].tolist(), b["score_max"].tolist(),
                   b["applicants"].tolist(), b["defaults"].tolist())
        stack = pool_blocks(rows, stack)
    if part is not None and stack:
        out = pd.DataFrame(stack, columns=["score_min", "score_max", "applicants", "defaults"])
        out.insert(0, "_part", part)
        yield out


def _pool_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pool the blocks of a group of consecutive partitions."""
    pdf = pdf.sort_values(["score_min", "score_max"], kind="mergesort")
    pooled = pool_blocks(zip(pdf["score_min"].tolist(), pdf["score_max"].tolist(),
                             pdf["applicants"].tolist(), pdf["defaults"].tolist()))
    out = pd.DataFrame(pooled, columns=["score_min", "score_max", "applicants", "defaults"])
    out.insert(0, "_part", int(pdf["_part"].iloc[0]))
    return out


def isotonic_blocks(df: DataFrame, score: str, label: str, partitions: int | None = None,
                    fanout: int = 16) -> DataFrame:
    """Isotonic blocks of ``label`` (0/1) against ``score``.

    Rows with a NULL or NaN score or a NULL label are left out. Returns
    ``score_min, score_max, applicants, defaults, default_rate`` per block,
    ordered by score; the blocks are disjoint and cover every used row.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = F.col(score).cast("double")
    used = df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isNotNull())
    per_score = (used.groupBy(s.alias("score_min"))
                 .agg(F.count(F.lit(1)).alias("applicants"),
                      F.sum(F.col(label).cast("long")).alias("defaults"))
                 .select("score_min", F.col("score_min").alias("score_max"), "applicants", "defaults"))
    ranged = (per_score.repartitionByRange(n_parts, "score_min")
              .sortWithinPartitions("score_min")
              .withColumn("_part", F.spark_partition_id().cast("long")))
    level = ranged.select("_part", "score_min", "score_max", "applicants", "defaults") \
        .mapInPandas(_pool_partition, _LEVEL_SCHEMA)
    groups = n_parts
    while groups > 1:
        level = (level.withColumn("_part", F.floor(F.col("_part") / F.lit(fanout)).cast("long"))
                 .groupBy("_part").applyInPandas(_pool_group, _LEVEL_SCHEMA))
        groups = -(-groups // fanout)
    return (level.select("score_min", "score_max", "applicants", "defaults",
                         (F.col("defaults") / F.col("applicants")).alias("default_rate"))
            .orderBy("score_min"))


def band_calibration(scored: DataFrame, blocks: DataFrame, low_cut: float | None, high_cut: float | None,
                     score: str = "risk_score", label: str = "target", band: str = "risk_band") -> DataFrame:
    """Calibrated default probability per band from isotonic ``blocks``.

    Each labelled row carries the default rate of the block holding its score;
    a band's calibrated probability is the mean of those rates over the band's
    labelled rows. Bands are score ranges (at or below ``low_cut``, at or below
    ``high_cut``, above), so a block lies inside one band unless a cut-off
    falls inside it; the blocks are disjoint, so at most one block straddles
    each cut-off. Whole blocks are summed per band with a grouped aggregate;
    only the straddling blocks (at most two rows) are split, by one
    conditional count over the rows. Returns ``risk_band, applicants,
    expected_defaults, pd_min, pd_max`` for the bands that hold labelled rows.
    """
    spark = scored.sparkSession
    lo = F.lit(low_cut).cast("double")
    hi = F.lit(high_cut).cast("double")
    smin, smax = F.col("score_min"), F.col("score_max")
    straddles = F.coalesce(((smin <= lo) & (lo < smax)) | ((smin <= hi) & (hi < smax)), F.lit(False))
    whole_band = F.when(smax <= lo, "Low").when((smin > lo) & (smax <= hi), "Medium").otherwise("High")
    whole = (blocks.where(~straddles)
             .groupBy(whole_band.alias(band))
             .agg(F.sum("applicants").cast("double").alias("applicants"),
                  F.sum("defaults").cast("double").alias("expected_defaults"),
                  F.min("default_rate").alias("pd_min"), F.max("default_rate").alias("pd_max")))
    split = blocks.where(straddles).collect()
    if not split:
        parts = whole
    else:
        s = F.col(score).cast("double")
        used = scored.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isNotNull())
        names = ("Low", "Medium", "High")
        counts = used.agg(*[
            F.count(F.when((s >= F.lit(b["score_min"])) & (s <= F.lit(b["score_max"])) & (F.col(band) == nm), 1))
            .alias(f"_{i}_{nm}") for i, b in enumerate(split) for nm in names]).first()
        rows = []
        for i, b in enumerate(split):
            rate = b["defaults"] / b["applicants"]
            for nm in names:
                k = counts[f"_{i}_{nm}"]
                if k:
                    rows.append((nm, float(k), k * rate, rate, rate))
        extra = spark.createDataFrame(rows, f"{band} string, applicants double, expected_defaults double, "
                                            "pd_min double, pd_max double")
        parts = whole.unionByName(extra)
    return (parts.groupBy(band)
            .agg(F.sum("applicants").cast("long").alias("applicants"),
                 F.sum("expected_defaults").alias("expected_defaults"),
                 F.min("pd_min").alias("pd_min"), F.max("pd_max").alias("pd_max")))
