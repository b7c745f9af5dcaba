"""Back-tests of risk bands against observed defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.columns import band_rank, rate_pct
from scorewright.schemas import BANDS


def band_distribution(scored: DataFrame) -> DataFrame:
    return scored.groupBy("risk_band").agg(F.count(F.lit(1)).alias("count_applicants"))


def default_rate_by_band(scored: DataFrame, by: list[str] = ()) -> DataFrame:
    """Applicants, defaults and default rate per band, in band order.

    The rate divides by all band rows, unknown outcomes included.
    """
    keys = list(by) + ["risk_band"]
    agg = (scored.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("total_applicants"),
                F.sum(F.col("target").cast("long")).alias("actual_defaults")))
    agg = agg.withColumn("actual_defaults", F.coalesce("actual_defaults", F.lit(0)).cast("long"))
    agg = agg.withColumn("default_rate_pct", rate_pct(F.col("actual_defaults"), F.col("total_applicants")))
    return agg.orderBy(*by, band_rank("risk_band"))


def bucket_default_rate(silver: DataFrame, column: str, edges: tuple[float, float],
                        labels: tuple[str, str, str], name: str) -> DataFrame:
    """Default rate per bucket of a column cut at two edges with ``<``; NULL
    falls into the last bucket. The rate averages known outcomes only."""
    c = F.col(column)
    bucket = F.when(c < edges[0], labels[0]).when(c < edges[1], labels[1]).otherwise(labels[2])
    return (silver.groupBy(bucket.alias(name))
            .agg(F.count(F.lit(1)).alias("total"),
                 (F.avg(F.col("target").cast("double")) * F.lit(100.0)).alias("default_rate_pct")))


def pivot_band_rates(rates: DataFrame, key: str = "scorecard") -> DataFrame:
    """One row per key with low_pct, medium_pct, high_pct and whether they
    rise strictly from Low to High (false when a band is missing)."""
    wide = rates.groupBy(key).agg(*[
        F.max(F.when(F.col("risk_band") == b, F.col("default_rate_pct"))).alias(f"{b.lower()}_pct")
        for b in BANDS
    ])
    lo, mid, hi = F.col("low_pct"), F.col("medium_pct"), F.col("high_pct")
    mono = F.coalesce((lo < mid) & (mid < hi), F.lit(False))
    return wide.withColumn("is_monotonic", mono)


def lift(high: str = "high_pct", low: str = "low_pct"):
    """High-band rate over Low-band rate; NULL when Low is 0 or NULL."""
    return F.when(F.col(low) != 0, F.col(high) / F.col(low))
