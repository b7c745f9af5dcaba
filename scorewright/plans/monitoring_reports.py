"""Monitoring reports on the scored layer: score drift, ranking power,
partner mix and the statistical separation of the bands.

Each reads the stored scored layer and runs one grouped aggregate (combined
map-side) over it; only per-band or per-bin totals reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.columns import band_rank, rate_pct, utc_month
from scorewright.operators.ranking import auc_by_group
from scorewright.operators.running import with_earlier
from scorewright.operators.stability import psi_by_group
from scorewright.plans.layers import layers
from scorewright.plans.views_sql import SCORED_CTE
from scorewright.schemas import BANDS


def score_stability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of the active score per application month
    against the whole scored table, the population the band cut-offs are
    fitted on. Bins are the table's exact score deciles; a month labelled
    ``shift`` has moved enough that its bands may no longer separate
    defaults as they did when fitted."""
    scored = layers(spark, data_dir).scored()
    return (psi_by_group(scored, "risk_score", utc_month("application_ts"), "month")
            .select("month", F.col("scored").alias("scored_applications"), "psi", "stability")
            .orderBy("month"))


SCORE_STABILITY_BY_MONTH_SQL = ("WITH " + SCORED_CTE + """,
used AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', application_ts) AS DATE)) AS DATE) AS month,
                risk_score FROM scored WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)),
e AS (SELECT quantile_cont(risk_score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM used),
b AS (SELECT month, CAST(list_sum([CASE WHEN risk_score > x THEN 1 ELSE 0 END FOR x IN q]) AS INTEGER) AS bin
      FROM used CROSS JOIN e),
mc AS (SELECT month, bin, count(*) AS k FROM b GROUP BY month, bin),
months AS (SELECT month, count(*) AS m FROM b GROUP BY month),
ref AS (SELECT bin, count(*) AS r FROM b GROUP BY bin),
tot AS (SELECT count(*) AS n FROM b),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10)),
terms AS (
  SELECT months.month, months.m,
         greatest(coalesce(mc.k, 0) / months.m, 1e-4) AS a,
         greatest(coalesce(ref.r, 0) / (SELECT n FROM tot), 1e-4) AS x
  FROM months CROSS JOIN bins
  LEFT JOIN mc ON mc.month = months.month AND mc.bin = bins.bin
  LEFT JOIN ref ON ref.bin = bins.bin
),
p AS (SELECT month, any_value(m) AS scored_applications, sum((a - x) * ln(a / x)) AS psi FROM terms GROUP BY month)
SELECT month, scored_applications, psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'watch' ELSE 'shift' END AS stability
FROM p ORDER BY month""")


def seller_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point-of-sale partner: applications, the share of each risk band,
    the observed default rate over known outcomes, and the rate its band mix
    predicts from the portfolio's band default rates. A partner whose
    observed rate sits far above the predicted one has applicants that the
    score ranks as safer than they are."""
    scored = layers(spark, data_dir).scored()
    known = F.col("target").isNotNull()
    band = F.col("risk_band")
    portfolio = {r["risk_band"]: r for r in scored.where(known).groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("k"), F.sum(F.col("target").cast("long")).alias("d")).collect()}
    rates = {b: (portfolio[b]["d"] / portfolio[b]["k"]) if b in portfolio else 0.0 for b in BANDS}
    per = scored.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("applications"),
        *[F.count(F.when(band == b, 1)).alias(f"_n_{b}") for b in BANDS],
        *[F.count(F.when(known & (band == b), 1)).alias(f"_k_{b}") for b in BANDS],
        F.count(F.when(known, 1)).alias("known_outcomes"),
        F.sum(F.col("target").cast("long")).alias("_d"))
    expected = None
    for b in BANDS:
        term = F.col(f"_k_{b}") * F.lit(float(rates[b]))
        expected = term if expected is None else expected + term
    k = F.col("known_outcomes")
    observed = F.when(k > 0, F.lit(100.0) * F.col("_d") / k)
    predicted = F.when(k > 0, F.lit(100.0) * expected / k)
    return (per.select(
        "seller_id", F.col("applications").cast("long"),
        *[(F.lit(100.0) * F.col(f"_n_{b}") / F.col("applications")).alias(f"{b.lower()}_share_pct")
          for b in BANDS],
        F.col("known_outcomes").cast("long"),
        observed.alias("default_rate_pct"), predicted.alias("expected_default_rate_pct"))
        .withColumn("rate_gap_pct", F.col("default_rate_pct") - F.col("expected_default_rate_pct"))
        .orderBy(F.col("seller_id").asc_nulls_first()))


SELLER_BAND_MIX_SQL = ("WITH " + SCORED_CTE + """,
pr AS (
  SELECT risk_band, sum(target) / count(*) AS r FROM scored WHERE target IS NOT NULL GROUP BY risk_band
),
rl AS (SELECT coalesce((SELECT r FROM pr WHERE risk_band = 'Low'), 0) AS l,
              coalesce((SELECT r FROM pr WHERE risk_band = 'Medium'), 0) AS m,
              coalesce((SELECT r FROM pr WHERE risk_band = 'High'), 0) AS h),
per AS (
  SELECT seller_id, count(*) AS applications,
         count(*) FILTER (WHERE risk_band = 'Low') AS n_l,
         count(*) FILTER (WHERE risk_band = 'Medium') AS n_m,
         count(*) FILTER (WHERE risk_band = 'High') AS n_h,
         count(*) FILTER (WHERE target IS NOT NULL AND risk_band = 'Low') AS k_l,
         count(*) FILTER (WHERE target IS NOT NULL AND risk_band = 'Medium') AS k_m,
         count(*) FILTER (WHERE target IS NOT NULL AND risk_band = 'High') AS k_h,
         count(target) AS known_outcomes, sum(target) AS d
  FROM scored GROUP BY seller_id
)
SELECT seller_id, applications,
       100e0 * n_l / applications AS low_share_pct, 100e0 * n_m / applications AS medium_share_pct,
       100e0 * n_h / applications AS high_share_pct, known_outcomes,
       CASE WHEN known_outcomes > 0 THEN 100e0 * d / known_outcomes END AS default_rate_pct,
       CASE WHEN known_outcomes > 0 THEN 100e0 * (k_l * rl.l + k_m * rl.m + k_h * rl.h) / known_outcomes END
         AS expected_default_rate_pct,
       CASE WHEN known_outcomes > 0 THEN 100e0 * d / known_outcomes
                                    - 100e0 * (k_l * rl.l + k_m * rl.m + k_h * rl.h) / known_outcomes END
         AS rate_gap_pct
FROM per CROSS JOIN rl ORDER BY seller_id NULLS FIRST""")


# Two-sided 95% normal quantile for the Wilson score interval.
WILSON_Z = 1.959963984540054


def wilson_bounds(defaults: Column, n: Column, z: float = WILSON_Z) -> tuple[Column, Column]:
    """Lower and upper Wilson score bounds of a default rate, in percent;
    NULL when there are no rows."""
    p = defaults.cast("double") / n.cast("double")
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / n
    center = (p + z2 / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n)) / denom
    ok = n > 0
    return (F.when(ok, F.lit(100.0) * (center - half)), F.when(ok, F.lit(100.0) * (center + half)))


def band_rate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk band of the active score, over applications with a known
    outcome: defaults, default rate and its 95% Wilson interval, and whether
    the interval lies wholly above the previous band's, so a rising back-test
    is told apart from noise in small bands."""
    scored = layers(spark, data_dir).scored().where(F.col("target").isNotNull())
    per = scored.groupBy("risk_band").agg(F.count(F.lit(1)).alias("applicants"),
                                          F.sum(F.col("target").cast("long")).alias("defaults"))
    lo, hi = wilson_bounds(F.col("defaults"), F.col("applicants"))
    per = per.select("risk_band", F.col("applicants").cast("long"), F.col("defaults").cast("long"),
                     rate_pct(F.col("defaults"), F.col("applicants")).alias("default_rate_pct"),
                     lo.alias("ci_low_pct"), hi.alias("ci_high_pct"))
    # The previous band's upper bound: the table has at most three rows.
    prev = per.select(F.when(F.col("risk_band") == BANDS[1], BANDS[0])
                      .when(F.col("risk_band") == BANDS[2], BANDS[1]).alias("_prev"),
                      F.col("risk_band").alias("_band"))
    bounds = per.select(F.col("risk_band").alias("_prev"), F.col("ci_high_pct").alias("_prev_high"))
    links = prev.join(bounds, "_prev").select("_band", "_prev_high")
    return (per.join(F.broadcast(links), per["risk_band"] == links["_band"], "left")
            .select("risk_band", "applicants", "defaults", "default_rate_pct", "ci_low_pct", "ci_high_pct",
                    F.when(F.col("risk_band") == BANDS[0], F.lit(None).cast("boolean"))
                    .otherwise(F.coalesce(F.col("ci_low_pct") > F.col("_prev_high"), F.lit(False)))
                    .alias("above_previous_band"))
            .orderBy(band_rank("risk_band")))


BAND_RATE_CONFIDENCE_SQL = ("WITH " + SCORED_CTE + """,
per AS (
  SELECT risk_band, count(*) AS applicants, CAST(sum(target) AS BIGINT) AS defaults
  FROM scored WHERE target IS NOT NULL GROUP BY risk_band
),
w AS (
  SELECT *, 100e0 * defaults / applicants AS default_rate_pct,
         CAST(defaults AS DOUBLE) / applicants AS p, 1.959963984540054 * 1.959963984540054 AS z2
  FROM per
),
b AS (
  SELECT risk_band, applicants, defaults, default_rate_pct,
         100e0 * ((p + z2 / (2 * applicants)) / (1 + z2 / applicants)
                  - 1.959963984540054 * sqrt(p * (1 - p) / applicants + z2 / (4 * applicants * applicants))
                    / (1 + z2 / applicants)) AS ci_low_pct,
         100e0 * ((p + z2 / (2 * applicants)) / (1 + z2 / applicants)
                  + 1.959963984540054 * sqrt(p * (1 - p) / applicants + z2 / (4 * applicants * applicants))
                    / (1 + z2 / applicants)) AS ci_high_pct
  FROM w
)
SELECT b.risk_band, b.applicants, b.defaults, b.default_rate_pct, b.ci_low_pct, b.ci_high_pct,
       CASE WHEN b.risk_band = 'Low' THEN NULL ELSE coalesce(b.ci_low_pct > p.ci_high_pct, false) END
         AS above_previous_band
FROM b LEFT JOIN b p
  ON p.risk_band = CASE b.risk_band WHEN 'Medium' THEN 'Low' WHEN 'High' THEN 'Medium' END
ORDER BY CASE b.risk_band WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END""")


def score_auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve and Gini coefficient of the active score
    per application month, over applications with a known outcome, so a
    decline in ranking power shows before the band rates drift apart."""
    scored = layers(spark, data_dir).scored()
    out = auc_by_group(scored, "risk_score", "target", utc_month("application_ts"), "month")
    return (out.select("month", "applicants", "defaults", "auc",
                       (F.lit(2.0) * F.col("auc") - F.lit(1.0)).alias("gini"))
            .orderBy("month"))


SCORE_AUC_BY_MONTH_SQL = ("WITH " + SCORED_CTE + """,
u AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', application_ts) AS DATE)) AS DATE) AS month,
             risk_score, target
      FROM scored WHERE risk_score IS NOT NULL AND NOT isnan(risk_score) AND target IS NOT NULL),
r AS (SELECT month, target, rank() OVER (PARTITION BY month ORDER BY risk_score) AS rk,
             count(*) OVER (PARTITION BY month, risk_score) AS ties FROM u),
g AS (SELECT month, count(*) AS applicants, CAST(coalesce(sum(target), 0) AS BIGINT) AS defaults,
             sum(CASE WHEN target = 1 THEN rk + (ties - 1) / 2.0 END) AS rank_sum
      FROM r GROUP BY month),
a AS (SELECT month, applicants, defaults,
             CASE WHEN defaults > 0 AND applicants > defaults
                  THEN (rank_sum - defaults * (defaults + 1) / 2.0) / (defaults * (applicants - defaults)) END AS auc
      FROM g)
SELECT month, applicants, defaults, auc, 2 * auc - 1 AS gini FROM a ORDER BY month""")


MIN_SELLER_OUTCOMES = 10


def seller_score_auc(spark: SparkSession, data_dir: str, min_outcomes: int = MIN_SELLER_OUTCOMES) -> DataFrame:
    """Exact area under the ROC curve of the active score within each
    point-of-sale partner that has at least ``min_outcomes`` repaid and as
    many defaulted applications. Near 0.5 the score does not rank the
    partner's applicants. Applications without a partner count as one."""
    areas = auc_by_group(layers(spark, data_dir).scored(), "risk_score", "target", "seller_id", "seller_id")
    return (areas.select("seller_id", (F.col("applicants") - F.col("defaults")).alias("repaid"), "defaults", "auc")
            .where((F.col("repaid") >= min_outcomes) & (F.col("defaults") >= min_outcomes)))


SELLER_SCORE_AUC_SQL = ("WITH " + SCORED_CTE + """,
u AS (SELECT seller_id, risk_score, target FROM scored WHERE risk_score IS NOT NULL AND target IS NOT NULL),
r AS (SELECT seller_id, target, rank() OVER (PARTITION BY seller_id ORDER BY risk_score) AS rk,
             count(*) OVER (PARTITION BY seller_id, risk_score) AS ties FROM u),
g AS (SELECT seller_id, count(*) FILTER (WHERE target = 0) AS repaid, count(*) FILTER (WHERE target = 1) AS defaults,
             sum(CASE WHEN target = 1 THEN rk + (ties - 1) / 2.0 END) AS rank_sum
      FROM r GROUP BY seller_id)
SELECT seller_id, repaid, defaults, (rank_sum - defaults * (defaults + 1) / 2.0) / (defaults * repaid) AS auc
FROM g WHERE repaid >= 10 AND defaults >= 10""")


def approval_cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad debt against lost business if only the safest 1, 2, .. 100 percent
    of applications with a known outcome were approved.

    A cut-off is the smallest score that at least that share scores at or
    below, and equal scores are decided alike. Rows are first reduced to one
    per score; running totals along the scores then give every cut-off at once.
    """
    bad = F.col("target") == 1
    credit = F.coalesce("amt_credit", F.lit(0.0))
    per_score = (layers(spark, data_dir).scored().where("risk_score is not null and target is not null")
                 .groupBy(F.lit(0).alias("all"), "risk_score")
                 .agg(F.count(F.when(bad, 1)).alias("bad"), F.count(F.when(~bad, 1)).alias("good"),
                      F.sum(F.when(bad, credit).otherwise(0.0)).alias("bad_credit"),
                      F.sum(F.when(~bad, credit).otherwise(0.0)).alias("good_credit")))
    sums = ["bad", "good", "bad_credit", "good_credit"]
    steps = with_earlier(per_score, "all", "risk_score", sums)
    total = steps.agg(*[F.sum(c).alias(c) for c in sums]).first()
    n = (total["bad"] or 0) + (total["good"] or 0) or 1  # without rows the result is empty
    upto = {c: F.col(c) + F.col(f"earlier_{c}") for c in sums}
    first = F.floor(F.lit(100) * (F.col("earlier_bad") + F.col("earlier_good")) / F.lit(n)) + 1
    last = F.floor(F.lit(100) * (upto["bad"] + upto["good"]) / F.lit(n))
    rejected = F.lit(total["good"]) - upto["good"]
    return (steps.where(first <= last)
            .select(F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("approval_pct"),
                    F.col("risk_score").alias("cutoff"), (upto["bad"] + upto["good"]).alias("approved"),
                    upto["bad"].alias("bad_approved"), rejected.alias("good_rejected"),
                    upto["bad_credit"].alias("bad_credit"),
                    F.when(rejected > 0, F.lit(total["good_credit"]) - upto["good_credit"]).otherwise(0.0).alias("lost_credit"))
            .orderBy("approval_pct"))


APPROVAL_CUTOFF_TRADEOFF_SQL = ("WITH " + SCORED_CTE + """,
u AS (SELECT risk_score, target, coalesce(amt_credit, 0) AS credit
      FROM scored WHERE risk_score IS NOT NULL AND target IS NOT NULL),
cum AS (SELECT risk_score, count(*) OVER (ORDER BY risk_score) AS upto, count(*) OVER () AS n FROM u),
cut AS (SELECT CAST(p.range AS INTEGER) AS approval_pct, min(risk_score) AS cutoff
        FROM range(1, 101) p JOIN cum ON 100 * upto >= p.range * n GROUP BY p.range)
SELECT approval_pct, cutoff, count(*) FILTER (WHERE risk_score <= cutoff) AS approved,
       count(*) FILTER (WHERE risk_score <= cutoff AND target = 1) AS bad_approved,
       count(*) FILTER (WHERE risk_score > cutoff AND target = 0) AS good_rejected,
       coalesce(sum(credit) FILTER (WHERE risk_score <= cutoff AND target = 1), 0) AS bad_credit,
       coalesce(sum(credit) FILTER (WHERE risk_score > cutoff AND target = 0), 0) AS lost_credit
FROM cut CROSS JOIN u GROUP BY approval_pct, cutoff ORDER BY approval_pct""")
