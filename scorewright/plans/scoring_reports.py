"""Silver and scoring jobs: the cleaned layer, scores, bands and back-tests.

The Silver and scored layers of an input folder are built once per session
(see :mod:`scorewright.plans.layers`) and stored as Parquet; every report here
reads them. Fitting (medians, percentile cut-offs) is kept apart from
applying, and each fit is an exact distributed selection, never a sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.columns import band_from_cutoffs, utc_month
from scorewright.functions.scorecard import load_scorecards, scorecard_by_name
from scorewright.operators import profiling, scoring, validation
from scorewright.operators.quantiles import global_quantiles, quantiles_by_group
from scorewright.plans.layers import layers
from scorewright.plans.views_sql import CARD_RATES_CTE, INTERPOLATED, SCORE_EXPR, SCORED_CTE, SILVER_CTE
from scorewright.schemas import PUBLISHED_V2_CUTOFFS
from scorewright.sources.tables import read_table


def _cards(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "scorecards")


def silver_application_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored Silver layer: cleaned rows with imputed bureau scores and
    the age, employment and affordability features."""
    return layers(spark, data_dir).silver()


SILVER_APPLICATION_BUILD_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"


def scored_application_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored scored layer: Silver plus the active score and its band."""
    return layers(spark, data_dir).scored()


SCORED_APPLICATION_BUILD_SQL = ("WITH " + SCORED_CTE +
                                "\nSELECT * FROM scored")


def residual_outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible days_employed values left once the placeholder is nulled."""
    return profiling.residual_outlier_count(layers(spark, data_dir).silver())


RESIDUAL_OUTLIER_CHECK_SQL = ("WITH " + SILVER_CTE +
                              "\nSELECT count(*) FILTER (WHERE days_employed > 300000) AS anomaly_count FROM silver")


def anomaly_flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per value of the employment anomaly flag."""
    return profiling.value_distribution(layers(spark, data_dir).silver(), "is_employment_anomaly", "n_rows")


ANOMALY_FLAG_DISTRIBUTION_SQL = ("WITH " + SILVER_CTE +
                                 "\nSELECT is_employment_anomaly, count(*) AS n_rows FROM silver GROUP BY 1")


def post_impute_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau scores still missing after imputation (0 unless a column was empty)."""
    sv = layers(spark, data_dir).silver()
    return profiling.null_profile(sv, [("null_ext2", "ext_source_2"), ("null_ext3", "ext_source_3")])


POST_IMPUTE_NULL_CHECK_SQL = ("WITH " + SILVER_CTE + """
SELECT CAST(sum(CASE WHEN ext_source_2 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_ext2,
       CAST(sum(CASE WHEN ext_source_3 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_ext3
FROM silver""")


def feature_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The engineered features of the first n applications by id (a top-n:
    each task keeps its n smallest ids)."""
    sv = layers(spark, data_dir).silver()
    return (sv.select("sk_id_curr", "age_years", "employment_years", "debt_to_income_ratio",
                      "credit_annuity_ratio")
            .orderBy("sk_id_curr").limit(n))


def risk_score_v1_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Silver row scored with the retired first scorecard."""
    card = scorecard_by_name(_cards(spark, data_dir), "v1")
    return scoring.score(layers(spark, data_dir).silver(), card).select("sk_id_curr", "risk_score")


RISK_SCORE_V1_SCORING_SQL = ("WITH " + SILVER_CTE + """
SELECT s.sk_id_curr, """ + SCORE_EXPR + """ AS risk_score
FROM silver s CROSS JOIN (SELECT * FROM scorecards WHERE scorecard = 'v1') k""")


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and mean of the first-version score."""
    v1 = risk_score_v1_scoring(spark, data_dir)
    return v1.agg(F.min("risk_score").alias("min_score"), F.max("risk_score").alias("max_score"),
                  F.avg("risk_score").alias("avg_score"))


SCORE_SUMMARY_SQL = ("WITH v1 AS (" + RISK_SCORE_V1_SCORING_SQL + """)
SELECT min(risk_score) AS min_score, max(risk_score) AS max_score, avg(risk_score) AS avg_score FROM v1""")


def percentile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 33rd and 67th percentiles of the active score."""
    scored = layers(spark, data_dir).scored()
    p33, p67 = global_quantiles(scored, "risk_score", [0.33, 0.67])
    return spark.createDataFrame([(p33, p67)], "p33 double, p67 double")


PERCENTILE_CUTOFFS_SQL = ("WITH " + SCORED_CTE + """
SELECT quantile_cont(risk_score, 0.33) AS p33, quantile_cont(risk_score, 0.67) AS p67 FROM scored""")


def risk_band_fixed_cutoffs(spark: SparkSession, data_dir: str,
                            cutoffs: tuple[float, float] = PUBLISHED_V2_CUTOFFS) -> DataFrame:
    """Active scores banded with given cut-offs instead of refitted ones."""
    scored = layers(spark, data_dir).scored()
    return scored.select("sk_id_curr", "risk_score",
                         band_from_cutoffs("risk_score", cutoffs[0], cutoffs[1]).alias("risk_band"))


RISK_BAND_FIXED_CUTOFFS_SQL = ("WITH " + SCORED_CTE + """
SELECT sk_id_curr, risk_score,
       CASE WHEN risk_score <= 41.1140201463165 THEN 'Low'
            WHEN risk_score <= 54.7246625521851 THEN 'Medium' ELSE 'High' END AS risk_band
FROM scored""")


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants per percentile risk band."""
    return validation.band_distribution(layers(spark, data_dir).scored())


BAND_DISTRIBUTION_SQL = ("WITH " + SCORED_CTE +
                         "\nSELECT risk_band, count(*) AS count_applicants FROM scored GROUP BY risk_band")


def default_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test of the active score: default rate per band, Low to High."""
    return validation.default_rate_by_band(layers(spark, data_dir).scored())


DEFAULT_RATE_BY_BAND_SQL = ("WITH " + SCORED_CTE + """
SELECT risk_band, count(*) AS total_applicants, CAST(coalesce(sum(target), 0) AS BIGINT) AS actual_defaults,
       100e0 * coalesce(sum(target), 0) / count(*) AS default_rate_pct
FROM scored GROUP BY risk_band
ORDER BY CASE risk_band WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END""")


def default_rate_by_ext2_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by band of the imputed second bureau score."""
    return validation.bucket_default_rate(layers(spark, data_dir).silver(), "ext_source_2", (0.3, 0.6),
                                          ("Low EXT2", "Mid EXT2", "High EXT2"), "ext2_group")


DEFAULT_RATE_BY_EXT2_BUCKET_SQL = ("WITH " + SILVER_CTE + """
SELECT CASE WHEN ext_source_2 < 0.3 THEN 'Low EXT2' WHEN ext_source_2 < 0.6 THEN 'Mid EXT2' ELSE 'High EXT2' END AS ext2_group,
       count(*) AS total, 100e0 * avg(target) AS default_rate_pct
FROM silver GROUP BY 1""")


def default_rate_by_dti_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by debt-to-income band; an undefined ratio is High."""
    return validation.bucket_default_rate(layers(spark, data_dir).silver(), "debt_to_income_ratio", (2.0, 5.0),
                                          ("Low DTI", "Mid DTI", "High DTI"), "dti_group")


DEFAULT_RATE_BY_DTI_BUCKET_SQL = ("WITH " + SILVER_CTE + """
SELECT CASE WHEN debt_to_income_ratio < 2 THEN 'Low DTI' WHEN debt_to_income_ratio < 5 THEN 'Mid DTI' ELSE 'High DTI' END AS dti_group,
       count(*) AS total, 100e0 * avg(target) AS default_rate_pct
FROM silver GROUP BY 1""")


# ---- several scorecards at once ------------------------------------------

def banded_per_scorecard(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                         status: str | None = None, keep=("target",)) -> tuple[DataFrame, list]:
    """Silver rows scored by each chosen scorecard and banded at that
    scorecard's own percentiles: one row per (Silver row, scorecard).

    The scores are one exploded array of literal-weight expressions, so the
    Silver table is scanned once per pass; the cut-offs of all scorecards are
    fitted together with the scorecard as quantile group.
    """
    cards_df = _cards(spark, data_dir)
    if names is not None:
        cards_df = cards_df.where(F.col("scorecard").isin(list(names)))
    if status is not None:
        cards_df = cards_df.where(F.col("status") == status)
    cards = load_scorecards(cards_df)
    if not cards:
        return None, []
    silver = layers(spark, data_dir).silver()
    scores = scoring.multi_scorecard_scores(silver, cards, keep=list(keep))
    cutoffs = scoring.fit_cutoffs_per_scorecard(scores, cards)
    return scoring.band_per_scorecard(scores, cutoffs), cards


def _band_rates(banded: DataFrame) -> DataFrame:
    return validation.default_rate_by_band(banded, by=["scorecard"])


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band default rates of the retired and active scorecards, each at its
    own cut-offs, with whether the rate rises from Low to High."""
    banded, _ = banded_per_scorecard(spark, data_dir, ["v1", "v2"])
    rates = _band_rates(banded)
    mono = validation.pivot_band_rates(rates).select("scorecard", "is_monotonic")
    return (rates.join(F.broadcast(mono), "scorecard")
            .select("scorecard", "risk_band", "total_applicants", "actual_defaults", "default_rate_pct",
                    "is_monotonic")
            .orderBy("scorecard", F.when(F.col("risk_band") == "Low", 1)
                     .when(F.col("risk_band") == "Medium", 2).otherwise(3)))


SCORECARD_BACKTEST_SQL = ("WITH " + CARD_RATES_CTE + """
SELECT r.scorecard, r.risk_band, r.total_applicants, r.actual_defaults, r.default_rate_pct, s.is_monotonic
FROM card_band_rates r JOIN card_summary s USING (scorecard)
WHERE r.scorecard IN ('v1', 'v2')""")


def band_monotonicity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scorecard (v1, v2): the three band rates and whether they rise."""
    banded, _ = banded_per_scorecard(spark, data_dir, ["v1", "v2"])
    return validation.pivot_band_rates(_band_rates(banded)).orderBy("scorecard")


BAND_MONOTONICITY_CHECK_SQL = ("WITH " + CARD_RATES_CTE + """
SELECT scorecard, low_pct, medium_pct, high_pct, is_monotonic FROM card_summary
WHERE scorecard IN ('v1', 'v2')""")


def candidate_scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored scorecard back-tested: band rates, monotonicity, lift."""
    banded, _ = banded_per_scorecard(spark, data_dir)
    wide = validation.pivot_band_rates(_band_rates(banded))
    return wide.withColumn("lift", validation.lift()).orderBy("scorecard")


CANDIDATE_SCORECARD_BACKTEST_SQL = ("WITH " + CARD_RATES_CTE + """
SELECT scorecard, low_pct, medium_pct, high_pct, is_monotonic, lift FROM card_summary""")


def scorecard_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate scorecard with monotone bands and the greatest lift."""
    banded, cards = banded_per_scorecard(spark, data_dir, status="candidate")
    schema = "scorecard string, lift double, low_pct double, medium_pct double, high_pct double, evaluated bigint"
    if banded is None:
        return spark.createDataFrame([], schema)
    wide = validation.pivot_band_rates(_band_rates(banded)).withColumn("lift", validation.lift())
    best = (wide.where(F.col("is_monotonic") & F.col("lift").isNotNull())
            .orderBy(F.col("lift").desc(), F.col("scorecard").asc()).limit(1))
    return best.select("scorecard", "lift", "low_pct", "medium_pct", "high_pct",
                       F.lit(len(cards)).cast("long").alias("evaluated"))


SCORECARD_WEIGHT_SEARCH_SQL = ("WITH " + CARD_RATES_CTE + """
SELECT scorecard, lift, low_pct, medium_pct, high_pct,
       (SELECT count(*) FROM scorecards WHERE status = 'candidate') AS evaluated
FROM card_summary WHERE status = 'candidate' AND is_monotonic AND lift IS NOT NULL
ORDER BY lift DESC, scorecard LIMIT 1""")


def band_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-band default rate over Low-band default rate, active score."""
    rates = validation.default_rate_by_band(layers(spark, data_dir).scored()).withColumn("scorecard", F.lit("v2"))
    wide = validation.pivot_band_rates(rates)
    return wide.select("low_pct", "high_pct", validation.lift().alias("lift"))


BAND_LIFT_SQL = ("WITH " + SCORED_CTE + """,
r AS (
  SELECT risk_band, 100e0 * coalesce(sum(target), 0) / count(*) AS pct FROM scored GROUP BY risk_band
)
SELECT max(CASE WHEN risk_band = 'Low' THEN pct END) AS low_pct,
       max(CASE WHEN risk_band = 'High' THEN pct END) AS high_pct,
       CASE WHEN max(CASE WHEN risk_band = 'Low' THEN pct END) <> 0
            THEN max(CASE WHEN risk_band = 'High' THEN pct END) / max(CASE WHEN risk_band = 'Low' THEN pct END) END AS lift
FROM r""")


def band_migration_v1_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tab of each applicant's band under the retired and active cards.

    Both scores are computed on the same Silver row in one projection; the
    cut-offs of each are fitted on its own scores.
    """
    sv = layers(spark, data_dir).silver()
    cards = {c.scorecard: c for c in load_scorecards(_cards(spark, data_dir).where(
        F.col("scorecard").isin("v1", "v2")))}
    both = sv.select("target", cards["v1"].score().alias("s1"), cards["v2"].score().alias("s2"))
    c1 = global_quantiles(both, "s1", [cards["v1"].band_p_low, cards["v1"].band_p_high])
    c2 = global_quantiles(both, "s2", [cards["v2"].band_p_low, cards["v2"].band_p_high])
    banded = both.select("target", band_from_cutoffs("s1", c1[0], c1[1]).alias("v1_band"),
                         band_from_cutoffs("s2", c2[0], c2[1]).alias("v2_band"))
    agg = banded.groupBy("v1_band", "v2_band").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.coalesce(F.sum(F.col("target").cast("long")), F.lit(0)).alias("defaults"))
    return agg.select("v1_band", "v2_band", F.col("applicants").cast("long"), F.col("defaults").cast("long"),
                      (F.lit(100.0) * F.col("defaults") / F.col("applicants")).alias("default_rate_pct"))


BAND_MIGRATION_V1_V2_SQL = ("WITH " + SILVER_CTE + """,
k1 AS (SELECT * FROM scorecards WHERE scorecard = 'v1'),
k2 AS (SELECT * FROM scorecards WHERE scorecard = 'v2'),
both_scores AS (
  SELECT s.target, """ + SCORE_EXPR.replace("k.", "k1.") + """ AS s1, """ + SCORE_EXPR.replace("k.", "k2.") + """ AS s2
  FROM silver s CROSS JOIN k1 CROSS JOIN k2
),
r1 AS (
  SELECT s1 AS risk_score, band_p_low, band_p_high, row_number() OVER (ORDER BY s1) - 1 AS r, count(*) OVER () AS n
  FROM both_scores CROSS JOIN k1 WHERE s1 IS NOT NULL
),
r2 AS (
  SELECT s2 AS risk_score, band_p_low, band_p_high, row_number() OVER (ORDER BY s2) - 1 AS r, count(*) OVER () AS n
  FROM both_scores CROSS JOIN k2 WHERE s2 IS NOT NULL
),
c AS (
  SELECT * FROM
    (SELECT """ + INTERPOLATED.format(p="band_p_low") + """ AS l1, """ + INTERPOLATED.format(p="band_p_high") + """ AS h1
     FROM r1 c)
  CROSS JOIN
    (SELECT """ + INTERPOLATED.format(p="band_p_low") + """ AS l2, """ + INTERPOLATED.format(p="band_p_high") + """ AS h2
     FROM r2 c)
),
banded AS (
  SELECT target,
         CASE WHEN s1 <= l1 THEN 'Low' WHEN s1 <= h1 THEN 'Medium' ELSE 'High' END AS v1_band,
         CASE WHEN s2 <= l2 THEN 'Low' WHEN s2 <= h2 THEN 'Medium' ELSE 'High' END AS v2_band
  FROM both_scores CROSS JOIN c
)
SELECT v1_band, v2_band, count(*) AS applicants, CAST(coalesce(sum(target), 0) AS BIGINT) AS defaults,
       100e0 * coalesce(sum(target), 0) / count(*) AS default_rate_pct
FROM banded GROUP BY v1_band, v2_band""")


def score_decile_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per decile of the active score (exact deciles, ties share
    a decile, a missing score falls in the last)."""
    scored = layers(spark, data_dir).scored()
    qs = global_quantiles(scored, "risk_score", [k / 10 for k in range(1, 10)])
    s = F.col("risk_score")
    decile = F.lit(10)
    for k in range(9, 0, -1):
        q = qs[k - 1]
        decile = F.when(s <= F.lit(q).cast("double"), F.lit(k)).otherwise(decile)
    agg = scored.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("applicants"),
        F.coalesce(F.sum(F.col("target").cast("long")), F.lit(0)).alias("defaults"),
        F.min("risk_score").alias("min_score"), F.max("risk_score").alias("max_score"))
    return agg.select(F.col("decile").cast("int"), F.col("applicants").cast("long"),
                      F.col("defaults").cast("long"),
                      (F.lit(100.0) * F.col("defaults") / F.col("applicants")).alias("default_rate_pct"),
                      "min_score", "max_score").orderBy("decile")


SCORE_DECILE_DEFAULT_RATES_SQL = ("WITH " + SCORED_CTE + """,
q AS (SELECT quantile_cont(risk_score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS qs FROM scored),
d AS (
  SELECT s.*, CASE WHEN risk_score <= qs[1] THEN 1 WHEN risk_score <= qs[2] THEN 2 WHEN risk_score <= qs[3] THEN 3
                   WHEN risk_score <= qs[4] THEN 4 WHEN risk_score <= qs[5] THEN 5 WHEN risk_score <= qs[6] THEN 6
                   WHEN risk_score <= qs[7] THEN 7 WHEN risk_score <= qs[8] THEN 8 WHEN risk_score <= qs[9] THEN 9
                   ELSE 10 END AS decile
  FROM scored s CROSS JOIN q
)
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS applicants, CAST(coalesce(sum(target), 0) AS BIGINT) AS defaults,
       100e0 * coalesce(sum(target), 0) / count(*) AS default_rate_pct, min(risk_score) AS min_score,
       max(risk_score) AS max_score
FROM d GROUP BY decile ORDER BY decile""")


def monthly_portfolio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, credit volume, default rate and mean score per month."""
    scored = layers(spark, data_dir).scored()
    return (scored.groupBy(utc_month("application_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("applications"), F.sum("amt_credit").alias("credit_volume"),
                 (F.lit(100.0) * F.avg(F.col("target").cast("double"))).alias("default_rate_pct"),
                 F.avg("risk_score").alias("avg_risk_score"))
            .withColumn("applications", F.col("applications").cast("long"))
            .orderBy("month"))


MONTHLY_PORTFOLIO_TREND_SQL = ("WITH " + SCORED_CTE + """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', application_ts) AS DATE)) AS DATE) AS month,
       count(*) AS applications, sum(amt_credit) AS credit_volume, 100e0 * avg(target) AS default_rate_pct,
       avg(risk_score) AS avg_risk_score
FROM scored GROUP BY 1 ORDER BY 1""")


def monthly_cutoff_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band cut-offs of the active score per application month, and the share
    of each month above the whole-table upper cut-off."""
    scored = layers(spark, data_dir).scored()
    by_month = scored.select(utc_month("application_ts").alias("month"), "risk_score")
    cuts = quantiles_by_group(by_month, "risk_score", "month", {"p33": 0.33, "p67": 0.67})
    g67 = global_quantiles(scored, "risk_score", [0.67])[0]
    s = F.col("risk_score")
    counts = by_month.groupBy("month").agg(
        F.count(s).alias("n_scored"),
        F.count(F.when(s > F.lit(g67).cast("double"), 1)).alias("_above"))
    return (counts.join(cuts, "month", "left")
            .select("month", F.col("n_scored").cast("long"), "p33", "p67",
                    F.when(F.col("n_scored") > 0, F.lit(100.0) * F.col("_above") / F.col("n_scored"))
                    .alias("share_above_global_p67_pct"))
            .orderBy("month"))


MONTHLY_CUTOFF_DRIFT_SQL = ("WITH " + SCORED_CTE + """,
g AS (SELECT quantile_cont(risk_score, 0.67) AS g67 FROM scored)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', application_ts) AS DATE)) AS DATE) AS month,
       count(risk_score) AS n_scored, quantile_cont(risk_score, 0.33) AS p33, quantile_cont(risk_score, 0.67) AS p67,
       CASE WHEN count(risk_score) > 0
            THEN 100e0 * count(*) FILTER (WHERE risk_score > (SELECT g67 FROM g)) / count(risk_score) END
         AS share_above_global_p67_pct
FROM scored GROUP BY 1 ORDER BY 1""")


def fit_scoring_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted medians and cut-offs of the active scorecard, stored as a
    one-row parameter table for scoring later batches without refitting."""
    lay = layers(spark, data_dir)
    return lay.parameters()


FIT_SCORING_PARAMETERS_SQL = ("WITH " + SCORED_CTE + """
SELECT 'v2' AS scorecard, (SELECT median_ext2 FROM medians) AS median_ext2,
       (SELECT median_ext3 FROM medians) AS median_ext3,
       (SELECT p_low FROM cuts) AS p_low, (SELECT p_high FROM cuts) AS p_high,
       count(*) AS n_rows, count(risk_score) AS n_scored
FROM scored""")
