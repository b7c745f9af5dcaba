"""Score models on top of the scored layer: sketch cut-offs, an isotonic
calibration curve and a learned benchmark for the rule-based score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators.benchmark_model import train_and_compare
from scorewright.functions.columns import band_rank, rate_pct
from scorewright.operators.isotonic import band_calibration
from scorewright.operators.quantiles import approx_quantiles
from scorewright.operators.reasons import with_reasons
from scorewright.plans.layers import layers


def approx_score_cutoffs(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """33rd and 67th percentile of the active score from one Greenwald-Khanna
    sketch pass: each value is an actual score whose rank is within
    n / accuracy of the wanted one, in bounded memory per task. Both levels
    come from one sketch, so p33 never exceeds p67."""
    scored = layers(spark, data_dir).scored()
    qs = approx_quantiles(scored, "risk_score", [0.33, 0.67], accuracy).alias("_q")
    return scored.agg(qs).select(F.col("_q")[0].alias("p33"), F.col("_q")[1].alias("p67"))


def score_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic map from active risk score to observed default probability:
    one row per pooled block of scores, with its score range, applicants and
    default rate (0 to 1), ordered by score."""
    blocks = layers(spark, data_dir).calibration()
    return blocks.select("score_min", "score_max", "applicants", "default_rate")


def calibrated_band_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk band of the active score, over applications with a known
    outcome: the observed default rate beside the expected default
    probability read off the isotonic calibration curve, with the lowest and
    highest calibrated probability inside the band (all in percent)."""
    lay = layers(spark, data_dir)
    scored = lay.scored()
    cal = band_calibration(scored, lay.calibration(), lay.cutoffs.low, lay.cutoffs.high)
    s = F.col("risk_score").cast("double")
    labelled = scored.where(s.isNotNull() & ~F.isnan(s) & F.col("target").isNotNull())
    observed = labelled.groupBy("risk_band").agg(F.sum(F.col("target").cast("long")).alias("defaults"))
    return (cal.join(observed, "risk_band", "left")
            .select("risk_band", "applicants", F.coalesce("defaults", F.lit(0)).cast("long").alias("defaults"),
                    rate_pct(F.col("defaults"), F.col("applicants")).alias("observed_default_rate_pct"),
                    rate_pct(F.col("expected_defaults"), F.col("applicants")).alias("calibrated_pd_pct"),
                    (F.lit(100.0) * F.col("pd_min")).alias("pd_min_pct"),
                    (F.lit(100.0) * F.col("pd_max")).alias("pd_max_pct"))
            .orderBy(band_rank("risk_band")))


def learned_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the active scorecard's five terms against the
    scorecard itself: rows, defaults and held-out area under the ROC curve per
    model and split, with the learned coefficients beside the rule weights."""
    lay = layers(spark, data_dir)
    return train_and_compare(lay.scored(), lay.active_card())


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every application, what raised its score above the usual and how
    many points separate it from the next better band, to explain a decision."""
    lay = layers(spark, data_dir)
    rows = with_reasons(lay.scored(), lay.active_card())
    score = F.col("risk_score")
    above = F.when(F.col("risk_band") == "Medium", score - F.lit(lay.cutoffs.low)).when(F.col("risk_band") == "High", score - F.lit(lay.cutoffs.high))
    return rows.select("sk_id_curr", "risk_score", "risk_band", "reasons", above.alias("points_above_lower_band"))
