"""Checks of the active score beyond its back-test on the rows it was fitted on:
a back-test that only looks back, how well each feature separates defaults, how
sure the lift is, and how long applications stay free of default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.columns import band_from_cutoffs, band_rank, rate_pct, utc_month
from scorewright.functions.scorecard import scorecard_by_name
from scorewright.operators import silver as silver_ops
from scorewright.operators.quantiles import exact_quantiles
from scorewright.operators.resampling import lift_interval
from scorewright.operators.scoring import score
from scorewright.operators.survival import followed_days, survival_curve
from scorewright.operators.validation import default_rate_by_band
from scorewright.plans.layers import ACTIVE_SCORECARD, layers
from scorewright.plans.views_sql import CLEAN_CTE, SCORE_EXPR, SCORED_CTE, SILVER_CTE
from scorewright.sources.tables import read_table

NUMERIC_FEATURES = ["amt_income_total", "amt_credit", "amt_annuity", "ext_source_2", "ext_source_3", "employment_years",
                    "debt_to_income_ratio", "credit_annuity_ratio", "cnt_children", "age_years"]
CATEGORY_FEATURES = ["name_contract_type", "code_gender", "name_family_status", "name_education_type", "occupation_type",
                     "is_employment_anomaly"]


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per application month and band, each month banded with
    medians and cut-offs of the rows that had landed before it began.

    The months are fitted together: a row takes part in every later month, and
    each pass over the values serves all of them. What no fitted value changes is
    computed before a row is repeated for its months.
    """
    card = scorecard_by_name(read_table(spark, data_dir, "scorecards"), ACTIVE_SCORECARD)
    features = silver_ops.add_features(silver_ops.clean(read_table(spark, data_dir, "loan_applications")))
    inputs = ["target", "debt_to_income_ratio", "employment_years", "is_employment_anomaly", *silver_ops.IMPUTED_COLUMNS]
    rows = features.select(*inputs, utc_month("application_ts").alias("month"), utc_month("loaded_at").alias("landed"))
    first = rows.agg(F.min("landed")).first()[0]
    months = [r.month for r in rows.select("month").distinct().collect() if first and r.month > first]
    schema = "month date, median_ext2 double, median_ext3 double"
    if not months:
        return spark.createDataFrame([], "month date, risk_band string, p_low double, p_high double, "
                                         "applicants long, defaults long, default_rate_pct double")

    later = spark.createDataFrame([(m,) for m in sorted(months)], "month date")
    training = rows.drop("month").join(F.broadcast(later), F.col("month") > F.col("landed"))
    stacked = training.select("month", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                                           for c in silver_ops.IMPUTED_COLUMNS])).alias("kv")).select("month", "kv.*")
    medians = exact_quantiles(stacked, "value", [0.5], by=["month", "column"])
    fitted = spark.createDataFrame([(m, *(medians.get((m, c), [None])[0] for c in silver_ops.IMPUTED_COLUMNS)) for m in months], schema)

    def scored(df: DataFrame) -> DataFrame:
        df = df.join(F.broadcast(fitted), "month").withColumns({"ext_source_2": F.coalesce("ext_source_2", "median_ext2"),
                                                                "ext_source_3": F.coalesce("ext_source_3", "median_ext3")})
        return score(df, card).select("month", "target", "risk_score")

    cuts = exact_quantiles(scored(training), "risk_score", [card.band_p_low, card.band_p_high], by=["month"])
    limits = spark.createDataFrame([(m, *cuts.get((m,), [None, None])) for m in months], "month date, p_low double, p_high double")
    banded = scored(rows).join(F.broadcast(limits), "month").withColumn(
        "risk_band", band_from_cutoffs("risk_score", F.col("p_low"), F.col("p_high")))
    counts = banded.groupBy("month", "risk_band", "p_low", "p_high").agg(
        F.count(F.lit(1)).alias("applicants"), F.coalesce(F.sum(F.col("target").cast("long")), F.lit(0)).alias("defaults"))
    return counts.withColumn("default_rate_pct", rate_pct(F.col("defaults"), F.col("applicants"))).orderBy("month", band_rank("risk_band"))


def stacked_features(rows: DataFrame, bins: dict[str, Column]) -> DataFrame:
    """(feature, bin, target): one row per row and feature."""
    return rows.select("target", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), b.cast("string").alias("bin"))
                                                     for f, b in bins.items()])).alias("f")).select("target", "f.*")


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of every Silver feature: how far the repaid and the
    defaulted applications differ in their spread over its bins.

    Numbers fall into tenths of their values; equal values are never parted.
    Every category is a bin, and so are missing values.
    """
    rows = layers(spark, data_dir).silver().where("target is not null")
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                             for f in NUMERIC_FEATURES])).alias("v")).select("v.*")
    cuts = exact_quantiles(values, "value", [k / 10 for k in range(1, 10)], by=["feature"], whole=True)

    def tenth(feature: str) -> Column:
        below = F.lit(0)
        for cut in sorted(set(cuts.get((feature,), []))):
            below = below + (F.col(feature).cast("double") > F.lit(cut)).cast("int")
        return below

    bins = {f: F.when(F.col(f).isNotNull(), tenth(f)) for f in NUMERIC_FEATURES} | {f: F.col(f) for f in CATEGORY_FEATURES}
    counts = stacked_features(rows, bins).groupBy("feature", "bin").agg(
        F.sum((F.col("target") == 0).cast("long")).alias("repaid"), F.sum((F.col("target") == 1).cast("long")).alias("defaulted"))
    totals = rows.agg(F.count(F.when(F.col("target") == 0, 1)).alias("repaid"), F.count(F.when(F.col("target") == 1, 1)).alias("defaulted")).first()
    g, b = ((F.col(c) + 0.5) / F.lit(float(totals[c] or 1)) for c in ("repaid", "defaulted"))
    return counts.where(F.lit(bool(totals.repaid and totals.defaulted))).groupBy("feature").agg(
        F.count(F.lit(1)).alias("bins"), F.sum((g - b) * F.ln(g / b)).alias("information_value"))


def band_lift_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The High band's default rate over the Low band's, with its 95% bootstrap
    interval, to tell a real gain of a scorecard from chance. All NULL if a band
    is missing or Low has no default."""
    bands = {r.risk_band: (r.total_applicants, r.actual_defaults)
             for r in default_rate_by_band(layers(spark, data_dir).scored()).collect()}
    low, high = bands.get("Low"), bands.get("High")
    row = (None, None, None)
    if low and high and low[1]:
        row = ((100.0 * high[1] / high[0]) / (100.0 * low[1] / low[0]), *lift_interval(low, high))
    return spark.createDataFrame([row], "lift double, lift_low double, lift_high double")


def default_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each band's applications still free of default, by days since
    the application; those no longer observed are not counted as repaid."""
    latest = F.struct("loaded_at", F.col("risk_score").isNull().alias("unscored"), "risk_score", "application_ts", "risk_band")
    applications = layers(spark, data_dir).scored().groupBy("sk_id_curr").agg(F.max(latest).alias("row")).select(
        "sk_id_curr", "row.application_ts", "row.risk_band")
    followed = followed_days(applications, read_table(spark, data_dir, "outcome_updates"), ["risk_band"])
    return survival_curve(followed, "risk_band").orderBy(band_rank("risk_band"), "day")


WALK_FORWARD_BACKTEST_SQL = "WITH" + CLEAN_CTE + """,
months AS (
  SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', application_ts)) AS DATE) AS month FROM clean),
medians AS (
  SELECT month, quantile_cont(ext_source_2, 0.5) AS median_ext2, quantile_cont(ext_source_3, 0.5) AS median_ext3
  FROM months JOIN clean ON timezone('UTC', loaded_at) < month GROUP BY month),
features AS (
  SELECT m.month, timezone('UTC', c.loaded_at) < m.month AS training, c.target,
         coalesce(c.ext_source_2, m.median_ext2) AS ext_source_2, coalesce(c.ext_source_3, m.median_ext3) AS ext_source_3,
         abs(c.days_employed) / 365e0 AS employment_years, c.is_employment_anomaly,
         CASE WHEN c.amt_income_total > 0 THEN c.amt_credit / c.amt_income_total END AS debt_to_income_ratio
  FROM medians m JOIN clean c ON timezone('UTC', c.loaded_at) < m.month
  UNION ALL
  SELECT m.month, false, c.target, coalesce(c.ext_source_2, m.median_ext2), coalesce(c.ext_source_3, m.median_ext3),
         abs(c.days_employed) / 365e0, c.is_employment_anomaly,
         CASE WHEN c.amt_income_total > 0 THEN c.amt_credit / c.amt_income_total END
  FROM medians m JOIN clean c ON CAST(date_trunc('month', timezone('UTC', c.application_ts)) AS DATE) = m.month),
scores AS (SELECT s.month, s.training, s.target, """ + SCORE_EXPR + """ AS risk_score
           FROM features s CROSS JOIN (SELECT * FROM scorecards WHERE scorecard = 'v2') k),
cuts AS (SELECT month, quantile_cont(risk_score, 0.33) AS p_low, quantile_cont(risk_score, 0.67) AS p_high
         FROM scores WHERE training GROUP BY month),
banded AS (
  SELECT month, target, p_low, p_high,
         CASE WHEN risk_score <= p_low THEN 'Low' WHEN risk_score <= p_high THEN 'Medium' ELSE 'High' END AS risk_band
  FROM scores JOIN cuts USING (month) WHERE NOT training)
SELECT month, risk_band, p_low, p_high, count(*) AS applicants, CAST(coalesce(sum(target), 0) AS BIGINT) AS defaults,
       100e0 * coalesce(sum(target), 0) / count(*) AS default_rate_pct
FROM banded GROUP BY ALL"""

FEATURE_INFORMATION_VALUE_SQL = "WITH" + SILVER_CTE + """,
rated AS (SELECT * FROM silver WHERE target IS NOT NULL),
numbers AS (
""" + "\n  UNION ALL ".join(f"SELECT '{f}' AS feature, target, CAST({f} AS DOUBLE) AS value FROM rated" for f in NUMERIC_FEATURES) + """),
ranked AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS r, count(*) OVER (PARTITION BY feature) AS m
  FROM numbers WHERE value IS NOT NULL),
cuts AS (SELECT DISTINCT feature, value AS cut FROM ranked, range(1, 10) t(k) WHERE r = (k * m + 9) // 10),
tenths AS (
  SELECT n.feature, n.target, n.value, (SELECT count(*) FROM cuts c WHERE c.feature = n.feature AND c.cut < n.value) AS below FROM numbers n),
binned AS (
  SELECT feature, target, CASE WHEN value IS NOT NULL THEN CAST(below AS VARCHAR) END AS bin FROM tenths
  UNION ALL
""" + "\n  UNION ALL ".join(f"SELECT '{f}', target, CAST({f} AS VARCHAR) FROM rated" for f in CATEGORY_FEATURES) + """),
shares AS (
  SELECT feature, (count(*) FILTER (WHERE target = 0) + 0.5e0) / nullif((SELECT count(*) FROM rated WHERE target = 0), 0) AS g,
         (count(*) FILTER (WHERE target = 1) + 0.5e0) / nullif((SELECT count(*) FROM rated WHERE target = 1), 0) AS b
  FROM binned GROUP BY feature, bin)
SELECT feature, count(*) AS bins, sum((g - b) * ln(g / b)) AS information_value
FROM shares WHERE g IS NOT NULL AND b IS NOT NULL GROUP BY feature"""


DEFAULT_SURVIVAL_CURVE_SQL = "WITH" + SCORED_CTE + """,
applications AS (
  SELECT sk_id_curr, application_ts, risk_band FROM scored
  QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY loaded_at DESC, risk_score DESC NULLS FIRST, application_ts DESC) = 1),
ends AS (
  SELECT a.sk_id_curr, a.risk_band, a.application_ts, min(o.observed_at) FILTER (WHERE o.target = 1) AS defaulted_at,
         max(o.observed_at) AS last_seen
  FROM applications a JOIN outcome_updates o USING (sk_id_curr)
  WHERE o.target IS NOT NULL AND o.observed_at >= a.application_ts GROUP BY ALL),
followed AS (
  SELECT risk_band, defaulted_at IS NOT NULL AS defaulted,
         CAST((epoch_us(coalesce(defaulted_at, last_seen)) - epoch_us(application_ts)) // 86400000000 AS INTEGER) AS day FROM ends),
days AS (
  SELECT d.risk_band, d.day, (SELECT count(*) FROM followed f WHERE f.risk_band = d.risk_band AND f.day >= d.day) AS at_risk, d.defaults
  FROM (SELECT risk_band, day, count(*) AS defaults FROM followed WHERE defaulted GROUP BY ALL) d)
SELECT risk_band, day, at_risk, defaults,
       100 * product(1 - defaults / at_risk) OVER (PARTITION BY risk_band ORDER BY day) AS survival_pct
FROM days"""
