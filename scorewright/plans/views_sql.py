"""SQL statements of the Silver and scored layers over the raw tables.

They state the layer rules declaratively (NaN as NULL, placeholder flagged
and nulled, median imputation, features, scorecard, percentile bands) and
are the reference the job tests compare the DataFrame jobs with. They run on
any engine with ``quantile_cont`` over views named after the input tables.
Each constant is a ``WITH`` prefix that later statements extend.
"""

from __future__ import annotations

# Cleaned rows: NaN turned into NULL in the double columns, anomaly flag set
# from the raw days_employed, placeholder 365243 nulled.
CLEAN_CTE = """
clean AS (
  SELECT sk_id_curr, target, name_contract_type, code_gender, name_family_status,
         name_education_type, occupation_type, cnt_children,
         CASE WHEN NOT isnan(amt_income_total) THEN amt_income_total END AS amt_income_total,
         CASE WHEN NOT isnan(amt_credit) THEN amt_credit END AS amt_credit,
         CASE WHEN NOT isnan(amt_annuity) THEN amt_annuity END AS amt_annuity,
         days_birth,
         CASE WHEN days_employed <> 365243 THEN days_employed END AS days_employed,
         CASE WHEN NOT isnan(ext_source_1) THEN ext_source_1 END AS ext_source_1,
         CASE WHEN NOT isnan(ext_source_2) THEN ext_source_2 END AS ext_source_2,
         CASE WHEN NOT isnan(ext_source_3) THEN ext_source_3 END AS ext_source_3,
         seller_id, application_ts, loaded_at,
         CAST(CASE WHEN days_employed = 365243 THEN 1 ELSE 0 END AS INTEGER) AS is_employment_anomaly
  FROM loan_applications
)"""

MEDIANS_CTE = """
medians AS (
  SELECT quantile_cont(ext_source_2, 0.5) AS median_ext2,
         quantile_cont(ext_source_3, 0.5) AS median_ext3
  FROM clean
)"""

# Silver: imputed bureau scores and the four features.
SILVER_CTE = CLEAN_CTE + "," + MEDIANS_CTE + """,
silver AS (
  SELECT c.sk_id_curr, c.target, c.name_contract_type, c.code_gender, c.name_family_status,
         c.name_education_type, c.occupation_type, c.cnt_children, c.amt_income_total,
         c.amt_credit, c.amt_annuity, c.days_birth, c.days_employed,
         coalesce(c.ext_source_2, m.median_ext2) AS ext_source_2,
         coalesce(c.ext_source_3, m.median_ext3) AS ext_source_3,
         c.seller_id, c.application_ts, c.loaded_at, c.is_employment_anomaly,
         CAST(floor(abs(c.days_birth) / 365e0) AS INTEGER) AS age_years,
         abs(c.days_employed) / 365e0 AS employment_years,
         CASE WHEN c.amt_income_total > 0 THEN c.amt_credit / c.amt_income_total END AS debt_to_income_ratio,
         CASE WHEN c.amt_annuity > 0 THEN c.amt_credit / c.amt_annuity END AS credit_annuity_ratio
  FROM clean c CROSS JOIN medians m
)"""

# Risk score of one scorecard row, as an expression over silver (s) and the
# scorecard (k); the five terms are added in this order.
SCORE_EXPR = """(
    k.w_leverage * coalesce(s.debt_to_income_ratio, k.leverage_if_null)
  + k.w_tenure * (CASE WHEN s.employment_years IS NULL THEN k.tenure_null_points
                       WHEN s.employment_years < 1 THEN k.tenure_lt1_points
                       WHEN s.employment_years < 3 THEN k.tenure_lt3_points
                       ELSE 0 END)
  + k.w_ext2 * (1 - s.ext_source_2)
  + k.w_ext3 * (1 - s.ext_source_3)
  + k.w_anomaly * s.is_employment_anomaly)"""

# Interpolated quantile at position p * (n - 1) of ranked rows c (r is the
# 0-based rank, n the count), for a quantile level stored in a column.
INTERPOLATED = """(
    max(CASE WHEN c.r = floor(c.{p} * (c.n - 1)) THEN c.risk_score END)
    + (coalesce(max(CASE WHEN c.r = floor(c.{p} * (c.n - 1)) + 1 THEN c.risk_score END),
                max(CASE WHEN c.r = floor(c.{p} * (c.n - 1)) THEN c.risk_score END))
       - max(CASE WHEN c.r = floor(c.{p} * (c.n - 1)) THEN c.risk_score END))
    * max(c.{p} * (c.n - 1) - floor(c.{p} * (c.n - 1))))"""

BAND_EXPR = """CASE WHEN risk_score <= p_low THEN 'Low'
                    WHEN risk_score <= p_high THEN 'Medium' ELSE 'High' END"""

# Every scorecard row scored and banded at its own fitted percentiles.
ALL_CARDS_CTE = SILVER_CTE + """,
card_scores AS (
  SELECT k.scorecard, k.status, s.*, """ + SCORE_EXPR + """ AS risk_score
  FROM silver s CROSS JOIN scorecards k
),
card_ranked AS (
  SELECT c.scorecard, c.risk_score, k.band_p_low, k.band_p_high,
         row_number() OVER (PARTITION BY c.scorecard ORDER BY c.risk_score) - 1 AS r,
         count(*) OVER (PARTITION BY c.scorecard) AS n
  FROM card_scores c JOIN scorecards k USING (scorecard)
  WHERE c.risk_score IS NOT NULL
),
card_cuts AS (
  SELECT k.scorecard, """ + INTERPOLATED.format(p="band_p_low") + """ AS p_low,
         """ + INTERPOLATED.format(p="band_p_high") + """ AS p_high
  FROM scorecards k LEFT JOIN card_ranked c USING (scorecard)
  GROUP BY k.scorecard
),
card_banded AS (
  SELECT c.*, """ + BAND_EXPR + """ AS risk_band
  FROM card_scores c JOIN card_cuts USING (scorecard)
)"""

# Rows of the scored layer with the active scorecard (v2).
SCORED_CTE = SILVER_CTE + """,
active AS (SELECT * FROM scorecards WHERE scorecard = 'v2'),
scores AS (
  SELECT s.*, """ + SCORE_EXPR + """ AS risk_score
  FROM silver s CROSS JOIN active k
),
ranked AS (
  SELECT s.risk_score, k.band_p_low, k.band_p_high,
         row_number() OVER (ORDER BY s.risk_score) - 1 AS r, count(*) OVER () AS n
  FROM scores s CROSS JOIN active k WHERE s.risk_score IS NOT NULL
),
cuts AS (
  SELECT """ + INTERPOLATED.format(p="band_p_low") + """ AS p_low,
         """ + INTERPOLATED.format(p="band_p_high") + """ AS p_high
  FROM ranked c
),
scored AS (
  SELECT s.*, """ + BAND_EXPR + """ AS risk_band
  FROM scores s CROSS JOIN cuts
)"""

# Band default rates per scorecard with Low/Medium/High pivoted.
CARD_RATES_CTE = ALL_CARDS_CTE + """,
card_band_rates AS (
  SELECT scorecard, risk_band, count(*) AS total_applicants,
         CAST(coalesce(sum(target), 0) AS BIGINT) AS actual_defaults,
         100e0 * coalesce(sum(target), 0) / count(*) AS default_rate_pct
  FROM card_banded GROUP BY scorecard, risk_band
),
card_pivot AS (
  SELECT k.scorecard, k.status,
         max(CASE WHEN r.risk_band = 'Low' THEN r.default_rate_pct END) AS low_pct,
         max(CASE WHEN r.risk_band = 'Medium' THEN r.default_rate_pct END) AS medium_pct,
         max(CASE WHEN r.risk_band = 'High' THEN r.default_rate_pct END) AS high_pct
  FROM scorecards k LEFT JOIN card_band_rates r USING (scorecard)
  GROUP BY k.scorecard, k.status
),
card_summary AS (
  SELECT scorecard, status, low_pct, medium_pct, high_pct,
         coalesce(low_pct < medium_pct AND medium_pct < high_pct, false) AS is_monotonic,
         CASE WHEN low_pct <> 0 THEN high_pct / low_pct END AS lift
  FROM card_pivot
)"""
