"""Jobs that follow loans in arrears: month-end snapshots, roll rates, a default
forecast, and alerts from the payment stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import arrears
from scorewright.operators.installments import counted_payments
from scorewright.plans.loan_jobs import LEDGER_CTE, OBSERVED_UNTIL
from scorewright.session import new_work_dir
from scorewright.sources.tables import read_table, write_and_read
from scorewright.streaming.arrears_watch import ArrearsWatch

LAST_MONTH = dt.date.fromisoformat(OBSERVED_UNTIL[:10])


def arrears_snapshot_build(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every loan's balance and days past due at each month end, stored."""
    rows = arrears.arrears_snapshots(read_table(spark, data_dir, "loan_accounts"),
                                     counted_payments(read_table(spark, data_dir, "loan_payments")), LAST_MONTH)
    return write_and_read(rows, f"{path or new_work_dir(spark, 'arrears')}/snapshots")


def arrears_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How loans move between stages of arrears from month to month, to see
    early whether arrears are caught up or end in default."""
    return arrears.roll_rates(arrears_snapshot_build(spark, data_dir)).orderBy("as_of", "from_stage", "to_stage")


def arrears_default_forecast(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """How much of today's balance will be over 90 days behind within a year,
    if loans go on moving between stages as they have so far."""
    snapshots = arrears_snapshot_build(spark, data_dir)
    moves = arrears.roll_rates(snapshots).groupBy("from_stage", "to_stage").agg(F.sum("loans").alias("loans")).collect()
    chances = arrears.default_probabilities({(m.from_stage, m.to_stage): m.loans for m in moves}, months)
    today = snapshots.where(F.col("as_of") == F.lit(LAST_MONTH)).groupBy(arrears.arrears_stage().alias("stage")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("balance_cents").alias("balance_cents"))
    chance = F.create_map(*[F.lit(x) for pair in chances.items() for x in pair])[F.col("stage")]
    return today.where(F.col("stage") != arrears.PAID_OFF).withColumn("default_prob", chance).withColumn(
        "expected_default_cents", F.col("default_prob") * F.col("balance_cents")).orderBy("stage")


def payment_arrears_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, days_per_batch: int = 366) -> DataFrame:
    """One alert whenever a loan falls 30 days behind, cleared once it has
    caught up. Given the same ``state_dir`` again, the stream goes on where it
    ended or stopped."""
    watch = ArrearsWatch(spark, read_table(spark, data_dir, "loan_accounts"), state_dir or new_work_dir(spark, "arrears-watch"))
    watch.follow(read_table(spark, data_dir, "loan_payments"), days_per_batch)
    return watch.alerts(OBSERVED_UNTIL)


SNAPSHOT_CTE = """
payments AS (SELECT DISTINCT payment_id, sk_id_curr, paid_at, amount_cents FROM loan_payments WHERE amount_cents IS NOT NULL),
months AS (SELECT CAST(unnest(range(DATE '2020-01-01', DATE '2026-07-02', INTERVAL 1 MONTH)) AS DATE) AS as_of),
balances AS (
  SELECT a.*, m.as_of, timezone('UTC', CAST(m.as_of AS TIMESTAMP)) AS moment, coalesce(sum(p.amount_cents), 0) AS paid
  FROM loan_accounts a JOIN months m ON timezone('UTC', CAST(m.as_of AS TIMESTAMP)) > a.disbursed_at
  LEFT JOIN payments p ON p.sk_id_curr = a.sk_id_curr AND p.paid_at < timezone('UTC', CAST(m.as_of AS TIMESTAMP))
  GROUP BY ALL),
open_at AS (
  SELECT *, greatest(installments * installment_cents - paid, 0) AS balance FROM balances
  QUALIFY coalesce(lag(greatest(installments * installment_cents - paid, 0)) OVER (PARTITION BY sk_id_curr ORDER BY as_of), 1) > 0),
due AS (
  SELECT sk_id_curr, as_of, count(*) AS n, min(due_at) FILTER (WHERE paid < k * installment_cents) AS oldest
  FROM (SELECT *, disbursed_at + to_hours(720 * k) AS due_at FROM (SELECT *, unnest(range(1, installments + 1)) AS k FROM open_at))
  WHERE due_at < moment GROUP BY ALL),
snapshots AS (
  SELECT o.sk_id_curr, o.as_of, CAST(balance AS BIGINT) AS balance_cents,
         CAST(greatest(installment_cents * coalesce(n, 0) - paid, 0) AS BIGINT) AS overdue_cents,
         CAST(coalesce(date_diff('day', CAST(timezone('UTC', oldest) AS DATE), o.as_of), 0) AS INTEGER) AS days_past_due
  FROM open_at o LEFT JOIN due USING (sk_id_curr, as_of))"""

ARREARS_SNAPSHOT_BUILD_SQL = "WITH" + SNAPSHOT_CTE + "\nSELECT * FROM snapshots"

ROLL_RATES_CTE = SNAPSHOT_CTE + """,
staged AS (
  SELECT *, CASE WHEN balance_cents = 0 THEN 'paid_off' WHEN days_past_due = 0 THEN 'current' WHEN days_past_due <= 30 THEN '1-30'
                 WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE 'over_90' END AS stage
  FROM snapshots),
moves AS (
  SELECT b.as_of, a.stage AS from_stage, b.stage AS to_stage, count(*) AS loans, CAST(sum(a.balance_cents) AS BIGINT) AS balance_cents
  FROM staged a JOIN staged b ON a.sk_id_curr = b.sk_id_curr AND b.as_of = a.as_of + INTERVAL 1 MONTH GROUP BY ALL)"""

ARREARS_ROLL_RATES_SQL = "WITH" + ROLL_RATES_CTE + """
SELECT *, 100e0 * loans / sum(loans) OVER (PARTITION BY as_of, from_stage) AS share_pct FROM moves"""

# The chance of default after n months, stage by stage, as a sum over all ways there.
ARREARS_DEFAULT_FORECAST_SQL = "WITH RECURSIVE" + ROLL_RATES_CTE + """,
stages AS (SELECT unnest(['current', '1-30', '31-60', '61-90', 'over_90', 'paid_off']) AS stage),
seen AS (SELECT from_stage, to_stage, CAST(sum(loans) AS DOUBLE) AS n FROM moves WHERE from_stage NOT IN ('over_90', 'paid_off') GROUP BY ALL),
steps AS (
  SELECT from_stage, to_stage, n / sum(n) OVER (PARTITION BY from_stage) AS p FROM seen
  UNION ALL SELECT stage, stage, 1e0 FROM stages WHERE stage NOT IN (SELECT from_stage FROM seen)),
chances AS (
  SELECT 0 AS months, stage, CASE WHEN stage = 'over_90' THEN 1e0 ELSE 0e0 END AS p FROM stages
  UNION ALL
  SELECT c.months + 1, s.from_stage, sum(s.p * c.p) FROM chances c JOIN steps s ON s.to_stage = c.stage
  WHERE c.months < 12 GROUP BY c.months, s.from_stage)
SELECT stage, count(*) AS loans, CAST(sum(balance_cents) AS BIGINT) AS balance_cents, any_value(p) AS default_prob,
       any_value(p) * sum(balance_cents) AS expected_default_cents
FROM staged JOIN chances USING (stage) WHERE months = 12 AND as_of = DATE '2026-07-01' AND stage <> 'paid_off' GROUP BY stage"""

# Times in arrears per instalment, joined where they touch or overlap.
PAYMENT_ARREARS_STREAM_SQL = "WITH" + LEDGER_CTE + """,
late AS (
  SELECT l.sk_id_curr, installment_no, due_at + to_hours(720) AS since, coalesce(settled_at, TIMESTAMPTZ '9999-01-01 00:00:00+00') AS settled,
         a.installment_cents
  FROM ledger l JOIN loan_accounts a USING (sk_id_curr)
  WHERE (settled_at IS NULL OR settled_at > due_at + to_hours(720)) AND due_at + to_hours(720) < TIMESTAMPTZ '""" + OBSERVED_UNTIL + """'),
marked AS (
  SELECT *, CASE WHEN since <= max(settled) OVER (PARTITION BY sk_id_curr ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS starts FROM late),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY sk_id_curr ORDER BY since) AS alert_no FROM marked),
spans AS (
  SELECT sk_id_curr, CAST(alert_no AS INTEGER) AS alert_no, min(installment_no) AS installment_no, min(since) AS raised_at,
         max(settled) AS ended, any_value(installment_cents) AS installment_cents
  FROM numbered GROUP BY sk_id_curr, alert_no)
SELECT s.sk_id_curr, alert_no, installment_no,
       CAST(least(installment_no * installment_cents - coalesce(sum(p.amount_cents), 0), installment_cents) AS BIGINT) AS missing_cents,
       raised_at, CASE WHEN ended < TIMESTAMPTZ '""" + OBSERVED_UNTIL + """' THEN ended END AS cleared_at
FROM spans s LEFT JOIN payments p ON p.sk_id_curr = s.sk_id_curr AND p.paid_at <= s.raised_at
GROUP BY s.sk_id_curr, alert_no, installment_no, installment_cents, raised_at, ended"""
