"""Jobs over disbursed loans: the instalment ledger and losses per risk band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.columns import band_rank, rate_pct
from scorewright.operators.installments import counted_payments, default_moments, installment_ledger
from scorewright.plans.layers import layers
from scorewright.plans.views_sql import SCORED_CTE
from scorewright.session import new_work_dir
from scorewright.sources.tables import read_table, write_and_read

OBSERVED_UNTIL = "2026-07-01 00:00:00+00:00"  # defaults after this moment are not yet known


def stored_ledger(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the ledger below ``path``, with payments for unknown loans beside
    it, and return the stored ledger."""
    accounts, payments = read_table(spark, data_dir, "loan_accounts"), read_table(spark, data_dir, "loan_payments")
    payments.distinct().join(accounts.select("sk_id_curr"), "sk_id_curr", "left_anti").write.mode("overwrite").parquet(f"{path}/unknown_loans")
    return write_and_read(installment_ledger(accounts, counted_payments(payments)), f"{path}/ledger")


def installment_ledger_build(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """When every instalment of every loan was settled, and how late."""
    return stored_ledger(spark, data_dir, path or new_work_dir(spark, "ledger"))


def loan_loss_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure at default, recoveries and loss per risk band.

    A loan defaults when an instalment is 90 days overdue. What is owed then is
    its exposure; later payments are recoveries. Payments are added up per band,
    so a loan with very many of them is never gathered.
    """
    ledger = stored_ledger(spark, data_dir, new_work_dir(spark, "ledger"))
    moments = default_moments(ledger, F.lit(OBSERVED_UNTIL).cast("timestamp"))
    latest = F.struct("loaded_at", F.col("risk_score").isNull().alias("unscored"), "risk_score", band_rank("risk_band").alias("rank"))
    bands = layers(spark, data_dir).scored().groupBy("sk_id_curr").agg(F.max_by("risk_band", latest).alias("risk_band"))
    loans = write_and_read(
        read_table(spark, data_dir, "loan_accounts").join(moments, "sk_id_curr", "left").join(bands, "sk_id_curr", "left").select(
            "sk_id_curr", "risk_band", "defaulted_at", (F.col("installments") * F.col("installment_cents")).alias("owed")),
        f"{new_work_dir(spark, 'loan-losses')}/loans")

    defaulted = F.col("defaulted_at").isNotNull()
    owed = loans.groupBy("risk_band").agg(F.count(F.lit(1)).alias("loans"), F.count("defaulted_at").alias("defaulted_loans"),
                                          F.sum(F.when(defaulted, F.col("owed")).otherwise(0)).alias("owed"))
    after = F.col("paid_at") > F.col("defaulted_at")
    paid = counted_payments(read_table(spark, data_dir, "loan_payments")).join(loans.where(defaulted), "sk_id_curr").groupBy(
        F.col("risk_band").alias("band")).agg(F.sum(F.when(after, 0).otherwise(F.col("amount_cents"))).alias("before"),
                                              F.sum(F.when(after, F.col("amount_cents")).otherwise(0)).alias("after"))
    rows = owed.join(paid, F.col("risk_band").eqNullSafe(F.col("band")), "left").select(
        "risk_band", "loans", "defaulted_loans", (F.col("owed") - F.coalesce("before", F.lit(0))).alias("exposure_cents"),
        F.coalesce("after", F.lit(0)).alias("recovered_cents"))
    loss = F.col("exposure_cents") - F.col("recovered_cents")
    return rows.withColumns({"loss_cents": loss, "loss_pct": rate_pct(loss, F.col("exposure_cents"))}).orderBy(band_rank("risk_band"))


LEDGER_CTE = """
payments AS (SELECT DISTINCT payment_id, sk_id_curr, paid_at, amount_cents FROM loan_payments WHERE amount_cents IS NOT NULL),
totals AS (
  SELECT sk_id_curr, paid_at, sum(sum(amount_cents)) OVER (PARTITION BY sk_id_curr ORDER BY paid_at) AS total
  FROM payments GROUP BY sk_id_curr, paid_at),
schedule AS (
  SELECT sk_id_curr, disbursed_at, installment_cents, CAST(unnest(range(1, installments + 1)) AS INTEGER) AS k FROM loan_accounts),
ledger AS (
  SELECT s.sk_id_curr, s.k AS installment_no, s.disbursed_at + to_hours(720 * s.k) AS due_at,
    min(t.paid_at) FILTER (WHERE t.total >= s.k * s.installment_cents) AS settled_at,
    CAST(greatest(least(coalesce(max(t.total), 0) - (s.k - 1) * s.installment_cents, s.installment_cents), 0) AS BIGINT) AS paid_cents
  FROM schedule s LEFT JOIN totals t USING (sk_id_curr) GROUP BY s.sk_id_curr, s.k, s.disbursed_at, s.installment_cents)"""

INSTALLMENT_LEDGER_BUILD_SQL = "WITH" + LEDGER_CTE + """
SELECT *, CAST(date_diff('day', CAST(timezone('UTC', due_at) AS DATE), CAST(timezone('UTC', settled_at) AS DATE)) AS INTEGER) AS days_late
FROM ledger"""

LOAN_LOSS_BY_BAND_SQL = "WITH" + LEDGER_CTE + "," + SCORED_CTE + """,
moments AS (
  SELECT sk_id_curr, min(due_at + to_hours(2160)) AS defaulted_at FROM ledger
  WHERE (settled_at IS NULL OR settled_at > due_at + to_hours(2160)) AND due_at + to_hours(2160) <= TIMESTAMPTZ '""" + OBSERVED_UNTIL + """'
  GROUP BY sk_id_curr),
bands AS (
  SELECT sk_id_curr, risk_band FROM scored
  QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY loaded_at DESC, risk_score DESC NULLS FIRST) = 1),
per_loan AS (
  SELECT b.risk_band, m.defaulted_at, a.installments * a.installment_cents
           - coalesce(sum(p.amount_cents) FILTER (WHERE p.paid_at <= m.defaulted_at), 0) AS exposure,
         coalesce(sum(p.amount_cents) FILTER (WHERE p.paid_at > m.defaulted_at), 0) AS recovered
  FROM loan_accounts a LEFT JOIN moments m USING (sk_id_curr) LEFT JOIN bands b USING (sk_id_curr) LEFT JOIN payments p USING (sk_id_curr)
  GROUP BY a.sk_id_curr, b.risk_band, m.defaulted_at, a.installments, a.installment_cents),
per_band AS (
  SELECT risk_band, count(*) AS loans, count(defaulted_at) AS defaulted_loans,
         CAST(coalesce(sum(exposure) FILTER (WHERE defaulted_at IS NOT NULL), 0) AS BIGINT) AS exposure_cents,
         CAST(coalesce(sum(recovered) FILTER (WHERE defaulted_at IS NOT NULL), 0) AS BIGINT) AS recovered_cents
  FROM per_loan GROUP BY risk_band)
SELECT *, exposure_cents - recovered_cents AS loss_cents,
       CASE WHEN exposure_cents <> 0 THEN 100e0 * (exposure_cents - recovered_cents) / exposure_cents END AS loss_pct
FROM per_band"""
