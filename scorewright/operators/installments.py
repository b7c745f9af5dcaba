"""Matching payments to a repayment schedule, oldest instalment first.

All instalments of a loan are equal, so a running total of its payments tells
directly which instalments a payment settles: those between the total before it
and the total after it, in units of one instalment. Every instalment is settled
by one payment at most, and no payment is compared with any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.columns import MICROS_PER_DAY, utc_date
from scorewright.operators.running import with_earlier

DAYS_BETWEEN_INSTALLMENTS = 30
LEDGER_COLUMNS = ["sk_id_curr", "installment_no", "due_at", "settled_at", "paid_cents", "days_late"]


def counted_payments(payments: DataFrame) -> DataFrame:
    """Payments without redelivered rows and without null amounts."""
    return payments.select("payment_id", "sk_id_curr", "paid_at", "amount_cents").where("amount_cents is not null").distinct()


def due_at(number: Column) -> Column:
    return F.timestamp_micros(F.unix_micros("disbursed_at") + number * F.lit(DAYS_BETWEEN_INSTALLMENTS * MICROS_PER_DAY))


def settled_by(total: str) -> Column:
    """How many instalments a total of payments settles. Instalments of zero
    are settled by the first payment."""
    whole = F.least(F.expr(f"{total} div nullif(installment_cents, 0)"), F.col("installments").cast("long"))
    return F.when(F.col("installment_cents") > 0, whole).when(F.col(total) > 0, F.col("installments").cast("long")).otherwise(F.lit(0))


def numbers(first: Column, last: Column) -> Column:
    """One row for each number from first to last; none if there is none between."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def installment_ledger(accounts: DataFrame, payments: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per loan and instalment: when it fell due, when it was settled
    and how late, and what was paid towards it.

    ``payments`` come from ``counted_payments``. Payments at the same time count
    together. A loan with very many payments is spread over tasks.
    """
    loans = accounts.select("sk_id_curr", "disbursed_at", "installments", "installment_cents")
    moments = payments.groupBy("sk_id_curr", "paid_at").agg(F.sum("amount_cents").alias("paid"))
    totals = with_earlier(moments, "sk_id_curr", "paid_at", ["paid"], partitions=partitions).withColumn(
        "total", F.col("earlier_paid") + F.col("paid"))
    settled = totals.join(loans, "sk_id_curr").select(
        "sk_id_curr", "disbursed_at", numbers(settled_by("earlier_paid") + 1, settled_by("total")).alias("number"),
        F.col("paid_at").alias("settled_at"), F.col("installment_cents").alias("paid_cents"))

    paid = payments.groupBy("sk_id_curr").agg(F.sum("amount_cents").alias("paid"))
    rest = loans.join(paid, "sk_id_curr", "left").withColumn("paid", F.coalesce("paid", F.lit(0)))
    part = F.greatest(F.col("paid") - (F.col("number") - 1) * F.col("installment_cents"), F.lit(0))
    still_open = rest.select("*", numbers(settled_by("paid") + 1, F.col("installments").cast("long")).alias("number")).select(
        "sk_id_curr", "disbursed_at", "number", F.lit(None).cast("timestamp").alias("settled_at"), part.alias("paid_cents"))

    rows = settled.union(still_open).withColumn("due_at", due_at(F.col("number")))
    return rows.withColumns({"installment_no": F.col("number").cast("int"),
                             "days_late": F.date_diff(utc_date("settled_at"), utc_date("due_at"))}).select(*LEDGER_COLUMNS)


def default_moments(ledger: DataFrame, until: Column, grace_days: int = 90) -> DataFrame:
    """(sk_id_curr, defaulted_at) of loans with an instalment unsettled
    ``grace_days`` after it fell due: the first such moment, up to ``until``."""
    moment = F.timestamp_micros(F.unix_micros("due_at") + F.lit(grace_days * MICROS_PER_DAY))
    late = ledger.select("sk_id_curr", "settled_at", moment.alias("moment")).where(
        (F.col("moment") <= until) & (F.col("settled_at").isNull() | (F.col("settled_at") > F.col("moment"))))
    return late.groupBy("sk_id_curr").agg(F.min("moment").alias("defaulted_at"))
