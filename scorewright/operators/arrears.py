"""Loans behind on their payments: month-end snapshots, moves between stages of
arrears, and the moments at which a loan falls behind or catches up.

Instalments of a loan are equal and fall due at equal distances. So whether a
loan is behind at some moment follows from two numbers: what has been paid until
then and how many instalments should have been settled by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.columns import MICROS_PER_DAY, rate_pct, utc_date, utc_month
from scorewright.operators.installments import DAYS_BETWEEN_INSTALLMENTS, due_at, numbers, settled_by
from scorewright.operators.running import with_earlier

SNAPSHOT_COLUMNS = ["sk_id_curr", "as_of", "balance_cents", "overdue_cents", "days_past_due"]
PAID_OFF, DEFAULTED = "paid_off", "over_90"
STAGES = ["current", "1-30", "31-60", "61-90", DEFAULTED, PAID_OFF]


def _due_before(micros: Column, grace_periods: int = 0) -> Column:
    """How many instalments fell due before a moment (in microseconds), less
    the grace given in periods between instalments."""
    periods = F.floor((micros - F.unix_micros("disbursed_at") - 1) / F.lit(DAYS_BETWEEN_INSTALLMENTS * MICROS_PER_DAY))
    return F.greatest(F.least(periods - grace_periods, F.col("installments").cast("long")), F.lit(0).cast("long"))


# ---- month ends --------------------------------------------------------------
def arrears_snapshots(accounts: DataFrame, payments: DataFrame, until: dt.date) -> DataFrame:
    """Balance and days past due of every loan on the first day of each month
    after its start, up to ``until`` or the first month without a balance.

    ``payments`` come from ``counted_payments``. They are added up per month before
    anything else, so a loan with very many of them has no more rows than months.
    """
    def next_month(moment: str) -> Column:
        return F.add_months(utc_month(moment), 1)

    loans = accounts.select("sk_id_curr", "disbursed_at", "installments", "installment_cents",
                            next_month("disbursed_at").alias("first_month"))
    monthly = payments.groupBy("sk_id_curr", next_month("paid_at").alias("month")).agg(F.sum("amount_cents").alias("paid"))
    monthly = monthly.join(loans.select("sk_id_curr", "first_month"), "sk_id_curr").groupBy(
        "sk_id_curr", F.greatest("month", "first_month").alias("as_of")).agg(F.sum("paid").alias("new"))
    months = F.sequence("first_month", F.lit(until), F.expr("interval 1 month"))
    grid = loans.where(F.col("first_month") <= F.lit(until)).withColumn("as_of", F.explode(months))

    by_month = Window.partitionBy("sk_id_curr").orderBy("as_of")
    rows = grid.join(monthly, ["sk_id_curr", "as_of"], "left").withColumn(
        "paid", F.sum(F.coalesce("new", F.lit(0))).over(by_month.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("balance_cents", F.greatest(F.col("installments") * F.col("installment_cents") - F.col("paid"), F.lit(0)))
    rows = rows.withColumn("balance_before", F.lag("balance_cents").over(by_month)).where("balance_before is null or balance_before > 0")

    due, settled = _due_before(F.unix_date("as_of").cast("long") * MICROS_PER_DAY), settled_by("paid")
    return rows.withColumns({
        "overdue_cents": F.greatest(F.col("installment_cents") * due - F.col("paid"), F.lit(0)),
        "days_past_due": F.when(settled < due, F.date_diff("as_of", utc_date(due_at(settled + 1)))).otherwise(0),
    }).select(*SNAPSHOT_COLUMNS)


def arrears_stage() -> Column:
    days = F.col("days_past_due")
    return (F.when(F.col("balance_cents") == 0, PAID_OFF).when(days == 0, "current").when(days <= 30, "1-30")
            .when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise(DEFAULTED))


def roll_rates(snapshots: DataFrame) -> DataFrame:
    """How many loans moved from each stage to each other between two month
    ends, with their earlier balance and their share of the stage they left."""
    by_month = Window.partitionBy("sk_id_curr").orderBy("as_of")
    moves = snapshots.withColumn("to_stage", arrears_stage()).select(
        "as_of", "to_stage", F.lag("to_stage").over(by_month).alias("from_stage"), F.lag("balance_cents").over(by_month).alias("balance"))
    counts = moves.where("from_stage is not null").groupBy("as_of", "from_stage", "to_stage").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("balance").alias("balance_cents"))
    left = F.sum("loans").over(Window.partitionBy("as_of", "from_stage"))
    return counts.withColumn("share_pct", rate_pct(F.col("loans"), left))


def default_probabilities(moves: dict[tuple[str, str], int], months: int = 12) -> dict[str, float]:
    """Chance per stage of having defaulted after some months, if loans keep
    moving as in ``moves`` (loans by stage left and stage reached). Nothing
    leaves default or a loan that is paid off, nor a stage without moves."""
    chance = {stage: float(stage == DEFAULTED) for stage in STAGES}
    left = {stage: sum(n for (a, _), n in moves.items() if a == stage) for stage in STAGES}
    moving = [stage for stage in STAGES if left[stage] and stage not in (DEFAULTED, PAID_OFF)]
    for _ in range(months):
        chance |= {stage: sum(n * chance[b] for (a, b), n in moves.items() if a == stage) / left[stage] for stage in moving}
    return chance


# ---- alerts ------------------------------------------------------------------
def arrears_changes(loans: DataFrame, payments: DataFrame, until: Column) -> DataFrame:
    """When loans fell 30 days behind or caught up, before ``until``.

    ``loans`` has a row per loan with its terms, what it had ``paid`` before
    these ``payments`` (sk_id_curr, paid_at, amount_cents), and ``known_until``,
    the moment up to which its changes are known already (NULL: none are).
    Returns (sk_id_curr, at, installment_no, missing_cents): the instalment that
    put the loan behind and what it lacked, or NULLs where the loan caught up.

    Every payment and every passed deadline is judged by the running total alone,
    so a loan with very many payments is spread over tasks.
    """
    passed = _due_before(F.unix_micros("known_until"), 1)
    ahead = loans.select("sk_id_curr", "disbursed_at", numbers(
        F.when(F.col("known_until").isNull(), 0).otherwise(passed) + 1, _due_before(F.unix_micros(until), 1)).alias("number"))
    deadlines = ahead.select("sk_id_curr", due_at(F.col("number") + 1).alias("at"), F.lit(0).cast("long").alias("new"))
    moments = payments.select("sk_id_curr", F.col("paid_at").alias("at"), F.col("amount_cents").alias("new")).union(deadlines)
    totals = with_earlier(moments.groupBy("sk_id_curr", "at").agg(F.sum("new").alias("new")), "sk_id_curr", "at", ["new"])

    rows = totals.join(loans, "sk_id_curr").withColumn("before", F.col("paid") + F.col("earlier_new"))
    rows = rows.withColumn("total", F.col("before") + F.col("new"))
    at, number = F.unix_micros("at"), F.col("installment_no")
    rows = rows.withColumns({"installment_no": _due_before(at + 1, 1).cast("int"),
                             "was_behind": settled_by("before") < _due_before(at, 1)})
    rows = rows.withColumn("behind", settled_by("total") < number).where("behind != was_behind")
    missing = F.least(number * F.col("installment_cents") - F.col("total"), F.col("installment_cents"))
    return rows.select("sk_id_curr", "at", F.when(F.col("behind"), number).alias("installment_no"),
                       F.when(F.col("behind"), missing).alias("missing_cents"))


def alerts(changes: DataFrame) -> DataFrame:
    """One row per unbroken time in arrears. A loan has at most two changes per
    instalment, so its window stays small."""
    by_time = Window.partitionBy("sk_id_curr").orderBy("at")
    return changes.select(
        "sk_id_curr", F.count("installment_no").over(by_time).cast("int").alias("alert_no"), "installment_no", "missing_cents",
        F.col("at").alias("raised_at"), F.lead("at").over(by_time).alias("cleared_at")).where("installment_no is not null")
