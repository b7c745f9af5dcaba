"""Survival of applications until their first default."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.columns import MICROS_PER_DAY, lag_micros


def followed_days(applications: DataFrame, outcomes: DataFrame, keep: list[str]) -> DataFrame:
    """Per application with outcomes: ``keep``, the whole days from
    ``application_ts`` to its first default, or else to its last outcome, and
    whether it ``defaulted``.

    ``applications`` has one row per sk_id_curr. Outcomes without a target or
    from before the application are ignored. An id may have any number of them:
    adaptive execution splits its join, and each task passes on one row per id.
    """
    known = outcomes.where("target is not null").select("sk_id_curr", "observed_at", "target").join(
        applications.select("sk_id_curr", "application_ts", *keep), "sk_id_curr").where("observed_at >= application_ts")
    ends = known.groupBy("sk_id_curr", "application_ts", *keep).agg(
        F.min(F.when(F.col("target") == 1, F.col("observed_at"))).alias("defaulted_at"), F.max("observed_at").alias("last_seen"))
    day = F.floor(lag_micros(F.coalesce("defaulted_at", "last_seen"), "application_ts") / F.lit(MICROS_PER_DAY))
    return ends.select(*keep, day.cast("int").alias("day"), F.col("defaulted_at").isNotNull().alias("defaulted"))


def survival_curve(followed: DataFrame, by: str) -> DataFrame:
    """The Kaplan-Meier estimate per ``by``, one row per day with a default.

    An application counts as at risk up to its last day, so one that is no
    longer observed is not taken as repaid. The windows run over one row per
    group and day, never over applications.
    """
    days = followed.groupBy(by, "day").agg(F.count(F.lit(1)).alias("leaving"), F.count_if("defaulted").alias("defaults"))
    from_day = Window.partitionBy(by).orderBy(F.desc("day"))
    to_day = Window.partitionBy(by).orderBy("day")
    free = 1 - F.col("defaults") / F.col("at_risk")
    # If all that are at risk default, no later day follows and the product is 0.
    product = F.when(free > 0, F.exp(F.sum(F.when(free > 0, F.ln(free))).over(to_day))).otherwise(0.0)
    return (days.withColumn("at_risk", F.sum("leaving").over(from_day)).where("defaults > 0")
            .select(by, "day", "at_risk", "defaults", (100 * product).alias("survival_pct")))
