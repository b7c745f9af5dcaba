"""Jobs that follow a person over several applications.

``applicant_links`` names the person behind an application. Redelivered links
count once; applications without a link have no known earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.functions.columns import MICROS_PER_DAY, band_rank, nan_to_null, rate_pct, utc_month
from scorewright.operators.merge import latest_per_key
from scorewright.operators.running import with_earlier
from scorewright.plans.layers import layers
from scorewright.plans.views_sql import SCORED_CTE
from scorewright.session import new_work_dir
from scorewright.sources.tables import read_table, write_and_read


def applicant_of_application(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicant_links").groupBy("sk_id_curr").agg(F.max("applicant_id").alias("applicant_id"))


def band_transition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application month, the share of repeat applicants whose risk band
    differs from that of the latest earlier month in which they applied.

    A person's band in a month is that of their last application in it. Rows
    are reduced to one per application and month, then per person and month,
    so the window over a person holds one row per calendar month.
    """
    last = F.max(F.struct("application_ts", "sk_id_curr", "loaded_at", F.col("risk_score").isNull().alias("unscored"),
                          "risk_score", band_rank("risk_band").alias("band"))).alias("last")
    per_application = (layers(spark, data_dir).scored()
                       .groupBy("sk_id_curr", utc_month("application_ts").alias("month")).agg(last))
    per_person = (per_application.join(applicant_of_application(spark, data_dir), "sk_id_curr")
                  .groupBy("applicant_id", "month").agg(F.max("last").alias("last")))
    before = F.lag("last.band").over(Window.partitionBy("applicant_id").orderBy("month"))
    moves = per_person.select("month", (F.col("last.band") - before).alias("move")).where("move is not null")
    counts = moves.groupBy("month").agg(
        F.count("move").alias("repeat_applicants"), F.count(F.when(F.col("move") > 0, 1)).alias("moved_up"),
        F.count(F.when(F.col("move") < 0, 1)).alias("moved_down"))
    return counts.withColumn("moved_pct", rate_pct(F.col("moved_up") + F.col("moved_down"), F.col("repeat_applicants"))).orderBy("month")


BAND_TRANSITION_BY_MONTH_SQL = ("WITH " + SCORED_CTE + """,
links AS (SELECT DISTINCT sk_id_curr, applicant_id FROM applicant_links),
monthly AS (
  SELECT applicant_id, CAST(date_trunc('month', CAST(timezone('UTC', application_ts) AS DATE)) AS DATE) AS month,
         CASE risk_band WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS band
  FROM scored JOIN links USING (sk_id_curr)
  QUALIFY row_number() OVER (PARTITION BY applicant_id, month
                             ORDER BY application_ts DESC, sk_id_curr DESC, loaded_at DESC, risk_score DESC NULLS FIRST) = 1
),
moves AS (SELECT month, band - lag(band) OVER (PARTITION BY applicant_id ORDER BY month) AS move FROM monthly)
SELECT month, count(*) AS repeat_applicants, count(*) FILTER (WHERE move > 0) AS moved_up,
       count(*) FILTER (WHERE move < 0) AS moved_down, 100e0 * count(*) FILTER (WHERE move <> 0) / count(*) AS moved_pct
FROM moves WHERE move IS NOT NULL GROUP BY month ORDER BY month""")


def earlier_applications(applications: DataFrame, links: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For one row per application, what was known about the person's earlier
    applications at the moment of applying.

    An earlier default is known once its application was made and its first
    default report received. It therefore enters as an event at the later of
    the two times, and running totals over applications and events answer
    everything without joining a person's applications to each other.
    """
    defaults = outcomes.where("target = 1").groupBy("sk_id_curr").agg(F.min("received_at").alias("reported_at"))
    made = F.unix_micros("application_ts")
    known = F.greatest(made, F.unix_micros("reported_at"))

    def event(at, is_application, credit):
        count = F.lit(int(is_application)).cast("long")
        return F.struct(at.alias("at"), count.alias("applications"), F.lit(1 - is_application).cast("long").alias("defaults"),
                        credit.alias("credit"), F.when(F.lit(bool(is_application)), at).alias("made"))

    application = event(made, 1, F.coalesce("amt_credit", F.lit(0.0)))
    events = (applications.join(links, "sk_id_curr", "left").join(defaults, "sk_id_curr", "left")
              .select("sk_id_curr", "applicant_id", F.inline(F.when(F.col("reported_at").isNull(), F.array(application))
                                                             .otherwise(F.array(application, event(known, 0, F.lit(0.0)))))))
    found = with_earlier(events, "applicant_id", "at", ["applications", "defaults", "credit"], ["made"], ties=True)
    linked = F.col("applicant_id").isNotNull()
    return found.where("applications = 1").select(
        "sk_id_curr", "applicant_id",
        F.when(linked, F.col("earlier_applications")).otherwise(0).alias("prior_applications"),
        F.when(linked & (F.col("earlier_applications") > 0), F.col("earlier_credit")).otherwise(0.0).alias("prior_credit"),
        F.when(linked, (F.col("at") - F.col("earlier_made")) / F.lit(float(MICROS_PER_DAY))).alias("days_since_prior"),
        F.when(linked, F.col("earlier_defaults")).otherwise(0).alias("known_prior_defaults"))


def applicant_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return, per application, the number, credit and recency of
    the person's earlier applications and their defaults known by then. Later
    applications and reports never change a row, so the features are free of
    hindsight."""
    applications = latest_per_key(
        read_table(spark, data_dir, "loan_applications").withColumn("amt_credit", nan_to_null("amt_credit")), "sk_id_curr",
        ["loaded_at", "source_file", "amt_credit"], ["sk_id_curr", "loaded_at", "source_file", "amt_credit", "application_ts"])
    features = earlier_applications(applications, applicant_of_application(spark, data_dir),
                                    read_table(spark, data_dir, "outcome_updates"))
    return write_and_read(features, f"{new_work_dir(spark, 'applicant-history')}/features")


APPLICANT_HISTORY_FEATURES_SQL = """
WITH cleaned AS (
  SELECT sk_id_curr, application_ts, loaded_at, source_file, CASE WHEN NOT isnan(amt_credit) THEN amt_credit END AS credit
  FROM loan_applications
),
apps AS (
  SELECT c.sk_id_curr, l.applicant_id, c.application_ts, c.credit
  FROM cleaned c LEFT JOIN (SELECT DISTINCT sk_id_curr, applicant_id FROM applicant_links) l USING (sk_id_curr)
  QUALIFY row_number() OVER (PARTITION BY c.sk_id_curr ORDER BY c.loaded_at DESC, c.source_file DESC,
                             c.credit DESC NULLS LAST, c.application_ts DESC) = 1
),
reports AS (SELECT sk_id_curr, min(received_at) AS reported_at FROM outcome_updates WHERE target = 1 GROUP BY sk_id_curr)
SELECT a.sk_id_curr, a.applicant_id, count(p.sk_id_curr) AS prior_applications,
       CAST(coalesce(sum(p.credit), 0) AS DOUBLE) AS prior_credit,
       (epoch_us(a.application_ts) - epoch_us(max(p.application_ts))) / 86400e6 AS days_since_prior,
       count(*) FILTER (WHERE r.reported_at < a.application_ts) AS known_prior_defaults
FROM apps a
LEFT JOIN apps p ON p.applicant_id = a.applicant_id AND p.application_ts < a.application_ts
LEFT JOIN reports r ON r.sk_id_curr = p.sk_id_curr
GROUP BY a.sk_id_curr, a.applicant_id, a.application_ts"""
