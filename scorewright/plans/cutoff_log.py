"""Band cut-offs kept current as applications land.

Every landing day adds one row to a log: its row counts, the cut-offs by the end
of that day, and a quantile sketch of all scores so far. A run reads only rows
that landed after the last day in the log and merges their sketches with that
day's, so its cost depends on what is new and not on what was loaded before.
Medians are the published ones, so no score depends on other rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.functions.columns import utc_date
from scorewright.functions.scorecard import Scorecard, scorecard_by_name
from scorewright.operators import scoring, silver as silver_ops
from scorewright.plans.layers import ACTIVE_SCORECARD
from scorewright.schemas import PUBLISHED_MEDIANS
from scorewright.session import new_work_dir
from scorewright.sources.tables import file_statuses, read_table

LOG_SCHEMA = "landing_day date, new_rows long, total_rows long, p33 double, p67 double, scores binary"
SKETCH_SIZE = 2000  # rank error of about 0.25%, in some 50 KB a day


class CutoffLog:
    """The log below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/days"

    def days(self) -> DataFrame:
        found = file_statuses(self.spark, f"{self.path}/part-*")
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path) if found else self.spark.createDataFrame([], LOG_SCHEMA)

    def new_rows(self, applications: DataFrame) -> DataFrame:
        """The rows that landed after the last day in the log; the scan skips
        files and row groups of earlier days."""
        last = self.days().agg(F.max("landing_day")).first()[0]
        if last is None:
            return applications
        next_day = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        return applications.where(F.col("loaded_at") >= F.lit(next_day))

    def load(self, applications: DataFrame, card: Scorecard) -> DataFrame:
        """Add the days that landed since the last run and return the log. A day
        is complete when it is loaded, and its row never changes afterwards."""
        silver, _ = silver_ops.to_silver(self.new_rows(applications), PUBLISHED_MEDIANS)
        scores = scoring.score(silver, card).select(utc_date("loaded_at").alias("landing_day"), "risk_score")
        days = scores.groupBy("landing_day").agg(
            F.count(F.lit(1)).alias("new_rows"), F.kll_sketch_agg_double("risk_score", F.lit(SKETCH_SIZE)).alias("scores"))
        before = self.days().orderBy(F.desc("landing_day")).limit(1).select(
            "landing_day", F.col("total_rows").alias("new_rows"), "scores", F.lit(False).alias("is_new"))
        # One row a day, so a single task can run through them.
        so_far = Window.orderBy("landing_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = days.withColumn("is_new", F.lit(True)).unionByName(before).select(
            "landing_day", "new_rows", "is_new", F.sum("new_rows").over(so_far).alias("total_rows"),
            F.kll_merge_agg_double("scores", F.lit(SKETCH_SIZE)).over(so_far).alias("scores")).where("is_new")
        filled = F.kll_sketch_get_n_double("scores") > 0
        cut = lambda p: F.when(filled, F.kll_sketch_get_quantile_double("scores", F.lit(p)))
        # A single file appears whole or not at all, so a stop leaves no half-loaded day.
        (running.select("landing_day", "new_rows", "total_rows", cut(0.33).alias("p33"), cut(0.67).alias("p67"), "scores")
         .coalesce(1).write.mode("append").parquet(self.path))
        return self.days()


def incremental_score_cutoffs(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rows and approximate band cut-offs of the active score by the end of every
    landing day. Days loaded before under the same ``state_dir`` are not read again."""
    card = scorecard_by_name(read_table(spark, data_dir, "scorecards"), ACTIVE_SCORECARD)
    log = CutoffLog(spark, state_dir or new_work_dir(spark, "cutoffs"))
    return log.load(read_table(spark, data_dir, "loan_applications"), card).drop("scores").orderBy("landing_day")
