"""Loading landed application files into the scored store behind a quality gate.

A file is published if its rows pass the checks, or else held. Its rows are
written below ``status=published`` or ``status=held``, one folder per file, and then
its result is logged. A run takes the files that the log lacks. If it stops before
logging, the next run writes the same folders again, so rows are neither lost nor
repeated. Medians and cut-offs are the published ones, so no file's result depends
on another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.scorecard import scorecard_by_name
from scorewright.operators import scoring, silver as silver_ops
from scorewright.plans.layers import ACTIVE_SCORECARD
from scorewright.plans.views_sql import CLEAN_CTE, SCORE_EXPR
from scorewright.schemas import BANDS, DECLARED_LENGTHS, PUBLISHED_MEDIANS, PUBLISHED_V2_CUTOFFS, RESIDUAL_OUTLIER_LIMIT
from scorewright.session import new_work_dir
from scorewright.sources.tables import file_statuses, read_table

STATUS_SCHEMA = ("source_file string, source_rows long, residual_outliers long, over_long_rows long, status string, "
                 "low_rows long, medium_rows long, high_rows long")


class GatedStore:
    """The scored store and its log below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.rows_dir, self.log_dir = spark, f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/log"

    def log(self) -> DataFrame:
        """The result of every loaded file."""
        found = file_statuses(self.spark, f"{self.log_dir}/part-*")
        return self.spark.read.schema(STATUS_SCHEMA).parquet(self.log_dir) if found else self.spark.createDataFrame([], STATUS_SCHEMA)

    def rows(self, status: str) -> DataFrame:
        """The scored rows of all published, or all held, files."""
        table = self.spark.read.option("inferSchema", "false").parquet(self.rows_dir)
        return table.where(F.col("status") == status).drop("status")

    def load(self, applications: DataFrame, card, max_files: int | None = None) -> DataFrame:
        """Load the files that are new, in order of name and at most ``max_files``
        of them, and return the log. A file is complete when it first appears."""
        files = applications.select("source_file").distinct().join(F.broadcast(self.log().select("source_file")), "source_file", "left_anti")
        if max_files is not None:
            files = files.orderBy("source_file").limit(max_files)
        if files.isEmpty():
            return self.log()
        scored, results = self.judged(applications, files, card)
        routed = scored.join(F.broadcast(results.select("source_file", "status")), "source_file").withColumn("file", F.col("source_file"))
        # Keeps a file mostly in one task; adaptive execution splits a file much larger than the rest.
        (routed.hint("rebalance", "file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("status", "file").parquet(self.rows_dir))
        results.select(*self.log().columns).coalesce(1).write.mode("append").parquet(self.log_dir)
        return self.log()

    @staticmethod
    def judged(applications: DataFrame, files: DataFrame, card) -> tuple[DataFrame, DataFrame]:
        """The scored rows of the given files, and the result of each file.

        The list of files is sent to the rows. Were the rows shuffled by file
        instead, their counts would need no further shuffle, and the single task
        that writes the log would read the whole table.
        """
        new = applications.join(F.broadcast(files), "source_file", "left_semi")
        silver, _ = silver_ops.to_silver(new, PUBLISHED_MEDIANS, keep=["source_file"])
        scored, _ = scoring.score_and_band(silver, card, scoring.Cutoffs(*PUBLISHED_V2_CUTOFFS))
        outlier = F.coalesce(F.col("days_employed") > RESIDUAL_OUTLIER_LIMIT, F.lit(False))
        over_long = F.greatest(*[F.coalesce(F.length(source) > limit, F.lit(False)) for _, source, limit in DECLARED_LENGTHS])
        count = lambda condition: F.count(F.when(condition, 1))
        results = scored.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("source_rows"), count(outlier).alias("residual_outliers"), count(over_long).alias("over_long_rows"),
            *[count(F.col("risk_band") == b).alias(f"{b.lower()}_rows") for b in BANDS])
        published = (F.col("residual_outliers") == 0) & (F.col("over_long_rows") == 0)
        results = results.withColumn("status", F.when(published, "published").otherwise("held")).withColumns(
            {f"{b.lower()}_rows": F.when(published, F.col(f"{b.lower()}_rows")).otherwise(0) for b in BANDS})
        return scored, results


def gated_file_load(spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load all new application files and report the status of every file."""
    card = scorecard_by_name(read_table(spark, data_dir, "scorecards"), ACTIVE_SCORECARD)
    store = GatedStore(spark, state_dir or new_work_dir(spark, "gated-load"))
    return store.load(read_table(spark, data_dir, "loan_applications"), card, max_files)


GATED_FILE_LOAD_SQL = "WITH" + CLEAN_CTE.replace("SELECT sk_id_curr", "SELECT source_file, sk_id_curr") + f""",
features AS (
  SELECT *, abs(days_employed) / 365e0 AS employment_years,
         CASE WHEN amt_income_total > 0 THEN amt_credit / amt_income_total END AS debt_to_income_ratio
  FROM (SELECT * REPLACE (coalesce(ext_source_2, {PUBLISHED_MEDIANS["ext_source_2"]!r}::DOUBLE) AS ext_source_2,
                          coalesce(ext_source_3, {PUBLISHED_MEDIANS["ext_source_3"]!r}::DOUBLE) AS ext_source_3) FROM clean)),
scores AS (
  SELECT s.*, {SCORE_EXPR} AS risk_score,
         {" OR ".join(f"coalesce(length({source}) > {limit}, false)" for _, source, limit in DECLARED_LENGTHS)} AS over_long
  FROM features s CROSS JOIN (SELECT * FROM scorecards WHERE scorecard = 'v2') k),
files AS (
  SELECT source_file, count(*) AS source_rows, count(*) FILTER (WHERE days_employed > 300000) AS residual_outliers,
         count(*) FILTER (WHERE over_long) AS over_long_rows,
         count(*) FILTER (WHERE risk_score <= {PUBLISHED_V2_CUTOFFS[0]!r}) AS low,
         count(*) FILTER (WHERE risk_score <= {PUBLISHED_V2_CUTOFFS[1]!r}) AS to_medium
  FROM scores GROUP BY source_file)
SELECT source_file, source_rows, residual_outliers, over_long_rows,
       CASE WHEN residual_outliers + over_long_rows > 0 THEN 'held' ELSE 'published' END AS status,
       CASE WHEN residual_outliers + over_long_rows > 0 THEN 0 ELSE low END AS low_rows,
       CASE WHEN residual_outliers + over_long_rows > 0 THEN 0 ELSE to_medium - low END AS medium_rows,
       CASE WHEN residual_outliers + over_long_rows > 0 THEN 0 ELSE source_rows - to_medium END AS high_rows
FROM files"""
