"""Intake jobs: raw CSV drops to typed Bronze, quarantine, the full raw to
Gold refresh and scoring of new batches with frozen parameters.

The CSV lines are parsed once per input folder and session: the classified
lines (typed columns plus the failed rule, if any) are written as one
Parquet table partitioned by ``status`` and read back, so the Bronze and
quarantine outputs are two partition-pruned scans of one parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.columns import band_from_cutoffs
from scorewright.functions.scorecard import scorecard_by_name
from scorewright.operators import scoring, silver as silver_ops
from scorewright.plans.layers import ACTIVE_SCORECARD, fresh_layers, layers
from scorewright.schemas import FACT_COLUMNS, LANDING_FIELDS
from scorewright.session import new_work_dir
from scorewright.sources import csv_drops
from scorewright.sources.tables import read_table, table_path, table_signature

_PARSED: dict = {}


def parsed_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classified CSV lines of a folder, parsed once per session and
    stored partitioned by status ('valid' or 'quarantined')."""
    path = table_path(data_dir, "csv_drops")
    key = (spark.sparkContext.applicationId, table_signature(spark, path))
    got = _PARSED.get(key)
    if got is None:
        out = f"{new_work_dir(spark, 'intake')}/classified"
        classified = csv_drops.classify(read_table(spark, data_dir, "csv_drops"))
        (classified.withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
         .write.mode("overwrite").partitionBy("status").parquet(out))
        got = spark.read.parquet(out)
        _PARSED[key] = got
    return got


def csv_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed Bronze rows of the valid CSV lines, bound by header name."""
    stored = parsed_drops(spark, data_dir)
    return stored.where(F.col("status") == "valid").select(*csv_drops.CSV_COLUMNS)


def csv_drop_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV data lines the ingest rejects, with the first failed rule."""
    stored = parsed_drops(spark, data_dir)
    return stored.where(F.col("status") == "quarantined").select("file_name", "line_no", "reason", "line")


def as_application_rows(ingested: DataFrame) -> DataFrame:
    """Ingested CSV rows in the shape of application rows: the landing
    columns the CSV files do not carry are NULL, and source_file is the
    intake file. file_name and line_no stay as extra columns."""
    out = ingested
    for name, dtype in LANDING_FIELDS:
        if name == "source_file":
            out = out.withColumn(name, F.col("file_name"))
        else:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out


def raw_to_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid CSV rows through Bronze, Silver, scoring and the star schema.

    Medians and cut-offs are fitted on these rows alone; each layer is
    stored once in a run folder of its own. The fact's keys follow the same
    rules as the star built from the application table, so a rerun on the
    same input gives equal tables.
    """
    bronze_path = f"{new_work_dir(spark, 'raw-to-gold')}/bronze"
    csv_drop_ingest(spark, data_dir).write.mode("overwrite").parquet(bronze_path)
    bronze = as_application_rows(spark.read.parquet(bronze_path))
    run = fresh_layers(spark, data_dir, source=bronze)
    return run.star().fact.select(*FACT_COLUMNS)


def fitted_parameters(spark: SparkSession, data_dir: str) -> dict:
    """The stored parameter row of the application table, as a dict (one
    small row reaches the driver)."""
    row = layers(spark, data_dir).parameters().first()
    return row.asDict()


def frozen_parameter_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid CSV rows with the medians and cut-offs fitted on the
    application table; nothing is fitted on the batch, so each row's result
    depends on that row alone (a map-only job, no shuffle)."""
    params = fitted_parameters(spark, data_dir)
    card = scorecard_by_name(read_table(spark, data_dir, "scorecards"), ACTIVE_SCORECARD)
    batch = as_application_rows(csv_drop_ingest(spark, data_dir))
    medians = {"ext_source_2": params["median_ext2"], "ext_source_3": params["median_ext3"]}
    silver, _ = silver_ops.to_silver(batch, medians=medians, keep=["file_name", "line_no"])
    scored = scoring.score(silver, card)
    return scored.select("file_name", "line_no", "sk_id_curr", "risk_score",
                         band_from_cutoffs("risk_score", F.lit(params["p_low"]).cast(T.DoubleType()),
                                           F.lit(params["p_high"]).cast(T.DoubleType())).alias("risk_band"))
