"""Gold star schema: client, loan type and risk band dimensions and the
application fact with resolved surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.scorecard import Scorecard
from scorewright.operators.keys import number_in_place, with_dense_key
from scorewright.operators.profiling import row_total
from scorewright.schemas import (BANDS, CLIENT_ATTRIBUTES, DIM_CLIENT_SCHEMA, DIM_LOAN_TYPE_SCHEMA, DIM_RISK_BAND_SCHEMA,
                                 FACT_COLUMNS)
from scorewright.session import new_work_dir
from scorewright.sources.tables import write_and_read

# Up to this many repeated ids are sent to every task, about 100 MB.
MAX_SENT_IDS = 2_000_000

MEASURES = {"amt_income": "amt_income_total", "amt_credit": "amt_credit", "amt_annuity": "amt_annuity",
            "debt_to_income_ratio": "debt_to_income_ratio", "credit_annuity_ratio": "credit_annuity_ratio",
            "risk_score": "risk_score", "is_default": "target"}


def key_scored_rows(scored: DataFrame) -> DataFrame:
    """Give each scored row its client_key: 1..N in ascending sk_id_curr. Only
    the columns that the star needs are kept."""
    needed = dict.fromkeys([src for _, src, _ in CLIENT_ATTRIBUTES] + list(MEASURES.values()) + ["name_contract_type", "risk_band"])
    return with_dense_key(scored.select(*needed), ["sk_id_curr"], "client_key")


def dim_client(keyed: DataFrame) -> DataFrame:
    """One dimension row per scored row, client attributes renamed."""
    return keyed.select("client_key", *[F.col(src).alias(gold) for gold, src, _ in CLIENT_ATTRIBUTES]).to(DIM_CLIENT_SCHEMA)


def dim_loan_type(rows: DataFrame, column: str = "name_contract_type") -> DataFrame:
    """Distinct contract types (NULL included), keyed by value, NULL first."""
    distinct = rows.select(F.col(column).alias("contract_type")).distinct()
    return with_dense_key(distinct, [F.col("contract_type").asc_nulls_first()], "loan_type_key").to(DIM_LOAN_TYPE_SCHEMA)


def band_descriptions(card: Scorecard) -> list[str]:
    lo, hi = round(card.band_p_low * 100), round(card.band_p_high * 100)
    return [
        f"Risk score at or below the {lo}th percentile: lowest expected default rate",
        f"Risk score above the {lo}th and at or below the {hi}th percentile: moderate expected default rate",
        f"Risk score above the {hi}th percentile: highest expected default rate",
    ]


def dim_risk_band(spark: SparkSession, card: Scorecard) -> DataFrame:
    """The fixed band lookup: 1 Low, 2 Medium, 3 High."""
    rows = [(i + 1, b, d) for i, (b, d) in enumerate(zip(BANDS, band_descriptions(card)))]
    return spark.createDataFrame(rows, DIM_RISK_BAND_SCHEMA)


def fact_loan_application(keyed: DataFrame, loan_type: DataFrame, risk_band: DataFrame) -> DataFrame:
    """One fact row per matching (scored row, client row with the same id,
    loan type with the same non-NULL contract type, band by label).

    ``keyed`` comes from ``key_scored_rows``, and the two dimensions cover its
    rows. Every row meets its own client row without a join. Only rows of
    repeated ids also meet the id's other client rows, whose keys are
    consecutive; an id with k rows so yields k * k fact rows, as an inner join
    on a non-unique key does. Nothing is sorted to number the fact.
    """
    rows = keyed.where(F.col("sk_id_curr").isNotNull() & F.col("name_contract_type").isNotNull()).select(
        "client_key", "sk_id_curr", F.col("name_contract_type").alias("contract_type"), "risk_band",
        *[F.col(src).alias(gold) for gold, src in MEASURES.items()]).withColumn("is_default", F.col("is_default").cast("int"))

    repeated = keyed.groupBy("sk_id_curr").agg(F.min("client_key").alias("_first"), F.max("client_key").alias("_last")).where("_last > _first")
    repeated = write_and_read(repeated, new_work_dir(keyed.sparkSession, "repeated") + "/ids")
    if row_total(repeated) <= MAX_SENT_IDS:  # else the rows are shuffled to them
        repeated = F.broadcast(repeated)
    others = (rows.join(repeated, "sk_id_curr").withColumn("_other", F.explode(F.sequence("_first", "_last")))
              .where("_other != client_key").withColumn("client_key", F.col("_other")).drop("_first", "_last", "_other"))
    fact = (rows.unionByName(others).join(loan_type, "contract_type")
            .join(F.broadcast(risk_band.select("risk_band_key", "risk_band")), "risk_band"))
    return number_in_place(fact.select(*[c for c in FACT_COLUMNS if c != "fact_key"]), "fact_key").select(*FACT_COLUMNS)


@dataclass
class Star:
    dim_client: DataFrame
    dim_loan_type: DataFrame
    dim_risk_band: DataFrame
    fact: DataFrame


def fact_clustered_write(fact: DataFrame, path: str) -> DataFrame:
    """Store the fact partitioned by risk_band_key and loan_type_key, with
    rows range-ordered by client_key inside each partition, so that filters on
    the band and loan type skip directories and client_key filters skip row
    groups by their min/max statistics. Returns the stored rows."""
    n_parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (fact.repartitionByRange(n_parts, "risk_band_key", "loan_type_key", "client_key")
     .sortWithinPartitions("risk_band_key", "loan_type_key", "client_key")
     .write.mode("overwrite").partitionBy("risk_band_key", "loan_type_key").parquet(path))
    # The declared schema keeps the partition keys' type (directory names
    # alone would be read back as the narrowest integer type).
    return fact.sparkSession.read.schema(fact.schema).parquet(path).select(*FACT_COLUMNS)
