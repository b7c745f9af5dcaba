"""Gold jobs: the star schema, its quality checks and the dashboard queries.

The tables of the star are built when first asked for, once per input folder and
session. The band dimension has three rows and is broadcast, and Spark broadcasts
the loan types by the size of their stored file; the client dimension is as long as the fact, so joins to it
shuffle on client_key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.columns import rate_pct
from scorewright.operators import profiling, quality
from scorewright.operators.profiling import row_total
from scorewright.operators.star import fact_clustered_write
from scorewright.plans.layers import fact_star_view, layers
from scorewright.plans.views_sql import SCORED_CTE
from scorewright.session import new_work_dir
from scorewright.sources.tables import read_table


def _star(spark, data_dir):
    return layers(spark, data_dir).star()


# Star schema in SQL: keys by row_number over the natural order. Keys among
# equal sk_id_curr are open, so tests compare the fact without its keys.
STAR_CTE = SCORED_CTE + """,
dim_client AS (
  SELECT row_number() OVER (ORDER BY sk_id_curr NULLS FIRST) AS client_key, sk_id_curr,
         code_gender AS gender, age_years, name_family_status AS family_status,
         name_education_type AS education_type, occupation_type, cnt_children AS num_children,
         employment_years, is_employment_anomaly
  FROM scored
),
dim_loan_type AS (
  SELECT row_number() OVER (ORDER BY contract_type NULLS FIRST) AS loan_type_key, contract_type
  FROM (SELECT DISTINCT name_contract_type AS contract_type FROM scored)
),
dim_risk_band AS (
  SELECT * FROM (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High')) t(risk_band_key, risk_band)
),
fact AS (
  SELECT s.sk_id_curr, c.client_key, l.loan_type_key, b.risk_band_key,
         s.amt_income_total AS amt_income, s.amt_credit, s.amt_annuity, s.debt_to_income_ratio,
         s.credit_annuity_ratio, s.risk_score, s.target AS is_default
  FROM scored s
  JOIN dim_client c ON s.sk_id_curr = c.sk_id_curr
  JOIN dim_loan_type l ON s.name_contract_type = l.contract_type
  JOIN dim_risk_band b ON s.risk_band = b.risk_band
),
fact_view AS (
  SELECT f.*, b.risk_band, l.contract_type, c.gender, c.age_years, c.education_type, c.occupation_type
  FROM fact f JOIN dim_risk_band b USING (risk_band_key) JOIN dim_loan_type l USING (loan_type_key)
  JOIN dim_client c USING (client_key)
)"""


def gold_star_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star (three dimensions and the fact) and return the fact.

    The load also stores the over-long-string report and the row
    reconciliation next to the tables.
    """
    lay = layers(spark, data_dir)
    star = lay.star()
    if lay.stored("string_length_report") is None:
        lay.store("string_length_report", quality.string_length_violations(lay.scored()))
        lay.store("row_reconciliation", quality.row_reconciliation(lay.applications(), star.fact))
    return star.fact


GOLD_STAR_PUBLISH_SQL = ("WITH " + STAR_CTE + """
SELECT sk_id_curr, loan_type_key, risk_band_key, amt_income, amt_credit, amt_annuity, debt_to_income_ratio,
       credit_annuity_ratio, risk_score, is_default FROM fact""")


def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client dimension: one keyed row per scored application."""
    return layers(spark, data_dir).dim_client()


DIM_CLIENT_SQL = "WITH " + STAR_CTE + "\nSELECT * FROM dim_client"


def dim_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan type dimension from distinct contract types, NULL first."""
    return layers(spark, data_dir).dim_loan_type()


DIM_LOAN_TYPE_SQL = """
SELECT row_number() OVER (ORDER BY contract_type NULLS FIRST) AS loan_type_key, contract_type
FROM (SELECT DISTINCT name_contract_type AS contract_type FROM loan_applications)"""


def band_by_contract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star query: loans, mean score and defaults per band and loan type."""
    star = _star(spark, data_dir)
    f = (star.fact.join(F.broadcast(star.dim_risk_band.select("risk_band_key", "risk_band")), "risk_band_key")
         .join(star.dim_loan_type, "loan_type_key"))
    return (f.groupBy("risk_band", "contract_type")
            .agg(F.count(F.lit(1)).alias("total_loans"), F.avg("risk_score").alias("avg_risk_score"),
                 F.sum(F.col("is_default").cast("long")).alias("actual_defaults"))
            .withColumn("total_loans", F.col("total_loans").cast("long"))
            .orderBy("risk_band", "contract_type"))


BAND_BY_CONTRACT_SUMMARY_SQL = ("WITH " + STAR_CTE + """
SELECT risk_band, contract_type, count(*) AS total_loans, avg(risk_score) AS avg_risk_score,
       CAST(sum(is_default) AS BIGINT) AS actual_defaults
FROM fact_view GROUP BY risk_band, contract_type ORDER BY risk_band, contract_type""")


def fact_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows against fact rows."""
    lay = layers(spark, data_dir)
    return quality.row_reconciliation(lay.applications(), lay.star().fact)


FACT_ROW_RECONCILIATION_SQL = ("WITH " + STAR_CTE + """
SELECT (SELECT count(*) FROM loan_applications) AS source_rows, (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM fact) - (SELECT count(*) FROM loan_applications) AS difference""")


def _pk_tables(star):
    return {"dim_client": (star.dim_client, "client_key"),
            "dim_loan_type": (star.dim_loan_type, "loan_type_key"),
            "dim_risk_band": (star.dim_risk_band, "risk_band_key"),
            "fact_loan_application": (star.fact, "fact_key")}


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and duplicates among the four Gold primary keys."""
    return quality.primary_key_audit(_pk_tables(_star(spark, data_dir)))


def _fk_dims(star):
    return {"client_key": star.dim_client, "loan_type_key": star.dim_loan_type,
            "risk_band_key": star.dim_risk_band}


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose non-null foreign key has no dimension row."""
    star = _star(spark, data_dir)
    return quality.foreign_key_audit(star.fact, _fk_dims(star))


def fact_clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rewritten partitioned by band and loan type, ordered by
    client_key within files; returns the rows read back."""
    star = _star(spark, data_dir)
    path = new_work_dir(spark, "fact-clustered") + "/fact"
    return fact_clustered_write(star.fact, path)


def gold_row_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source-to-fact row gap split into its two causes."""
    return quality.row_loss_by_cause(layers(spark, data_dir).scored())


GOLD_ROW_LOSS_AUDIT_SQL = ("WITH " + SCORED_CTE + """,
per AS (SELECT sk_id_curr, count(*) AS k, count(name_contract_type) AS j FROM scored GROUP BY sk_id_curr)
SELECT 'null_contract_type' AS reason, CAST(coalesce(sum(k - j), 0) AS BIGINT) AS rows FROM per
UNION ALL
SELECT 'repeated_id_fanout', CAST(coalesce(sum(j * (k - 1)), 0) AS BIGINT) FROM per""")


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All Silver and Gold checks as one pass/fail report, stored with the load.
    Beside it, ``load_status`` flags the load: ``failed`` with the names of the failed
    checks, or ``passed``."""
    lay = layers(spark, data_dir)
    silver, star = lay.silver(), lay.star()
    nulls = profiling.null_profile(silver, [("null_ext2", "ext_source_2"), ("null_ext3", "ext_source_3")])
    pk = quality.primary_key_audit(_pk_tables(star)).agg(F.sum("duplicate_keys").alias("v"))
    fk = quality.foreign_key_audit(star.fact, _fk_dims(star)).agg(F.sum("orphan_rows").alias("v"))
    longs = quality.string_length_violations(lay.scored()).agg(F.count(F.lit(1)).alias("v"))
    checks = [
        ("residual_outliers", profiling.residual_outlier_count(silver)),
        ("null_ext2_after_impute", nulls.select("null_ext2")),
        ("null_ext3_after_impute", nulls.select("null_ext3")),
        ("fact_row_difference", quality.row_reconciliation(lay.applications(), star.fact).select("difference")),
        ("duplicate_primary_keys", pk),
        ("orphan_foreign_keys", fk),
        ("over_long_strings", longs),
    ]
    gate = quality.quality_gate(checks)
    report = lay.store("quality_gate", gate)
    failed = F.sort_array(F.collect_list(F.when(~F.col("passed"), F.col("check_name"))))
    lay.store("load_status", report.agg(failed.alias("failed_checks")).select(
        F.when(F.size("failed_checks") > 0, "failed").otherwise("passed").alias("status"), "failed_checks"))
    return report


# ---- dashboard datasets ----------------------------------------------------

def _kpis(f: DataFrame) -> DataFrame:
    return f.agg(F.count(F.lit(1)).cast("long").alias("total_applications"),
                 F.sum("amt_credit").alias("credit_volume"),
                 (F.lit(100.0) * F.avg(F.col("is_default").cast("double"))).alias("default_rate_pct"))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline portfolio figures."""
    return _kpis(_star(spark, data_dir).fact)


PORTFOLIO_KPIS_SQL = ("WITH " + STAR_CTE + """
SELECT count(*) AS total_applications, sum(amt_credit) AS credit_volume,
       100e0 * avg(is_default) AS default_rate_pct FROM fact""")


def portfolio_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and credit volume per loan type, with share of all."""
    star = _star(spark, data_dir)
    per = (star.fact.groupBy("loan_type_key")
           .agg(F.count(F.lit(1)).alias("applications"), F.sum("amt_credit").alias("credit_volume")))
    total = row_total(star.fact)
    return (per.join(star.dim_loan_type, "loan_type_key")
            .select("contract_type", F.col("applications").cast("long"), "credit_volume",
                    (F.lit(100.0) * F.col("applications") / F.lit(float(total))).alias("share_pct")))


PORTFOLIO_MIX_SQL = ("WITH " + STAR_CTE + """
SELECT contract_type, count(*) AS applications, sum(amt_credit) AS credit_volume,
       100e0 * count(*) / (SELECT count(*) FROM fact) AS share_pct
FROM fact_view GROUP BY contract_type""")


def portfolio_trend(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Portfolio figures along applicant age in buckets of ``width`` years."""
    f = fact_star_view(_star(spark, data_dir))
    bucket = (F.floor(F.col("age_years") / F.lit(width)) * F.lit(width)).cast("int")
    return (f.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).cast("long").alias("applications"), F.sum("amt_credit").alias("credit_volume"),
                 (F.lit(100.0) * F.avg(F.col("is_default").cast("double"))).alias("default_rate_pct"))
            .orderBy(F.col("bucket").asc_nulls_last()))


PORTFOLIO_TREND_SQL = ("WITH " + STAR_CTE + """
SELECT CAST(floor(age_years / 10) * 10 AS INTEGER) AS bucket, count(*) AS applications,
       sum(amt_credit) AS credit_volume, 100e0 * avg(is_default) AS default_rate_pct
FROM fact_view GROUP BY 1 ORDER BY 1 NULLS LAST""")


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by education and by occupation (NULL its own segment).

    One aggregation with two grouping sets; ``grouping`` tells which column a
    row belongs to, so a NULL segment is kept apart from the other set.
    """
    f = fact_star_view(_star(spark, data_dir))
    agg = (f.groupingSets([["education_type"], ["occupation_type"]], "education_type", "occupation_type")
           .agg(F.grouping("education_type").alias("_ge"), F.count(F.lit(1)).alias("applications"),
                F.sum(F.col("is_default").cast("long")).alias("defaults"),
                (F.lit(100.0) * F.avg(F.col("is_default").cast("double"))).alias("default_rate_pct")))
    return agg.select(
        F.when(F.col("_ge") == 0, F.lit("education_type")).otherwise(F.lit("occupation_type")).alias("dimension"),
        F.when(F.col("_ge") == 0, F.col("education_type")).otherwise(F.col("occupation_type")).alias("segment"),
        F.col("applications").cast("long"), F.col("defaults").cast("long"), "default_rate_pct")


DEFAULT_RATE_BY_SEGMENT_SQL = ("WITH " + STAR_CTE + """
SELECT 'education_type' AS dimension, education_type AS segment, count(*) AS applications,
       CAST(sum(is_default) AS BIGINT) AS defaults, 100e0 * avg(is_default) AS default_rate_pct
FROM fact_view GROUP BY education_type
UNION ALL
SELECT 'occupation_type', occupation_type, count(*), CAST(sum(is_default) AS BIGINT), 100e0 * avg(is_default)
FROM fact_view GROUP BY occupation_type""")


def dti_vs_risk_score(spark: SparkSession, data_dir: str, width: float = 1.0) -> DataFrame:
    """Debt-to-income bins against the mean score, per band."""
    star = _star(spark, data_dir)
    f = star.fact.join(F.broadcast(star.dim_risk_band.select("risk_band_key", "risk_band")), "risk_band_key")
    ratio = F.col("debt_to_income_ratio") / F.lit(float(width))
    # A double of 2^53 or more is whole already and may not fit a bigint.
    whole = F.when(F.abs(ratio) < F.lit(float(2 ** 53)), F.floor(ratio).cast("double")).otherwise(ratio)
    dti_bin = whole * F.lit(float(width))
    return (f.groupBy(dti_bin.alias("dti_bin"), "risk_band")
            .agg(F.count(F.lit(1)).cast("long").alias("applications"), F.avg("risk_score").alias("avg_risk_score")))


DTI_VS_RISK_SCORE_SQL = ("WITH " + STAR_CTE + """
SELECT CAST(floor(debt_to_income_ratio / 1e0) * 1e0 AS DOUBLE) AS dti_bin, risk_band, count(*) AS applications,
       avg(risk_score) AS avg_risk_score
FROM fact_view GROUP BY 1, 2""")

# The dashboard's default filter selection.
DEFAULT_FILTERS = {"gender": ["F"], "contract_type": ["Cash loans"], "risk_band": ["Medium", "High"]}


def filter_fact(star, filters: dict[str, list[str]]) -> DataFrame:
    """Fact rows whose dimension rows pass every filter (OR within a
    column, AND across columns). Each filter becomes a semi-join against the
    matching dimension rows, so the fact columns are never widened."""
    f = star.fact
    homes = {"gender": (star.dim_client, "client_key"), "education_type": (star.dim_client, "client_key"),
             "occupation_type": (star.dim_client, "client_key"), "family_status": (star.dim_client, "client_key"),
             "contract_type": (star.dim_loan_type, "loan_type_key"),
             "risk_band": (star.dim_risk_band, "risk_band_key")}
    for column, values in filters.items():
        dim, key = homes[column]
        keys = dim.where(F.col(column).isin(list(values))).select(key)
        f = f.join(keys, key, "left_semi")
    return f


def filtered_kpis(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    """Headline figures under dashboard filters."""
    return _kpis(filter_fact(_star(spark, data_dir), filters or DEFAULT_FILTERS))


FILTERED_KPIS_SQL = ("WITH " + STAR_CTE + """
SELECT count(*) AS total_applications, sum(amt_credit) AS credit_volume, 100e0 * avg(is_default) AS default_rate_pct
FROM fact_view WHERE gender IN ('F') AND contract_type IN ('Cash loans') AND risk_band IN ('Medium', 'High')""")


def applicant_drillthrough(spark: SparkSession, data_dir: str, risk_band: str = "High",
                           education_type: str = "Higher education", n: int = 100) -> DataFrame:
    """Detail rows of one segment, riskiest first (a top-n report)."""
    star = _star(spark, data_dir)
    f = filter_fact(star, {"risk_band": [risk_band], "education_type": [education_type]})
    top = f.orderBy(F.col("risk_score").desc_nulls_last(), F.col("sk_id_curr").asc()).limit(n)
    v = (star.dim_client.select("client_key", "education_type", "occupation_type").join(F.broadcast(top), "client_key")
         .join(star.dim_loan_type, "loan_type_key")
         .join(F.broadcast(star.dim_risk_band.select("risk_band_key", "risk_band")), "risk_band_key"))
    return (v.select("sk_id_curr", "risk_score", "risk_band", "contract_type", "education_type", "occupation_type",
                     "amt_credit", "debt_to_income_ratio", "is_default")
            .orderBy(F.col("risk_score").desc_nulls_last(), F.col("sk_id_curr").asc()))


def _latest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current target per (segment_type, segment_value): the latest row."""
    t = read_table(spark, data_dir, "default_targets")
    return (t.groupBy("segment_type", "segment_value")
            .agg(F.max_by("target_pct", "effective_from").alias("target_pct")))


def default_rate_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio default rate against the current portfolio target."""
    # default_targets is a small fixed table; the current portfolio target is one value.
    found = _latest_targets(spark, data_dir).where(F.col("segment_type") == "portfolio").select("target_pct").first()
    target = F.lit(found[0] if found else None).cast("double")
    rate = _kpis(_star(spark, data_dir).fact).select("default_rate_pct")
    return rate.select("default_rate_pct", target.alias("target_pct"),
                       (F.col("default_rate_pct") - target).alias("gap_pct"))


DEFAULT_RATE_VS_BENCHMARK_SQL = ("WITH " + STAR_CTE + """,
t AS (SELECT arg_max(target_pct, effective_from) AS target_pct FROM default_targets WHERE segment_type = 'portfolio')
SELECT 100e0 * avg(is_default) AS default_rate_pct, (SELECT target_pct FROM t) AS target_pct,
       100e0 * avg(is_default) - (SELECT target_pct FROM t) AS gap_pct FROM fact""")


def segment_target_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target segment's observed default rate against its target.

    The scored rows are stacked once per segment type (three narrow
    projections), aggregated per value with partial aggregation, and joined
    to the small target table.
    """
    scored = layers(spark, data_dir).scored()
    kinds = {"contract_type": "name_contract_type", "education_type": "name_education_type",
             "risk_band": "risk_band"}
    stacked = scored.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("segment_type"), F.col(c).alias("segment_value")) for k, c in kinds.items()
    ])).alias("s"), "target").select("s.segment_type", "s.segment_value", "target")
    per = (stacked.groupBy("segment_type", "segment_value")
           .agg(F.count(F.lit(1)).alias("applications"),
                (F.lit(100.0) * F.avg(F.col("target").cast("double"))).alias("default_rate_pct")))
    targets = _latest_targets(spark, data_dir).where(F.col("segment_type") != "portfolio")
    j = targets.join(per, ["segment_type", "segment_value"], "left")
    return j.select("segment_type", "segment_value",
                    F.coalesce(F.col("applications"), F.lit(0)).cast("long").alias("applications"),
                    "default_rate_pct", "target_pct",
                    (F.col("default_rate_pct") - F.col("target_pct")).alias("gap_pct"))


SEGMENT_TARGET_GAP_SQL = ("WITH " + SCORED_CTE + """,
t AS (
  SELECT segment_type, segment_value, arg_max(target_pct, effective_from) AS target_pct
  FROM default_targets WHERE segment_type <> 'portfolio' GROUP BY segment_type, segment_value
),
st AS (
  SELECT 'contract_type' AS segment_type, name_contract_type AS segment_value, target FROM scored
  UNION ALL SELECT 'education_type', name_education_type, target FROM scored
  UNION ALL SELECT 'risk_band', risk_band, target FROM scored
),
per AS (SELECT segment_type, segment_value, count(*) AS applications, 100e0 * avg(target) AS default_rate_pct
        FROM st GROUP BY 1, 2)
SELECT t.segment_type, t.segment_value, coalesce(p.applications, 0) AS applications, p.default_rate_pct,
       t.target_pct, p.default_rate_pct - t.target_pct AS gap_pct
FROM t LEFT JOIN per p ON t.segment_type = p.segment_type AND t.segment_value = p.segment_value""")


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
