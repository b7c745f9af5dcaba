"""Reports on the raw application table: profiling, landing and source audits.

These read ``loan_applications`` (and the feeds that refer to it) as they
landed, before any cleaning, and answer what the data looks like: how many
rows, what is missing, which ids repeat, which labels vary only by case, how
late rows land and which partners send the most applications. All are
aggregates with partial (map-side) aggregation; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.functions.columns import MICROS_PER_HOUR, is_missing, lag_micros, utc_month
from scorewright.operators import profiling
from scorewright.operators.silver import clean, fit_medians
from scorewright.schemas import APPLICATION_COLUMNS
from scorewright.sources.tables import read_table

CATEGORY_COLUMNS = ["name_contract_type", "code_gender", "name_family_status",
                    "name_education_type", "occupation_type"]


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported application rows, repeats included."""
    return profiling.row_count(_apps(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM loan_applications"


def default_case_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose observed outcome is a default (target = 1)."""
    return profiling.default_case_count(_apps(spark, data_dir))


DEFAULT_CASE_COUNT_SQL = "SELECT count(*) FILTER (WHERE target = 1) AS default_case FROM loan_applications"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in six key columns (NaN counts as missing)."""
    return profiling.null_profile(_apps(spark, data_dir))


NULL_PROFILE_SQL = """
SELECT CAST(sum(CASE WHEN amt_income_total IS NULL OR isnan(amt_income_total) THEN 1 ELSE 0 END) AS BIGINT) AS null_income,
       CAST(sum(CASE WHEN amt_credit IS NULL OR isnan(amt_credit) THEN 1 ELSE 0 END) AS BIGINT) AS null_credit,
       CAST(sum(CASE WHEN days_employed IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_employed,
       CAST(sum(CASE WHEN ext_source_1 IS NULL OR isnan(ext_source_1) THEN 1 ELSE 0 END) AS BIGINT) AS null_ext1,
       CAST(sum(CASE WHEN ext_source_2 IS NULL OR isnan(ext_source_2) THEN 1 ELSE 0 END) AS BIGINT) AS null_ext2,
       CAST(sum(CASE WHEN ext_source_3 IS NULL OR isnan(ext_source_3) THEN 1 ELSE 0 END) AS BIGINT) AS null_ext3
FROM loan_applications"""


def column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest days_employed; the maximum exposes the placeholder."""
    return profiling.column_range(_apps(spark, data_dir))


COLUMN_RANGE_SQL = "SELECT min(days_employed) AS min_val, max(days_employed) AS max_val FROM loan_applications"


def sentinel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding the unemployed-or-retired placeholder 365243."""
    return profiling.sentinel_count(_apps(spark, data_dir))


SENTINEL_COUNT_SQL = "SELECT count(*) FILTER (WHERE days_employed = 365243) AS sentinel_rows FROM loan_applications"


def exact_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated medians of the two bureau scores used to impute."""
    meds = fit_medians(clean(_apps(spark, data_dir)))
    return spark.createDataFrame([(meds["ext_source_2"], meds["ext_source_3"])],
                                 "median_ext2 double, median_ext3 double")


EXACT_MEDIANS_SQL = """
SELECT quantile_cont(CASE WHEN NOT isnan(ext_source_2) THEN ext_source_2 END, 0.5) AS median_ext2,
       quantile_cont(CASE WHEN NOT isnan(ext_source_3) THEN ext_source_3 END, 0.5) AS median_ext3
FROM loan_applications"""


def string_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than their declared Gold column length."""
    from scorewright.operators.quality import string_length_violations
    return string_length_violations(_apps(spark, data_dir))


STRING_LENGTH_CHECK_SQL = """
WITH v AS (
  SELECT 'gender' AS column_name, code_gender AS value, 10 AS lim FROM loan_applications
  UNION ALL SELECT 'family_status', name_family_status, 50 FROM loan_applications
  UNION ALL SELECT 'education_type', name_education_type, 50 FROM loan_applications
  UNION ALL SELECT 'occupation_type', occupation_type, 50 FROM loan_applications
  UNION ALL SELECT 'contract_type', name_contract_type, 50 FROM loan_applications
)
SELECT column_name, value, CAST(length(value) AS INTEGER) AS length, count(*) AS n_rows
FROM v WHERE length(value) > lim GROUP BY column_name, value"""


def duplicate_application_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids landing more than once, exact resends told apart from conflicts.

    A first aggregate over the id column alone finds the repeated ids; only
    their rows are then shuffled whole to count distinct versions (all
    columns compared, nulls equal to nulls).
    """
    apps = _apps(spark, data_dir)
    per_id = (apps.groupBy("sk_id_curr")
              .agg(F.count(F.lit(1)).alias("occurrences"),
                   F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
              .where(F.col("occurrences") > 1))
    repeated = apps.join(per_id.select("sk_id_curr"), "sk_id_curr", "left_semi")
    versions = (repeated.groupBy(*APPLICATION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("sk_id_curr").agg(F.count(F.lit(1)).alias("distinct_versions")))
    out = per_id.join(versions, "sk_id_curr")
    return out.select(F.col("sk_id_curr"), F.col("occurrences").cast("long"),
                      F.col("distinct_versions").cast("long"), "first_loaded_at", "last_loaded_at",
                      (F.col("distinct_versions") > 1).alias("has_conflict"))


DUPLICATE_APPLICATION_AUDIT_SQL = """
WITH v AS (
  SELECT sk_id_curr, count(*) AS n, min(loaded_at) AS mn, max(loaded_at) AS mx
  FROM loan_applications
  GROUP BY ALL_COLUMNS_PLACEHOLDER
)
SELECT sk_id_curr, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS distinct_versions,
       min(mn) AS first_loaded_at, max(mx) AS last_loaded_at, count(*) > 1 AS has_conflict
FROM v GROUP BY sk_id_curr HAVING sum(n) > 1""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(APPLICATION_COLUMNS))


def category_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of a category column that differ only by case or outer blanks."""
    apps = _apps(spark, data_dir)
    stacked = apps.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in CATEGORY_COLUMNS
    ])).alias("kv")).select("kv.column_name", "kv.raw_value").where(F.col("raw_value").isNotNull())
    per_value = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    # Outer white space of any script is stripped (Unicode character classes),
    # then every character is lower-cased by itself, so the result depends
    # neither on its neighbours nor on its length in lower case.
    characters = F.regexp_extract_all(F.regexp_replace("raw_value", r"(?U)^\s+|\s+$", ""), F.lit(r"(?s)."), F.lit(0))
    canonical = F.array_join(F.transform(characters, lambda c: F.substring(F.lower(c), 1, 1)), "")
    per_value = per_value.withColumn("canonical", canonical)
    shared = (per_value.groupBy("column_name", "canonical").agg(F.count(F.lit(1)).alias("_variants"))
              .where(F.col("_variants") >= 2).drop("_variants"))
    return (per_value.join(shared, ["column_name", "canonical"], "left_semi")
            .select("column_name", "raw_value", "canonical", F.col("n_rows").cast("long")))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long rows take to land after the application, in lag buckets."""
    apps = _apps(spark, data_dir)
    lag = lag_micros("loaded_at", "application_ts")
    h = F.lit(MICROS_PER_HOUR)
    bucket = (F.when(lag < 0, "negative").when(lag <= h * 48, "within_2d")
              .when(lag <= h * 24 * 7, "within_7d").when(lag <= h * 24 * 30, "within_30d")
              .otherwise("over_30d"))
    per = apps.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("n_rows"),
                                                       F.max(lag).alias("_max_lag"))
    total = profiling.row_total(apps)
    return (per
            .select("lag_bucket", F.col("n_rows").cast("long"),
                    (F.lit(100.0) * F.col("n_rows") / F.lit(float(total))).alias("share_pct"),
                    (F.col("_max_lag").cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours")))


LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (
  SELECT epoch_us(loaded_at) - epoch_us(application_ts) AS lag FROM loan_applications
), b AS (
  SELECT CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 48 * 3600000000 THEN 'within_2d'
              WHEN lag <= 7 * 86400000000 THEN 'within_7d' WHEN lag <= 30 * 86400000000 THEN 'within_30d'
              ELSE 'over_30d' END AS lag_bucket, lag FROM l
)
SELECT lag_bucket, count(*) AS n_rows, 100e0 * count(*) / (SELECT count(*) FROM l) AS share_pct,
       max(lag) / 3600000000e0 AS max_lag_hours
FROM b GROUP BY lag_bucket"""


def seller_concentration(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k partners with most applications, with share and default rate."""
    apps = _apps(spark, data_dir)
    per = apps.groupBy("seller_id").agg(F.count(F.lit(1)).alias("applications"),
                                        F.avg(F.col("target").cast("double")).alias("_rate"))
    total = profiling.row_total(apps)
    top = per.orderBy(F.col("applications").desc(), F.col("seller_id").asc_nulls_first()).limit(k)
    # The window runs over the k rows of the top-k only.
    w = Window.orderBy(F.col("applications").desc(), F.col("seller_id").asc_nulls_first())
    return (top
            .select(F.row_number().over(w).cast("int").alias("rank"), "seller_id",
                    F.col("applications").cast("long"),
                    (F.lit(100.0) * F.col("applications") / F.lit(float(total))).alias("share_pct"),
                    (F.col("_rate") * F.lit(100.0)).alias("default_rate_pct"))
            .orderBy("rank"))


SELLER_CONCENTRATION_SQL = """
WITH per AS (
  SELECT seller_id, count(*) AS applications, 100e0 * avg(target) AS default_rate_pct
  FROM loan_applications GROUP BY seller_id
)
SELECT CAST(row_number() OVER (ORDER BY applications DESC, seller_id ASC NULLS FIRST) AS INTEGER) AS rank,
       seller_id, applications,
       100e0 * applications / (SELECT count(*) FROM loan_applications) AS share_pct, default_rate_pct
FROM per ORDER BY applications DESC, seller_id ASC NULLS FIRST LIMIT 20"""


def bureau_coverage_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of applications per partner missing each bureau score."""
    apps = _apps(spark, data_dir)
    m2, m3 = is_missing("ext_source_2"), is_missing("ext_source_3")

    def pct(c):
        return F.lit(100.0) * F.avg(F.when(c, 1.0).otherwise(0.0))

    return (apps.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("applications"), pct(m2).alias("missing_ext2_pct"),
                 pct(m3).alias("missing_ext3_pct"), pct(m2 & m3).alias("missing_both_pct")))


BUREAU_COVERAGE_BY_SELLER_SQL = """
SELECT seller_id, count(*) AS applications,
       100e0 * avg(CASE WHEN ext_source_2 IS NULL OR isnan(ext_source_2) THEN 1e0 ELSE 0e0 END) AS missing_ext2_pct,
       100e0 * avg(CASE WHEN ext_source_3 IS NULL OR isnan(ext_source_3) THEN 1e0 ELSE 0e0 END) AS missing_ext3_pct,
       100e0 * avg(CASE WHEN (ext_source_2 IS NULL OR isnan(ext_source_2))
                         AND (ext_source_3 IS NULL OR isnan(ext_source_3)) THEN 1e0 ELSE 0e0 END) AS missing_both_pct
FROM loan_applications GROUP BY seller_id"""


def orphan_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction and outcome rows whose application is unknown.

    The known ids are the distinct ids of the application table; each feed is
    anti-joined to them (a shuffle join on the id, since both grow with the
    data), and the counts are partial aggregates.
    """
    known = _apps(spark, data_dir).select("sk_id_curr").where(F.col("sk_id_curr").isNotNull()).distinct()
    parts = []
    for name in ("application_corrections", "outcome_updates"):
        feed = read_table(spark, data_dir, name).select("sk_id_curr")
        flagged = feed.join(known.withColumn("_known", F.lit(True)), "sk_id_curr", "left")
        orphan = F.col("_known").isNull()
        parts.append(flagged.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count(F.when(orphan, 1)).alias("orphan_rows"),
            F.count_distinct(F.when(orphan, F.col("sk_id_curr"))).alias("orphan_ids"),
        ).select(F.lit(name).alias("source_table"), F.col("total_rows").cast("long"),
                 F.col("orphan_rows").cast("long"), F.col("orphan_ids").cast("long")))
    return parts[0].unionByName(parts[1])


ORPHAN_REFERENCE_CHECK_SQL = """
WITH known AS (SELECT DISTINCT sk_id_curr FROM loan_applications WHERE sk_id_curr IS NOT NULL),
f AS (
  SELECT 'application_corrections' AS source_table, sk_id_curr FROM application_corrections
  UNION ALL SELECT 'outcome_updates', sk_id_curr FROM outcome_updates
)
SELECT source_table, count(*) AS total_rows,
       count(*) FILTER (WHERE k.sk_id_curr IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN k.sk_id_curr IS NULL THEN f.sk_id_curr END) AS orphan_ids
FROM f LEFT JOIN known k USING (sk_id_curr) GROUP BY source_table"""


def correction_tie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications whose latest corrections share one timestamp."""
    corr = read_table(spark, data_dir, "application_corrections").dropDuplicates(["correction_id"])
    latest = corr.groupBy("sk_id_curr").agg(F.max("changed_at").alias("latest_changed_at"))
    at_latest = corr.join(latest, "sk_id_curr").where(F.col("changed_at") == F.col("latest_changed_at"))
    return (at_latest.groupBy("sk_id_curr", "latest_changed_at")
            .agg(F.count_distinct("correction_id").alias("tied_corrections"),
                 F.max_by(F.struct("correction_id", "op"), "correction_id").alias("_w"))
            .where(F.col("tied_corrections") >= 2)
            .select("sk_id_curr", "latest_changed_at", F.col("tied_corrections").cast("long"),
                    F.col("_w.correction_id").alias("winning_correction_id"),
                    F.col("_w.op").alias("winning_op")))


CORRECTION_TIE_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT * FROM application_corrections),
l AS (
  SELECT c.* FROM c
  JOIN (SELECT sk_id_curr, max(changed_at) AS m FROM c GROUP BY sk_id_curr) x
    ON c.sk_id_curr = x.sk_id_curr AND c.changed_at = x.m
)
SELECT sk_id_curr, max(changed_at) AS latest_changed_at, count(DISTINCT correction_id) AS tied_corrections,
       max(correction_id) AS winning_correction_id, arg_max(op, correction_id) AS winning_op
FROM l GROUP BY sk_id_curr HAVING count(DISTINCT correction_id) >= 2"""


def outcome_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each application month's ids that already have an outcome."""
    apps = _apps(spark, data_dir)
    ids = apps.select(utc_month("application_ts").alias("month"), "sk_id_curr").distinct()
    with_outcome = (read_table(spark, data_dir, "outcome_updates")
                    .where(F.col("target").isNotNull()).select("sk_id_curr").distinct()
                    .withColumn("_has", F.lit(1)))
    j = ids.join(with_outcome, "sk_id_curr", "left")
    return (j.groupBy("month")
            .agg(F.count("sk_id_curr").alias("applications"), F.count("_has").alias("with_outcome"))
            .select("month", F.col("applications").cast("long"), F.col("with_outcome").cast("long"),
                    F.when(F.col("applications") > 0,
                           F.lit(100.0) * F.col("with_outcome") / F.col("applications")).alias("coverage_pct"))
            .orderBy("month"))


OUTCOME_COVERAGE_BY_MONTH_SQL = """
WITH ids AS (
  SELECT DISTINCT CAST(date_trunc('month', CAST(timezone('UTC', application_ts) AS DATE)) AS DATE) AS month, sk_id_curr
  FROM loan_applications
), o AS (SELECT DISTINCT sk_id_curr FROM outcome_updates WHERE target IS NOT NULL)
SELECT month, count(ids.sk_id_curr) AS applications, count(o.sk_id_curr) AS with_outcome,
       CASE WHEN count(ids.sk_id_curr) > 0 THEN 100e0 * count(o.sk_id_curr) / count(ids.sk_id_curr) END AS coverage_pct
FROM ids LEFT JOIN o USING (sk_id_curr) GROUP BY month ORDER BY month"""


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct ids and sellers (0.5% standard error)."""
    apps = _apps(spark, data_dir)
    return apps.agg(F.approx_count_distinct("sk_id_curr", 0.005).cast("long").alias("distinct_ids"),
                    F.approx_count_distinct("seller_id", 0.005).cast("long").alias("distinct_sellers"))


def approx_bureau_medians(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna medians of the bureau scores in one bounded pass.

    The sketch returns an actual value whose rank is within n / accuracy of
    the wanted rank.
    """
    cleaned = clean(_apps(spark, data_dir))
    return cleaned.agg(
        F.percentile_approx("ext_source_2", 0.5, accuracy).alias("median_ext2"),
        F.percentile_approx("ext_source_3", 0.5, accuracy).alias("median_ext3"))


def approx_seller_heavy_hitters(spark: SparkSession, data_dir: str, min_share_pct: float = 1.0,
                                tracked: int = 20_000) -> DataFrame:
    """Partners holding at least ``min_share_pct`` of applications.

    One scan with a frequent-items sketch that tracks ``tracked`` sellers, so
    memory is bounded however many there are. The sketch never estimates too
    low, so no seller above the share is missed; it is exact while it can track
    all sellers.
    """
    most = min(int(100 / min_share_pct) * 2 + 1, tracked)
    top = _apps(spark, data_dir).agg(F.expr(f"approx_top_k(seller_id, {most}, {tracked})").alias("top"),
                                     F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.inline("top")).select(F.col("item").alias("seller_id"), (F.lit(100.0) * F.col("count") / F.col("n")).alias("est_share_pct"))
            .where(F.col("est_share_pct") >= F.lit(min_share_pct)))


def application_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct application months (used by monthly reports)."""
    return _apps(spark, data_dir).select(utc_month("application_ts").alias("month")).distinct()



VINTAGE_HORIZON_MONTHS = 24


def vintage_default_curve(spark: SparkSession, data_dir: str,
                          horizon: int = VINTAGE_HORIZON_MONTHS) -> DataFrame:
    """Cumulative default share of each application-month vintage by months
    on book (0 to ``horizon``).

    An id belongs to every vintage in which it has an application row; its
    first default is its earliest observed outcome with target 1, and its
    months on book is the calendar-month distance from the vintage month.
    The distinct (id, vintage) pairs meet the per-id first defaults in one key
    join; then one aggregate per vintage counts, for every horizon month at
    once, the ids defaulted by then, so no (vintage, month) grid is joined.
    """
    apps = _apps(spark, data_dir)
    pairs = apps.select("sk_id_curr", utc_month("application_ts").alias("vintage")).distinct()
    first_default = (read_table(spark, data_dir, "outcome_updates")
                     .where(F.col("target") == 1)
                     .groupBy("sk_id_curr").agg(F.min("observed_at").alias("_first")))
    j = pairs.join(first_default, "sk_id_curr", "left")
    obs_month = utc_month("_first")
    mob = ((F.year(obs_month) * 12 + F.month(obs_month))
           - (F.year("vintage") * 12 + F.month("vintage")))
    j = j.select("vintage", mob.alias("_mob"))
    per_vintage = j.groupBy("vintage").agg(
        F.count(F.lit(1)).alias("applications"),
        F.array(*[F.count_if(F.col("_mob") <= k) for k in range(horizon + 1)]).alias("_cum"))
    curve = per_vintage.select("vintage", "applications", F.posexplode("_cum").alias("months_on_book", "_d"))
    return (curve.select("vintage", F.col("months_on_book").cast("int"),
                         F.col("applications").cast("long"),
                         (F.lit(100.0) * F.col("_d") / F.col("applications")).alias("cumulative_default_pct"))
            .orderBy("vintage", "months_on_book"))


VINTAGE_DEFAULT_CURVE_SQL = """
WITH pairs AS (
  SELECT DISTINCT sk_id_curr,
         CAST(date_trunc('month', CAST(timezone('UTC', application_ts) AS DATE)) AS DATE) AS vintage
  FROM loan_applications
), first_default AS (
  SELECT sk_id_curr, min(observed_at) AS first_at FROM outcome_updates WHERE target = 1 GROUP BY sk_id_curr
), j AS (
  SELECT p.vintage,
         (year(CAST(timezone('UTC', f.first_at) AS DATE)) * 12 + month(CAST(timezone('UTC', f.first_at) AS DATE)))
         - (year(p.vintage) * 12 + month(p.vintage)) AS mob
  FROM pairs p LEFT JOIN first_default f USING (sk_id_curr)
), horizon AS (SELECT CAST(range AS INTEGER) AS months_on_book FROM range(0, 25))
SELECT j.vintage, h.months_on_book, CAST(count(*) AS BIGINT) AS applications,
       100e0 * count(*) FILTER (WHERE j.mob <= h.months_on_book) / count(*) AS cumulative_default_pct
FROM j CROSS JOIN horizon h
GROUP BY j.vintage, h.months_on_book ORDER BY 1, 2"""
