"""Current-state jobs: correction merges, outcome upserts, fact refresh and
rescoring after corrections.

Each job keeps its state as a :class:`~scorewright.sources.tables.VersionedTable`
in ``state_dir``, or else in a new folder under the session's shared checkpoint
folder: a merge writes
the next version beside the current one and only then becomes current, so a
stop in the middle of a write leaves the previous state readable, and merging
the same feed again writes an equal version. Records that refer to unknown
applications are written to a quarantine table next to the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import merge
from scorewright.operators.history import application_versions
from scorewright.plans.layers import fresh_layers, layers
from scorewright.plans.views_sql import SCORED_CTE
from scorewright.schemas import APPLICATION_COLUMNS, FACT_COLUMNS
from scorewright.session import new_work_dir
from scorewright.sources.stored_fact import StoredFact
from scorewright.sources.tables import VersionedTable, read_table


def with_held(feed: DataFrame, held: VersionedTable) -> DataFrame:
    """A feed together with the records kept from earlier feeds."""
    before = held.current()
    return feed if before is None else feed.unionByName(before, allowMissingColumns=True)


class CurrentApplications:
    """The current application table of one state folder.

    ``start`` stores the base state (latest landed row per id). ``merge``
    stores the last correction per id over all feeds so far and derives the
    current table from both, so neither the order of feeds nor a repeated feed
    matters. Corrections of ids that the base lacks are quarantined, each once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.base, self.corrections, self.table, self.quarantine = (
            VersionedTable(spark, f"{self.root}/{name}") for name in ("base", "corrections", "applications", "quarantine"))

    def start(self, applications: DataFrame) -> DataFrame:
        return self.base.replace(merge.current_applications(applications))

    def merge(self, corrections: DataFrame) -> DataFrame:
        base = self.base.current()
        if base is None:
            raise ValueError(f"no base application table under {self.root}")
        last = self.corrections.replace(merge.last_corrections(with_held(corrections, self.corrections)))
        unknown = with_held(corrections, self.quarantine).join(base.select("sk_id_curr"), "sk_id_curr", "left_anti")
        self.quarantine.replace(unknown.distinct())
        merged, _ = merge.apply_corrections(base, last)
        return self.table.replace(merged)


def merged_applications(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Base state of the application table with the correction feed merged
    in. Feeds merged before under the same ``state_dir`` still count."""
    state = CurrentApplications(spark, state_dir or new_work_dir(spark, "corrections"))
    state.start(read_table(spark, data_dir, "loan_applications"))
    return state.merge(read_table(spark, data_dir, "application_corrections"))


def application_correction_merge(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """One current row per application after the correction feed: upserts
    replace the carried fields, deletes remove the application."""
    return merged_applications(spark, data_dir, state_dir).select(*APPLICATION_COLUMNS)


def application_history_build(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every version that an application has had, so that any past state can be
    looked up. All distinct corrections are kept under ``state_dir``, so feeds
    may come in any order and a repeated feed changes nothing."""
    root = (state_dir or new_work_dir(spark, "history")).rstrip("/")
    feed, history, quarantine = (VersionedTable(spark, f"{root}/{name}") for name in ("feed", "history", "quarantine"))
    corrections = feed.replace(with_held(read_table(spark, data_dir, "application_corrections"), feed).distinct())
    base = VersionedTable(spark, f"{root}/base").replace(merge.current_applications(read_table(spark, data_dir, "loan_applications")))
    quarantine.replace(corrections.join(base.select("sk_id_curr"), "sk_id_curr", "left_anti"))
    return history.replace(application_versions(base, corrections))


class CurrentOutcomes:
    """The stored current outcome per application of one state folder.
    Outcomes of unknown applications are quarantined, each once, and merged
    as soon as their application is known."""

    def __init__(self, spark: SparkSession, root: str):
        self.table, self.quarantine = (VersionedTable(spark, f"{root.rstrip('/')}/{name}") for name in ("outcomes", "quarantine"))

    def upsert(self, feed: DataFrame, known_ids: DataFrame) -> DataFrame:
        merged, unknown = merge.upsert_outcomes(self.table.current(), with_held(feed, self.quarantine), known_ids)
        current = self.table.replace(merged)
        self.quarantine.replace(unknown.distinct())
        return current


def current_outcomes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The outcome feed merged into the outcomes stored under ``state_dir``,
    or into an empty table."""
    known = read_table(spark, data_dir, "loan_applications").select("sk_id_curr").distinct()
    state = CurrentOutcomes(spark, state_dir or new_work_dir(spark, "outcomes"))
    return state.upsert(read_table(spark, data_dir, "outcome_updates"), known)


def outcome_label_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """One current repayment outcome per known application."""
    return current_outcomes(spark, data_dir, state_dir).select(*merge.OUTCOME_COLUMNS)


def fact_outcome_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored fact with is_default taken from the current outcomes.

    The fact is built and stored once per ``state_dir``. Each call merges the
    outcome feed and rewrites only the folders in which a flag changed, so the
    same outcomes again write nothing.
    """
    root = (state_dir or new_work_dir(spark, "fact-refresh")).rstrip("/")
    fact = StoredFact(spark, root)
    if not fact.exists():
        fact.publish(layers(spark, data_dir).star().fact.select(*FACT_COLUMNS))
    fact.refresh(current_outcomes(spark, data_dir, f"{root}/outcomes"))
    return fact.rows().select(*FACT_COLUMNS)


def rescoring_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the merged applications (medians and cut-offs refitted on
    them) and compare each band with the band of the id's latest landed
    row in the scored application table."""
    rescored = fresh_layers(spark, data_dir, source=merged_applications(spark, data_dir)).scored()
    before = (layers(spark, data_dir).scored()
              .groupBy("sk_id_curr")
              .agg(F.max_by("risk_band", F.struct("loaded_at", "risk_band")).alias("previous_band")))
    out = rescored.select("sk_id_curr", "risk_score", "risk_band").join(before, "sk_id_curr", "left")
    return out.withColumn("band_changed", ~F.col("risk_band").eqNullSafe(F.col("previous_band")))


# Reference SQL of the merges over views named after the input tables.
# Rows tied on the ordering columns are told apart by the other columns in
# table order, non-NULL first, as the DataFrame merge does.
TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in APPLICATION_COLUMNS
                      if c not in ("sk_id_curr", "loaded_at", "source_file"))
BASE_APPLICATIONS_CTE = """
base AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY loaded_at DESC, source_file DESC, """ + TIE_ORDER + """) = 1
),
last_correction AS (
  SELECT * FROM (SELECT DISTINCT * FROM application_corrections)
  QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY changed_at DESC, correction_id DESC) = 1
),
merged AS (
  SELECT b.sk_id_curr, b.target,
         CASE WHEN c.op = 'upsert' THEN c.name_contract_type ELSE b.name_contract_type END AS name_contract_type,
         b.code_gender, b.name_family_status, b.name_education_type, b.occupation_type, b.cnt_children,
         CASE WHEN c.op = 'upsert' THEN c.amt_income_total ELSE b.amt_income_total END AS amt_income_total,
         CASE WHEN c.op = 'upsert' THEN c.amt_credit ELSE b.amt_credit END AS amt_credit,
         CASE WHEN c.op = 'upsert' THEN c.amt_annuity ELSE b.amt_annuity END AS amt_annuity,
         b.days_birth,
         CASE WHEN c.op = 'upsert' THEN c.days_employed ELSE b.days_employed END AS days_employed,
         b.ext_source_1,
         CASE WHEN c.op = 'upsert' THEN c.ext_source_2 ELSE b.ext_source_2 END AS ext_source_2,
         CASE WHEN c.op = 'upsert' THEN c.ext_source_3 ELSE b.ext_source_3 END AS ext_source_3,
         b.seller_id, b.application_ts, b.loaded_at, b.source_file
  FROM base b LEFT JOIN last_correction c USING (sk_id_curr)
  WHERE c.op IS NULL OR c.op <> 'delete'
)"""

APPLICATION_CORRECTION_MERGE_SQL = "WITH " + BASE_APPLICATIONS_CTE + "\nSELECT * FROM merged"

APPLICATION_HISTORY_BUILD_SQL = "WITH " + BASE_APPLICATIONS_CTE + """,
carried AS (
  SELECT sk_id_curr, changed_at, correction_id, op, name_contract_type, amt_income_total, amt_credit, amt_annuity,
         days_employed, ext_source_2, ext_source_3
  FROM (SELECT DISTINCT * FROM application_corrections) WHERE sk_id_curr IN (SELECT sk_id_curr FROM base)
  QUALIFY row_number() OVER (PARTITION BY sk_id_curr, changed_at ORDER BY correction_id DESC) = 1
  UNION ALL
  SELECT sk_id_curr, NULL, NULL, 'upsert', name_contract_type, amt_income_total, amt_credit, amt_annuity,
         days_employed, ext_source_2, ext_source_3 FROM base),
ended AS (SELECT *, lead(changed_at) OVER (PARTITION BY sk_id_curr ORDER BY changed_at NULLS FIRST) AS valid_to FROM carried)
SELECT sk_id_curr, CAST(row_number() OVER (PARTITION BY sk_id_curr ORDER BY changed_at NULLS FIRST) AS INTEGER) AS version_no,
       changed_at AS valid_from, valid_to, correction_id, name_contract_type, amt_income_total, amt_credit, amt_annuity,
       days_employed, ext_source_2, ext_source_3
FROM ended WHERE op = 'upsert'"""

OUTCOME_LABEL_UPSERT_SQL = """
SELECT sk_id_curr, outcome_id, target, observed_at, days_past_due, source
FROM outcome_updates
WHERE target IS NOT NULL AND sk_id_curr IN (SELECT sk_id_curr FROM loan_applications)
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY observed_at DESC, outcome_id DESC) = 1"""

RESCORING_AFTER_CORRECTIONS_SQL = ("""
SELECT n.sk_id_curr, n.risk_score, n.risk_band, p.previous_band,
       n.risk_band IS DISTINCT FROM p.previous_band AS band_changed
FROM (WITH """ + BASE_APPLICATIONS_CTE + "," + SCORED_CTE.replace("FROM loan_applications", "FROM merged") + """
      SELECT sk_id_curr, risk_score, risk_band FROM scored) n
LEFT JOIN (WITH """ + SCORED_CTE + """
      SELECT sk_id_curr, risk_band AS previous_band FROM scored
      QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY loaded_at DESC, risk_band DESC) = 1) p
USING (sk_id_curr)""")
