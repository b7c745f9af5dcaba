"""Bronze, Silver, scored Silver and Gold layers, stored once per input.

Every layer is written as Parquet under a run folder inside the session's
shared checkpoint folder and read back, so later steps scan compact files
instead of recomputing lineage, and a lost executor only costs the tasks of
the current step. The layers of one input folder are built once per session
and reused by every report on top of them; a change to the input files
(size or modification time) triggers a rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.scorecard import Scorecard, scorecard_by_name
from scorewright.operators import scoring, silver as silver_ops, star as star_ops
from scorewright.operators.isotonic import isotonic_blocks
from scorewright.operators.scoring import Cutoffs
from scorewright.session import new_work_dir
from scorewright.sources.tables import read_table, table_path, table_signature, write_and_read

ACTIVE_SCORECARD = "v2"


@dataclass
class Layers:
    spark: SparkSession
    data_dir: str
    work_dir: str
    _tables: dict = field(default_factory=dict)
    medians: dict | None = None
    card: Scorecard | None = None
    cutoffs: Cutoffs | None = None
    source: DataFrame | None = None
    _keyed: DataFrame | None = None

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def stored(self, name: str) -> DataFrame | None:
        return self._tables.get(name)

    def store(self, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        out = write_and_read(df, self.path(name), partition_by)
        self._tables[name] = out
        return out

    # ---- layers ---------------------------------------------------------
    def applications(self) -> DataFrame:
        """The Bronze rows: the given source, else the application table."""
        if self.source is not None:
            return self.source
        return read_table(self.spark, self.data_dir, "loan_applications")

    def silver(self) -> DataFrame:
        got = self.stored("silver")
        if got is None:
            df, self.medians = silver_ops.to_silver(self.applications())
            got = self.store("silver", df)
        return got

    def active_card(self) -> Scorecard:
        if self.card is None:
            self.card = scorecard_by_name(read_table(self.spark, self.data_dir, "scorecards"), ACTIVE_SCORECARD)
        return self.card

    def scored(self) -> DataFrame:
        got = self.stored("scored")
        if got is None:
            sv = self.silver()
            df, self.cutoffs = scoring.score_and_band(sv, self.active_card())
            got = self.store("scored", df)
            self.parameters()  # the fitted values belong to the load
        return got

    def parameters(self) -> DataFrame:
        """The fitted medians and cut-offs of the active scorecard as a
        stored one-row table, with the row and scored-row counts."""
        got = self.stored("scoring_parameters")
        if got is None:
            scored = self.scored()
            counts = scored.agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                                F.count("risk_score").cast("long").alias("n_scored")).first()
            fitted = self.spark.createDataFrame(
                [(self.active_card().scorecard, self.medians.get("ext_source_2"), self.medians.get("ext_source_3"),
                  self.cutoffs.low, self.cutoffs.high, counts["n_rows"], counts["n_scored"])],
                "scorecard string, median_ext2 double, median_ext3 double, p_low double, p_high double, "
                "n_rows long, n_scored long")
            got = self.store("scoring_parameters", fitted)
        return got

    def calibration(self) -> DataFrame:
        """Isotonic blocks of the active score against the observed outcome,
        stored so the curve and the reports on it share one fit."""
        got = self.stored("calibration_blocks")
        if got is None:
            got = self.store("calibration_blocks", isotonic_blocks(self.scored(), "risk_score", "target"))
        return got.orderBy("score_min")

    def keyed(self) -> DataFrame:
        """The scored rows with their client keys."""
        if self._keyed is None:
            self._keyed = star_ops.key_scored_rows(self.scored())
        return self._keyed

    def dim_client(self) -> DataFrame:
        got = self.stored("dim_client")
        return self.store("dim_client", star_ops.dim_client(self.keyed())) if got is None else got

    def dim_loan_type(self) -> DataFrame:
        got = self.stored("dim_loan_type")
        return self.store("dim_loan_type", star_ops.dim_loan_type(self.applications())) if got is None else got

    def dim_risk_band(self) -> DataFrame:
        got = self.stored("dim_risk_band")
        return self.store("dim_risk_band", star_ops.dim_risk_band(self.spark, self.active_card())) if got is None else got

    def fact(self) -> DataFrame:
        got = self.stored("fact")
        if got is None:
            got = self.store("fact", star_ops.fact_loan_application(self.keyed(), self.dim_loan_type(), self.dim_risk_band()))
        return got

    def star(self) -> star_ops.Star:
        return star_ops.Star(self.dim_client(), self.dim_loan_type(), self.dim_risk_band(), self.fact())


_CACHE: dict = {}


def layers(spark: SparkSession, data_dir: str) -> Layers:
    """The layers of an input folder for this session (built lazily)."""
    tables = ("loan_applications", "scorecards")
    key = (spark.sparkContext.applicationId, data_dir, tuple(table_signature(spark, table_path(data_dir, t)) for t in tables))
    got = _CACHE.get(key)
    if got is None:
        got = Layers(spark, data_dir, new_work_dir(spark, "layers"))
        _CACHE[key] = got
    return got


def fresh_layers(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> Layers:
    """Layers built from scratch, not shared with other jobs; ``source``
    replaces the application table as Bronze input (the scorecards still
    come from ``data_dir``)."""
    return Layers(spark, data_dir, new_work_dir(spark, "layers"), source=source)


def fact_star_view(star: star_ops.Star) -> DataFrame:
    """Fact rows with their dimension attributes; the band and loan type
    dimensions are tiny and broadcast, the client join shuffles on its key."""
    f = star.fact
    f = f.join(F.broadcast(star.dim_risk_band.select("risk_band_key", "risk_band")), "risk_band_key", "left")
    f = f.join(star.dim_loan_type, "loan_type_key", "left")
    c = star.dim_client.select("client_key", "gender", "age_years", "education_type", "occupation_type")
    return f.join(c, "client_key", "left")
