"""The application fact stored in folders of consecutive keys, so that a change to
some rows rewrites only the folders that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.session import new_work_dir
from scorewright.sources.tables import VersionedTable, file_statuses, write_and_read

ROWS_PER_FOLDER = 1_000_000
FOLDER = "key_range"


class StoredFact:
    """The fact below one folder. ``fact_key`` runs from 1 without gaps, so no
    folder holds more than ``rows_per_folder`` rows.

    Changed folders are first stored aside and then put in place. Spark swaps
    them one by one; if a run stops in between, the next one puts the stored
    folders in place again before it does anything else.
    """

    def __init__(self, spark: SparkSession, root: str, rows_per_folder: int = ROWS_PER_FOLDER):
        self.spark, self.path, self.rows_per_folder = spark, f"{root.rstrip('/')}/fact", rows_per_folder
        self.staged, self.placed = (VersionedTable(spark, f"{root.rstrip('/')}/{name}") for name in ("staged", "placed"))

    def exists(self) -> bool:
        return bool(file_statuses(self.spark, f"{self.path}/_SUCCESS"))

    def publish(self, fact: DataFrame) -> None:
        """Store a newly built fact. Its rows lie in the order of their keys, so a
        task holds few folders and nothing is moved."""
        folder = F.floor((F.col("fact_key") - 1) / F.lit(self.rows_per_folder)).cast("int")
        (fact.withColumn(FOLDER, folder).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(FOLDER).parquet(self.path))

    def stored(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def rows(self) -> DataFrame:
        return self.stored().drop(FOLDER)

    def refresh(self, outcomes: DataFrame) -> int:
        """Set is_default to the current outcome of each row's application, where
        there is one, and return the number of folders rewritten."""
        self.place_staged()
        current = outcomes.select("sk_id_curr", F.col("target").cast("int").alias("_outcome")).where("_outcome is not null")
        flags = self.stored().select(FOLDER, "fact_key", "sk_id_curr", "is_default").join(current, "sk_id_curr")
        changed = write_and_read(flags.where(~F.col("_outcome").eqNullSafe(F.col("is_default"))).select(FOLDER, "fact_key", "_outcome"),
                                 new_work_dir(self.spark, "changed-flags") + "/rows")
        folders = [r[0] for r in changed.select(FOLDER).distinct().collect()]  # one per million rows at most
        if folders:
            fact = self.stored().where(F.col(FOLDER).isin(folders))
            flag = F.coalesce("_outcome", "is_default").alias("is_default")
            self.staged.replace(fact.join(changed.drop(FOLDER), "fact_key", "left").select(
                *[flag if c == "is_default" else F.col(c) for c in fact.columns]))
            self.place_staged()
        return len(folders)

    def place_staged(self) -> None:
        """Put the folders stored last in place, unless that is done."""
        if len(self.placed.versions()) < len(self.staged.versions()):
            staged = self.staged.current()
            (staged.hint("rebalance", FOLDER).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(FOLDER).parquet(self.path))
            self.placed.replace(staged.select(FOLDER).distinct())
