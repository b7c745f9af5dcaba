"""Version histories from a table and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.operators.running import with_earlier
from scorewright.schemas import CORRECTION_CARRIED

HISTORY_COLUMNS = ["sk_id_curr", "version_no", "valid_from", "valid_to", "correction_id", *CORRECTION_CARRIED]


def application_versions(base: DataFrame, corrections: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every state that an application has had, with its time of validity.

    Version 1 is the row of ``base`` (one per id). Each correction ends the version
    before it; an upsert opens the next one, a delete leaves the id without any.
    Redelivered corrections count once, and of an id's corrections of one moment
    only that with the greatest id. Corrections of ids that ``base`` lacks give no
    rows. An id with very many corrections is spread over tasks.
    """
    payload = F.struct("correction_id", "op", *CORRECTION_CARRIED)
    changes = (corrections.join(base.select("sk_id_curr"), "sk_id_curr", "left_semi")
               .groupBy("sk_id_curr", "changed_at").agg(F.max(payload).alias("change"))
               .select("sk_id_curr", "changed_at", "change.*")
               .withColumns({"opens": (F.col("op") == "upsert").cast("long"), "backwards": -F.unix_micros("changed_at")}))
    # Read from the last change back, "earlier" rows are those that follow in time.
    changes = with_earlier(changes, "sk_id_curr", "backwards", ["opens"], ["backwards"], partitions=partitions)
    per_id = changes.groupBy("sk_id_curr").agg(F.sum("opens").alias("all_opened"), F.min("changed_at").alias("first_change"))
    later = changes.where("opens = 1").join(per_id.select("sk_id_curr", "all_opened"), "sk_id_curr").select(
        "sk_id_curr", (1 + F.col("all_opened") - F.col("earlier_opens")).cast("int").alias("version_no"),
        F.col("changed_at").alias("valid_from"), F.timestamp_micros(-F.col("earlier_backwards")).alias("valid_to"),
        "correction_id", *CORRECTION_CARRIED)
    first = base.join(per_id, "sk_id_curr", "left").select(
        "sk_id_curr", F.lit(1).alias("version_no"), F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("first_change").alias("valid_to"), F.lit(None).cast("long").alias("correction_id"), *CORRECTION_CARRIED)
    return first.union(later).select(*HISTORY_COLUMNS)
