"""Data-quality checks of the Silver and Gold loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.schemas import DECLARED_LENGTHS


def string_length_violations(rows: DataFrame, declared=DECLARED_LENGTHS) -> DataFrame:
    """Values longer (in code points) than their declared Gold length, one row
    per column and distinct value, with the rows using it."""
    parts = []
    for gold, src, limit in declared:
        v = F.col(src)
        parts.append(rows.where(F.char_length(v) > limit)
                     .groupBy(v.alias("value"))
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(gold).alias("column_name"), "value",
                             F.char_length("value").cast("int").alias("length"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def primary_key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows with a NULL key and distinct keys occurring twice or more."""
    parts = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        k = F.col(key)
        parts.append(per_key.agg(
            F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
            F.count(F.when(k.isNotNull() & (F.col("_n") > 1), 1)).cast("long").alias("duplicate_keys"),
        ).select(F.lit(name).alias("table_name"), "null_keys", "duplicate_keys"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_audit(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: fact rows whose non-NULL key has no dimension row."""
    parts = []
    for key, dim in dims.items():
        orphans = (fact.where(F.col(key).isNotNull()).select(key)
                   .join(dim.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti"))
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))
                     .select(F.lit(key).alias("foreign_key"), F.col("orphan_rows").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def row_reconciliation(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Source and fact row counts in one job over both tables."""
    tagged = (source.select(F.lit(1).alias("_s"), F.lit(0).alias("_f"))
              .unionByName(fact.select(F.lit(0).alias("_s"), F.lit(1).alias("_f"))))
    counts = tagged.agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("source_rows"),
                        F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("fact_rows"))
    return counts.withColumn("difference", F.col("fact_rows") - F.col("source_rows"))


def row_loss_by_cause(scored: DataFrame) -> DataFrame:
    """Why the fact has more or fewer rows than the source.

    Per id with k rows, j of them with a contract type, the fact holds j * k
    rows: k - j source rows never join, and j * (k - 1) rows are extra.
    """
    per_id = scored.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("k"),
        F.count("name_contract_type").alias("j"))
    tot = per_id.agg(F.sum(F.col("k") - F.col("j")).alias("null_contract_type"),
                     F.sum(F.col("j") * (F.col("k") - 1)).alias("repeated_id_fanout"))
    return tot.select(F.explode(F.array(
        F.struct(F.lit("null_contract_type").alias("reason"),
                 F.coalesce("null_contract_type", F.lit(0)).cast("long").alias("rows")),
        F.struct(F.lit("repeated_id_fanout").alias("reason"),
                 F.coalesce("repeated_id_fanout", F.lit(0)).cast("long").alias("rows")),
    )).alias("r")).select("r.reason", "r.rows")


def quality_gate(checks: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per check: its value (a one-row, one-column DataFrame) and
    whether it is 0. A NULL value fails."""
    parts = [df.select(F.lit(name).alias("check_name"), F.col(df.columns[0]).cast("long").alias("value"))
             for name, df in checks]
    gate = reduce(DataFrame.unionByName, parts)
    return gate.withColumn("passed", F.coalesce(F.col("value") == 0, F.lit(False)))
