"""Profiling of raw application rows: counts, missing values, ranges.

All of these are single-pass global aggregates: each task computes partial
results and only those partials are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.columns import is_missing
from scorewright.schemas import EMPLOYMENT_SENTINEL, RESIDUAL_OUTLIER_LIMIT

NULL_PROFILE_COLUMNS = [
    ("null_income", "amt_income_total"), ("null_credit", "amt_credit"),
    ("null_employed", "days_employed"), ("null_ext1", "ext_source_1"),
    ("null_ext2", "ext_source_2"), ("null_ext3", "ext_source_3"),
]


def row_count(df: DataFrame, name: str = "total_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def row_total(df: DataFrame) -> int:
    """The row count of ``df`` as a number: one aggregate job whose single
    row reaches the driver, for use as a literal denominator."""
    return int(df.agg(F.count(F.lit(1))).first()[0])


def count_where(df: DataFrame, condition, name: str) -> DataFrame:
    """Rows satisfying a predicate; 0 when none does. The predicate is a
    filter, so it reaches the Parquet scan and row groups whose statistics
    exclude it are skipped."""
    return df.where(condition).agg(F.count(F.lit(1)).alias(name))


def default_case_count(df: DataFrame) -> DataFrame:
    return count_where(df, F.col("target") == 1, "default_case")


def sentinel_count(df: DataFrame, column: str = "days_employed", value: int = EMPLOYMENT_SENTINEL) -> DataFrame:
    return count_where(df, F.col(column) == value, "sentinel_rows")


def residual_outlier_count(silver: DataFrame, column: str = "days_employed",
                           limit: int = RESIDUAL_OUTLIER_LIMIT) -> DataFrame:
    return count_where(silver, F.col(column) > limit, "anomaly_count")


def null_profile(df: DataFrame, columns=NULL_PROFILE_COLUMNS) -> DataFrame:
    """Missing values (NULL, and NaN in double columns) per column, as sums,
    so that an empty table gives NULLs."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    exprs = []
    for alias, c in columns:
        miss = is_missing(c) if c in doubles else F.col(c).isNull()
        exprs.append(F.sum(F.when(miss, 1).otherwise(0)).cast("long").alias(alias))
    return df.agg(*exprs)


def column_range(df: DataFrame, column: str = "days_employed") -> DataFrame:
    return df.agg(F.min(column).alias("min_val"), F.max(column).alias("max_val"))


def value_distribution(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows per value of a column."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
