"""Bronze to Silver: cleaning, imputation and engineered features.

The cleaning rules are projections: nothing is updated in place, so Bronze
stays the immutable source of truth and the anomaly flag is computed from the
raw value before the placeholder is nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.columns import (guarded_ratio, nan_to_null, nullify, sentinel_flag,
                                           whole_years_from_days, years_from_days)
from scorewright.operators.quantiles import exact_quantiles
from scorewright.schemas import DOUBLE_SOURCE_COLUMNS, EMPLOYMENT_SENTINEL, SILVER_COLUMNS

IMPUTED_COLUMNS = ("ext_source_2", "ext_source_3")
DROPPED_COLUMNS = ("ext_source_1",)


def clean(bronze: DataFrame, sentinel: int = EMPLOYMENT_SENTINEL) -> DataFrame:
    """NaN becomes NULL in every double column; the employment placeholder is
    flagged (``is_employment_anomaly``) and then nulled. Text is untouched."""
    out = bronze
    for c in DOUBLE_SOURCE_COLUMNS:
        if c in bronze.columns:
            out = out.withColumn(c, nan_to_null(c))
    out = out.withColumn("is_employment_anomaly", sentinel_flag("days_employed", sentinel))
    return out.withColumn("days_employed", nullify("days_employed", sentinel))


def fit_medians(cleaned: DataFrame, columns=IMPUTED_COLUMNS) -> dict[str, float | None]:
    """Exact interpolated medians of the given columns over all rows, in one
    set of passes: the columns are stacked into (name, value) pairs and the
    name is the quantile group."""
    stacked = cleaned.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("kv")).select("kv.column", "kv.value")
    res = exact_quantiles(stacked, "value", [0.5], by=["column"])
    return {c: res.get((c,), [None])[0] for c in columns}


def impute(cleaned: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill NULLs with the given medians; a NULL median leaves them NULL."""
    out = cleaned
    for c, m in medians.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(m).cast("double")))
    return out


def add_features(df: DataFrame) -> DataFrame:
    """Age, employment length and the two affordability ratios."""
    return (df.withColumn("age_years", whole_years_from_days("days_birth"))
            .withColumn("employment_years", years_from_days("days_employed"))
            .withColumn("debt_to_income_ratio", guarded_ratio("amt_credit", "amt_income_total"))
            .withColumn("credit_annuity_ratio", guarded_ratio("amt_credit", "amt_annuity")))


def to_silver(bronze: DataFrame, medians: dict[str, float | None] | None = None,
              keep: list[str] | None = None) -> tuple[DataFrame, dict[str, float | None]]:
    """Clean, impute and derive features. Medians are fitted on the input
    unless given (frozen parameters). ``keep`` names extra columns to carry
    through after the Silver columns, such as a file name and line number."""
    cleaned = clean(bronze)
    if medians is None:
        medians = fit_medians(cleaned)
    silver = add_features(impute(cleaned, medians))
    extra = [c for c in (keep or []) if c not in SILVER_COLUMNS]
    return silver.select(*SILVER_COLUMNS, *extra), medians
