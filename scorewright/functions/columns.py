"""Scalar column expressions shared by the batch and streaming jobs.

Each function returns a ``Column`` built from built-in functions only, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewright.schemas import BANDS, EMPLOYMENT_SENTINEL

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that it counts as missing and never compares."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column) -> Column:
    """True for NULL and for NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def sentinel_flag(c: str | Column, value: int = EMPLOYMENT_SENTINEL) -> Column:
    """1 where the column holds the placeholder, else 0 (also 0 on NULL)."""
    return F.when(col(c) == value, F.lit(1)).otherwise(F.lit(0)).cast("int")


def nullify(c: str | Column, value: int = EMPLOYMENT_SENTINEL) -> Column:
    """The column with the placeholder replaced by NULL."""
    c = col(c)
    return F.when(c != value, c)


def years_from_days(c: str | Column) -> Column:
    """Absolute day count in years of 365 days; NULL stays NULL."""
    return F.abs(col(c).cast("double")) / F.lit(365.0)


def whole_years_from_days(c: str | Column) -> Column:
    """Whole years of 365 days, rounded down."""
    return F.floor(F.abs(col(c).cast("double")) / F.lit(365.0)).cast("int")


def guarded_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator when the denominator is positive, else NULL."""
    d = col(denominator)
    return F.when(d > 0, col(numerator) / d)


def tenure_points(years: str | Column, null_points: int = 15, lt1_points: int = 10,
                  lt3_points: int = 5) -> Column:
    """Points for employment stability: unknown, under 1 year, under 3 years."""
    y = col(years)
    return (F.when(y.isNull(), F.lit(null_points))
            .when(y < 1, F.lit(lt1_points))
            .when(y < 3, F.lit(lt3_points))
            .otherwise(F.lit(0)))


def band_from_cutoffs(score: str | Column, low_cut: Column | float | None,
                      high_cut: Column | float | None, labels=BANDS) -> Column:
    """Low at or below the first cut-off, Medium at or below the second,
    otherwise High. A NULL score (or a NULL cut-off) falls to High."""
    s = col(score)
    lo = low_cut if isinstance(low_cut, Column) else F.lit(low_cut).cast("double")
    hi = high_cut if isinstance(high_cut, Column) else F.lit(high_cut).cast("double")
    return F.when(s <= lo, F.lit(labels[0])).when(s <= hi, F.lit(labels[1])).otherwise(F.lit(labels[2]))


def band_rank(band: str | Column) -> Column:
    """1, 2, 3 for Low, Medium, High; used to order band reports."""
    b = col(band)
    return F.when(b == BANDS[0], 1).when(b == BANDS[1], 2).when(b == BANDS[2], 3)


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def lag_micros(later: str | Column, earlier: str | Column) -> Column:
    return F.unix_micros(col(later)) - F.unix_micros(col(earlier))


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double, NULL when it is zero."""
    return F.when(denominator != 0, F.lit(100.0) * numerator.cast("double") / denominator.cast("double"))
