"""Cleaning, feature and scoring rules on hand-computed rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorewright.functions.columns import band_from_cutoffs
from scorewright.functions.scorecard import V1, V2
from scorewright.operators import silver as silver_ops
from scorewright.schemas import APPLICATION_SCHEMA

T0 = dt.datetime(2024, 5, 1)


def row(i, **kw):
    base = {f.name: None for f in APPLICATION_SCHEMA.fields}
    base.update(sk_id_curr=i, target=0, amt_income_total=100.0, amt_credit=300.0, amt_annuity=30.0,
                days_birth=-365 * 40 - 10, days_employed=-730, ext_source_2=0.5, ext_source_3=0.5,
                application_ts=T0, loaded_at=T0, source_file="f")
    base.update(kw)
    return tuple(base[f.name] for f in APPLICATION_SCHEMA.fields)


@pytest.fixture
def silver(spark):
    rows = [
        row(1),                                              # two years employed: 5 tenure points
        row(2, days_employed=365243),                        # placeholder: flagged and nulled
        row(3, days_employed=None),                          # unknown from the start
        row(4, amt_income_total=0.0, amt_annuity=-5.0),      # ratios undefined
        row(5, ext_source_2=float("nan"), ext_source_3=None),  # imputed
        row(6, days_employed=-100, amt_income_total=-50.0),
    ]
    df = spark.createDataFrame(rows, APPLICATION_SCHEMA)
    out, medians = silver_ops.to_silver(df)
    return {r.sk_id_curr: r for r in out.withColumn("v1", V1.score()).withColumn("v2", V2.score()).collect()}, \
        medians


def test_placeholder_flag_and_null(silver):
    rows, _ = silver
    assert (rows[2].is_employment_anomaly, rows[2].days_employed, rows[2].employment_years) == (1, None, None)
    assert (rows[3].is_employment_anomaly, rows[3].days_employed) == (0, None)
    assert rows[1].employment_years == pytest.approx(2.0)
    assert rows[1].age_years == 40


def test_ratios_need_positive_denominator(silver):
    rows, _ = silver
    assert rows[1].debt_to_income_ratio == 3.0 and rows[1].credit_annuity_ratio == 10.0
    assert rows[4].debt_to_income_ratio is None and rows[4].credit_annuity_ratio is None
    assert rows[6].debt_to_income_ratio is None


def test_nan_counts_as_missing_and_is_imputed(silver):
    rows, medians = silver
    assert medians == {"ext_source_2": 0.5, "ext_source_3": 0.5}
    assert rows[5].ext_source_2 == 0.5 and rows[5].ext_source_3 == 0.5


def test_score_terms(silver):
    rows, _ = silver
    # leverage 3 * w + tenure 5 + 0.5 * 40 + 0.5 * 40 + 0
    assert rows[1].v2 == pytest.approx(3 + 5 + 20 + 20)
    assert rows[1].v1 == pytest.approx(15 + 5 + 10 + 10)
    # placeholder row: 15 tenure points for the nulled value and 10 for the flag
    assert rows[2].v2 - rows[1].v2 == pytest.approx(15 - 5 + 10)
    # unknown from the start: 15 points, no flag
    assert rows[3].v2 - rows[1].v2 == pytest.approx(15 - 5)
    # undefined ratio scores as 3
    assert rows[4].v2 == pytest.approx(rows[1].v2)
    # under one year employed: 10 points
    assert rows[6].v2 - rows[1].v2 == pytest.approx(10 - 5)


def test_bands_are_upper_inclusive_and_null_is_high(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.5,), (3.0,), (3.5,), (None,)], "s double")
    got = [r.b for r in df.select(band_from_cutoffs("s", 2.0, 3.0).alias("b")).collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "High", "High"]


def test_better_bureau_score_never_raises_risk(spark):
    df = spark.createDataFrame([(0.2, 0.3), (0.4, 0.3), (0.4, 0.6)], "ext_source_2 double, ext_source_3 double")
    df = df.select("*", F.lit(1.0).alias("debt_to_income_ratio"), F.lit(5.0).alias("employment_years"),
                   F.lit(0).alias("is_employment_anomaly"))
    scores = [r.s for r in df.select(V2.score().alias("s")).collect()]
    assert scores[0] > scores[1] > scores[2]
