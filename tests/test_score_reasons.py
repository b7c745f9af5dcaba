"""Reasons for scores against a row-by-row version."""

from __future__ import annotations

import statistics

import pytest

from scorewright.operators.reasons import REASONS
from scorewright.plans.layers import layers
from scorewright.plans.model_reports import score_reason_codes
from tests.conftest import ODD_DIR, SMALL_DIR, assert_same_rows


def points(r, card):
    years, dti = r.employment_years, r.debt_to_income_ratio
    tenure = card.tenure_null_points if years is None else card.tenure_lt1_points if years < 1 else card.tenure_lt3_points if years < 3 else 0
    shortfall = [None if x is None else 1.0 - x for x in (r.ext_source_2, r.ext_source_3)]
    terms = [card.leverage_if_null if dti is None else dti, tenure, *shortfall, r.is_employment_anomaly]
    return [None if t is None else t * w for t, w in zip(terms, card.weights())]


@pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR], ids=["sf0.001", "odd"])
def test_reasons_match_brute_force(spark, folder):
    load = layers(spark, folder)
    found = score_reason_codes(spark, folder)
    rows, card = load.scored().collect(), load.active_card()
    parts = [points(r, card) for r in rows]
    norms = [statistics.median(p for p in column if p is not None) for column in zip(*parts)]
    cut = {"Medium": load.cutoffs.low, "High": load.cutoffs.high}
    want = []
    for r, terms in zip(rows, parts):
        excess = [(n - p, i) for i, (p, n) in enumerate(zip(terms, norms)) if p is not None and p - n > 0.000001]
        above = r.risk_score - cut[r.risk_band] if r.risk_band in cut and r.risk_score is not None else None
        assert above is None or above > 0
        want.append((r.sk_id_curr, r.risk_score, r.risk_band, ",".join(REASONS[i] for _, i in sorted(excess)), above))
    got = [(*r[:3], ",".join(r.reasons), r.points_above_lower_band) for r in found.collect()]
    assert_same_rows(got, want, found.columns)
