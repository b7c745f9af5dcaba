"""The survival curve and the lift's interval on built rows, against plain loops."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from scorewright.operators.resampling import lift_interval
from scorewright.operators.survival import followed_days, survival_curve
from scorewright.plans import scoring_reports, validation_reports
from tests.conftest import SMALL_DIR, assert_same_rows

START = datetime(2024, 3, 1, 12)


def plain_curve(applications, outcomes):
    ends = []
    for i, start, band in applications:
        own = [(at, target) for j, at, target in outcomes if j == i and target is not None and at >= start]
        if own:
            defaults = [at for at, target in own if target == 1]
            ends.append((band, ((min(defaults) if defaults else max(own)[0]) - start).days, bool(defaults)))
    rows = []
    for band in {e[0] for e in ends}:
        free = 1.0
        for day in sorted({d for b, d, bad in ends if b == band and bad}):
            at_risk = sum(b == band and d >= day for b, d, _ in ends)
            defaults = sum(e == (band, day, True) for e in ends)
            free *= 1 - defaults / at_risk
            rows.append((band, day, at_risk, defaults, 100 * free))
    return rows


def test_survival_with_lost_sight_early_outcomes_and_a_last_default(spark):
    rng = random.Random(3)
    applications = [(i, START + timedelta(hours=rng.randrange(50)), rng.choice(["Low", "High"])) for i in range(60)]
    applications.append((100, START, "Medium"))  # the only one of its band: nobody is left after its default
    outcomes = [(rng.choice([1, 1, 1, *range(70)]), START + timedelta(hours=rng.randrange(-20, 400)), rng.choice([0, 0, 0, 1, None])) for _ in range(300)]
    outcomes += outcomes[:40] + [(100, START + timedelta(days=2), 1), (100, START + timedelta(days=9), 0)]
    found = survival_curve(followed_days(spark.createDataFrame(applications, "sk_id_curr long, application_ts timestamp, risk_band string"),
                                         spark.createDataFrame(outcomes, "sk_id_curr long, observed_at timestamp, target int"), ["risk_band"]), "risk_band")
    expected = plain_curve(applications, outcomes)
    assert ("Medium", 2, 1, 1, 0.0) in expected
    assert_same_rows([tuple(r) for r in found.collect()], expected, found.columns)


@pytest.mark.parametrize("low,high", [((400, 16), (400, 62)), ((300, 4), (90, 9)), ((5000, 200), (4000, 210))])
def test_interval_covers_resamples_drawn_row_by_row(low, high):
    rows = np.repeat([0, 1, 2, 3, 4], [low[0] - low[1], low[1], high[0] - high[1], high[1], 500])  # 4: the band between
    rng = np.random.default_rng(11)
    lifts = []
    for _ in range(4000):
        good_low, bad_low, good_high, bad_high, _ = np.bincount(rng.choice(rows, len(rows)), minlength=5)
        lifts.append(bad_high / (good_high + bad_high) / (bad_low / (good_low + bad_low)) if bad_low else np.inf)
    lower, upper = lift_interval(low, high)
    assert 0.01 < np.mean(np.array(lifts) < lower) < 0.05
    assert 0.01 < np.mean(np.array(lifts) > upper) < 0.05


def test_no_default_in_low_in_many_resamples():
    lower, upper = lift_interval((50, 1), (50, 10))
    assert 0 < lower < upper == np.inf


def test_lift_report(spark):
    row = validation_reports.band_lift_confidence(spark, SMALL_DIR).first()
    assert row.lift == pytest.approx(scoring_reports.band_lift(spark, SMALL_DIR).first().lift)
    assert row.lift_low < row.lift < row.lift_high
    assert row == validation_reports.band_lift_confidence(spark, SMALL_DIR).first()
