"""Score stability and band calibration against brute-force versions on
small rows built here, with NULL and NaN scores, unknown outcomes and scores
that tie with the bin edges and cut-offs."""

from __future__ import annotations

import bisect
import math
import random

import pytest

from scorewright.operators.isotonic import band_calibration, isotonic_blocks
from scorewright.operators.ranking import auc_by_group
from scorewright.operators.stability import PSI_FLOOR, psi_by_group
from scorewright.plans import model_reports
from scorewright.plans.layers import layers
from tests.conftest import ODD_DIR, SMALL_DIR
from tests.test_quantiles_and_calibration import interpolated


def brute_psi(rows: list[tuple[str, float]]) -> dict[str, float]:
    scores = sorted(s for _, s in rows)
    edges = [interpolated(scores, p / 10) for p in range(1, 10)]

    def bin_of(s):
        return sum(1 for e in edges if s > e)

    ref = [0] * 10
    for _, s in rows:
        ref[bin_of(s)] += 1
    out = {}
    for g in sorted({g for g, _ in rows}):
        mine = [s for h, s in rows if h == g]
        cnt = [0] * 10
        for s in mine:
            cnt[bin_of(s)] += 1
        total = 0.0
        for i in range(10):
            a = max(cnt[i] / len(mine), PSI_FLOOR)
            e = max(ref[i] / len(rows), PSI_FLOOR)
            total += (a - e) * math.log(a / e)
        out[g] = total
    return out


def test_psi_by_group_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g, shift in [("a", 0.0), ("b", 0.0), ("c", 15.0)]:
        for _ in range(300):
            rows.append((g, float(round(rnd.gauss(50 + shift, 10)))))  # rounded: many ties at the edges
    odd = [("a", None), ("b", float("nan")), ("d", None)]
    df = spark.createDataFrame(rows + odd, "g string, s double")
    got = {r["g"]: r for r in psi_by_group(df, "s", "g", "g").collect()}
    want = brute_psi(rows)
    assert set(got) == set(want)
    for g, v in want.items():
        assert got[g]["psi"] == pytest.approx(v, rel=1e-9, abs=1e-12)
        assert got[g]["scored"] == sum(1 for h, _ in rows if h == g)
    assert got["c"]["stability"] == "shift"
    assert got["a"]["psi"] < got["c"]["psi"]


def brute_band_pd(rows, blocks, lo, hi):
    starts = [b[0] for b in blocks]
    per: dict[str, list[float]] = {}
    for s, t in rows:
        if s is None or (isinstance(s, float) and math.isnan(s)) or t is None:
            continue
        i = bisect.bisect_right(starts, s) - 1
        smin, smax, n, d = blocks[i]
        assert smin <= s <= smax
        band = "Low" if s <= lo else ("Medium" if s <= hi else "High")
        per.setdefault(band, []).append(d / n)
    return {b: (len(v), sum(v), min(v), max(v)) for b, v in per.items()}


@pytest.mark.parametrize("seed", [3, 4])
def test_band_calibration_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(500):
        s = float(rnd.randint(0, 60))
        t = 1 if rnd.random() < 0.05 + s / 100 else 0
        rows.append((s, t))
    rows += [(None, 1), (float("nan"), 0), (30.0, None), (30.0, None)]
    df = spark.createDataFrame(rows, "risk_score double, target int")
    blocks = isotonic_blocks(df, "risk_score", "target", partitions=5, fanout=2)
    got_blocks = [tuple(r) for r in blocks.select("score_min", "score_max", "applicants", "defaults").collect()]
    # Cut-offs inside the widest blocks, so that blocks straddle them.
    wide = sorted(got_blocks, key=lambda b: b[1] - b[0], reverse=True)
    lo = (wide[0][0] + wide[0][1]) / 2
    hi = (wide[1][0] + wide[1][1]) / 2
    lo, hi = min(lo, hi), max(lo, hi)
    banded = df.selectExpr("risk_score", "target",
                           f"CASE WHEN risk_score <= {lo} THEN 'Low' WHEN risk_score <= {hi} THEN 'Medium' "
                           "ELSE 'High' END AS risk_band")
    got = {r["risk_band"]: r for r in band_calibration(banded, blocks, lo, hi).collect()}
    want = brute_band_pd(rows, got_blocks, lo, hi)
    assert set(got) == set(want)
    for b, (n, expected, pmin, pmax) in want.items():
        assert got[b]["applicants"] == n
        assert got[b]["expected_defaults"] == pytest.approx(expected, rel=1e-9)
        assert got[b]["pd_min"] == pytest.approx(pmin) and got[b]["pd_max"] == pytest.approx(pmax)
    # The calibrated defaults add up to the observed ones.
    assert sum(r["expected_defaults"] for r in got.values()) == pytest.approx(
        sum(t for s, t in rows if t is not None and s is not None and not math.isnan(s)))


@pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR], ids=["sf0.001", "odd"])
def test_calibrated_band_pd_on_tables(spark, folder):
    lay = layers(spark, folder)
    scored = [(r["risk_score"], r["target"]) for r in lay.scored().select("risk_score", "target").collect()]
    blocks = [tuple(r) for r in lay.calibration().select("score_min", "score_max", "applicants", "defaults")
              .collect()]
    want = brute_band_pd(scored, blocks, lay.cutoffs.low, lay.cutoffs.high)
    got = {r["risk_band"]: r for r in model_reports.calibrated_band_pd(spark, folder).collect()}
    assert set(got) == set(want)
    for b, (n, expected, pmin, pmax) in want.items():
        observed = [t for s, t in scored if t is not None and s is not None and not math.isnan(s)
                    and ("Low" if s <= lay.cutoffs.low else "Medium" if s <= lay.cutoffs.high else "High") == b]
        assert got[b]["applicants"] == n == len(observed)
        assert got[b]["defaults"] == sum(observed)
        assert got[b]["calibrated_pd_pct"] == pytest.approx(100.0 * expected / n, rel=1e-9)
        assert got[b]["observed_default_rate_pct"] == pytest.approx(100.0 * sum(observed) / n, rel=1e-12)
        assert got[b]["pd_min_pct"] == pytest.approx(100.0 * pmin) and got[b]["pd_max_pct"] == pytest.approx(100.0 * pmax)


def test_auc_by_group_matches_pair_counting(spark):
    rnd = random.Random(5)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(250):
            s = float(rnd.randint(0, 40))  # few distinct scores: many ties
            rows.append((g, s, 1 if rnd.random() < 0.1 + s / 80 else 0))
    rows += [("a", None, 1), ("b", float("nan"), 0), ("a", 3.0, None), ("d", 1.0, 1), ("d", 2.0, 1)]
    df = spark.createDataFrame(rows, "g string, s double, t int")
    got = {r["g"]: r for r in auc_by_group(df, "s", "t", "g", "g", partitions=7).collect()}
    for g in ("a", "b", "c"):
        pairs = [(s, t) for h, s, t in rows if h == g and s is not None and s == s and t is not None]
        pos = [s for s, t in pairs if t == 1]
        neg = [s for s, t in pairs if t == 0]
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        assert got[g]["applicants"] == len(pairs) and got[g]["defaults"] == len(pos)
        assert got[g]["auc"] == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
    assert got["d"]["auc"] is None and got["d"]["defaults"] == 2
