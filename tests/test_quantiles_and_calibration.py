"""Distributed exact quantiles and isotonic calibration against brute force
on small built inputs with ties, NULLs, NaN and one heavy value."""

from __future__ import annotations

import math
import random

import pytest

from scorewright.operators.isotonic import isotonic_blocks, pool_blocks
from scorewright.operators.quantiles import exact_quantiles


def interpolated(values: list[float], p: float) -> float:
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo = math.floor(pos)
    if lo + 1 < len(v):
        return v[lo] + (v[lo + 1] - v[lo]) * (pos - lo)
    return v[lo]


@pytest.mark.parametrize("size,bins,fetch_limit,accuracy", [
    (700, 4, 16, 10000),     # brackets small enough to fetch at once
    (700, 4, 16, 20),        # wide brackets, refined by histograms
    (40, 4, 16, 1000000),    # brackets narrower than a rank step: they miss and fall back
])
def test_exact_quantiles_match_sorting(spark, size, bins, fetch_limit, accuracy):
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b", None):
        for _ in range(size):
            roll = rnd.random()
            if roll < 0.05:
                v = None
            elif roll < 0.08:
                v = float("nan")
            elif roll < 0.4:
                v = 2.5  # one heavy value
            else:
                v = round(rnd.uniform(-1e6, 1e6), rnd.choice([0, 3, 9]))
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.33, 0.5, 0.67, 0.999, 1.0]
    got = exact_quantiles(df, "v", probs, by=["g"], bins=bins, fetch_limit=fetch_limit, accuracy=accuracy)
    for g in ("a", "b", None):
        vals = [v for gg, v in rows if gg == g and v is not None and not math.isnan(v)]
        assert got[(g,)] == pytest.approx([interpolated(vals, p) for p in probs], rel=1e-12)


def test_exact_quantiles_of_two_values_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantiles(df, "v", [0.5])[()] == [2.5]


def brute_force_pava(pairs: list[tuple[float, int]]) -> list[tuple]:
    """Blocks of equal scores, then merge the first strictly decreasing
    adjacent pair until none is left."""
    blocks: list[list] = []
    for s, t in sorted(pairs):
        if blocks and blocks[-1][0] == s:
            blocks[-1][2] += 1
            blocks[-1][3] += t
        else:
            blocks.append([s, s, 1, t])
    merged = True
    while merged:
        merged = False
        for i in range(len(blocks) - 1):
            a, b = blocks[i], blocks[i + 1]
            if a[3] * b[2] > b[3] * a[2]:
                blocks[i:i + 2] = [[a[0], b[1], a[2] + b[2], a[3] + b[3]]]
                merged = True
                break
    return [(a, b, n, d) for a, b, n, d in blocks]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_isotonic_blocks_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(600):
        s = rnd.choice([round(rnd.uniform(0, 100), 1), 50.0])  # ties and one heavy score
        t = 1 if rnd.random() < 0.1 + s / 200 else 0
        rows.append((s, t))
    odd = [(None, 1), (float("nan"), 0), (12.0, None)]
    df = spark.createDataFrame(rows + odd, "risk_score double, target int")
    got = [tuple(r) for r in isotonic_blocks(df, "risk_score", "target", partitions=7, fanout=2)
           .select("score_min", "score_max", "applicants", "defaults").collect()]
    assert got == brute_force_pava(rows)
    rates = [d / n for _, _, n, d in got]
    assert rates == sorted(rates)
    assert sum(n for _, _, n, _ in got) == len(rows)


def test_equal_rates_stay_apart_and_decrease_pools():
    assert pool_blocks([[1, 1, 2, 1], [2, 2, 4, 2]]) == [[1, 1, 2, 1], [2, 2, 4, 2]]
    assert pool_blocks([[1, 1, 1, 1], [2, 2, 1, 0], [3, 3, 1, 1]]) == [[1, 2, 2, 1], [3, 3, 1, 1]]


def test_isotonic_blocks_of_empty_input(spark):
    df = spark.createDataFrame([(None, 1)], "risk_score double, target int")
    assert isotonic_blocks(df, "risk_score", "target").count() == 0
