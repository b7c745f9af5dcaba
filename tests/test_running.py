"""Running totals, quantiles of many groups and application histories against brute force on rows built here."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from scorewright.operators.quantiles import quantiles_by_group
from scorewright.operators.running import with_earlier
from scorewright.plans.applicant_reports import earlier_applications
from tests.test_quantiles_and_calibration import interpolated


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_of_a_frequent_key_span_partitions(spark, partitions):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "a", "a", "a", "b", None]), rnd.randrange(60), rnd.randrange(9), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, at long, n long, i long")
    got = with_earlier(df, "k", "at", ["n"], ["i"], ties=True, partitions=partitions).collect()
    assert len(got) == len(rows)
    for r in got:
        before = [x for x in rows if x[0] == r["k"] and x[1] < r["at"]]
        assert r["earlier_n"] == sum(x[2] for x in before)
        assert r["earlier_i"] == max((x[3] for x in before), default=None)


def test_totals_of_an_empty_table(spark):
    df = spark.createDataFrame([], "k string, at long, n long")
    assert with_earlier(df, "k", "at", ["n"]).collect() == []


def test_quantiles_of_thousands_of_groups(spark):
    rnd = random.Random(5)
    rows = [(g, float(rnd.randrange(50))) for g in range(6000) for _ in range(1 + g % 4)]
    rows += [(None, float(rnd.randrange(500))) for _ in range(3000)]
    odd = [(1, None), (2, float("nan")), (-1, None)]
    df = spark.createDataFrame(rows + odd, "g long, v double")
    got = {r["g"]: (r["low"], r["mid"], r["top"]) for r in
           quantiles_by_group(df, "v", "g", {"low": 0.33, "mid": 0.5, "top": 1.0}).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g] == pytest.approx([interpolated(sorted(values), p) for p in (0.33, 0.5, 1.0)], rel=1e-12)


def test_history_holds_only_what_was_known(spark):
    start = datetime(2024, 1, 1)
    day = lambda n: start + timedelta(days=n)
    applications = spark.createDataFrame(
        [(1, day(0), 100.0), (2, day(10), None), (3, day(10), 50.0), (4, day(30), 1.0), (5, day(40), 7.0), (6, day(50), 7.0)],
        "sk_id_curr long, application_ts timestamp, amt_credit double")
    links = spark.createDataFrame([(i, 9) for i in (1, 2, 3, 4)], "sk_id_curr long, applicant_id long")
    outcomes = spark.createDataFrame(
        [(1, 1, day(10)), (1, 1, day(20)), (2, 1, day(30)), (3, 0, day(11)), (3, None, day(11)), (5, 1, day(41))],
        "sk_id_curr long, target int, received_at timestamp")
    got = {r[0]: tuple(r)[1:] for r in earlier_applications(applications, links, outcomes).collect()}
    assert got == {
        1: (9, 0, 0.0, None, 0),
        2: (9, 1, 100.0, 10.0, 0),  # the default is reported at this very moment, not before
        3: (9, 1, 100.0, 10.0, 0),  # an application at the same time is not an earlier one
        4: (9, 3, 150.0, 20.0, 1),
        5: (None, 0, 0.0, None, 0),
        6: (None, 0, 0.0, None, 0),
    }
