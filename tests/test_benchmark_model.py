"""The learned benchmark model: exact curve areas, a stable id split and
held-out quality on rows built here with a known signal."""

from __future__ import annotations

import random

import pytest

from scorewright.functions.scorecard import V2
from scorewright.operators.benchmark_model import holdout_flag, train_and_compare
from scorewright.plans import model_reports
from scorewright.plans.layers import layers
from tests.conftest import ODD_DIR, SMALL_DIR


def brute_auc(pairs: list[tuple[float, int]]) -> float:
    """Share of (default, non-default) pairs ranked right; ties count half."""
    pos = [s for s, t in pairs if t == 1]
    neg = [s for s, t in pairs if t == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def built_rows(spark, n=1500, seed=11):
    """Silver-like rows whose default odds rise with leverage and fall with
    the bureau scores, as the scorecard assumes."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        dti = rnd.uniform(0, 8)
        ext2, ext3 = rnd.random(), rnd.random()
        years = rnd.choice([None, rnd.uniform(0, 10)])
        flag = 1 if years is None and rnd.random() < 0.5 else 0
        risk = -3.0 + 0.25 * dti + 1.5 * (1 - ext2) + 1.5 * (1 - ext3)
        target = 1 if rnd.random() < 1 / (1 + 2.718281828 ** -risk) else 0
        rows.append((i, target, dti, years, ext2, ext3, flag, risk))
    rows.append((n, None, 1.0, 1.0, 0.5, 0.5, 0, 0.0))  # unknown outcome: left out
    df = spark.createDataFrame(rows, "sk_id_curr long, target int, debt_to_income_ratio double, "
                                     "employment_years double, ext_source_2 double, ext_source_3 double, "
                                     "is_employment_anomaly int, true_risk double")
    return df.withColumn("risk_score", V2.score())


def test_rule_auc_is_exact_and_learned_model_generalises(spark):
    scored = built_rows(spark)
    out = {(r["model"], r["split"]): r for r in train_and_compare(scored, V2).collect()}
    rows = scored.where("target IS NOT NULL").select(
        "risk_score", "target", "true_risk", holdout_flag("sk_id_curr", 0.2).alias("t")).collect()
    for split, flag in (("train", False), ("test", True)):
        part = [(r["risk_score"], r["target"]) for r in rows if r["t"] == flag]
        rule = out[("scorecard_v2", split)]
        assert rule["applicants"] == len(part)
        assert rule["defaults"] == sum(t for _, t in part)
        assert rule["auc"] == pytest.approx(brute_auc(part), abs=1e-12)
    assert out[("scorecard_v2", "train")]["applicants"] + out[("scorecard_v2", "test")]["applicants"] == 1500
    # Held out, the learned model ranks nearly as well as the odds the rows
    # were drawn from.
    ceiling = brute_auc([(r["true_risk"], r["target"]) for r in rows if r["t"]])
    learned = out[("logistic_regression", "test")]
    assert learned["auc"] > 0.6 and learned["auc"] >= ceiling - 0.03
    assert learned["coefficients"]["leverage"] > 0 and learned["coefficients"]["ext2_shortfall"] > 0


def test_split_depends_on_the_id_only(spark):
    df = spark.range(2000).withColumnRenamed("id", "sk_id_curr")
    a = {r[0] for r in df.where(holdout_flag("sk_id_curr", 0.2)).collect()}
    b = {r[0] for r in df.repartition(7).where(holdout_flag("sk_id_curr", 0.2)).collect()}
    assert a == b and 300 < len(a) < 500


@pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR], ids=["sf0.001", "odd"])
def test_learned_model_on_tables_uses_every_labelled_row(spark, folder):
    scored = layers(spark, folder).scored()
    labelled = scored.where("target IS NOT NULL").count()
    out = model_reports.learned_default_model(spark, folder).collect()
    rule = [r for r in out if r["model"] == "scorecard_v2"]
    assert sum(r["applicants"] for r in rule) == labelled
    for r in out:
        assert r["auc"] is None or 0.0 <= r["auc"] <= 1.0
