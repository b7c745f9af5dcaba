"""Jobs that re-run the layers on other input or update the published fact:
the raw-to-Gold refresh, frozen-parameter scoring and the fact's outcome
refresh; and the calibration curve and sketch cut-offs on the tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from scorewright.plans import gold_reports, intake_jobs, merge_jobs, model_reports
from scorewright.plans.layers import layers
from tests.conftest import ODD_DIR, SMALL_DIR, assert_same_rows
from tests.test_quantiles_and_calibration import brute_force_pava

FOLDERS = pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR], ids=["sf0.001", "odd"])


def _rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def brute_v2_score(r, median_ext2, median_ext3):
    """The active scorecard on one raw row, as plain Python."""
    days = r["days_employed"]
    flag = 1 if days == 365243 else 0
    days = None if days == 365243 else days
    years = abs(days) / 365.0 if days is not None else None
    income, credit = _num(r["amt_income_total"]), _num(r["amt_credit"])
    dti = credit / income if income is not None and credit is not None and income > 0 else None
    e2 = _num(r["ext_source_2"])
    e3 = _num(r["ext_source_3"])
    e2 = median_ext2 if e2 is None else e2
    e3 = median_ext3 if e3 is None else e3
    if e2 is None or e3 is None:
        return None
    tenure = 15 if years is None else 10 if years < 1 else 5 if years < 3 else 0
    lev = dti if dti is not None else 3.0
    return lev * 1.0 + tenure * 1.0 + (1.0 - e2) * 40.0 + (1.0 - e3) * 40.0 + flag * 10.0


@FOLDERS
def test_frozen_scoring_uses_stored_parameters_row_by_row(spark, folder):
    params = intake_jobs.fitted_parameters(spark, folder)
    batch = {(r["file_name"], r["line_no"]): r for r in
             intake_jobs.as_application_rows(intake_jobs.csv_drop_ingest(spark, folder)).collect()}
    got = {(r["file_name"], r["line_no"]): r for r in intake_jobs.frozen_parameter_scoring(spark, folder).collect()}
    assert got.keys() == batch.keys()
    for key, r in got.items():
        want = brute_v2_score(batch[key], params["median_ext2"], params["median_ext3"])
        assert r["sk_id_curr"] == batch[key]["sk_id_curr"]
        if want is None:
            assert r["risk_score"] is None and r["risk_band"] == "High"
            continue
        assert r["risk_score"] == pytest.approx(want, rel=1e-12)
        s = r["risk_score"]
        band = "Low" if s <= params["p_low"] else "Medium" if s <= params["p_high"] else "High"
        assert r["risk_band"] == band


@FOLDERS
def test_raw_to_gold_refresh_matches_reference_and_reruns_equal(spark, folder, scratch_dir):
    first = intake_jobs.raw_to_gold_refresh(spark, folder)
    second = intake_jobs.raw_to_gold_refresh(spark, folder)
    assert sorted(_rows(first)) == sorted(_rows(second))

    # The reference SQL of the star over the valid CSV rows as the source.
    bronze = os.path.join(scratch_dir, "bronze")
    intake_jobs.as_application_rows(intake_jobs.csv_drop_ingest(spark, folder)).write.parquet(bronze)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW loan_applications AS SELECT * FROM read_parquet('{bronze}/*.parquet')")
    con.execute(f"CREATE VIEW scorecards AS SELECT * FROM read_parquet('{folder}/scorecards.parquet')")
    cols = ["sk_id_curr", "loan_type_key", "risk_band_key", "amt_income", "amt_credit", "amt_annuity",
            "debt_to_income_ratio", "credit_annuity_ratio", "risk_score", "is_default"]
    assert_same_rows(_rows(first, cols), con.execute(gold_reports.GOLD_STAR_PUBLISH_SQL).fetchall(), cols)
    n = first.count()
    assert sorted(r[0] for r in first.select("fact_key").collect()) == list(range(1, n + 1))


@FOLDERS
def test_fact_outcome_refresh_only_changes_the_flag(spark, folder):
    fact = {r["fact_key"]: r for r in gold_reports.gold_star_publish(spark, folder).collect()}
    current = {r["sk_id_curr"]: r["target"] for r in merge_jobs.outcome_label_upsert(spark, folder).collect()}
    once = {r["fact_key"]: r for r in merge_jobs.fact_outcome_refresh(spark, folder).collect()}
    again = {r["fact_key"]: r for r in merge_jobs.fact_outcome_refresh(spark, folder).collect()}
    assert once == again
    assert once.keys() == fact.keys()
    for k, r in once.items():
        old = fact[k]
        want = current[old["sk_id_curr"]] if old["sk_id_curr"] in current else old["is_default"]
        assert r["is_default"] == want
        assert {c: r[c] for c in r.asDict() if c != "is_default"} == \
            {c: old[c] for c in old.asDict() if c != "is_default"}


@FOLDERS
def test_calibration_curve_on_tables_matches_brute_force(spark, folder):
    scored = _rows(layers(spark, folder).scored(), ["risk_score", "target"])
    pairs = [(s, t) for s, t in scored if s is not None and not math.isnan(s) and t is not None]
    got = _rows(model_reports.score_calibration_curve(spark, folder))
    want = [(a, b, n, d / n) for a, b, n, d in brute_force_pava(pairs)]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(g[3] == pytest.approx(w[3], rel=1e-12) for g, w in zip(got, want))


@FOLDERS
def test_sketch_cutoffs_are_scores_within_the_rank_error(spark, folder):
    scores = sorted(s for (s,) in _rows(layers(spark, folder).scored(), ["risk_score"])
                    if s is not None and not math.isnan(s))
    got = model_reports.approx_score_cutoffs(spark, folder).first()
    assert got["p33"] <= got["p67"]
    n = len(scores)
    for p, v in ((0.33, got["p33"]), (0.67, got["p67"])):
        assert v in scores
        lo = scores.index(v)
        hi = n - 1 - scores[::-1].index(v)
        wanted = p * (n - 1)
        assert lo - 0.005 * n <= wanted <= hi + 0.005 * n
