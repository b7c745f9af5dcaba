"""The Gold star, its audits and reports whose keys or cut rows are open,
checked against the reference SQL with the open parts projected out, and
against brute-force versions on the raw tables."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorewright.operators import star
from scorewright.plans import gold_reports, raw_reports, scoring_reports
from scorewright.plans.gold_reports import STAR_CTE
from scorewright.plans.views_sql import SILVER_CTE
from scorewright.plans.layers import fresh_layers, layers
from scorewright.schemas import DIM_CLIENT_SCHEMA
from tests.conftest import ODD_DIR, SMALL_DIR, assert_same_rows, duck_views

FOLDERS = pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR], ids=["sf0.001", "odd"])


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


@FOLDERS
def test_star_matches_reference_without_keys(spark, folder):
    con = duck_views(folder)
    fact = gold_reports.gold_star_publish(spark, folder)
    cols = ["sk_id_curr", "loan_type_key", "risk_band_key", "amt_income", "amt_credit", "amt_annuity",
            "debt_to_income_ratio", "credit_annuity_ratio", "risk_score", "is_default"]
    assert_same_rows(_rows(fact, cols), con.execute(gold_reports.GOLD_STAR_PUBLISH_SQL).fetchall(), cols)
    n = fact.count()
    assert sorted(r[0] for r in fact.select("fact_key").collect()) == list(range(1, n + 1))

    client = gold_reports.dim_client(spark, folder)
    ccols = [c for c in client.columns if c != "client_key"]
    expected = con.execute("WITH " + STAR_CTE + "\nSELECT " + ", ".join(ccols) + " FROM dim_client").fetchall()
    assert_same_rows(_rows(client, ccols), expected, ccols)
    keyed = sorted(_rows(client, ["client_key", "sk_id_curr"]))
    assert [k for k, _ in keyed] == list(range(1, len(keyed) + 1))
    assert [i for _, i in keyed] == sorted(i for _, i in keyed)

    # Every fact row's client key names a client row with the same id.
    ids = dict(keyed)
    assert all(ids[c] == i for c, i in _rows(fact, ["client_key", "sk_id_curr"]))


@FOLDERS
def test_key_audits_pass_on_a_correct_build(spark, folder):
    pk = {r["table_name"]: (r["null_keys"], r["duplicate_keys"])
          for r in gold_reports.primary_key_check(spark, folder).collect()}
    assert pk == {t: (0, 0) for t in ("dim_client", "dim_loan_type", "dim_risk_band", "fact_loan_application")}
    fk = {r["foreign_key"]: r["orphan_rows"] for r in gold_reports.foreign_key_check(spark, folder).collect()}
    assert fk == {"client_key": 0, "loan_type_key": 0, "risk_band_key": 0}


@FOLDERS
def test_quality_gate_reports_each_check(spark, folder):
    gate = {r["check_name"]: (r["value"], r["passed"]) for r in gold_reports.gold_quality_gate(spark, folder).collect()}
    outliers = scoring_reports.residual_outlier_check(spark, folder).first()[0]
    nulls = scoring_reports.post_impute_null_check(spark, folder).first()
    diff = gold_reports.fact_row_reconciliation(spark, folder).first()["difference"]
    longs = raw_reports.string_length_check(spark, folder).count()
    want = {"residual_outliers": outliers, "null_ext2_after_impute": nulls[0], "null_ext3_after_impute": nulls[1],
            "fact_row_difference": diff, "duplicate_primary_keys": 0, "orphan_foreign_keys": 0,
            "over_long_strings": longs}
    assert gate == {k: (v, v == 0) for k, v in want.items()}


@FOLDERS
def test_clustered_layout_round_trips_and_prunes(spark, folder):
    fact = gold_reports.gold_star_publish(spark, folder)
    stored = gold_reports.fact_clustered_layout(spark, folder)
    assert stored.columns == fact.columns
    assert stored.schema == fact.schema
    assert_same_rows(_rows(stored, stored.columns), _rows(fact, fact.columns), fact.columns)
    plan = stored.where("risk_band_key = 3")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(risk_band_key" in plan
    # Inside each file the rows are ordered by client_key.
    root = stored.inputFiles()[0].split("risk_band_key=")[0].replace("file://", "").replace("file:", "")
    for path in glob.glob(os.path.join(root, "risk_band_key=*", "loan_type_key=*", "*.parquet")):
        keys = pq.read_table(path, columns=["client_key"]).column(0).to_pylist()
        assert keys == sorted(keys)


@FOLDERS
def test_feature_preview_is_the_first_ids(spark, folder):
    got = _rows(scoring_reports.feature_preview(spark, folder),
                ["sk_id_curr", "age_years", "employment_years", "debt_to_income_ratio", "credit_annuity_ratio"])
    con = duck_views(folder)
    silver = con.execute("WITH " + SILVER_CTE + """
        SELECT sk_id_curr, age_years, employment_years, debt_to_income_ratio, credit_annuity_ratio
        FROM silver ORDER BY sk_id_curr""").fetchall()
    assert len(got) == min(5, len(silver))
    assert sorted(r[0] for r in got) == [r[0] for r in silver[:5]]
    for r in got:
        assert r in silver


@FOLDERS
def test_drillthrough_is_the_riskiest_rows_of_the_segment(spark, folder):
    got = gold_reports.applicant_drillthrough(spark, folder).collect()
    con = duck_views(folder)
    segment = con.execute("WITH " + STAR_CTE + """
        SELECT risk_score, sk_id_curr, amt_credit FROM fact_view
        WHERE risk_band = 'High' AND education_type = 'Higher education'
        ORDER BY risk_score DESC NULLS LAST, sk_id_curr""").fetchall()
    assert len(got) == min(100, len(segment))
    assert [(r["risk_score"], r["sk_id_curr"]) for r in got] == \
        [(s, i) for s, i, _ in segment[:len(got)]]
    assert all(r["risk_band"] == "High" and r["education_type"] == "Higher education" for r in got)


@FOLDERS
def test_category_variants_match_brute_force(spark, folder):
    table = pq.read_table(os.path.join(folder, "loan_applications.parquet")).to_pydict()
    want = []
    for c in ("name_contract_type", "code_gender", "name_family_status", "name_education_type", "occupation_type"):
        counts: dict[str, int] = {}
        for v in table[c]:
            if v is not None:
                counts[v] = counts.get(v, 0) + 1
        forms: dict[str, set] = {}
        for v in counts:
            forms.setdefault("".join(c.lower()[0] for c in v.strip()), set()).add(v)
        for canon, raws in forms.items():
            if len(raws) >= 2:
                want.extend((c, v, canon, counts[v]) for v in raws)
    cols = ["column_name", "raw_value", "canonical", "n_rows"]
    assert_same_rows(_rows(raw_reports.category_variant_audit(spark, folder), cols), want, cols)


@FOLDERS
def test_sketches_stay_within_their_error_bounds(spark, folder):
    table = pq.read_table(os.path.join(folder, "loan_applications.parquet")).to_pydict()
    d = raw_reports.approx_distinct_applicants(spark, folder).first()
    ids, sellers = len(set(table["sk_id_curr"])), len({s for s in table["seller_id"] if s is not None})
    assert abs(d["distinct_ids"] - ids) <= max(2, 0.02 * ids)
    assert abs(d["distinct_sellers"] - sellers) <= max(2, 0.02 * sellers)

    m = raw_reports.approx_bureau_medians(spark, folder).first()
    for name, col in (("median_ext2", "ext_source_2"), ("median_ext3", "ext_source_3")):
        values = sorted(v for v in table[col] if v is not None and v == v)
        if not values:
            assert m[name] is None
            continue
        assert m[name] in values
        lo, hi = values.index(m[name]), len(values) - 1 - values[::-1].index(m[name])
        target = 0.5 * (len(values) - 1)
        assert lo - 1 - len(values) / 10000 <= target <= hi + 1 + len(values) / 10000

    hh = {r["seller_id"]: r["est_share_pct"] for r in raw_reports.approx_seller_heavy_hitters(spark, folder).collect()}
    n = len(table["seller_id"])
    counts: dict = {}
    for s in table["seller_id"]:
        counts[s] = counts.get(s, 0) + 1
    want = {s: 100.0 * k / n for s, k in counts.items() if 100.0 * k / n >= 1.0}
    assert hh.keys() == want.keys()
    assert all(hh[s] == pytest.approx(v) for s, v in want.items())


@pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR])
def test_load_keeps_its_status_and_fitted_values(spark, folder):
    report = gold_reports.gold_quality_gate(spark, folder).collect()
    load = layers(spark, folder)
    failed = sorted(r.check_name for r in report if not r.passed)
    assert [tuple(r) for r in load.stored("load_status").collect()] == [("failed" if failed else "passed", failed)]
    fitted = load.stored("scoring_parameters").first()
    assert (fitted.p_low, fitted.p_high) == (load.cutoffs.low, load.cutoffs.high)
    assert fitted.n_rows == load.applications().count()


def test_dimensions_are_built_alone_and_keep_their_declared_types(spark):
    alone = fresh_layers(spark, SMALL_DIR)
    alone.dim_loan_type()
    assert alone.stored("scored") is None
    alone.dim_client()
    assert alone.stored("fact") is None

    wide = alone.keyed().withColumns({"cnt_children": F.col("cnt_children").cast("long"), "employment_years": F.col("employment_years").cast("float")})
    assert [(f.name, f.dataType) for f in star.dim_client(wide).schema] == [(f.name, f.dataType) for f in DIM_CLIENT_SCHEMA]


def test_fact_is_numbered_without_a_sort(spark):
    load = layers(spark, ODD_DIR)
    plan = star.fact_loan_application(load.keyed(), load.dim_loan_type(), load.dim_risk_band())._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort " not in plan and "RepartitionByExpression" not in plan


def test_drillthrough_sends_its_rows_to_the_clients(spark):
    plan = gold_reports.applicant_drillthrough(spark, SMALL_DIR)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan.split("GlobalLimit")[0]
