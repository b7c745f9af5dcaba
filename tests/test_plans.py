"""Physical plan properties that matter at scale: filters and column
pruning reach the Parquet scan, row-level work stays in the JVM, aggregates
combine map-side and no job pairs rows with a nested-loop join."""

from __future__ import annotations

import contextlib
import io

from scorewright.functions.columns import band_from_cutoffs
from scorewright.functions.scorecard import V2
from scorewright.operators import silver as silver_ops
from scorewright.operators import validation
from scorewright.plans import raw_reports
from scorewright.sources.tables import read_table
from tests.conftest import SMALL_DIR

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(raw_reports.sentinel_count(spark, SMALL_DIR))
    assert "PushedFilters: [IsNotNull(days_employed), EqualTo(days_employed,365243)]" in plan
    assert "ReadSchema: struct<days_employed:int>" in plan


def test_silver_and_scoring_stay_in_the_jvm(spark):
    bronze = read_table(spark, SMALL_DIR, "loan_applications")
    silver, _ = silver_ops.to_silver(bronze, medians={"ext_source_2": 0.5, "ext_source_3": 0.5})
    scored = silver.withColumn("risk_score", V2.score())
    banded = scored.withColumn("risk_band", band_from_cutoffs("risk_score", 40.0, 55.0))
    plan = plan_of(validation.default_rate_by_band(banded))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "partial_count(1)" in plan


def test_vintage_curve_has_no_pairing_join(spark):
    plan = plan_of(raw_reports.vintage_default_curve(spark, SMALL_DIR))
    assert not any(n in plan for n in PAIRING_NODES)
    assert not any(n in plan for n in PYTHON_NODES)
