"""Jobs called again with the same state folder: first over part of the landed
rows, then over all of them."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from scorewright.functions.scorecard import V2
from scorewright.operators import scoring, silver
from scorewright.plans import cutoff_log, gold_reports, merge_jobs
from scorewright.schemas import PUBLISHED_MEDIANS
from scorewright.sources.stored_fact import StoredFact
from tests.conftest import ODD_DIR, SMALL_DIR


def landed(source: str, target: str, until: str, since: str = "2000-01-01") -> str:
    """A copy of the two feeds in ``source`` with what landed between two days."""
    os.makedirs(target)
    for table, column in (("loan_applications", "loaded_at"), ("outcome_updates", "received_at")):
        duckdb.sql(f"SET TimeZone = 'UTC'; COPY (SELECT * FROM '{source}/{table}.parquet' WHERE {column} >= '{since}' AND {column} < '{until}') "
                   f"TO '{target}/{table}.parquet'")
    os.symlink(f"{source}/scorecards.parquet", f"{target}/scorecards.parquet")
    return target


@pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR], ids=["small", "odd"])
def test_cutoffs_are_scores_near_their_rank_and_keep(spark, scratch_dir, folder):
    early = landed(folder, f"{scratch_dir}/early", "2024-09-01")
    first = cutoff_log.incremental_score_cutoffs(spark, early, f"{scratch_dir}/state").collect()
    found = cutoff_log.incremental_score_cutoffs(spark, folder, f"{scratch_dir}/state").collect()
    assert 0 < len(first) < len(found) and found[:len(first)] == first
    assert cutoff_log.incremental_score_cutoffs(spark, folder, f"{scratch_dir}/state").collect() == found
    rows, _ = silver.to_silver(spark.read.parquet(f"{folder}/loan_applications.parquet"), PUBLISHED_MEDIANS)
    by_day = {}
    for day, value in scoring.score(rows, V2).select(F.to_date("loaded_at"), "risk_score").collect():
        by_day.setdefault(day, []).append(value)
    assert [(r.landing_day, r.new_rows) for r in found] == [(d, len(by_day[d])) for d in sorted(by_day)]
    so_far = []
    for r in found:
        so_far += by_day[r.landing_day]
        assert r.total_rows == len(so_far)
        scores = sorted(s for s in so_far if s is not None)
        for p, cut in ((0.33, r.p33), (0.67, r.p67)):
            lowest, highest = scores.index(cut), len(scores) - 1 - scores[::-1].index(cut)
            wanted, allowed = p * (len(scores) - 1), 0.01 * len(scores) + 1
            assert lowest - allowed <= wanted <= highest + allowed


def test_only_new_days_are_read(spark, scratch_dir):
    log = cutoff_log.CutoffLog(spark, scratch_dir)
    rows = spark.read.parquet(f"{SMALL_DIR}/loan_applications.parquet")
    log.load(rows.where("loaded_at < timestamp'2024-09-01 00:00:00'"), V2)
    plan = log.new_rows(rows)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(loaded_at,2024-0" in plan.split("PushedFilters")[1]


def modified(fact: StoredFact) -> dict[str, int]:
    """When each file of the fact was written."""
    paths = [f.removeprefix("file://") for f in fact.rows().inputFiles()]
    return {path: os.stat(path).st_mtime_ns for path in paths}


def test_outcomes_rewrite_only_the_folders_they_change(spark, scratch_dir, monkeypatch):
    fact = StoredFact(spark, scratch_dir, rows_per_folder=100)
    built = gold_reports.gold_star_publish(spark, SMALL_DIR)
    fact.publish(built)
    before, files = {r.fact_key: r for r in fact.rows().collect()}, modified(fact)
    assert len(before) == built.count() and len(files) >= len(before) // 100
    flipped = before[250]
    outcomes = spark.createDataFrame([(flipped.sk_id_curr, 1 - (flipped.is_default or 0)), (before[700].sk_id_curr, before[700].is_default), (-5, 1)],
                                     "sk_id_curr long, target int")
    with monkeypatch.context() as stopped:  # the run stops after it stored the changed folders aside
        stopped.setattr(fact, "place_staged", lambda: None)
        fact.refresh(outcomes)
    assert modified(fact) == files
    assert fact.refresh(outcomes) == 0      # the next run puts them in place and finds nothing else to do
    after = {r.fact_key: r for r in fact.rows().collect()}
    differ = {k for k in before if before[k] != after[k]}
    own = {k for k, r in before.items() if r.sk_id_curr == flipped.sk_id_curr}
    assert after.keys() == before.keys() and differ == own
    assert all(after[k].asDict() == before[k].asDict() | {"is_default": 1 - (flipped.is_default or 0)} for k in own)
    kept = files.items() & modified(fact).items()
    assert len(files) - len(kept) == len({(k - 1) // 100 for k in own})


def test_a_second_refresh_writes_nothing(spark, scratch_dir):
    first = merge_jobs.fact_outcome_refresh(spark, SMALL_DIR, scratch_dir)
    files = modified(StoredFact(spark, scratch_dir))
    second = merge_jobs.fact_outcome_refresh(spark, SMALL_DIR, scratch_dir)
    assert modified(StoredFact(spark, scratch_dir)) == files
    assert first.count() == second.count() and first.exceptAll(second).isEmpty()
