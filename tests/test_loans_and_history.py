"""The instalment ledger, loan defaults, application histories and the gated
load on rows built here, against plain loops."""

from __future__ import annotations

import random
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from scorewright.functions.scorecard import V2
from scorewright.operators.history import application_versions
from scorewright.operators.installments import counted_payments, default_moments, installment_ledger
from scorewright.operators.quantiles import exact_quantiles
from scorewright.plans import gated_load, merge_jobs
from scorewright.schemas import CORRECTION_CARRIED
from tests.conftest import SMALL_DIR, assert_same_rows

START = datetime(2024, 1, 10, 23, 30)
ACCOUNTS = "sk_id_curr long, disbursed_at timestamp, installments int, installment_cents long"
PAYMENTS = "payment_id long, sk_id_curr long, paid_at timestamp, amount_cents long"


def plain_ledger(accounts, payments):
    rows = []
    for loan, start, n, cents in accounts:
        own = sorted((at, amount) for _, i, at, amount in set(payments) if i == loan and amount is not None)
        total = sum(a for _, a in own)
        for k in range(1, n + 1):
            due = start + timedelta(days=30 * k)
            settled = next((at for at, _ in own if sum(a for t, a in own if t <= at) >= k * cents), None)
            rows.append((loan, k, due, settled, max(min(total - (k - 1) * cents, cents), 0), (settled.date() - due.date()).days if settled else None))
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_ledger_of_a_loan_with_most_payments(spark, partitions):
    rng = random.Random(7)
    accounts = [(1, START, 40, 700), (2, START, 12, 1000), (3, START, 3, 0), (4, START, 2, 500), (5, START, 0, 500), (6, START, 2, 0)]
    payments = [(i, rng.choice([1, 1, 1, 1, 2, 9]), START + timedelta(hours=rng.randrange(9000)), rng.choice([None, 1, 90, 350, 700, 2500])) for i in range(300)]
    payments += [(900, 3, START, 5), (901, 4, START, 10**9), (902, 4, START, 1)]
    payments += payments[:50]
    ledger = installment_ledger(spark.createDataFrame(accounts, ACCOUNTS), counted_payments(spark.createDataFrame(payments, PAYMENTS)), partitions)
    assert_same_rows([tuple(r) for r in ledger.collect()], plain_ledger(accounts, payments), ledger.columns)


def test_default_moments(spark):
    due = START + timedelta(days=30)
    moment = due + timedelta(days=90)
    rows = [(1, due, moment), (2, due, moment + timedelta(microseconds=1)), (3, due, None), (3, due + timedelta(days=30), None), (4, due + timedelta(days=900), None)]
    ledger = spark.createDataFrame(rows, "sk_id_curr long, due_at timestamp, settled_at timestamp")
    found = default_moments(ledger, F.lit(START + timedelta(days=800)))
    assert sorted(map(tuple, found.collect())) == [(2, moment), (3, moment)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_versions_of_an_application_with_most_corrections(spark, partitions):
    rng = random.Random(8)
    values = lambda: (rng.choice(["Cash loans", None]), float(rng.randrange(5)), None, 2.0, rng.randrange(-9, 0), 0.5, None)
    carried = "name_contract_type string, amt_income_total double, amt_credit double, amt_annuity double, days_employed int, ext_source_2 double, ext_source_3 double"
    base = [(i, *values()) for i in range(1, 5)]
    feed = [(n, rng.choice([1, 1, 1, 2, 3, 8]), op, START + timedelta(hours=rng.randrange(60)), *(values() if op == "upsert" else [None] * 7))
            for n in range(200) for op in [rng.choice(["upsert", "upsert", "delete"])]]
    expected = []
    for i, *first in base:
        last = {at: (n, op, v) for n, j, op, at, *v in sorted(feed) if j == i}
        versions, is_open = [[None, None, None, *first]], True
        for at in sorted(last):
            n, op, v = last[at]
            if is_open:
                versions[-1][1] = at
            is_open = op == "upsert"
            if is_open:
                versions.append([at, None, n, *v])
        expected += [(i, k + 1, *v) for k, v in enumerate(versions)]
    got = application_versions(spark.createDataFrame(base, f"sk_id_curr long, {carried}"),
                               spark.createDataFrame(feed + feed[:40], f"correction_id long, sk_id_curr long, op string, changed_at timestamp, {carried}"), partitions)
    assert_same_rows([tuple(r) for r in got.collect()], expected, got.columns)


def test_history_agrees_with_the_current_table_and_keeps_on_a_second_merge(spark, scratch_dir):
    first = merge_jobs.application_history_build(spark, SMALL_DIR, scratch_dir)
    second = merge_jobs.application_history_build(spark, SMALL_DIR, scratch_dir)
    assert first.count() == second.count() and first.exceptAll(second).isEmpty()
    columns = ["sk_id_curr", *CORRECTION_CARRIED]
    current = merge_jobs.application_correction_merge(spark, SMALL_DIR).select(columns)
    still_open = second.where("valid_to is null").select(columns)
    assert still_open.count() == current.count() and still_open.exceptAll(current).isEmpty()


def test_gated_load_resumes_between_any_two_steps(spark, scratch_dir):
    """Six files, two of them bad, loaded two at a time; once the log of a run is lost."""
    rows = spark.read.parquet(f"{SMALL_DIR}/loan_applications.parquet").limit(90)
    rows = rows.withColumn("source_file", F.concat(F.lit("in/d=1/"), F.pmod(F.xxhash64("sk_id_curr", "loaded_at"), F.lit(6)).cast("string")))
    rows = rows.withColumn("days_employed", F.when(F.col("source_file") == "in/d=1/2", 400000).otherwise(F.col("days_employed")))
    rows = rows.withColumn("occupation_type", F.when(F.col("source_file") == "in/d=1/4", F.repeat(F.lit("é"), 51)).otherwise("a")).cache()
    store = gated_load.GatedStore(spark, f"{scratch_dir}/store")
    assert store.load(rows, V2, max_files=2).count() == 2
    shutil.copytree(f"{scratch_dir}/store/log", f"{scratch_dir}/log-before")
    assert store.load(rows, V2, max_files=2).count() == 4
    lost = gated_load.GatedStore(spark, f"{scratch_dir}/store")  # as if the run had stopped before logging
    lost.log_dir = f"{scratch_dir}/log-before"
    log = {r.source_file: r for r in lost.load(rows, V2).collect()}
    assert {f for f, r in log.items() if r.status == "held"} == {"in/d=1/2", "in/d=1/4"}
    sizes = {r.source_file: r["count"] for r in rows.groupBy("source_file").count().collect()}
    assert {f: r.source_rows for f, r in log.items()} == sizes
    for status in ("published", "held"):
        stored = {r.source_file: r["count"] for r in lost.rows(status).groupBy("source_file").count().collect()}
        assert stored == {f: n for f, n in sizes.items() if log[f].status == status}
    assert lost.load(rows, V2).count() == 6


def test_quantiles_without_interpolation(spark):
    rng = random.Random(9)
    values = {g: sorted(rng.choice([rng.random(), 0.5]) for _ in range(n)) for g, n in (("a", 1), ("b", 10), ("c", 997))}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double")
    found = exact_quantiles(df, "v", [k / 10 for k in range(1, 10)], by=["g"], whole=True, fetch_limit=5, bins=8)
    for g, vs in values.items():
        assert found[(g,)] == [next(v for v in vs if 10 * sum(x <= v for x in vs) >= k * len(vs)) for k in range(1, 10)]
