"""Arrears jobs against their SQL, and the payment stream stopped between and
inside micro-batches."""

from __future__ import annotations

import os

import duckdb
import pytest

from scorewright.operators.arrears import default_probabilities
from scorewright.plans import arrears_jobs
from scorewright.streaming.arrears_watch import ArrearsWatch
from tests.conftest import ODD_DIR, SMALL_DIR, assert_same_rows, duck_views

FOLDERS = pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR], ids=["sf0.001", "odd"])


def same_as_sql(df, folder, sql):
    expected = duck_views(folder).execute(sql)
    assert df.columns == [c[0] for c in expected.description]
    assert_same_rows([tuple(r) for r in df.collect()], expected.fetchall(), df.columns)


@FOLDERS
@pytest.mark.parametrize("job,sql", [
    (arrears_jobs.arrears_snapshot_build, arrears_jobs.ARREARS_SNAPSHOT_BUILD_SQL),
    (arrears_jobs.arrears_roll_rates, arrears_jobs.ARREARS_ROLL_RATES_SQL),
    (arrears_jobs.arrears_default_forecast, arrears_jobs.ARREARS_DEFAULT_FORECAST_SQL),
    (arrears_jobs.payment_arrears_stream, arrears_jobs.PAYMENT_ARREARS_STREAM_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, folder, job, sql):
    same_as_sql(job(spark, folder), folder, sql)


def test_stages_without_moves_keep_their_loans():
    chance = default_probabilities({("current", "1-30"): 1, ("current", "current"): 1, ("1-30", "over_90"): 1, ("over_90", "current"): 5}, 2)
    assert chance == {"current": 0.5, "1-30": 1.0, "31-60": 0.0, "61-90": 0.0, "over_90": 1.0, "paid_off": 0.0}


def test_stream_goes_on_after_a_stop(spark, scratch_dir, monkeypatch):
    early = f"{scratch_dir}/early"
    os.makedirs(early)
    duckdb.sql(f"SET TimeZone = 'UTC'; COPY (SELECT * FROM '{SMALL_DIR}/loan_payments.parquet' WHERE paid_at < '2025-06-10') "
               f"TO '{early}/loan_payments.parquet'")
    os.symlink(f"{SMALL_DIR}/loan_accounts.parquet", f"{early}/loan_accounts.parquet")
    state = f"{scratch_dir}/state"
    same_as_sql(arrears_jobs.payment_arrears_stream(spark, early, state), early, arrears_jobs.PAYMENT_ARREARS_STREAM_SQL)

    whole = ArrearsWatch.process

    def stops(self, batch, batch_id):
        whole(self, batch, batch_id)
        raise RuntimeError("stopped after writing, before the stream noted it")

    monkeypatch.setattr(ArrearsWatch, "process", stops)
    with pytest.raises(Exception, match="stopped after writing"):
        arrears_jobs.payment_arrears_stream(spark, SMALL_DIR, state)
    monkeypatch.setattr(ArrearsWatch, "process", whole)
    for _ in range(2):
        same_as_sql(arrears_jobs.payment_arrears_stream(spark, SMALL_DIR, state), SMALL_DIR, arrears_jobs.PAYMENT_ARREARS_STREAM_SQL)


def test_touching_times_are_one_alert(spark, scratch_dir):
    """Made-up loans of 100 cents a month, due on days 30, 60, 90 and late from
    days 60, 90, 120 on."""
    duckdb.sql(f"""SET TimeZone = 'UTC';
        COPY (SELECT CAST(id AS BIGINT) AS sk_id_curr, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS disbursed_at, 3 AS installments,
                     CAST(100 AS BIGINT) AS installment_cents FROM range(1, 5) t(id)) TO '{scratch_dir}/loan_accounts.parquet';
        COPY (SELECT CAST(row_number() OVER () AS BIGINT) AS payment_id, CAST(id AS BIGINT) AS sk_id_curr,
                     TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_days(day) AS paid_at, CAST(cents AS BIGINT) AS amount_cents
              FROM (VALUES (1, 60, 100), (1, 90, 200), (2, 90, 100), (2, 91, 200), (3, 70, 150), (3, 95, 150), (9, 60, 100)) t(id, day, cents))
        TO '{scratch_dir}/loan_payments.parquet'""")
    found = arrears_jobs.payment_arrears_stream(spark, scratch_dir, days_per_batch=2).collect()
    day = {r: (r.raised_at.timetuple().tm_yday - 1, r.cleared_at and r.cleared_at.timetuple().tm_yday - 1) for r in found}
    assert sorted((r.sk_id_curr, r.alert_no, r.installment_no, r.missing_cents, *day[r]) for r in found) == [
        (2, 1, 1, 100, 60, 91), (3, 1, 1, 100, 60, 70), (3, 2, 2, 50, 90, 95), (4, 1, 1, 100, 60, None)]
