"""Current-state merges and dense surrogate keys on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from scorewright.operators.keys import with_dense_key
from scorewright.plans.merge_jobs import CurrentApplications, CurrentOutcomes
from scorewright.schemas import APPLICATION_SCHEMA
from scorewright.sources.tables import VersionedTable

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def app_row(i, income=100.0, loaded=T0, source="f1", **kw):
    row = {f.name: None for f in APPLICATION_SCHEMA.fields}
    row.update(sk_id_curr=i, amt_income_total=income, amt_credit=300.0, name_contract_type="Cash loans",
               application_ts=T0, loaded_at=loaded, source_file=source, days_employed=-400)
    row.update(kw)
    return tuple(row[f.name] for f in APPLICATION_SCHEMA.fields)


CORR = ("correction_id long, sk_id_curr long, op string, changed_at timestamp, name_contract_type string, "
        "amt_income_total double, amt_credit double, amt_annuity double, days_employed int, "
        "ext_source_2 double, ext_source_3 double")


def test_dense_keys_are_one_to_n_in_order_with_a_hot_value(spark):
    rows = [(i % 50 if i % 3 else 7,) for i in range(3000)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "k long")
    keyed = with_dense_key(df, [F.col("k").asc_nulls_first()], "key", partitions=6).collect()
    keys = sorted(r.key for r in keyed)
    assert keys == list(range(1, len(rows) + 1))
    by_key = sorted(keyed, key=lambda r: r.key)
    values = [r.k for r in by_key]
    assert values[:5] == [None] * 5
    assert values[5:] == sorted(values[5:])


def test_feeds_merge_alike_in_any_order_and_repeated(spark, tmp_path):
    hour = dt.timedelta(hours=1)
    base = spark.createDataFrame([app_row(i) for i in (1, 2, 3)], APPLICATION_SCHEMA)
    none = (None,) * 7
    old = [(1, 1, "upsert", T0, "Cash loans", 1.0, 1.0, 1.0, -1, 0.5, 0.5), (2, 2, "delete", T0, *none), (3, 9, "delete", T0, *none)]
    new = [(4, 1, "upsert", T0 + hour, "Cash loans", 7.0, 1.0, 1.0, -1, 0.5, 0.5),
           (5, 2, "upsert", T0 + hour, "Cash loans", 8.0, 1.0, 1.0, -1, 0.5, 0.5), (6, 3, "delete", T0 + hour, *none)]
    for name, feeds in {"whole": [old + new], "split": [old, new], "late": [new, old], "repeated": [new, old, old, new]}.items():
        state = CurrentApplications(spark, str(tmp_path / name))
        state.start(base)
        for feed in feeds:
            current = state.merge(spark.createDataFrame(feed, CORR))
        assert {r.sk_id_curr: r.amt_income_total for r in current.collect()} == {1: 7.0, 2: 8.0}, name
        assert [r.correction_id for r in state.quarantine.current().collect()] == [3], name


def test_quarantined_outcomes_count_once_and_join_later(spark, tmp_path):
    feed = spark.createDataFrame([(1, 5, T0, 1, 90, "servicing"), (2, 6, T0, 0, 0, "servicing")],
                                 "outcome_id long, sk_id_curr long, observed_at timestamp, target int, days_past_due int, source string")
    ids = lambda *known: spark.createDataFrame([(i,) for i in known], "sk_id_curr long")
    state = CurrentOutcomes(spark, str(tmp_path))
    for _ in range(2):
        assert [r.sk_id_curr for r in state.upsert(feed, ids(5)).collect()] == [5]
        assert [r.sk_id_curr for r in state.quarantine.current().collect()] == [6]
    assert sorted(r.sk_id_curr for r in state.upsert(feed.limit(0), ids(5, 6)).collect()) == [5, 6]
    assert state.quarantine.current().count() == 0


def test_half_written_version_is_not_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.current() is None
    table.replace(spark.range(3))
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.root}/version=1")
    assert table.versions() == [0] and table.current().count() == 3
    assert table.replace(spark.range(5)).count() == 5
    assert table.versions() == [0, 2] and table.current().count() == 5
