"""Plans that must not move or repeat whole tables, whatever the size of the input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorewright.functions.scorecard import V1, V2
from scorewright.operators import keys, scoring, star
from scorewright.operators.quantiles import exact_quantiles, same_group
from scorewright.plans.gated_load import GatedStore
from scorewright.plans.layers import layers
from scorewright.sources.stored_fact import StoredFact
from scorewright.sources.tables import read_table
from tests.conftest import SMALL_DIR


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large(spark):
    """Spark takes every table for one too large to be broadcast unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_file_results_are_counted_before_rows_are_shuffled(large):
    applications = read_table(large, SMALL_DIR, "loan_applications")
    _, results = GatedStore.judged(applications, applications.select("source_file").distinct(), V2)
    assert "SortMergeJoin" not in plan_of(results)


def test_numbers_hold_however_the_rows_are_read(spark):
    keyed = keys.with_dense_key(spark.range(5000).select((F.col("id") * 7 % 5000).alias("k")), ["k"], "key", partitions=5)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert keyed.where("key != k + 1").count() == 0 and keyed.count() == 5000
        assert "Scan ExistingRDD" not in plan_of(keyed)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_fact_is_read_from_stored_rows(spark):
    load = layers(spark, SMALL_DIR)
    fact = star.fact_loan_application(load.keyed(), load.dim_loan_type(), load.dim_risk_band())
    assert "ExistingRDD" not in plan_of(fact)


def test_all_scorecards_share_one_expression(spark):
    silver = layers(spark, SMALL_DIR).silver()
    cards = [V1, V2]
    scores = scoring.multi_scorecard_scores(silver, cards, keep=["sk_id_curr"])
    assert plan_of(scores).count("CASE WHEN") == plan_of(scoring.multi_scorecard_scores(silver, cards[:1])).count("CASE WHEN")
    for card in cards:
        alone = scoring.score(silver, card).select("sk_id_curr", "risk_score")
        together = scores.where(F.col("scorecard") == card.scorecard).select("sk_id_curr", "risk_score")
        assert alone.exceptAll(together).count() == 0 and together.count() == alone.count()


def test_bands_share_one_expression(spark):
    scores = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", None)], "scorecard string, risk_score double")
    cutoffs = {"a": scoring.Cutoffs(1.0, 2.0), "b": scoring.Cutoffs(0.0, 0.5), "c": scoring.Cutoffs(None, None)}
    banded = scoring.band_per_scorecard(scores, cutoffs)
    assert plan_of(banded).count("WHEN") == plan_of(scoring.band_per_scorecard(scores, {"a": cutoffs["a"]})).count("WHEN")
    assert {r.scorecard: r.risk_band for r in banded.collect()} == {"a": "Low", "b": "High", "c": "High"}


def test_groups_are_looked_up_by_number(spark):
    scores = spark.createDataFrame([("a", 1.0)], "scorecard string, risk_score double")
    plan = plan_of(scoring.band_per_scorecard(scores, {"a": scoring.Cutoffs(1.0, 2.0)}))
    assert "BroadcastHashJoin [xxhash64(scorecard" in plan


def test_groups_with_equal_hashes_stay_apart(spark):
    # A NULL adds nothing to a hash, so (NULL, x) and (x, NULL) have the same one.
    groups = [(None, "x"), ("x", None), ("x", "x"), (None, None)]
    rows = spark.createDataFrame([(*g, float(100 * i + k)) for i, g in enumerate(groups) for k in range(9)], "g string, h string, v double")
    table = spark.createDataFrame(groups, "g string, h string")
    assert rows.join(F.broadcast(table), same_group(rows, table, ["g", "h"])).count() == 36
    assert exact_quantiles(rows, "v", [0.5], by=["g", "h"]) == {g: [100.0 * i + 4] for i, g in enumerate(groups)}


def test_new_fact_is_stored_where_its_rows_lie(spark, tmp_path):
    store = StoredFact(spark, str(tmp_path), rows_per_folder=10)
    store.publish(spark.range(1, 21, numPartitions=4).withColumnRenamed("id", "fact_key"))
    assert [len(list((tmp_path / "fact" / f"key_range={k}").glob("*.parquet"))) for k in (0, 1)] == [2, 2]
    assert sorted(r.fact_key for r in store.rows().collect()) == list(range(1, 21))
