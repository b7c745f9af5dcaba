"""Stages of the corpus pipeline on rows whose ids repeat or are null."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import SMALL_DIR

COLUMNS = "doc_id long, text string, lang string"


def kept(stage, spark, rows):
    docs = spark.createDataFrame([(*r, "en") for r in rows], COLUMNS)
    got = stage(spark, docs, SMALL_DIR)
    assert got.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in got.collect()), key=str)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    # Made-up texts of distinct words.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(7, a), (7, a), (3, a + " end"), (None, a), (None, b), (None, b), (5, c), (5, d), (4, d), (6, None), (6, None), (8, "")]
    want = [(3, a + " end"), (None, b), (5, c), (4, d), (6, None), (6, None), (8, "")]
    assert kept(corpus_pipeline.drop_near_copies, spark, rows) == sorted(want, key=str)


def test_only_rows_with_a_benchmark_item_go(spark):
    item = spark.read.parquet(f"{SMALL_DIR}/benchmark.parquet").where("length(text) > 60").first().text
    clean = " ".join(f"word{i}" for i in range(40))
    rows = [(1, clean), (1, f"{clean} {item}"), (None, item), (None, clean), (2, clean), (2, clean), (3, None)]
    want = [(1, clean), (None, clean), (2, clean), (2, clean), (3, None)]
    assert kept(corpus_pipeline.drop_benchmark_leaks, spark, rows) == sorted(want, key=str)


def run_on(spark, folder, documents):
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{SMALL_DIR}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_whole_pipeline(spark, scratch_dir):
    documents = spark.read.parquet(f"{SMALL_DIR}/documents.parquet")
    packed = run_on(spark, scratch_dir, documents).collect()
    ids = {r.doc_id for r in packed}
    assert 0.5 * documents.count() < len(ids) < documents.count()
    assert ids <= {r.doc_id for r in documents.collect()}
    used = {}
    for r in packed:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in used.values():
        ends = [0] + [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 4096


def test_pipeline_without_language_labels(spark, scratch_dir):
    documents = spark.read.parquet(f"{SMALL_DIR}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert run_on(spark, scratch_dir, documents).select("doc_id").distinct().count() > 0.5 * documents.count()


def test_empty_pipeline(spark, scratch_dir):
    assert run_on(spark, scratch_dir, spark.read.parquet(f"{SMALL_DIR}/documents.parquet").limit(0)).count() == 0


def test_language_stage_keeps_columns_named_like_its_results(spark):
    labelled = [(i, "The and of that with thing here.", "en", 5) for i in range(30)]
    docs = spark.createDataFrame(labelled + [(99, "123 456", "en", 7)], "doc_id long, text string, lang string, rejected int")
    kept = corpus_pipeline.keep_known_languages(spark, docs, SMALL_DIR)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == labelled


def test_redaction_keeps_rows_and_columns(spark):
    # Made-up addresses and key.
    key = "0a1b2c3d" * 5
    rows = [(1, "write to ann@example.org", 24), (1, "write to ann@example.org", 24), (None, f"key {key}.", 45), (2, None, None), (3, "", 0)]
    got = corpus_pipeline.redact_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), SMALL_DIR)
    want = [(1, "write to [EMAIL]", 16)] * 2 + [(None, "key [SECRET].", 13), (2, None, None), (3, "", 0)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
