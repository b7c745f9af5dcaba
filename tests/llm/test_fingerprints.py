"""Fingerprints against a direct search for closed syncmers."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from scorewright.llm import fingerprints, queries
from tests.conftest import SMALL_DIR


def expected(documents):
    """(doc_id, n_chars, edited_sha256) with the next document looked up in one sorted list."""
    rows = sorted(documents, key=lambda r: (r[0] is not None, r[0] or 0, ), reverse=True)
    out = []
    for i, (doc_id, text) in enumerate(rows):
        text, other = text or "", rows[(i + 1) % len(rows)][1] or ""
        n = len(text) // 2
        edited = text[:len(text) - n] + other[:n]
        out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    return sorted(out, key=str)


def test_anchors_are_closed_syncmers():
    text = "the smallest inner substring lies at an edge, été or not"
    data = text.encode()
    order = [int.from_bytes(data[i:i + 8], "little") * 0x9E3779B97F4A7C15 % 2**64 >> 32 for i in range(len(data) - 7)]
    want = [i for i in range(len(data) - 14) if min(order[i:i + 8]) in (order[i], order[i + 7])]
    assert fingerprints.anchors(text)[1].tolist() == want


def test_whole_table_in_one_and_in_many_ranges(spark, monkeypatch):
    documents = [tuple(r) for r in spark.read.parquet(f"{SMALL_DIR}/documents.parquet").select("doc_id", "text").collect()]
    for rows in (10_000, 30):
        monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", rows)
        got = queries.document_fingerprints(spark, SMALL_DIR).collect()
        assert sorted((tuple(r[:3]) for r in got), key=str) == expected(documents)
    by_text = {}
    for r in got:
        assert by_text.setdefault(dict(documents)[r.doc_id], r.fingerprint) == r.fingerprint
    long = [r for r in got if r.n_chars > 1000]
    assert abs(np.mean([r.near_edited for r in long]) - 0.5) < 0.1
    assert np.mean([r.near_next for r in long]) < 0.1


def test_odd_texts(spark, odd_documents, monkeypatch):
    unique = odd_documents.where("n_tokens > 0 or doc_id is null")
    documents = [(r.doc_id, r.text) for r in unique.collect()]
    for rows in (10_000, 4):
        monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", rows)
        got = fingerprints.fingerprint_documents(unique).collect()
        assert sorted((tuple(r[:3]) for r in got), key=str) == expected(documents)
        assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
        assert fingerprints.fingerprint_documents(odd_documents).count() == odd_documents.count()
        assert fingerprints.fingerprint_documents(odd_documents.limit(0)).count() == 0
        assert fingerprints.fingerprint_documents(odd_documents.limit(1)).first().near_next == 1


def test_likeness_needs_the_same_order():
    parts = [f"{w} paragraph number {i} speaks of {w * 3} and more. " for i, w in enumerate("abcdefgh")]
    text, mixed = "".join(parts), "".join(reversed(parts))
    alike = lambda a, b: fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    assert alike(text, text) == 1 and alike(text, "new start. " + text) > 0.8 > alike(text, mixed)
    assert alike("", "") == 1 and alike("", text) == 0


def test_small_edits_of_long_texts_show():
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    text = words(6000)
    prints = {fingerprints.fingerprint(text[:a] + words(52)[:360] + text[a + 360:]) for a in range(0, 40_000, 400)}
    assert len(prints | {fingerprints.fingerprint(text)}) == 101
    assert all(fingerprints.likeness(p, fingerprints.fingerprint(text)) > 0.95 for p in prints)


def test_ranges_are_of_like_size(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 100)
    skewed = spark.range(10_000).select((F.col("id") * F.col("id") * F.col("id")).alias("doc_id"), F.lit("text").alias("text"))
    ranged = fingerprints.id_ranges(skewed).withColumn("part", F.spark_partition_id())
    sizes = ranged.groupBy("range").agg(F.count("*").alias("n"), F.count_distinct("part").alias("parts"), F.count_if("borrowed").alias("borrowed")).collect()
    assert 90 <= len(sizes) <= 110 and max(r.n for r in sizes) <= 150
    assert all(r.parts == 1 and r.borrowed == 1 for r in sizes)
