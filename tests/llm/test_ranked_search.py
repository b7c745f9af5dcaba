"""Ranked search against a plain scan of all documents."""

import math
import random
import re

import duckdb
import pytest

from scorewright.llm import queries, ranked_search
from tests.conftest import ODD_DIR, SMALL_DIR, assert_same_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(docs, items, top):
    docs = [(i, terms(t)) for i, t in docs if i is not None]
    n, total = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    out = []
    for item, text in {(i, t) for i, t in items}:
        scored = []
        for doc, held in docs:
            score, m = 0, 25 + 75 * len(held) * n // max(total, 1)
            for term in terms(text):
                tf, df = held.count(term), sum(term in t for _, t in docs)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += weight * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:top])]
    return out


@pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR])
def test_benchmark_items_against_sql(spark, folder):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = queries.benchmark_search(spark, folder)
    assert_same_rows([tuple(r) for r in found.collect()], con.execute(queries.BENCHMARK_SEARCH_SQL).fetchall(), found.columns)


@pytest.mark.parametrize("segment_bytes", [1, 300, 1 << 20])
def test_ties_copies_and_odd_rows(spark, monkeypatch, segment_bytes):
    # Made-up texts of few words, so that scores tie; a third of the rows are one text.
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(ranked_search, "FRONT", 3)
    rng = random.Random(5)
    words = ["Ant", "bee", "cat", "été", "x1", "日本", "dog", "a_b"]
    docs = [(i, "Ant, BEE! x1" if i % 3 == 0 else " ".join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(90)]
    docs += [(200, None), (201, ""), (202, " .\x7f\n"), (None, "Ant bee"), (7, "cat cat cat"), (7, "cat cat cat"), (203, "bee " * 5000)]
    rng.shuffle(docs)
    items = [(1, "ant bee bee"), (2, "CAT été"), (3, None), (4, "..."), (5, "unknown"), (1, "ant bee bee"), (1, "x1"), (None, "dog"), (6, "日本 a b")]
    found = ranked_search.search(spark.createDataFrame([(*d, "z") for d in docs], "doc_id long, text string, score string").repartition(3),
                                 spark.createDataFrame(items, "item_id long, text string"), top=4)
    assert_same_rows([tuple(r) for r in found.collect()], scan(docs, items, 4), found.columns)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ant")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ant")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
