"""URL rules against plain string comparison."""

import random

import duckdb
import numpy as np
import pytest

from scorewright.llm import queries, url_filter
from tests.conftest import ODD_DIR, SMALL_DIR, assert_same_rows


@pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR])
def test_pages_against_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
    found = queries.page_verdicts(spark, folder)
    assert_same_rows([tuple(r) for r in found.collect()], con.execute(queries.PAGE_VERDICTS_SQL).fetchall(), found.columns)


def judge(host, path, rules):
    fits = [(len(h + p), len(h), v == "block", h + p) for h, p, v in rules if h and None not in (p, v) and (host == h or host.endswith("." + h)) and path.startswith(p)]
    longest = max(fits, default=None)
    return (longest[3], "block" if longest[2] else "allow") if longest else (None, "allow")


@pytest.mark.parametrize("part_rules", [url_filter.PART_RULES, 40])
def test_many_rules(spark, monkeypatch, part_rules):
    monkeypatch.setattr(url_filter, "PART_RULES", part_rules)
    rng = random.Random(2)
    host = lambda: ".".join(rng.choices("abcd", k=rng.randint(1, 4)))
    path = lambda: "".join("/" + rng.choice(["x", "xy", "é"]) for _ in range(rng.randint(0, 3)))
    rules = [(host(), path(), rng.choice(["allow", "block"])) for _ in range(120)]
    rules += [("a", "/x", "allow"), ("a", "/x", "block"), (None, "/", "block"), ("", "/", "block"), ("b", None, "block"), ("b", "/", None)]
    parts = [(host(), path()) for _ in range(500)]
    urls = [(i, f"http://{h.upper()}{p}?q#f") for i, (h, p) in enumerate(parts)]
    # Made-up odd urls: no host, no scheme, a null, a second scheme, an extreme number of labels.
    odd = {"": ("", ""), None: ("", ""), "a.b/x": ("", ""), "http:///x": ("", "/x"), "x://A?/y://b": ("a", ""), "http://É.a/x": ("É.a", "/x"),
           "://" + "a." * 20000 + "b/x": ("a." * 20000 + "b", "/x"), "http://a.a#http://b": ("a.a", "")}
    urls += [(1000 + i, u) for i, u in enumerate(odd)]
    pages = spark.createDataFrame([(*u, "r") for u in urls], "page_id long, url string, rule string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    expected = [(i, h, p, *judge(h, p, rules)) for (i, _), (h, p) in zip(urls, parts + list(odd.values()))]
    assert_same_rows([tuple(r) for r in found.collect()], expected, found.columns)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a/b")], "page_id long, url string")
    rules = spark.createDataFrame([("a", "/", "block")], "host string, path string, verdict string")
    assert [tuple(r) for r in url_filter.judge_urls(pages, rules.limit(0)).collect()] == [(1, "a", "/b", None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = np.random.default_rng(0).integers(-2**63, 2**63, (40_000, 2))
    frame = lambda rows: spark.createDataFrame(rows.tolist(), "a long, b long")
    cascade = url_filter.fit_cascade(frame(keys[:3000]), frame(keys), len(keys))
    assert len(cascade) > 2
    assert url_filter.listed(cascade, *keys.T.copy().view(np.uint64)).tolist() == [True] * 3000 + [False] * 37_000
