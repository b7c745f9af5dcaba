"""Archives read back against the pages that went in."""

import gzip
import hashlib
from pathlib import Path

from scorewright.llm import queries, warc
from tests.conftest import SMALL_DIR


def expected(pages):
    newest, out = {}, []
    for page_id, html in pages:
        data = (html or "").encode()
        if page_id is not None and len(data) >= 1000:
            newest[data] = max(page_id, newest.get(data, page_id))
    for page_id, html in pages:
        data = (html or "").encode()
        original = newest.get(data, page_id) if page_id is not None else None
        refers = original if original != page_id else None
        out.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers is not None else "response", refers))
    return sorted(out, key=str)


def test_pages_table(spark):
    pages = [tuple(r) for r in spark.read.parquet(f"{SMALL_DIR}/pages.parquet").select("page_id", "html").collect()]
    assert sorted(map(tuple, queries.page_archives(spark, SMALL_DIR).collect()), key=str) == expected(pages)


def test_odd_pages(spark, scratch_dir):
    # Made-up pages: payloads that look like record ends, repeats, nulls and line breaks in a url.
    trap = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    rows = [(1, "u", trap), (2, "u\r\nX: y", trap), (3, None, trap), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
            (7, "u", ""), (None, "u", trap), (8, "u", "é" * 500), (9, "u", "é" * 500), (9, "u", "é" * 500), (10, "u", "é" * 499)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, original string")
    warc.write_archives(pages, f"{scratch_dir}/a")
    records = warc.read_archives(spark, f"{scratch_dir}/a").collect()
    assert sorted((tuple(r[:5]) for r in records), key=str) == expected([(r[0], r[2]) for r in rows])
    assert {r.record_id: bytes(r.payload).decode() for r in records}[3] == trap
    stored = b"".join(gzip.decompress(p.read_bytes()) for p in Path(scratch_dir, "a").glob("part-*"))
    assert stored.count("é".encode() * 500) == 2  # both rows of page 9 are originals
    warc.write_archives(pages.limit(0), f"{scratch_dir}/b")
    assert warc.read_archives(spark, f"{scratch_dir}/b").count() == 0


def test_repeated_ids_with_other_payloads(spark, scratch_dir):
    # Made-up pages: ids 1 and 2 occur with several payloads, some of which newer pages repeat.
    a, b, c, d = (x * 1200 for x in "abcd")
    rows = [(1, a), (1, b), (3, b), (2, a), (2, c), (2, d), (4, c), (5, a)]
    warc.write_archives(spark.createDataFrame([(i, "u", t) for i, t in rows], "page_id long, url string, html string"), f"{scratch_dir}/a")
    records = warc.read_archives(spark, f"{scratch_dir}/a").collect()
    assert sorted((tuple(r[:5]) for r in records), key=str) == expected(rows)
    assert sorted(bytes(r.payload).decode() for r in records if r.record_type == "response") == [a, b, c, d]
