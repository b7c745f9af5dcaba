"""The near-copy join against a comparison of all pairs."""

import random
import re

import pytest

from scorewright.llm import near_copies, queries
from scorewright.llm.components import connected_components
from tests.conftest import SMALL_DIR


def shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def expected(documents, width, percent):
    """Components by brute force over all pairs of documents with an id."""
    sets = [shingles(t, width) for _, t in documents]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and None not in (documents[i][0], documents[j][0]) and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(documents):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted([(d, len(s), least.get(find(i)) if d is not None else None) for i, ((d, _), s) in enumerate(zip(documents, sets))], key=str)


def test_documents_table(spark):
    documents = [tuple(r) for r in spark.read.parquet(f"{SMALL_DIR}/documents.parquet").select("doc_id", "text").collect()]
    got = queries.near_copy_components(spark, SMALL_DIR).collect()
    assert sorted(map(tuple, got), key=str) == expected(documents, 4, 85)


@pytest.mark.parametrize("width, percent, chunk", [(4, 85, 2_000_000), (5, 80, 3000), (2, 60, 2_000_000)])
def test_clusters_of_edited_copies(spark, monkeypatch, width, percent, chunk):
    """Made-up clusters: copies with few or many changed words, some that
    only chains connect, all around one passage that every text holds."""
    monkeypatch.setattr(near_copies, "CHUNK_SHINGLES", chunk)
    rng = random.Random(width)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(30)]
    documents = []
    for _ in range(12):
        words = [word() for _ in range(rng.choice([5, 12, 60, 150]))] + passage
        for _ in range(rng.choice([1, 2, 30])):
            documents.append((len(documents) * 7 % 1009, " ".join(words)))
            if rng.random() < 0.7:
                words = list(words)
                for _ in range(rng.choice([1, 1, 2, 6])):
                    words[rng.randrange(len(words))] = word()
    documents += [(2000, None), (2001, " "), (2002, "One"), (2003, "one"), (None, documents[0][1]), (2004, documents[0][1].upper()), (2004, "other words here")]
    rows = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, component_id long")
    got = near_copies.near_copies(rows, width, percent).collect()
    assert sorted(map(tuple, got), key=str) == expected(documents, width, percent)


def test_empty_table(spark):
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (102, 102)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
