"""Ranked search over whole texts, best first.

An index segment covers a run of documents. Each term has a posting list there
and a sparse table over it, which gives the posting of largest impact between
any two documents in two lookups. The sum of these maxima over a query's terms
bounds what any document of an interval can score. The search takes the interval
with the highest bound, scores the document of largest impact in it and goes on
with what lies to either side, until no bound reaches the results so far.

Impacts are whole numbers and scores exact, so results don't depend on how
documents are spread over segments.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.batches import stored, text_slices
from scorewright.llm.tokens import words_of

QUERIES = 5000  # searched for in one pass over the texts
FRONT = 128  # intervals taken from the front at a time
SEGMENT_BYTES = 32 << 20  # of text that one index segment covers
UNIT = 1_000_000_000

# Letters and digits stay, A-Z in lower case; other ASCII characters part terms.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)]

INDEX = "ids array<long>, lengths array<long>, term array<int>, place array<int>, tf array<int>, filled long, terms long"


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms, the term number of every position, and each text's
    first position (one more at the end)."""
    texts = pc.fill_null(texts, "")
    data = _FOLD[np.frombuffer(texts.buffers()[2] or b"", np.uint8)]
    folded = pa.Array.from_buffers(pa.string(), len(texts), [None, texts.buffers()[1], pa.py_buffer(data)], offset=texts.offset)
    return words_of(folded, split=True)


def build_index(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One row per segment: its documents in ascending order of id with
    their numbers of terms, the postings of all terms in ``vocabulary``, and
    how many documents have a term and how many terms there are."""
    def index(batches):
        known = pa.array(vocabulary, pa.string())
        for part in text_slices(batches, limit=SEGMENT_BYTES):
            part = part.take(pc.sort_indices(part.column("doc_id")))
            words, positions, starts = terms_of(part.column("text"))
            number = pc.fill_null(pc.index_in(words, known), -1).to_numpy().astype(np.int64)
            lengths = np.diff(starts)
            term = number[positions] if len(words) else np.empty(0, np.int64)
            row = np.repeat(np.arange(len(lengths)), lengths)
            code, tf = np.unique((term * len(lengths) + row)[term >= 0], return_counts=True)
            columns = [part.column("doc_id").to_numpy(), lengths, (code // len(lengths)).astype(np.int32),
                       (code % len(lengths)).astype(np.int32), tf.astype(np.int32)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]
            totals = [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])]
            yield pa.RecordBatch.from_arrays(lists + totals, [f.split()[0] for f in INDEX.split(", ")])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(index, INDEX)


class Segment:
    """Posting lists of a segment with their sparse tables."""

    def __init__(self, row: dict, documents: int, terms: int):
        self.ids, term, self.place, tf = (row[c] for c in ("ids", "term", "place", "tf"))
        self.size = len(self.ids)
        m = 25 + 75 * row["lengths"] * documents // max(terms, 1)
        self.impact = UNIT * tf.astype(np.int64) // (1000 * tf + 8 * m[self.place])
        self.key = term.astype(np.int64) * (self.size + 1) + self.place
        longest = int(np.unique(term, return_counts=True)[1].max()) if len(term) else 1
        self.level = np.frexp(np.arange(longest + 1))[1] - 1  # of the largest power of two up to each width
        # best[k, i]: the posting of largest impact among the 2**k from i on.
        self.best = np.tile(np.arange(len(term), dtype=np.int32), (longest.bit_length(), 1))
        for k in range(1, len(self.best)):
            a, b = self.best[k - 1, :-(1 << k - 1)], self.best[k - 1, 1 << k - 1:]
            self.best[k, :len(a)] = np.where(self.impact[a] >= self.impact[b], a, b)

    def present(self, terms: np.ndarray) -> np.ndarray:
        """Which terms have a posting."""
        return np.diff(np.searchsorted(self.key, np.stack((terms, terms + 1)) * (self.size + 1)), axis=0)[0] > 0

    def find(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The first posting of every term at or after each place."""
        return np.searchsorted(self.key, terms * (self.size + 1) + places[:, None])

    def maxima(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Postings of largest impact from ``first`` to before ``last``, and
        their impacts (0 where there is none)."""
        width = last - first
        level = np.maximum(self.level[width], 0)
        first, last = np.minimum(first, len(self.impact) - 1), last - (1 << level)
        a, b = self.best[level, first], self.best[level, last]
        left, right = self.impact[a], self.impact[b]
        return np.where(left >= right, a, b), np.maximum(left, right) * (width > 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, top: "Top") -> None:
        """Offer ``top`` every document that can be among its results."""
        held = self.present(terms)
        terms, weights = terms[held], weights[held]
        if not len(terms):
            return
        low, high = np.array([0]), np.array([self.size])
        first, last = self.find(terms, low), self.find(terms, high)
        posting, impact = self.maxima(first, last)
        bound = impact @ weights
        while True:
            alive = top.open(bound, self.ids[np.minimum(low, self.size - 1)])
            low, high, first, last, posting, impact, bound = (x[alive] for x in (low, high, first, last, posting, impact, bound))
            if not len(low):
                return
            front = np.argpartition(-bound, FRONT)[:FRONT] if len(low) > FRONT else np.arange(len(low))
            rest = np.ones(len(low), bool)
            rest[front] = False
            # Split at the document that the strongest term names.
            strongest = (impact[front] * weights).argmax(axis=1)
            doc = self.place[posting[front, strongest]].astype(np.int64)
            at = self.find(terms, doc)
            near = np.minimum(at, len(self.key) - 1)
            holds = self.key[near] == terms * (self.size + 1) + doc[:, None]
            after = at + holds
            top.offer((self.impact[near] * holds) @ weights, self.ids[doc])
            halves = [np.concatenate(x) for x in ((low[front], doc + 1), (doc, high[front]), (first[front], after), (at, last[front]))]
            some, strength = self.maxima(halves[2], halves[3])
            low, high, first, last, posting, impact, bound = (np.concatenate((x[rest], y)) for x, y in zip(
                (low, high, first, last, posting, impact, bound), (*halves, some, strength, strength @ weights)))


class Top:
    """The best results so far: highest score, then smallest id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]

    def open(self, bounds: np.ndarray, least_ids: np.ndarray) -> np.ndarray:
        """Which intervals may hold a result, given the smallest id in each."""
        if len(self.scores) < self.size:
            return bounds > 0
        return (bounds > self.scores[-1]) | (bounds == self.scores[-1]) & (least_ids < self.ids[-1]) & (bounds > 0)


def query_terms(queries: list[str | None]) -> tuple[list[str], list[tuple[np.ndarray, np.ndarray]]]:
    """All distinct terms, and each query's term numbers with how often they occur."""
    words, positions, starts = terms_of(pa.array(queries, pa.string()))
    return words.to_pylist(), [np.unique(positions[a:b], return_counts=True) for a, b in zip(starts[:-1], starts[1:])]


def search(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of every query: item_id, rank, doc_id, score.

    ``queries`` has columns item_id and text, ``docs`` doc_id and text. Equal scores
    rank by ascending doc_id; documents without a term of the query are no
    results. Null texts have no terms. Documents with a null id can't be named
    and are left out. Repeated queries count once; an id with several texts gets
    results for each. Rows that repeat a doc_id are documents of their own.
    """
    queries = stored(queries.select("item_id", "text").distinct(), "queries")
    parts = max(-(-queries.count() // QUERIES), 1)
    found = [_search(docs, queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i).collect(), top) for i in range(parts)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _search(docs: DataFrame, queries: list, top: int) -> DataFrame:
    vocabulary, asked = query_terms([q.text for q in queries])
    index = stored(build_index(docs, vocabulary), "search-index", maxRecordsPerFile="4")
    totals = index.agg(F.sum("filled").alias("documents"), F.sum("terms").alias("terms")).first()
    documents, terms = totals.documents or 0, totals.terms or 0
    holding = np.zeros(len(vocabulary), np.int64)
    for row in index.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toLocalIterator():
        holding[row.term] = row.df
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    asked = [(own, weight[own] * times) for own, times in asked]

    def look(batches):
        best = [Top(top) for _ in asked]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].values.to_numpy() for c in ("ids", "lengths", "term", "place", "tf")}
                segment = Segment(row, documents, terms)
                for (own, weights), results in zip(asked, best):
                    segment.search(own, weights, results)
        query = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), *(pa.array(np.concatenate([getattr(b, c) for b in best] or [np.empty(0, np.int64)])) for c in ("ids", "scores"))],
            ["query", "doc_id", "score"])

    candidates = index.select("ids", "lengths", "term", "place", "tf").mapInArrow(look, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = candidates.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], f"query long, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
