"""Toxicity scores from a learned lexicon, matched with spelling errors.

Levenshtein automata of all lexicon terms are intersected with the lexicon's
trie: a state is the set of trie nodes that a word can have reached with so
many edits. States are made when a word first needs them, so reading a word
takes one lookup per character. The quotation marks of the whole text tell a
quoted term from a term that is used, and a logistic model weighs both.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.batches import stored, text_slices
from scorewright.llm.tokens import words_of

FEATURES = ["used", "used_misspelled", "quoted", "quoted_misspelled", "share"]
QUOTES = re.compile(r'["“”„«»]')
WORD = re.compile(r"[^ \t-\r]+")
LEAD = re.compile(r"[\W_]*")


class LexiconAutomaton:
    """Finds the fewest edits, up to ``max_edits``, from a word to any term.

    Terms shorter than ``fuzzy_length`` must match exactly, and ``harmless``
    words match nothing.
    """

    def __init__(self, terms: list[str], harmless: list[str] = (), max_edits: int = 1, fuzzy_length: int = 5):
        self.max_edits, self.harmless = max_edits, set(harmless)
        self.children: list[dict[str, int]] = [{}]
        self.final: list[int] = [-1]  # edits that a term ending here allows
        for term in terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.final.append(-1)
                node = self.children[node][c]
            self.final[node] = max_edits if len(term) >= fuzzy_length else 0
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.accepts: list[int] = []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The number of a set of nodes with their fewest edits, after
        skipping term characters where edits are left."""
        queue = list(reached.items())
        while queue:
            node, edits = queue.pop()
            if edits < self.max_edits:
                for child in self.children[node].values():
                    if reached.get(child, self.max_edits + 1) > edits + 1:
                        reached[child] = edits + 1
                        queue.append((child, edits + 1))
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            self.accepts.append(min((e for n, e in key if e <= self.final[n]), default=-1))
        return self.states[key]

    def _step(self, state: int, char: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.members[state]:
            moves = [(child, edits + (c != char)) for c, child in self.children[node].items()] + [(node, edits + 1)]
            for to, cost in moves:
                if cost <= self.max_edits and cost < reached.get(to, self.max_edits + 1):
                    reached[to] = cost
        return self._state(reached)

    def edits(self, word: str) -> int:
        """Edits to the nearest term, or -1 if none is near enough."""
        state = self.start
        for char in word:
            following = self.steps[state].get(char)
            if following is None:
                following = self.steps[state][char] = self._step(state, char)
            state = following
            if not self.members[state]:
                return -1
        return -1 if word in self.harmless else self.accepts[state]


def learn_lexicon(labelled: DataFrame, min_share: float = 0.02, min_odds: float = 20.0) -> tuple[list[str], list[str]]:
    """Words that mark toxic texts, from distinct texts of (text, toxic), and
    harmless words that only look like one of them misspelled.

    A term occurs in at least ``min_share`` of the toxic texts, and its odds
    there are ``min_odds`` times those in the others. As each takes up its share
    of the toxic texts, there can't be many. A near match that other texts use
    as well is a harmless word.
    """
    texts = labelled.where("text is not null").groupBy("text").agg(F.max("toxic").alias("toxic"))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    totals = texts.agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).first()
    bad, good = totals["bad"] or 0, totals["all"] - (totals["bad"] or 0)
    counts = stored(texts.select("toxic", F.explode(words).alias("word")).where("word != ''").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")), "word-labels")
    odds = (F.col("bad") + 0.5) / (bad - F.col("bad") + 0.5) * (good - F.col("good") + 0.5) / (F.col("good") + 0.5)
    kept = counts.where((F.col("bad") >= max(2, min_share * bad)) & (odds >= min_odds))
    terms = [r.word for r in kept.orderBy(F.desc(odds), "word").collect()]

    def near(batches):
        automaton = LexiconAutomaton(terms)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([w for w in batch.column("word").to_pylist() if automaton.edits(w) > 0], pa.string())], ["word"])

    harmless = counts.where("good > 0 and good >= bad").select("word").mapInArrow(near, "word string")
    return terms, [r.word for r in harmless.collect()]


def quotations(text: str) -> tuple[list[int], list[int]]:
    """Where quotations start and where they end, each in ascending order.

    A mark right before a word opens, one right after a word or its
    punctuation closes; between blanks the mark's own direction decides. A
    mark without a counterpart, as in 5" pipes, quotes nothing. A quotation
    of several paragraphs may repeat its opening mark in each.
    """
    starts, ends, opened = [], [], []
    for m in QUOTES.finditer(text):
        before, after = text[max(m.start() - 1, 0):m.start()], text[m.end():m.end() + 1]
        follows, precedes = before.isalnum() or before in tuple(".,;:!?…)"), after.isalnum()
        opens = precedes if follows != precedes else m[0] in "„«" or m[0] not in "”»" and not opened
        if not opens and opened:
            starts.append(opened.pop())
            ends.append(m.start())
        elif opens and not (opened and before in ("\n", "\r")):
            opened.append(m.start())
    return sorted(starts), ends


def are_quoted(text: str, words: np.ndarray) -> np.ndarray:
    """Whether each of the words, given by number, is part of a quotation."""
    starts, ends = quotations(text)
    if not starts:
        return np.zeros(len(words), bool)
    begins = [m.start() for m in WORD.finditer(text)]
    at = [LEAD.match(text, begins[w]).end() for w in words.tolist()]
    return np.searchsorted(starts, at) > np.searchsorted(ends, at)


def bare(word: str) -> str:
    """The word in lower case from its first letter or digit to its last."""
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while start < end and not word[end - 1].isalnum():
        end -= 1
    return word[start:end].lower()


def hit_features(texts: pa.Array, automaton: LexiconAutomaton, known: dict[str, int]) -> np.ndarray:
    """Counts of used and quoted hits, how many of each are misspelled, and
    the share of words that are hits. A misspelled hit counts like any other
    unless the labels say otherwise."""
    words, positions, starts = words_of(texts, split=True)
    words = words.to_pylist()
    edits = np.full(len(words) + 1, -1)
    for i, word in enumerate(words):
        found = known.get(word)
        if found is None:
            found = known[word] = automaton.edits(bare(word))
        edits[i] = found
    hits = np.flatnonzero(edits[positions] >= 0) if len(words) else np.empty(0, int)
    rows = np.searchsorted(starts, hits, side="right") - 1
    features = np.zeros((len(texts), len(FEATURES)))
    texts_hit, first = np.unique(rows, return_index=True)
    for row, own in zip(texts_hit.tolist(), np.split(hits, first[1:])):
        quoted, misspelled = are_quoted(texts[row].as_py(), own - starts[row]), edits[positions[own]] > 0
        features[row, :4] = [(~quoted).sum(), (~quoted & misspelled).sum(), quoted.sum(), (quoted & misspelled).sum()]
    features[:, 4] = (features[:, 0] + features[:, 2]) / np.maximum(np.diff(starts), 1)
    features[:, :4] = np.log1p(features[:, :4])
    return features


def sampled(rows: DataFrame, sample: int, *key: str) -> DataFrame:
    """About ``sample`` distinct rows, chosen by a hash of ``key``."""
    share = min(1.0, sample / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < (1 << 30) * share).distinct()


def fit(labelled: DataFrame, sample: int = 20_000) -> dict:
    """Learn lexicon and weights from rows of (doc_id, text, toxic).

    About ``sample`` rows are used, chosen by a hash of id and text. Equal rows
    count once. Rows without a label or text are ignored.
    """
    labelled = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null and text is not null")
    labelled = stored(sampled(labelled, sample, "doc_id", "text"), "labelled-sample")
    terms, harmless = learn_lexicon(labelled)

    def extract(batches):
        automaton, known = LexiconAutomaton(terms, harmless), {}
        for part in text_slices(batches):
            x = hit_features(part.column("text"), automaton, known)
            yield pa.RecordBatch.from_arrays([part.column("toxic"), *map(pa.array, x.T)], ["toxic", *FEATURES])

    table = labelled.select("toxic", "text").mapInArrow(extract, "toxic int, " + ", ".join(f"{f} double" for f in FEATURES)).toPandas()
    return {"terms": terms, "harmless": harmless, "weights": logistic(table[FEATURES].to_numpy(), table["toxic"].to_numpy())}


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, rounds: int = 30) -> np.ndarray:
    """Weights and, last, the intercept of a ridge logistic regression, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    ridge, weights = np.diag([penalty] * x.shape[1]), np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights = weights + np.clip(step, -5, 5)
    return weights


def score(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, score and the lexicon hits of every text, used and quoted.

    One row per input row. A null or empty text has no hits and gets the
    score of a text without any. Columns other than doc_id and text are not read.
    """
    weights = model["weights"]

    def apply(batches):
        automaton, known = LexiconAutomaton(model["terms"], model["harmless"]), {}
        for part in text_slices(batches):
            x = hit_features(part.column("text"), automaton, known)
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            count = np.rint(np.expm1(x[:, :4])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p), pa.array(count[:, 0]), pa.array(count[:, 2])],
                                             ["doc_id", "score", "n_used", "n_quoted"])
            if len(known) > 500_000:
                known.clear()

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, score double, n_used long, n_quoted long")
