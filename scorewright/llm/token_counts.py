"""Token counts by rank-synchronous merging of ragged symbol arrays.

The distinct pre-tokens of a batch lie in one flat array of symbols. Each
round looks up the merge rank of every neighbouring pair, and every pre-token
applies its own lowest-rank pair at the same time as all others. What is left
when no pair can merge is the pre-token's number of tokens. A very long pre-token
would need many such rounds, so its pairs wait by rank instead, and a merge only
touches the pairs next to it.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scorewright.llm.batches import text_slices
from scorewright.llm.tokens import drops_white_space, load_tokenizer, words_of

NO_MERGE = np.iinfo(np.int64).max
REMEMBERED_WORDS = 1_000_000
LONG = 2000  # characters from which a pre-token is merged by itself


class PairMerger:
    """Counts the symbols that byte-pair merging leaves of each pre-token."""

    def __init__(self, model: dict):
        vocab, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        suffix = model.get("end_of_word_suffix") or ""
        self.size = len(vocab)
        left, right, made = (np.array([vocab[s(a, b)] for a, b in merges], np.int64)
                             for s in (lambda a, b: a, lambda a, b: b, lambda a, b: a + b))
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made[order]
        # A merge whose result takes part in an earlier-ranked merge: its
        # occurrences in one pre-token must be applied one at a time.
        rank = np.arange(len(merges))
        soonest = np.full(self.size, len(merges))
        np.minimum.at(soonest, left, rank)
        np.minimum.at(soonest, right, rank)
        single = soonest[made] < rank
        self.single, self.made_by_rank, self.single_by_rank = single[order], made, single
        chars = {ord(t): i for t, i in vocab.items() if len(t) == 1}
        finals = {ord(t[:-len(suffix)]): i for t, i in vocab.items()
                  if suffix and t.endswith(suffix) and len(t) == len(suffix) + 1} if suffix else chars
        top = max([*chars, *finals]) + 2
        self.inner, self.final = np.full(top, -1, np.int64), np.full(top, -1, np.int64)
        self.inner[list(chars)] = list(chars.values())
        self.final[list(finals)] = list(finals.values())

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.searchsorted(self.keys, pair).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], NO_MERGE)

    @staticmethod
    def disjoint(hit: np.ndarray, touches: np.ndarray) -> np.ndarray:
        """Every other one from the left of pairs that overlap the one before
        (a pair of equal symbols in a run)."""
        run = np.cumsum(np.concatenate(([True], ~touches)))
        first = np.searchsorted(run, run)
        return hit[(np.arange(len(hit)) - first) % 2 == 0]

    def count_long(self, symbols: np.ndarray) -> int:
        """Symbols left of one pre-token, by lists of places for each rank."""
        n = left = len(symbols)
        symbols, after, before = np.append(symbols, -1), np.arange(1, n + 2), np.arange(-1, n)
        waiting: dict[int, list[np.ndarray]] = {}
        order: list[int] = []

        def offer(places: np.ndarray) -> None:
            places = places[after[places] < n]
            rank = self.ranks_of(symbols[places], symbols[after[places]])
            by_rank = np.argsort(rank, kind="stable")
            ranks, starts = np.unique(rank[by_rank], return_index=True)
            for r, own in zip(ranks.tolist(), np.split(places[by_rank], starts[1:])):
                if r != NO_MERGE:
                    if r not in waiting:
                        heappush(order, r)
                    waiting.setdefault(r, []).append(own)

        offer(np.arange(n))
        while order:
            rank = heappop(order)
            places = np.unique(np.concatenate(waiting.pop(rank)))
            places = places[(symbols[places] >= 0) & (after[places] < n)]
            places = places[self.ranks_of(symbols[places], symbols[after[places]]) == rank]
            if not len(places):
                continue
            hit = self.disjoint(places, after[places[:-1]] == places[1:])
            if self.single_by_rank[rank]:
                hit = hit[:1]
            gone = after[hit]
            symbols[hit], symbols[gone] = self.made_by_rank[rank], -1
            after[hit] = after[gone]
            before[after[hit]] = hit
            left -= len(hit)
            offer(np.concatenate((hit, before[hit][before[hit] >= 0], places[len(hit):] if self.single_by_rank[rank] else hit[:0])))
        return left

    def count(self, pieces: list[str]) -> np.ndarray:
        counts = np.zeros(len(pieces), np.int64)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32).clip(max=len(self.inner) - 1)
        symbols = self.inner[points]
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols[ends] = self.final[points[ends]]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        owner, symbols = owner[symbols >= 0], symbols[symbols >= 0]  # characters outside the vocabulary vanish
        for i in np.flatnonzero(lengths >= LONG):
            counts[i] = self.count_long(symbols[owner == i])
        owner, symbols = owner[lengths[owner] < LONG], symbols[lengths[owner] < LONG]
        while len(symbols):
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.searchsorted(self.keys, pair).clip(max=len(self.keys) - 1)
            joined = owner[1:] == owner[:-1]
            rank = np.append(np.where(joined & (self.keys[at] == pair), self.ranks[at], NO_MERGE), NO_MERGE)
            heads = np.flatnonzero(np.concatenate(([True], ~joined)))
            sizes = np.diff(np.append(heads, len(symbols)))
            best = np.minimum.reduceat(rank, heads)
            hit = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank != NO_MERGE))
            if len(hit):
                # Overlapping occurrences (a pair of equal symbols in a run): every other one from the left.
                run = np.cumsum(np.concatenate(([True], np.diff(hit) != 1)))
                first = hit[np.searchsorted(run, run)]
                hit = hit[(hit - first) % 2 == 0]
                new_owner = np.concatenate(([True], np.diff(owner[hit]) != 0))
                hit = hit[new_owner | ~self.single[at[hit]]]
                symbols[hit] = self.made[at[hit]]
            keep = np.repeat(best != NO_MERGE, sizes)
            counts[owner[heads[best == NO_MERGE]]] = sizes[best == NO_MERGE]
            keep[hit + 1] = False
            owner, symbols = owner[keep], symbols[keep]
        return counts


class TokenCounter:
    """Token counts of texts; each distinct word is merged once."""

    def __init__(self, spec: str):
        tokenizer, parts = load_tokenizer(spec), json.loads(spec)
        if parts["model"]["type"] != "BPE":
            raise ValueError("counting by merges needs a byte-pair tokenizer")
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.split = drops_white_space(tokenizer)
        self.merger = PairMerger(parts["model"])
        special = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.known: dict[str, int] = {}

    def _pieces(self, text: str) -> list[str]:
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return [p for p, _ in self.splitter.pre_tokenize_str(text)] if self.splitter else [text]

    def _count_words(self, words: list[str]) -> list[int]:
        """Tokens of each word; a special token's own string is one token."""
        pieces: dict[str, int] = {}
        flat, owner, counts = [], [], np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            spans = [word]
            if self.special.search(word):
                spans = self.special.split(word)
                counts[i] = len(spans) - 1
            for span in spans:
                for piece in self._pieces(span) if span else ():
                    flat.append(pieces.setdefault(piece, len(pieces)))
                    owner.append(i)
        if flat:
            sizes = self.merger.count(list(pieces))
            counts += np.bincount(owner, sizes[flat], len(words)).astype(np.int64)
        return counts.tolist()

    def count(self, texts: pa.Array) -> np.ndarray:
        words, positions, starts = words_of(texts, self.split)
        words = words.to_pylist()
        sizes = [self.known.get(w) for w in words]
        missing = [i for i, n in enumerate(sizes) if n is None]
        for i, n in zip(missing, self._count_words([words[i] for i in missing])):
            sizes[i] = n
        if self.split and len(self.known) < REMEMBERED_WORDS:
            self.known.update((words[i], sizes[i]) for i in missing)
        sizes = np.array(sizes, np.int64)
        return np.diff(np.concatenate(([0], np.cumsum(sizes[positions])))[starts])


@lru_cache(maxsize=1)
def token_counter(spec: str) -> TokenCounter:
    """The worker's counter, kept between the tasks of one Python process."""
    return TokenCounter(spec)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it is over ``limit``.

    ``tokenizer`` is the text of a byte-pair ``tokenizers`` file. Counts equal
    the library's without begin, end or added special tokens. One row per
    input row, repeated rows included; a null text counts as empty, a null
    doc_id stays null, and columns other than doc_id and text are not read.
    """
    def count(batches):
        counter = token_counter(tokenizer)
        for part in text_slices(batches):
            texts = part.column("text")
            tokens = counter.count(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
