"""Token ids of whole texts, encoding every distinct word once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words whose ids a Python worker remembers between batches.
REMEMBERED_WORDS = 400_000
GAP = "\x01"
LETTERS = frozenset(ascii_letters)  # other letters may turn into several characters


def tokenizer_json(path: str | None = None) -> str:
    """The text of a ``tokenizers`` file, read once by the caller so that
    tasks need no local copy. The default is ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(spec: str):
    """The tokenizer of a file's text, on the task's own thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(spec)


def drops_white_space(tokenizer) -> bool:
    """Whether words separated by white space are encoded independently."""
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode(" a\n b ") == encode("a") + encode("b") and not encode(" \n")


def plain_letters(tokenizer) -> dict[int, str]:
    """What the tokenizer's model is given for each Latin letter, and for
    ``GAP``. Empty unless words of such letters always reach the model whole,
    letter by letter."""
    def piece(text: str) -> str:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return pieces[0][0] if len(pieces) == 1 else ""

    if not tokenizer.pre_tokenizer:
        return {}
    given = {c: piece(c) for c in map(chr, range(ord("A"), 0x180)) if c.isalpha()}
    given = {c: p for c, p in given.items() if p}
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    if not piece(GAP) or piece("".join(given)) != "".join(given.values()) or any(set(s) <= given.keys() for s in special):
        return {}
    return str.maketrans(given | {GAP: piece(GAP)})


def words_of(texts: pa.Array, split: bool) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the word number of every position, and each text's
    first position (one more at the end). Only ASCII white space separates
    words; other white space stays inside them for the tokenizer to treat.
    Without ``split`` a text is one word."""
    texts = pc.fill_null(texts, "")
    if split:
        lists = pc.ascii_split_whitespace(texts)
        starts, flat = lists.offsets.to_numpy().astype(np.int64), lists.flatten()
        starts = starts - starts[0]
        filled = pc.binary_length(flat).to_numpy() > 0  # white space at an edge leaves an empty word
        if not filled.all():
            flat, starts = flat.filter(pa.array(filled)), np.concatenate(([0], np.cumsum(filled)))[starts]
    else:
        starts, flat = np.arange(len(texts) + 1), texts
    coded = flat.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), starts


class WordEncoder:
    """Encodes texts with the ``tokenizers`` library.

    For tokenizers that drop white space the ids of a text are those of its
    words in order, so each distinct word goes through the library once. A
    punctuation mark after a plain letter counts as a word of its own if the
    tokenizer always parts the two. Words of Latin letters go straight to the
    tokenizer's model, as normalizing and parting them costs more than merging.
    """

    def __init__(self, spec: str):
        self.tokenizer = load_tokenizer(spec)
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.split = drops_white_space(self.tokenizer)
        self.known: dict[str, bytes] = {}
        self.marks = {"": b""}
        self.letters = plain_letters(self.tokenizer) if self.split else {}
        self.is_plain = re.compile(f"[{''.join(chr(c) for c in self.letters if chr(c) != GAP)}]+" if self.letters else r"(?!)").fullmatch
        self.model = type(self.tokenizer)(self.tokenizer.model)
        self.model.pre_tokenizer = CharDelimiterSplit(" ")
        if self.split and self.tokenizer.pre_tokenizer:
            added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
            parted = [m for m in ".,;:!?" if m not in added and len(self.tokenizer.pre_tokenizer.pre_tokenize_str("a" + m)) == 2]
            self.marks.update(zip(parted, self._each(parted)))

    def _each(self, words: list[str]) -> list[bytes]:
        """The ids of every word, from one call for each."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    @staticmethod
    def _parted(tokenizer, text: str, gap: str, n: int) -> list[bytes] | None:
        """The ids of ``n`` words between which ``gap`` stands, unless they
        cannot be told apart."""
        ids, gap = (np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast([text, gap], add_special_tokens=False))
        gaps = np.flatnonzero(ids == gap[0]) if len(gap) == 1 else gap
        if len(gap) != 1 or len(gaps) != n - 1:
            return None
        data, edges = ids.tobytes(), [-4, *(4 * gaps).tolist(), 4 * len(ids)]
        return [data[a + 4:b] for a, b in zip(edges, edges[1:])]

    def _joined(self, words: list[str], plain: bool) -> list[bytes]:
        """The ids of every word, from one text in which a control character
        stands between words. This costs less than a call for each word."""
        text, found = f" {GAP} ".join(words), None
        if plain:
            found = self._parted(self.model, text.translate(self.letters), self.letters[ord(GAP)], len(words))
        elif text.count(GAP) == len(words) - 1:
            found = self._parted(self.tokenizer, text, GAP, len(words))
        return found or self._each(words)

    def _codes(self, words: list[str]) -> list[bytes]:
        if not self.split:
            return self._each(words)
        marks = [w[-1] if w[-1] in self.marks and w[-2:-1] in LETTERS else "" for w in words]
        words = [w[:-1] if m else w for w, m in zip(words, marks)]
        missing = [w for w in dict.fromkeys(words) if w not in self.known]
        new, plain = {}, [w for w in missing if self.is_plain(w)]
        others = set(missing).difference(plain)
        for group in (plain, list(others)):
            for i in range(0, len(group), 1000):
                new.update(zip(group[i:i + 1000], self._joined(group[i:i + 1000], group is plain)))
        codes = [(new[w] if w in new else self.known[w]) + self.marks[m] for w, m in zip(words, marks)]
        # Frequent words come early and stay; once the memory is full, rare ones are encoded each time.
        if len(self.known) < REMEMBERED_WORDS:
            self.known.update(new)
        return codes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text starts
        (one more offset at the end). A null text counts as empty."""
        words, positions, starts = words_of(texts, self.split)
        codes = self._codes(words.to_pylist())
        ids = np.frombuffer(b"".join(codes), np.uint32)
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        first = np.cumsum(sizes) - sizes
        lengths = sizes[positions]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        take = np.repeat(first[positions] - ends[:-1], lengths) + np.arange(ends[-1])
        return ids[take], ends[starts]


@lru_cache(maxsize=1)
def word_encoder(spec: str) -> WordEncoder:
    """The worker's encoder, kept between the tasks of one Python process."""
    return WordEncoder(spec)


def forget_words() -> None:
    """Free the encoder that an earlier step may have left in this worker."""
    word_encoder.cache_clear()


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and offsets after adding ``end_id`` to every text."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def id_type(spec: str) -> type:
    """The narrowest unsigned type that holds every id of a tokenizer."""
    return np.uint16 if load_tokenizer(spec).get_vocab_size() <= 1 << 16 else np.uint32
