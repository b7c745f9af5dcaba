"""Token counts, packing and token files against the tokenizers library."""

import os
import random
import time
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorewright.llm import packing, queries, token_counts, token_files
from scorewright.llm.tokens import WordEncoder, load_tokenizer, tokenizer_json
from tests.conftest import SMALL_DIR

SPEC = tokenizer_json()


@lru_cache
def library(spec):
    return load_tokenizer(spec)


def library_ids(text, spec=SPEC):
    return library(spec).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def small(spark):
    rows = spark.read.parquet(f"{SMALL_DIR}/documents.parquet").select("doc_id", "text").collect()
    encoded = load_tokenizer(SPEC).encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    return {r.doc_id: (r.text or "", e.ids) for r, e in zip(rows, encoded)}


def test_counts_equal_the_library(spark, small):
    got = {r.doc_id: r for r in queries.document_token_counts(spark, SMALL_DIR).collect()}
    assert {d: (r.n_bytes, r.n_tokens, r.over_limit) for d, r in got.items()} == {
        d: (len(t.encode()), len(i), len(i) > 2048) for d, (t, i) in small.items()}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_of_odd_texts(odd_documents, name):
    spec = tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = odd_documents.collect()
    got = token_counts.count_tokens(odd_documents, spec).collect()
    want = [(r.doc_id, len((r.text or "").encode()), len(library_ids(r.text, spec))) for r in rows]
    assert sorted((r[:3] for r in got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_long_words_by_rank_lists(monkeypatch, name):
    # Made-up words of few letters, which have many overlapping and competing pairs.
    spec, rng = tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(2)
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 70))) for letters in ("ab", "aeint", "théin", "=-") for _ in range(500)]
    want = [len(library_ids(t, spec)) for t in texts]
    monkeypatch.setattr(token_counts, "LONG", 3)
    assert token_counts.TokenCounter(spec).count(pa.array(texts)).tolist() == want


def test_a_word_of_a_million_letters_is_cheap():
    text, counter = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000)), token_counts.TokenCounter(SPEC)
    began = time.process_time()
    counted = counter.count(pa.array([text]))[0]
    assert time.process_time() - began < 20
    assert counted == len(library_ids(text))


def test_ids_of_odd_words():
    # Made-up words: marks after letters that expand, special strings, control characters.
    texts = ["", None, "a,b c, don't, it's. <|endoftext|>, <|endoftext|>a. .. , 5,", "x\x01y \x01 z.", "\x01",
             "\u0130, \u00df. e\u0301, \u0958. \ufb01, \u00a0. a\u2028,", "<|endoftext|", "a' s. 'S, o'S?"]
    ids, offsets = WordEncoder(SPEC).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library_ids(t) for t in texts]


def test_latin_words_go_straight_to_the_model():
    # Made-up words of all Latin letters that have one code point.
    letters, rng = [c for c in map(chr, range(65, 0x180)) if c.isalpha() and c != "\u0130"], random.Random(3)
    words = ["".join(rng.choices(letters, k=rng.randrange(1, 12))) for _ in range(3000)] + ["Stra\u00dfe", "THE", "s", "ll"]
    want = [library_ids(w) for w in words]
    encoder = WordEncoder(SPEC)
    encoder.tokenizer = None
    ids, offsets = encoder.encode(pa.array(words))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want


def check_packing(rows, documents, size, end_id):
    """Every id once, in order, in sequences without gaps or overflow."""
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, ids in documents.items():
        ids, mine = ids + [end_id], sorted(pieces.pop(doc_id), key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(-(-len(ids) // size)))
        for r in mine:
            part = ids[r.piece * size:(r.piece + 1) * size]
            assert (r.start, r.length, r.ids_crc32) == (r.piece * size, len(part), crc(part))
    assert not pieces
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


def test_packing_is_gapless_and_tight(spark, small):
    rows = queries.packed_sequences(spark, SMALL_DIR).collect()
    used = check_packing(rows, {d: i for d, (_, i) in small.items()}, 4096, 1)
    least = -(-sum(len(i) + 1 for _, i in small.values()) // 4096)
    assert used <= least + 1


def test_packing_odd_texts(odd_documents):
    unique = odd_documents.where("doc_id is null or n_tokens > 0").distinct()
    rows = packing.pack_documents(unique, SPEC, 1, size=64).withColumn("ids_crc32", F.crc32("ids")).collect()
    check_packing(rows, {r.doc_id: library_ids(r.text) for r in unique.collect()}, 64, 1)
    assert packing.pack_documents(unique.limit(0), SPEC, 1).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    bins, offsets = packing.best_fit(lengths, (100, 4, 6000), rule=rule)
    for b in np.unique(bins):
        mine = lengths[bins == b]
        assert mine.sum() <= 100 and len(mine) <= 4 and (len(mine) == 1 or (mine ** 2).sum() <= 6000)


def test_rank_coding_round_trip():
    for n in (0, 1, 3, 4, 5, 1000):
        ranks = np.random.default_rng(n).integers(0, 2 ** np.random.default_rng(n).integers(1, 33, n), dtype=np.uint32)
        control, data = token_files.encode_ranks(ranks)
        assert len(control) == -(-n // 4)
        got = token_files.decode_ranks(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n)
        assert got.tolist() == ranks.tolist()


def test_token_files_round_trip(spark, small):
    start, want = 0, []
    for doc_id, (_, ids) in sorted(small.items()):
        want.append((doc_id, start, len(ids) + 1, crc(ids + [2])))
        start += len(ids) + 1
    assert sorted(map(tuple, queries.corpus_token_files(spark, SMALL_DIR).collect())) == want


def test_token_files_of_odd_texts(spark, odd_documents, scratch_dir):
    token_files.write_token_files(odd_documents, SPEC, 2, f"{scratch_dir}/a")
    got = token_files.read_token_files(spark, f"{scratch_dir}/a").collect()
    want = [(r.doc_id, np.array(library_ids(r.text) + [2], "<u4").tobytes()) for r in odd_documents.collect()]
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=str) == sorted(want, key=str)
    token_files.write_token_files(odd_documents.limit(0), SPEC, 2, f"{scratch_dir}/b")
    assert token_files.read_token_files(spark, f"{scratch_dir}/b").count() == 0
