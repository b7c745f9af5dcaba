"""Corpora as binary files of token ids.

Ids are first renamed to their rank by frequency over the whole corpus, so
common tokens get small numbers. Each rank is then written in one to four
bytes. The byte counts stand apart from the data, four to a control byte, so a
reader turns control bytes into lengths with one table lookup.

A file is a run of blocks in ascending doc_id order, each closed by a newline:

    documents  uint32
    ids        uint64
    data bytes uint64
    doc_id     int64 for each document (the smallest int64 if null)
    n_ids      uint32 for each document
    control    one byte for every four ids
    data       the ranks' low bytes, least significant first

The ranks are kept beside the files in the Parquet table ``ranks``.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.batches import binary_column, stored, text_slices
from scorewright.llm.tokens import id_type, with_end, word_encoder

HEADER = "<IQQ"
NULL_ID = np.iinfo(np.int64).min
# Blocks hold the ids of at most 8 MB of text, so files stay small enough to be read whole.
BLOCKS_PER_FILE = 8
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1  # by control byte


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of non-negative 32-bit numbers."""
    raw = np.ascontiguousarray(ranks, "<u4").view(np.uint8).reshape(-1, 4)
    sizes = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), raw[np.arange(4) < sizes[:, None]].tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The numbers that ``encode_ranks`` was given."""
    sizes = LENGTHS[control].ravel()[:n]
    raw = np.zeros((n, 4), np.uint8)
    raw[np.arange(4) < sizes[:, None]] = data
    return raw.view("<u4").ravel()


def document_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Every text's ids with ``end_id`` added, as bytes of ``id_type``."""
    kind = id_type(tokenizer)

    def encode(batches):
        encoder = word_encoder(tokenizer)
        for part in text_slices(batches):
            ids, offsets = with_end(*encoder.encode(part.column("text")), end_id)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), binary_column(ids.astype(kind), offsets)],
                                             ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def id_ranks(encoded: DataFrame, kind: type, size: int) -> DataFrame:
    """(id, n, rank) of every id in use, the most frequent first, ties by
    id. The table has at most as many rows as the vocabulary."""
    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write all documents' ids under ``path``: ``files`` and ``ranks``.

    Null texts count as empty and hold ``end_id`` alone. A repeated doc_id is
    written as often as it comes; null ids stand first. Columns other than
    doc_id and text are not read.
    """
    spark, kind = docs.sparkSession, id_type(tokenizer)
    encoded = stored(document_ids(docs, tokenizer, end_id), "token-ids", compression="zstd")
    size = max(end_id + 1, np.iinfo(kind).max + 1 if kind is np.uint16 else 1 << 20)
    id_ranks(encoded, kind, size).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(size, np.uint32)
    for row in spark.read.parquet(f"{path}/ranks").select("id", "rank").toLocalIterator():
        rank_of[row.id] = row.rank

    def block(ids: list, documents: pa.Array) -> bytes:
        counts = np.array([len(x) for x in ids], "<u4")
        control, data = encode_ranks(rank_of[np.concatenate(ids)])
        names = documents.fill_null(int(NULL_ID)).to_numpy(zero_copy_only=False).astype("<i8")
        return b"".join((struct.pack(HEADER, len(ids), int(counts.sum()), len(data)), names.tobytes(), counts.tobytes(),
                         control, data))

    def blocks(batches):
        for part in text_slices(batches, "ids"):
            ids = [np.frombuffer(x.as_buffer(), kind) for x in part.column("ids")]
            yield pa.RecordBatch.from_arrays([pa.array([block(ids, part.column("doc_id"))], pa.binary())], ["block"])

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, "block binary")
     .select(F.col("block").cast("string")).write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(f"{path}/files"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: doc_id, start (ids of all documents before
    it), n_tokens and ids (little-endian unsigned 32-bit)."""
    id_of = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").select("id").toLocalIterator()],
                     np.uint32)

    def decode(batches):
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                file, at, before = np.frombuffer(content.as_buffer(), np.uint8), 0, 0
                while at < len(file):
                    docs, n, size = struct.unpack_from(HEADER, file, at)
                    edges = np.cumsum([at + struct.calcsize(HEADER), 8 * docs, 4 * docs, -(-n // 4), size])
                    names, counts, control, data = (file[a:b] for a, b in zip(edges, edges[1:]))
                    names = names.view("<i8")
                    offsets = np.concatenate(([0], np.cumsum(counts.view("<u4"), dtype=np.int64)))
                    ids = id_of[decode_ranks(control, data, n)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, mask=names == NULL_ID), pa.array([name] * docs), pa.array(before + offsets[:-1]),
                         pa.array(np.diff(offsets)), binary_column(ids, offsets)],
                        ["doc_id", "file", "start", "n_tokens", "ids"])
                    at, before = int(edges[-1]) + 1, before + n

    files = spark.read.format("binaryFile").load(f"{path}/files").select("path", "content")
    return files.mapInArrow(decode, "doc_id long, file string, start long, n_tokens long, ids binary")


def with_corpus_starts(rows: DataFrame) -> DataFrame:
    """Turn starts within a file into starts within the corpus. The running
    total is taken over files (one row each), never over documents."""
    number = [F.regexp_extract("file", p, 1).cast("long") for p in (r"part-(\d+)", r"-c(\d+)[^/]*$")]
    before = Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return rows.join(files, "file").withColumn("start", F.col("start") + F.col("before")).drop("file", "before")
