"""Vector best-fit packing of documents into fixed-length sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). Pieces are placed in decreasing length. Of the open
sequences with room in every dimension, the one with the smallest weighted
norm of what stays free (or the largest weighted dot product of piece and room)
takes the piece.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from scorewright.llm.batches import binary_column, text_slices
from scorewright.llm.tokens import id_type, with_end, word_encoder

# Id bytes packed together in one task; a larger partition is packed in several groups.
GROUP_BYTES = 96 << 20
WEIGHTS = (1.0, 0.001, 0.001)


def cut(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut runs of ids into pieces of at most ``size``: each piece's run,
    its number in the run, and the offsets of all pieces."""
    lengths = np.diff(offsets)
    pieces = -(-lengths // size)
    run = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return run, number, np.append(offsets[:-1][run] + number * size, offsets[-1])


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights=WEIGHTS,
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of every piece.

    ``capacity`` limits a sequence's tokens, documents and attention cost. A
    piece that is over a limit by itself gets a sequence of its own.
    """
    whole = np.array(capacity, np.int64)
    scale = np.sqrt(np.array(weights)) / whole
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room, names, used = np.empty((len(lengths) + 1, 3), np.int64), np.empty(len(lengths) + 1, np.int64), 0
    count = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array((lengths[i], 1, lengths[i] ** 2))
        if need[0] < whole[0]:
            free = room[:used] - need
            fits = np.flatnonzero((free >= 0).all(axis=1))
        else:
            fits = ()
        if len(fits):
            if rule == "norm":
                score = (free[fits] * scale) ** 2 @ np.ones(3)
            else:
                score = -(room[fits] * scale) @ (need * scale)
            k = fits[np.argmin(score)]
        else:
            k, used = used, used + 1
            room[k], names[k], count = whole, count, count + 1
        bins[i], offsets[i] = names[k], whole[0] - room[k, 0]
        room[k] -= need
        if (room[k] <= 0).any():  # closed: the last open sequence takes its place
            used -= 1
            room[k], names[k] = room[used], names[used]
    return bins, offsets


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Every text's ids with ``end_id`` added, cut only where longer than ``size``."""
    kind = id_type(tokenizer)

    def encode(batches):
        encoder = word_encoder(tokenizer)
        for part in text_slices(batches):
            ids, offsets = with_end(*encoder.encode(part.column("text")), end_id)
            run, number, edges = cut(offsets, size)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(run)), pa.array(number.astype(np.int32)),
                 binary_column(ids.astype(kind), edges)], ["doc_id", "piece", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, piece int, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, max_documents: int | None = None,
                   max_cost: int | None = None, weights=WEIGHTS, rule: str = "norm") -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, piece, start (ids of its document
    before it), length, sequence_id, offset (place in the sequence, without
    gaps) and ids (little-endian unsigned 32-bit). Unset limits on documents
    and attention cost never bind. Null texts count as empty and hold
    ``end_id`` alone; repeated rows are packed as often as they come; columns
    other than doc_id and text are not read.

    Pieces are dealt to tasks by a hash of document and piece number, so a
    long document or a frequent source is spread, and each task packs its
    share by itself.
    """
    kind = id_type(tokenizer)
    capacity = (size, max_documents or size, max_cost or size * size)

    def pack(batches):
        done = TaskContext.get().partitionId() << 32
        for group in groups(text_slices(batches, "ids"), GROUP_BYTES):
            ids = group.column("ids").combine_chunks()
            ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
            edges = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1].astype(np.int64)
            flat = np.frombuffer(ids.buffers()[2], kind)
            edges //= flat.itemsize
            lengths = np.diff(edges)
            bins, offsets = best_fit(lengths, capacity, weights, rule)
            number = group.column("piece").to_numpy()
            table = pa.table({"doc_id": group.column("doc_id"), "piece": group.column("piece"),
                              "start": number.astype(np.int64) * size, "length": lengths,
                              "sequence_id": bins + done, "offset": offsets})
            for a in range(0, len(lengths), 1024):
                b = min(a + 1024, len(lengths))
                part = table.slice(a, b - a).append_column(
                    "ids", binary_column(flat[edges[a]:edges[b]].astype(np.uint32), edges[a:b + 1] - edges[a]))
                yield from part.combine_chunks().to_batches()
            done += int(bins.max()) + 1

    pieces = document_pieces(docs, tokenizer, end_id, size)
    return pieces.repartition("doc_id", "piece").sortWithinPartitions("doc_id", "piece").mapInArrow(
        pack, "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary")


def groups(parts, limit: int):
    """Join record batches into tables of about ``limit`` bytes."""
    held, size = [], 0
    for part in parts:
        if held and size + part.nbytes > limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        held.append(part)
        size += part.nbytes
    if held:
        yield pa.Table.from_batches(held)
