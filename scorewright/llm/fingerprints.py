"""Document fingerprints from closed syncmers.

A k-mer of a text's UTF-8 bytes is a closed syncmer if the smallest hash among
its inner substrings belongs to the first or the last of them. The choice
depends on the k-mer alone, so an edit changes only the anchors that it
touches. A fingerprint keeps the anchors with the smallest hashes and their
positions, the more the longer the text; two fingerprints are alike as far as common anchors come in the
same order.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INNER = 8  # bytes of an inner substring
K = 15  # bytes of a k-mer, which holds 8 inner substrings
ANCHORS = 64  # that a fingerprint keeps at least, if there are so many
ALWAYS = 1 << 28  # anchors with smaller hashes, one in 16, are all kept
ROWS_PER_RANGE = 10_000

SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and byte positions of a text's closed syncmers. A text shorter
    than one k-mer is padded to it; an empty text has none."""
    data = text.encode()
    if not data:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    data = data.ljust(K, b"\0")
    inner = np.ndarray(len(data) - INNER + 1, "<u8", data, strides=(1,))
    order = (inner * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    least = np.minimum(order[:-1], order[1:])
    least = np.minimum(least[:-2], least[2:])
    least = np.minimum(least[:-4], least[4:])
    at = np.flatnonzero((least == order[:-7]) | (least == order[7:]))
    mixed = inner[at] * np.uint64(0xD6E8FEB86659FD93) ^ inner[at + K - INNER] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(32)).astype(np.uint32), at


def fingerprint(text: str) -> str:
    """Hex digits of hash and position of the 64 anchors with the smallest
    hashes and of all below ``ALWAYS``, smallest first; a repeated anchor
    counts at its first position."""
    hashes, at = anchors(text)
    hashes, first = np.unique(hashes, return_index=True)
    kept = max(ANCHORS, int(np.searchsorted(hashes, np.uint32(ALWAYS))))
    pairs = np.column_stack((hashes[:kept], at[first[:kept]]))
    return pairs.astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of anchors that two fingerprints have in common and in the same
    order, from 0 to 1. Half of a text in common gives about one half."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f), ">u4").astype(np.int64).reshape(-1, 2) for f in (a, b))
    # Beyond a full fingerprint's last hash and ALWAYS, nothing is known of its text.
    limit = min((max(f[-1, 0], ALWAYS - 1) for f in (x, y) if len(f) >= ANCHORS), default=1 << 32)
    x, y = x[x[:, 0] <= limit], y[y[:, 0] <= limit]
    _, i, j = np.intersect1d(x[:, 0], y[:, 0], assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    chain: list[int] = []  # last positions of the longest rising runs
    for p in y[j[np.argsort(x[i, 1], kind="stable")], 1].tolist():
        k = bisect_left(chain, p)
        chain[k:k + 1] = [p]
    return 2 * len(chain) / (len(x) + len(y))


def half_replaced(text: str, other: str) -> str:
    """The text after its last half gives way to the other text's start."""
    n = len(text) // 2
    return text[:len(text) - n] + other[:n]


def _range_of(tops: np.ndarray, ids: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The ids, and the first range whose top is not below each. Null ids come first."""
    known = ids.fillna(tops[0] - 1).to_numpy(np.int64) if ids.isna().any() else ids.to_numpy(np.int64)
    return known, np.searchsorted(tops, known).clip(max=len(tops) - 1)


def range_tops(docs: DataFrame) -> np.ndarray:
    """Greatest ids of ranges of about ROWS_PER_RANGE documents.

    Wide ranges are found first and split after that, so that no quantile
    sketch has to tell apart more than the square root of all ranges.
    """
    parts = math.ceil(math.sqrt(-(-docs.count() // ROWS_PER_RANGE)))
    if parts < 2:
        return np.zeros(1, np.int64)
    cuts = F.percentile_approx("doc_id", [i / parts for i in range(1, parts + 1)], 10 * parts)
    wide = np.unique(np.array(docs.select(cuts).first()[0] or [0], np.int64))

    @F.pandas_udf("int")
    def wide_range(ids: pd.Series) -> pd.Series:
        return pd.Series(_range_of(wide, ids)[1])

    found = docs.where("doc_id is not null").groupBy(wide_range("doc_id")).agg(cuts.alias("tops")).collect()
    return np.unique(np.array([top for row in found for top in row.tops] or [0], np.int64))


def id_ranges(docs: DataFrame) -> DataFrame:
    """Deal documents into ranges of descending ids, in columns ``range`` and
    ``borrowed``, with a partition for each range. Every range also borrows the
    first document of the range after it, so each document meets its successor
    within one range."""
    tops = range_tops(docs)
    if len(tops) == 1:
        return docs.withColumns({"range": F.lit(0), "borrowed": F.lit(False)}).repartitionById(1, "range")

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        known, own = _range_of(tops, ids)
        return pd.Series([[r, (r + 1) % len(tops)] if i == tops[r] else [r] for r, i in zip(own.tolist(), known.tolist())])

    return docs.select("*", F.posexplode(ranges("doc_id")).alias("borrowed", "range")).withColumn(
        "borrowed", F.col("borrowed") > 0).repartitionById(len(tops), "range")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its half-replaced copy, and how alike
    the text is to that copy and to the next document.

    The next document follows in descending doc_id (null ids last); after the
    last comes the first. Null texts count as empty; two empty texts are
    alike. Repeated ids follow each other in the order of their texts.
    Columns other than doc_id and text are not read.
    """
    def compare(batches):
        first = last = None  # (range, doc_id, text, fingerprint)
        out: list[tuple] = []

        def add(this, following):
            edited = half_replaced(this[2], following[2])
            print_edited = fingerprint(edited)
            out.append((this[1], len(this[2]), hashlib.sha256(edited.encode()).hexdigest(), this[3], print_edited,
                        likeness(this[3], print_edited), likeness(this[3], following[3])))

        def flush():
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            names = [f.split()[0] for f in SCHEMA.split(", ")]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
            out.clear()
            return batch

        for batch in batches:
            for number, doc_id, text, borrowed in zip(*(batch.column(c).to_pylist() for c in ("range", "doc_id", "text", "borrowed"))):
                if last and last[0] != number:  # a range without a borrowed document holds all there are
                    add(last, first)
                    last = None
                if borrowed and not last:
                    continue  # a repeated row of the borrowed document
                this = (number, doc_id, text or "", fingerprint(text or ""))
                if last:
                    add(last, this)
                else:
                    first = this
                last = None if borrowed else this
                if len(out) >= 1000:
                    yield flush()
        if last:
            add(last, first)
        if out:
            yield flush()

    ranged = id_ranges(docs.select("doc_id", "text"))
    order = ["range", "borrowed", F.desc_nulls_last("doc_id"), "text"]
    return ranged.sortWithinPartitions(*order).mapInArrow(compare, SCHEMA)
