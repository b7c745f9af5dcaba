"""Documents alike in their word shingles: an exact Jaccard join by prefixes.

Equal shingle sets form one class from the start. The join then narrows down
in three steps, none of which can lose a link:

1. Heads. Of a set's shingles in hash order, the first few must be shared with
   any partner. Nearly all documents have hardly any shared shingle among
   them and are out. Passages that many documents have in common don't matter,
   as they make up only part of a head.
2. Prefixes. The remaining sets are ordered by frequency, rarest shingle first.
   Partners share a shingle of their prefixes and are of similar size. Sets
   with equal prefix and size are one group; groups that share a prefix shingle
   fall into one block.
3. Members. Each block is expanded to its sets, which are compared exactly. A
   large block is dealt out as pairs of chunks. A task returns links that
   connect what belongs together, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.batches import stored, text_slices
from scorewright.llm.components import connected_components
from scorewright.llm.tokens import forget_words, words_of

CHUNK_SHINGLES = 1_000_000  # of a block that one side of a comparison holds
FILTER_BITS = 1 << 25


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes. Words are
    separated by ASCII white space and compared without the case of A-Z; a
    text with fewer than ``width`` words is one shingle."""
    words, positions, starts = words_of(texts, split=True)
    if not len(words):
        return [np.empty(0, np.uint64)] * len(texts)
    hashed = pd.util.hash_array(pc.ascii_lower(words).to_numpy(zero_copy_only=False), categorize=False)[positions]
    factor = np.uint64(0x9E3779B97F4A7C15)

    def combine(run: np.ndarray, n: int) -> np.ndarray:
        total = np.full(max(len(run) - n + 1, 0), n, np.uint64)
        for i in range(n):
            total = mix(total * factor + run[i:i + len(total)])
        return total

    joined = combine(hashed, width)
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        sets.append(np.unique(joined[a:b - width + 1]) if b - a >= width else combine(hashed[a:b], b - a) if b > a else hashed[:0])
    return sets


def set_key(shingles: np.ndarray) -> int | None:
    """One number for a whole set; null for an empty one."""
    return int(mix(np.array([np.add.reduce(mix(shingles + np.uint64(1))) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]) if len(shingles) else None


def _list_column(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).view(np.int64)))


class Bounds:
    """How many shingles a set of size n must share at ``percent`` likeness.
    Works on numbers and on columns."""

    def __init__(self, percent: int):
        self.percent = percent

    def needed(self, n):
        """Shingles in common with any partner; also a partner's least size."""
        return self._whole(n * self.percent + 99, 100)

    def spare(self, n):
        return n - self.needed(n)

    def shared_head(self, n):
        """Shared shingles that the head of a linked set has at least."""
        return self._whole(self.spare(n) + 1, 2) + 1

    def head(self, n):
        return self.spare(n) + self.shared_head(n)

    @staticmethod
    def _whole(x, by: int):
        return F.floor(x / by) if isinstance(x, Column) else x // by


def signatures(docs: DataFrame, width: int, bounds: Bounds) -> DataFrame:
    """doc_id, n_shingles, set_key and the head of every text."""
    def sign(batches):
        forget_words()
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64()),
                 _list_column([s[:bounds.head(len(s))] for s in sets])], ["doc_id", "n_shingles", "set_key", "head"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key long, head array<long>")


def suspects(signed: DataFrame, bounds: Bounds) -> DataFrame:
    """Classes of equal sets (set_key, n, doc_id) that may have a partner."""
    own = (signed.select("set_key", F.explode("head").alias("shingle")).groupBy("shingle")
           .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other")).where("set_key = other")
           .groupBy("set_key").agg(F.count("*").alias("own")))
    classes = signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.first("n_shingles").alias("n"), F.min("doc_id").alias("doc_id"))
    n = F.col("n")
    shared = bounds.head(n) - F.coalesce("own", F.lit(0))
    return classes.join(own, "set_key", "left").where(shared >= bounds.shared_head(bounds.needed(n))).drop("own")


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of FILTER_BITS bits with one bit set for each id. Its size is
    fixed, so it can go to every task however many ids there are."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = ids.select(bit.alias("place")).select(
        F.floor(F.col("place") / 32).alias("word"), F.expr("shiftleft(1L, cast(place % 32 as int))").alias("bit"))
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        bitmap[row.word] = row.bits
    return bitmap


def full_sets(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """set_key, n and all shingles of each class, read from one of its texts.

    The bitmap keeps nearly all other texts out of the join, so texts are
    never shuffled; the join itself decides.
    """
    bitmap = id_filter(classes.select("doc_id"))

    def expand(batches):
        forget_words()
        for batch in batches:
            place = batch.column("place").fill_null(0).to_numpy(zero_copy_only=False)
            wanted = batch.filter(pa.array(bitmap[place // 32] >> (place % 32).astype(np.uint32) & 1 == 1))
            for part in text_slices([wanted]):
                sets = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([set_key(s) for s in sets], pa.int64()), _list_column(sets)],
                                                 ["doc_id", "set_key", "shingles"])

    placed = docs.where("doc_id is not null").select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("place"))
    rows = placed.mapInArrow(expand, "doc_id long, set_key long, shingles array<long>")
    chosen = classes.withColumnRenamed("doc_id", "chosen")
    return rows.join(chosen, "set_key").where("doc_id = chosen").dropDuplicates(["set_key"]).select("set_key", "n", "shingles")


def blocks(sets: DataFrame, bounds: Bounds) -> DataFrame:
    """(set_key, block): sets whose groups are connected by prefix shingles."""
    each = sets.select("set_key", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    ranked = each.join(common, "shingle").groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("common"))
    ranked = ranked.join(sets.select("set_key", "n"), "set_key")
    # Shingles of one set only are the rarest and come first; the prefix goes on with the rarest common ones.
    left = (bounds.spare(F.col("n")) + 1 - (F.col("n") - F.size("common"))).cast("int")
    prefixes = ranked.withColumn("left", left).where("left > 0").select(
        "set_key", "n", F.transform(F.slice("common", F.lit(1), F.col("left")), lambda s: s.shingle).alias("prefix"))
    grouped = stored(prefixes.select("set_key", "n", "prefix", F.xxhash64("n", "prefix").alias("group")), "prefix-groups")
    # Sizes of partners lie in the same or in neighbouring classes.
    size = F.floor(F.log("n") / math.log(100 / bounds.percent) + 1e-9) if bounds.percent < 100 else F.col("n")
    posted = grouped.dropDuplicates(["group"]).select("group", F.explode("prefix").alias("shingle"), size.alias("size"))
    posted = posted.select("group", F.explode(F.array(F.xxhash64("shingle", "size"), F.xxhash64("shingle", F.col("size") + 1))).alias("place"))
    hubs = posted.groupBy("place").agg(F.min("group").alias("hub"), F.max("group").alias("last")).where("hub != last")
    edges = posted.join(hubs, "place").select(F.col("group").alias("u"), F.col("hub").alias("v"))
    connected = connected_components(edges).withColumnsRenamed({"node": "group", "component": "block"})
    return grouped.join(connected, "group", "left").select("set_key", F.coalesce("block", "group").alias("block"))


def link_sets(keys: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, percent: int) -> np.ndarray:
    """For every set, the key of a set that it is connected with by links.

    One pass compares a set with all others. Sets of the largest connected
    part need no pass: a link between two parts always has an end outside it,
    and that end has had its own.
    """
    _, number = np.unique(shingles, return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mark, label, done = np.zeros(len(number), bool), np.arange(len(keys)), np.zeros(len(keys), bool)
    while True:
        parts = np.bincount(label)
        largest = parts.argmax() if parts.max() > 1 else -1
        waiting = np.flatnonzero(~done & (label != largest))
        if not len(waiting):
            return keys[label]
        x = waiting[0]
        mine = number[starts[x]:starts[x] + sizes[x]]
        mark[mine] = True
        common = np.add.reduceat(mark[number], starts, dtype=np.int64)
        mark[mine] = False
        done[x] = True
        linked = 100 * common >= percent * (sizes + sizes[x] - common)
        joined = np.unique(label[linked])
        label[np.isin(label, joined)] = joined[0]


def links(sets: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """(u, v): links that connect the sets of every block exactly as all
    pairs of at least ``percent`` likeness would."""
    total = (sets.select("set_key", "n").join(placed, "set_key").groupBy("block")
             .agg(F.sum("n").alias("total"), F.count("*").alias("members")).where("members > 1"))
    chunks = F.ceil(F.col("total") / CHUNK_SHINGLES).cast("int")
    members = placed.join(total, "block").select("set_key", "block", chunks.alias("chunks"), F.pmod(F.xxhash64("set_key"), chunks).alias("chunk"))
    # A set meets each chunk of its block once, its own included.
    tiles = members.select("set_key", "block", "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    tiles = tiles.select("set_key", "block", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_numpy()
        lists = table.column("shingles").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        pa.default_memory_pool().release_unused()
        found = link_sets(keys, pc.list_value_length(lists).to_numpy().astype(np.int64), lists.flatten().to_numpy(), percent)
        return pa.table({"u": keys[found != keys], "v": found[found != keys]})

    return tiles.join(sets.select("set_key", "shingles"), "set_key").groupBy("block", "low", "high").applyInArrow(compare, "u long, v long")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when their sets of ``width``-word shingles have at
    least ``percent`` percent of their union in common. component_id is the
    smallest doc_id reachable by links, the document itself included.

    A text without words (or null) has no shingles and no links. A row with a
    null doc_id gets its size and a null component and links nothing. Rows that
    repeat a doc_id count by their own text. Other columns are not read.
    """
    bounds = Bounds(percent)
    signed = stored(signatures(docs, width, bounds), "signatures")
    classes = stored(suspects(signed, bounds), "suspects")
    sets = stored(full_sets(docs, classes, width), "shingle-sets")
    placed = stored(blocks(sets, bounds), "blocks")
    connected = connected_components(links(sets, placed, percent)).withColumnRenamed("node", "set_key")

    named = signed.where("set_key is not null and doc_id is not null")
    several = named.groupBy("set_key").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    several = several.join(connected, "set_key", "left").where("copies > 1 or component is not null").withColumn(
        "component", F.coalesce("component", "set_key"))
    least = several.groupBy("component").agg(F.min("least").alias("component_id"))
    found = stored(several.join(least, "component").select("set_key", "component_id"), "near-copies")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.drop("head").join(found, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))
