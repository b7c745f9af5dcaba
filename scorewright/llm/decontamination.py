"""Benchmark passages inside documents, found by containment of word shingles.

Test items are short and documents long, so what counts is the share of an
item's shingles that a document holds, not how alike the two are. Items are
partitioned by size, which sets two things. An item shorter than a shingle is one
shingle as a whole, so documents are also cut into runs of its length. And an
item's sketch is its smallest hashes (a bottom-k MinHash), with k just above the
number of shingles that a document may lack. A document that holds enough of an
item therefore always shares a sketch hash with it. Candidates are then checked
shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.batches import stored

# Sketch rows up to which the test set is sent to every task; a larger one is joined by shuffle.
BROADCAST_ROWS = 500_000


def with_words(rows: DataFrame) -> DataFrame:
    """Add ``words``: runs of letters and digits in lower case; empty for a null text."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    return rows.withColumn("words", F.array_remove(words, ""))


def shingles(words: str, width: int | Column, of) -> Column:
    """``of`` applied to every run of ``width`` words."""
    width = width if isinstance(width, Column) else F.lit(width)
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    found = F.transform(starts, lambda i: of(F.slice(words, i, width)))
    return F.when(F.size(words) >= width, found).otherwise(F.slice(found, 1, 0))


def item_shingles(items: DataFrame, width: int) -> DataFrame:
    """(item_id, words, width) of items with words; a short item's width is its own size."""
    return with_words(items).where("size(words) > 0").select("item_id", "words", F.least(F.size("words"), F.lit(width)).alias("width"))


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """(item_id, hash): sketches whose length depends on the size partition."""
    hashed = items.select("item_id", F.array_distinct(shingles("words", F.col("width"), F.xxhash64)).alias("hashes"))
    largest = F.pow(2, F.ceil(F.log2(F.size("hashes"))))  # partition bound: the next power of two
    length = F.floor(F.round((1 - threshold) * largest, 6)).cast("int") + 1
    return hashed.select("item_id", F.explode(F.slice(F.sort_array("hashes"), F.lit(1), length)).alias("hash"))


def find_contained_items(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    Returns doc_id, item_id, n_shared, n_shingles and containment (their
    ratio) where containment is at least ``threshold``. An item of fewer than
    ``width`` words is a single shingle and must occur as a whole. Texts without
    words, or null, contain nothing and are contained in nothing. Rows
    with a null id cannot be named and are left out; repeated ids count once,
    with their best match. Other columns are not read.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = item_shingles(items.select("item_id", "text").where("item_id is not null and text is not null"), width)
    widths = sorted(r.width for r in items.select("width").distinct().collect()) or [width]
    runs = lambda of: F.flatten(F.array(*(shingles("words", w, of) for w in widths))) if len(widths) > 1 else shingles("words", widths[0], of)

    sketches = stored(item_sketches(items, threshold), "item-sketches")
    if sketches.count() <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    hashes = with_words(docs).select("doc_id", F.explode(runs(F.xxhash64)).alias("hash"))
    candidates = stored(hashes.join(sketches, "hash").select("doc_id", "item_id").distinct(), "contained-candidates")

    joined = lambda words: F.array_join(words, " ")
    wanted = items.select("item_id", F.array_distinct(shingles("words", F.col("width"), joined)).alias("wanted"))
    held = with_words(docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi"))
    held = held.select("doc_id", runs(joined).alias("held"))
    shared = held.join(candidates, "doc_id").join(wanted, "item_id").select(
        "doc_id", "item_id", F.size(F.array_intersect("wanted", "held")).alias("n_shared"), F.size("wanted").alias("n_shingles"))
    best = shared.groupBy("doc_id", "item_id").agg(F.max(F.struct(F.col("n_shared") / F.col("n_shingles"), "n_shared", "n_shingles")).alias("m"))
    return best.select("doc_id", "item_id", "m.n_shared", "m.n_shingles", F.col("m.col1").alias("containment")).where(
        F.col("containment") >= threshold)
