"""Exact URL rules without joins, by cascades of Bloom filters.

A rule is a host and the start of a path. Every URL has a few keys that a rule
could be equal to, one for each form that the rules take (so many labels of the
host, so many characters of the path). A cascade knows exactly which of all keys
in the corpus are rules: its first filter holds the rules, the second the keys
that pass the first by mistake, the third the rules that pass the second, and so
on until nobody passes by mistake. The first filter already keeps nearly all
keys of the corpus out, so only few are ever shuffled.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.batches import stored
from scorewright.llm.near_copies import mix

PART_RULES = 8_000_000  # rules whose cascades are sent to the tasks at a time, some 50 MB
LATER_HASHES = 4  # bits that a key sets in the second and later filters


class BloomFilter:
    """Bits of a set of keys, each a pair of 64-bit hashes."""

    def __init__(self, depth: int, keys: int, hashes: int):
        self.depth, self.hashes = depth, hashes
        self.bits = np.zeros(math.ceil(keys * hashes / math.log(2) / 64), np.uint64)

    def places(self, a: np.ndarray, b: np.ndarray):
        """The bits of every key; each depth of a cascade has its own."""
        salt = np.uint64(2 * self.depth + 1)
        a, b = mix(a + salt), mix(b ^ mix(a * salt))
        for i in range(self.hashes):
            yield (a + np.uint64(i) * b) % np.uint64(64 * len(self.bits))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        for place in self.places(a, b):
            np.bitwise_or.at(self.bits, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))

    def passes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.ones(len(a), bool)
        for place in self.places(a, b):
            found &= (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def listed(cascade: list[BloomFilter], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether keys are in the listed set: those that pass an odd number of filters."""
    passed, left = np.zeros(len(a), np.int64), np.arange(len(a))
    for level in cascade:
        left = left[level.passes(a[left], b[left])]
        passed[left] += 1
    return passed % 2 == 1


def _hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("a", "b"))


def filled(keys: DataFrame, level: BloomFilter) -> BloomFilter:
    """The filter with all ``keys`` (a, b) in it. Tasks set bits of their own
    copies, which are joined word by word."""
    def fill(batches):
        for batch in batches:
            level.add(*_hashes(batch))
        word = np.flatnonzero(level.bits)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(level.bits[word].view(np.int64))], ["word", "bits"])

    words = keys.mapInArrow(fill, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    level.bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return level


def passing(keys: DataFrame, level: BloomFilter) -> DataFrame:
    """The distinct ``keys`` that a filter lets pass."""
    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(level.passes(*_hashes(batch))))

    return keys.mapInArrow(keep, "a long, b long").distinct()


def fit_cascade(keys: DataFrame, universe: DataFrame, size: int) -> list[BloomFilter]:
    """Filters that tell exactly which keys of ``universe`` are in ``keys``.

    Both hold pairs (a, b) of 64-bit hashes, ``keys`` each pair once. ``size``
    is the number of rows of the universe, or a bound on it: the first filter
    is so fine that about as many others pass as there are keys.
    """
    cascade: list[BloomFilter] = []
    inside, outside, n = keys, universe, keys.count()
    hashes = max(LATER_HASHES, math.ceil(math.log2(max(size, 1) / max(n, 1) + 1)))
    while n:
        cascade.append(filled(inside, BloomFilter(len(cascade), n, hashes)))
        wrong = passing(outside, cascade[-1])
        wrong = stored(wrong.join(keys, ["a", "b"], "left_anti") if len(cascade) == 1 else wrong, "passed-by-mistake")
        inside, outside, n, hashes = wrong, inside, wrong.count(), LATER_HASHES
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z in lower case, and what follows up to ``?`` or ``#``. Both
    are empty without ``://`` and for a null."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def hashed(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("b"), key).alias("b"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every url.

    ``rules`` has columns host, path and verdict (``allow`` or ``block``). A rule holds
    for its host and all hosts below it, where the path starts with the rule's.
    The longest decides, and of equally long ones that with the longer host; if a
    rule is given with both verdicts, ``block``. Without a rule the url is not
    listed, so the verdict is ``default`` and the rule null.

    One row per row of ``pages``. A url that is null or has no host matches no
    rule. Rules with a null in any column, or without a host, are ignored. Other columns are not read.
    """
    rules = rules.where("host != '' and path is not null and verdict is not null").groupBy("host", "path").agg(
        F.max((F.col("verdict") == "block").cast("int")).alias("block"))
    rules = stored(rules.select(F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"),
                                F.length("path").alias("chars"), "block").withColumn("id", hashed(F.col("key"))), "url-rules")
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("rule"),
                        F.lit(0).alias("block"))
    count = rules.count()
    parts = -(-count // PART_RULES)
    size = pages.count() if count else 0
    for part in range(parts):
        own = rules.where(F.pmod("id.a", F.lit(parts)) == part)
        urls = _apply(urls, own, size)
        if parts > 1:
            urls = stored(urls, "judged-urls")
    verdict = F.when(F.col("rule").isNull(), default).when(F.col("block") == 1, "block").otherwise("allow")
    return urls.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def _apply(urls: DataFrame, rules: DataFrame, size: int) -> DataFrame:
    """``urls`` with the longest rule so far and whether it blocks."""
    forms = [tuple(r) for r in rules.select("labels", "chars").distinct().orderBy(F.desc("labels"), "chars").collect()]
    keys = F.array(*(F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)) for labels, chars in forms))
    known = rules.select("id.a", "id.b", "block")
    is_rule = fit_cascade(known.drop("block"), urls.select(F.explode(keys).alias("key")).select(hashed(F.col("key")).alias("id")).select("id.*"),
                          size * len(forms))
    blocking, others = (known.where(F.col("block") == b).drop("block") for b in (1, 0))
    blocks = fit_cascade(blocking, others, others.count())

    @F.arrow_udf("int")
    def longest(a: pa.Array, b: pa.Array, length: pa.Array) -> pa.Array:
        """Number of the longest key that is a rule, from 1; negative if it blocks, 0 without one."""
        a, b = (x.flatten().to_numpy(zero_copy_only=False).view(np.uint64) for x in (a, b))
        length = length.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        rank = np.where(listed(is_rule, a, b), length, -1).reshape(-1, len(forms))
        best = rank.argmax(axis=1)
        at = np.arange(len(rank)) * len(forms) + best
        sign = np.where(listed(blocks, a[at], b[at]), -1, 1)
        return pa.array(np.where(rank.max(axis=1) >= 0, sign * (best + 1), 0).astype(np.int32))

    ids = F.transform("keys", hashed)
    found = urls.withColumn("keys", keys).withColumn("found", longest(ids.a, ids.b, F.transform("keys", F.length)))
    rule = F.when(F.col("found") != 0, F.element_at("keys", F.greatest(F.abs("found"), F.lit(1))))
    size_of = lambda key: F.struct(F.length(key), F.length(F.substring_index(key, "/", 1)))
    longer = rule.isNotNull() & (F.col("rule").isNull() | (size_of(rule) > size_of(F.col("rule"))))
    return found.select("page_id", "host", "path", F.when(longer, rule).otherwise(F.col("rule")).alias("rule"),
                        F.when(longer, (F.col("found") < 0).cast("int")).otherwise(F.col("block")).alias("block"))
