"""Language identification by nearest centroid.

A text becomes a vector of hashed byte trigrams, weighted by TF-IDF and scaled
to length one. Every language has several centroids, found by clustering its
labelled texts; the centroid with the largest cosine names the language. A text
much less alike to its centroid than labelled texts of its length is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.batches import text_slices
from scorewright.llm.tokens import forget_words

FEATURES = 8192
BLOCK = 128  # texts whose vectors are held at a time
UNKNOWN = "und"
RESULT = ["lang_pred", "score", "rejected"]
# A text is rejected if it is less than this fraction as alike to its centroid
# as labelled texts of like length, the least alike LOW of them left out. So a
# few labelled texts that are junk don't widen what counts as a language.
MARGIN = 0.3
LOW = 0.05
LENGTHS = 14  # classes of length: powers of two of distinct trigrams
LIKE_LENGTH = 100  # texts that a class needs for a quantile of its own
# A centroid of fewer labelled texts than this share stands for outliers.
LEAST_SHARE = 0.02

_BYTES = np.full(256, 32, np.uint32)  # everything but letters counts as a blank
_BYTES[128:] = np.arange(128, 256)
_BYTES[97:123] = np.arange(97, 123)


def trigram_counts(texts: pa.Array):
    """Blocks of (first row, counts) of hashed trigrams, at most BLOCK rows each."""
    texts = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), " ", "")
    for a in range(0, len(texts), BLOCK):
        block = texts.slice(a, BLOCK)
        edges = np.frombuffer(block.buffers()[1], np.int32)[block.offset:block.offset + len(block) + 1]
        data = _BYTES[np.frombuffer(block.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]]
        row = np.repeat(np.arange(len(block)), np.diff(edges))
        code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
        keep = (row[2:] == row[:-2]) & (code != 0x202020)
        bucket = code * np.uint32(2654435761) >> np.uint32(32 - 13)
        yield a, np.bincount((row[2:] * FEATURES + bucket)[keep], minlength=len(block) * FEATURES).reshape(-1, FEATURES)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one (zero for a text without trigrams)."""
    vectors = np.log1p(counts, dtype=np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids by spherical k-means, without those of a few outliers.
    Seeds are chosen one by one, each the vector least like the seeds before
    it among evenly spaced ones."""
    pick = np.linspace(0, len(vectors) - 1, min(len(vectors), 200)).astype(int)
    seeds = [vectors.mean(axis=0)]
    for _ in range(k - 1):
        seeds.append(vectors[pick[np.argmin((vectors[pick] @ np.array(seeds).T).max(axis=1))]])
    centroids = np.array(seeds)
    for _ in range(rounds):
        member = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[member == c].sum(axis=0) for c in np.unique(member)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[(sizes >= max(2, LEAST_SHARE * len(vectors))) | (sizes == sizes.max())]


def length_class(counts: np.ndarray) -> np.ndarray:
    """Texts by the power of two nearest to their number of distinct trigrams."""
    return np.rint(np.log2(np.maximum((counts > 0).sum(axis=1), 1))).astype(int)


def usual_likeness(vectors: np.ndarray, lengths: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """How alike to each centroid its texts of every length class are, by a low
    quantile. Where a centroid has few texts of a class, those of the whole
    language count, and where these are few, also the nearest classes."""
    similar = vectors @ centroids.T
    member, best = similar.argmax(axis=1), similar.max(axis=1)
    usual = np.empty((len(centroids), LENGTHS))
    for length in range(LENGTHS):
        away = np.abs(lengths - length)
        near = away <= np.sort(away)[:LIKE_LENGTH][-1]
        for c in range(len(centroids)):
            own = (away == 0) & (member == c)
            usual[c, length] = np.quantile(best[own if own.sum() >= LIKE_LENGTH else near], LOW)
    return usual


def fit(labelled: DataFrame, centroids: int = 4, sample_per_language: int = 2000) -> dict:
    """Learn from rows of (doc_id, text, lang).

    Document frequencies cover all rows. Centroids are fitted on about
    ``sample_per_language`` texts of each language, chosen by a hash of
    the row, one language per task. Equal rows count once there. Rows without
    text or language are ignored.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")

    def frequencies(batches):
        forget_words()
        total, n = np.zeros(FEATURES, np.int64), 0
        for part in text_slices(batches):
            for _, counts in trigram_counts(part.column("text")):
                total, n = total + (counts > 0).sum(axis=0), n + len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(total, n))], ["feature", "n"])

    seen = np.zeros(FEATURES + 1)
    for r in labelled.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        seen[r.feature] = r.n
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 1

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [(unit_vectors(c, idf), length_class(c)) for _, c in trigram_counts(pa.array(rows["text"], pa.string()))]
        vectors, lengths = map(np.concatenate, zip(*parts))
        filled = vectors.any(axis=1)
        vectors, lengths = vectors[filled], lengths[filled]
        found = cluster(vectors, centroids) if len(vectors) else np.empty((0, FEATURES))
        usual = usual_likeness(vectors, lengths, found) if len(vectors) else []
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.astype("<f4").tobytes() for c in found], "usual": list(usual)})

    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    sample = labelled.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.lit(float(1 << 30) * sample_per_language) / F.col("rows"))
    rows = sample.select("doc_id", "lang", "text").distinct().select("lang", "text").groupBy("lang").applyInPandas(learn, "lang string, centroid binary, usual array<double>").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.centroid)))
    return {"idf": idf, "languages": [r.lang for r in rows], "usual": np.array([r.usual for r in rows]).reshape(-1, LENGTHS),
            "centroids": np.array([np.frombuffer(r.centroid, "<f4") for r in rows]).reshape(-1, FEATURES)}


def classifier(model: dict):
    """A function of a text column that gives lang_pred, score (0 to 1, above
    one half the farther the next language is) and rejected.

    A text that is null or has no letter is ``und`` with score 0 and rejected. If
    the model knows no language, all others are ``und`` with score 0 as well, but
    not rejected, as nothing is known that they could be unlike.
    """
    names, number = np.unique(model["languages"], return_inverse=True)

    def predict(texts: pa.Array) -> pa.Array:
        latin = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_pylist()
        lettered = np.array([a or any(map(str.isalpha, texts[i].as_py() or "")) for i, a in enumerate(latin)], bool)
        lang, score, unlike = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
        for first, counts in trigram_counts(texts) if len(names) else ():
            similar = unit_vectors(counts, model["idf"]) @ model["centroids"].T
            best, own = similar.argmax(axis=1), slice(first, first + len(counts))
            by_lang = np.stack([similar[:, number == i].max(axis=1) for i in range(len(names))] + [np.zeros(len(counts))], axis=1)
            second, top = np.sort(by_lang, axis=1)[:, -2:].T.astype(float)
            lang[own] = np.array(model["languages"], object)[best]
            score[own] = top / np.where(top > 0, top + second, 1)
            unlike[own] = top < MARGIN * model["usual"][best, length_class(counts)]
        return pa.StructArray.from_arrays(
            [pa.array(np.where(lettered, lang, UNKNOWN), pa.string()), pa.array(np.where(lettered, score, 0)), pa.array(unlike | ~lettered)], RESULT)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        parts = [predict(part.column("text")) for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])])]
        return pa.concat_arrays(parts) if parts else predict(texts)

    return classify


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with the three results of ``classifier`` as columns. Columns of
    the same names are replaced, all others kept. Only texts leave the JVM."""
    docs = docs.drop(*RESULT)
    return docs.select("*", classifier(model)("text").alias("_found")).select(*(f"`{c}`" for c in docs.columns), "_found.*")
