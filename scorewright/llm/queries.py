"""Corpus jobs over the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. The
tokenizer is ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm import (decontamination, fingerprints, language, near_copies, packing, personal_data, ranked_search,
                             token_counts, token_files, toxicity, url_filter, warc, whitening)
from scorewright.llm.batches import stored
from scorewright.llm.tokens import tokenizer_json
from scorewright.session import new_work_dir
from scorewright.sources.tables import read_table


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 2048 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_json())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in training sequences of 4096 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json(), end_id=1)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files, read them back and report
    each document's place, size and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_json(), 2, path)
    rows = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_corpus_starts(stored(rows, "token-index")).select("doc_id", "start", "n_tokens", "ids_crc32")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives without repeated payloads and list
    the records read back from them."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return (warc.read_archives(spark, path).withColumnRenamed("record_id", "page_id")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with how alike each stays after half
    of it is replaced and how alike it is to its neighbour."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def _remainder(divisor: int):
    """The part of the corpus a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out
    from training."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _remainder(4) == 2)
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item."""
    return decontamination.find_contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out from
    training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    labels = labels.where("toxic is not null").where(_remainder(5) != 0).select("doc_id", "toxic")
    labels = toxicity.sampled(labels, 20_000, "doc_id")  # few enough to go to every task, so no text is shuffled
    model = toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_used", "n_quoted")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the fixed
    forms, and all spans with those that learned patterns add; keys and other
    secrets stand apart."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")
    is_secret = lambda s: s.kind == personal_data.SECRET
    hidden = F.array_sort(F.concat("secrets", F.filter("added", is_secret)))
    return found.select("doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS[:4])),
                        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", F.filter("added", lambda s: ~is_secret(s))))).alias("spans"),
                        F.size(hidden).cast("long").alias("n_secret"), listed(hidden).alias("secret_spans"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have 85% of their four-word shingles in common."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"), width=4, percent=85)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its 16 leading components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=16)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), top=10)


BENCHMARK_SEARCH_SQL = r"""
WITH folded AS (
  SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
words AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM folded),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM sizes),
postings AS (SELECT term, doc_id, count(*) AS tf FROM words GROUP BY term, doc_id),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM postings, totals GROUP BY term),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scores AS (
  SELECT item_id, doc_id,
    CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms)))) AS BIGINT) AS score
  FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
  GROUP BY item_id, doc_id),
ranked AS (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
  FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""


# What may be crawled: (host, start of the path, verdict).
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow every page; unlisted pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)


PAGE_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id,
    translate(coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
  FROM pages),
judged AS (
  SELECT *, CASE
    WHEN concat('.', host) LIKE '%.example.org' AND path LIKE '/en/1%' THEN 'example.org/en/1'
    WHEN concat('.', host) LIKE '%.example.org' AND path LIKE '/es/%' THEN 'example.org/es/'
    WHEN concat('.', host) LIKE '%.org' AND path LIKE '/%' THEN 'org/'
    WHEN concat('.', host) LIKE '%.com' AND path LIKE '/fr/%' THEN 'com/fr/'
    WHEN concat('.', host) LIKE '%.com' AND path LIKE '/de/%' THEN 'com/de/' END AS rule
  FROM parts)
SELECT *, CASE WHEN rule IN ('example.org/en/1', 'example.org/es/', 'com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM judged
"""
