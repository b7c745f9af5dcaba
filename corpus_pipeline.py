"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir). It works on all documents
that the stage before it kept, and its result is stored before the next begins.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm import decontamination, language, near_copies, packing, personal_data
from scorewright.llm.batches import hand_over_few_rows, stored
from scorewright.llm.tokens import load_tokenizer, tokenizer_json
from scorewright.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every labelled language.
    Without any label, no language is known and only the former go."""
    hand_over_few_rows(spark)
    classify = language.classifier(language.fit(docs))
    return docs.where(~classify("text").rejected)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row in ``_row``, as ids may repeat or be
    null. The rows are stored, so that a key always means the same row."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")


def by_row(keyed: DataFrame) -> DataFrame:
    """The texts with their row keys in place of doc_id."""
    return keyed.select(F.col("_row").alias("doc_id"), "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest
    id, or the first of those if the id repeats."""
    hand_over_few_rows(spark)
    keyed = with_row_keys(docs)
    found = near_copies.near_copies(by_row(keyed)).where("doc_id != component_id")
    copies = stored(found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group")), "copies")
    members = copies.union(copies.select("group", "group").distinct())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = keyed.select("_row", "doc_id").join(members, "_row").groupBy("group").agg(F.min(order).alias("first")).select("first._row")
    dropped = stored(members.join(kept, "_row", "left_anti").select("_row"), "dropped-copies")
    return keyed.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the rows whose text contains an item of the benchmark."""
    keyed = with_row_keys(docs)
    leaks = decontamination.find_contained_items(by_row(keyed), read_table(spark, data_dir, "benchmark"))
    leaks = stored(leaks.select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    return keyed.join(leaks, "_row", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    hand_over_few_rows(spark)
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096."""
    hand_over_few_rows(spark)
    tokenizer = tokenizer_json()
    end_id = load_tokenizer(tokenizer).token_to_id("<|endoftext|>")
    return packing.pack_documents(docs, tokenizer, end_id)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
