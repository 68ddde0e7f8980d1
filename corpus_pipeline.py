"""Corpus preparation, from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Its result is written as
Parquet and read again as the next stage's documents. Stages keep the columns of the documents;
the last one returns the places of all token pieces in training sequences instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surplus_analytics.llm import decontamination, language_mixture, packing, simhash, substring_dedup
from surplus_analytics.llm.storage import corpus_table, stored


# A document stays if one language has at least this share of it. So texts in two languages stay.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that have a main language.

    Those go that mix three or more languages evenly, and those without a letter. A null lang is filled
    in with the language found.
    """
    model = language_mixture.learn_languages(docs)
    texts = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = language_mixture.predict_languages(texts, model, keep=["doc"]).where(F.col("score") >= MIN_LANGUAGE_SHARE)
    return found.select([
        F.coalesce("doc.lang", "lang_pred").alias("lang") if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out that repeat within or across documents; n_chars follows the text."""
    cut = substring_dedup.remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder before the next."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
