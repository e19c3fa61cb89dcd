"""Ready-to-run corpus jobs: each takes ``(spark, folder)`` and reads whole tables.

A table named ``t`` lies at ``<folder>/t.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import lm_scoring as lm
from platewise.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    line_dedup,
    packing,
    passages,
    quality,
    simhash,
    substrings,
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _held_out(parts: int) -> Column:
    """A fixed share of the documents, chosen by a checksum of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 1, F.lit(False))


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under an n-gram model of the corpus.

    A fifth of the documents is held out of the training.
    """
    scored = lm.score_texts(_read(spark, folder, "documents"), ~_held_out(5))
    return scored.select("doc_id", (~F.col("is_training")).alias("held_out"), *scored.columns[2:])


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, by fingerprints at most three bits apart."""
    return simhash.near_duplicates(_read(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is good enough to keep."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    judged = quality.judge(documents, _read(spark, folder, "labels"))
    return judged.select("doc_id", "quality.*")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    predicted = language.predict(_read(spark, folder, "documents"), ~_held_out(3))
    return predicted.select("doc_id", (~F.col("is_training")).alias("held_out"), "lang_pred", "score")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The license phrases and notices in every document."""
    return licenses.scan(_read(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to passages of benchmark items."""
    found = decontamination.find_benchmarks(
        _read(spark, folder, "documents"), _read(spark, folder, "benchmark"), keep=["doc_id"]
    )
    n_hit = F.size("marked").cast("long")
    return found.withColumn("marked", F.coalesce("marked", F.array().cast("array<long>"))).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens.

    ``tokenizers`` is the folder of vocabulary files, by default the one that
    TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_texts(_read(spark, folder, "documents"), vocabulary, with_ids=False)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    return substrings.remove_repeats(_read(spark, folder, "documents")).drop("kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that nearly repeat in another document."""
    return passages.near_passages(_read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document by links between similar sets of four-word shingles."""
    return jaccard.similar_documents(_read(spark, folder, "documents"))
