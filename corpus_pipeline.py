"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; :func:`run`
writes it as Parquet and reads it back for the next stage.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import decontamination, line_dedup, packing, quality, simhash
from platewise.sources.store import store_and_read


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no operator's columns clash with them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(0).alias("pipeline filler")).alias("other columns"))


def _together(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the text as an operator left it."""
    whole = ("doc_id", "text")
    return kept.select([F.col(c) if c in whole else F.col("other columns")[c].alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality.judge(_apart(docs), spark.read.parquet(f"{folder}/labels.parquet"))
    return _together(judged.where("quality.kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep only the earliest of equal or nearly equal lines."""
    return _together(line_dedup.drop_repeated_lines(_apart(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least ``doc_id`` of each group of near copies.

    Rows that agree in ``doc_id`` and ``text`` are one document.  Different texts under
    one id, or without an id, are documents of their own; a missing id comes last.
    The kept ids grow with the documents, so they are never broadcast.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.unhex(F.md5("text")).alias("digest"))
    keyed = _apart(docs).withColumn("row", row)
    grouped = simhash.near_duplicates(keyed.select(F.col("row").alias("doc_id"), "text"), shingle=3, max_bits=3)
    first = grouped.where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    return _together(keyed.join(first.hint("merge"), "row", "left_semi").dropDuplicates(["row"]), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    found = decontamination.find_benchmarks(_apart(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _together(found.where(F.size("items") == 0), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_texts(docs, vocabulary)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store_and_read(stage(spark, docs, folder), name=name.replace(" ", "-"))
    return docs
