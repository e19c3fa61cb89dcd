"""Every stage of the pipeline keeps the caller's columns, whatever their names. The values are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["quality", "row", "n_lines", "n_removed", "n_words", "marked", "items", "score", "line", "input"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_clashing_columns_come_back_unchanged(spark, odd, name, stage):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(150)
    made = docs.select("doc_id", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in CLASHING], "text")
    kept = stage(spark, made, odd)
    assert kept.columns == made.columns
    rows = kept.collect()
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)
