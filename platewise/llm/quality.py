"""Keep or reject texts by rules over their statistics.

Fixed rules reject very short and very repetitive texts.  Boosted trees, trained
on documents with a quality label, judge the rest.  More symbols, repeated
lines or repeated phrases can never raise a text's score.

The trees are fitted on at most ``max_labels`` labelled documents; statistics
and verdicts cover every row and the whole text.  Defined results: a null text
has no words and fails the rules; labels that are null are ignored; without
usable labels only the rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.llm import boosted_trees
from platewise.llm.blocks import Block, Words, mix, sequence_hashes, split_words, text_blocks

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = np.arange(256) == ord("\n")
FOLLOWS = (np.arange(256) & 0xC0) == 0x80  # bytes inside a character, after its first
UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
DIGIT = np.isin(np.arange(256), list(b"0123456789"))
MARKS = np.isin(np.arange(256), list(b"!?.,;:"))
MIN_WORDS = 50
BLOCK_BYTES = 1 << 20  # the statistics of a block take dozens of times its bytes

#: What the trees see, and whether the score may only fall as it grows (-1).
FEATURES = {
    "words": 0,
    "word_length": 0,
    "symbols": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "upper_case": 0,
    "digits": 0,
    "marks": 0,
    "distinct_words": 0,
    "line_length": 0,
}


def _sums(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[bounds])


def statistics(block: Block) -> dict[str, np.ndarray]:
    """Counts over the whole text of each row."""
    words = split_words(block, lower=False)
    codes, distinct = words.encode()
    row, n_words = words.rows(), np.diff(words.bounds)
    characters = _sums(~FOLLOWS[words.letters], np.concatenate([[0], np.cumsum(words.end - words.start)])[words.bounds])

    lines = Words(block.data, block.bounds, NEWLINE)
    line, _ = lines.encode()
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_row = lines.rows()[filled]
    first = np.unique(line_row << 32 | line[filled])
    n_lines = np.bincount(line_row, minlength=len(block))

    window = sequence_hashes(codes, 3)
    start = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
    key = mix(window[start] + row[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, group, times = np.unique(key, return_inverse=True, return_counts=True)
    again = np.zeros(len(words) + 2, bool)
    repeated = start[times[group] > 1]
    for k in range(3):
        again[repeated + k] = True
    kinds = np.unique(row << 32 | codes) >> 32
    return {
        "n_words": n_words,
        "word_chars": characters,
        "n_symbols": _sums(SYMBOLS[block.data], block.bounds),
        "n_dup_lines": n_lines - np.bincount(first >> 32, minlength=len(block)),
        "n_repeat_words": _sums(again, words.bounds),
        "n_lines": n_lines,
        "n_kinds": np.bincount(kinds, minlength=len(block)),
        "n_upper": _sums(UPPER[block.data], block.bounds),
        "n_digits": _sums(DIGIT[block.data], block.bounds),
        "n_marks": _sums(MARKS[block.data], block.bounds),
    }


def _features(s: dict[str, np.ndarray]) -> np.ndarray:
    words, chars, lines = (np.maximum(1, s[k]) for k in ("n_words", "word_chars", "n_lines"))
    columns = {
        "words": s["n_words"],
        "word_length": chars / words,
        "symbols": s["n_symbols"] / words,
        "repeated_lines": s["n_dup_lines"] / lines,
        "repeated_words": s["n_repeat_words"] / words,
        "upper_case": s["n_upper"] / chars,
        "digits": s["n_digits"] / chars,
        "marks": s["n_marks"] / words,
        "distinct_words": s["n_kinds"] / np.sqrt(words),
        "line_length": words / lines,
    }
    return np.stack([columns[f] for f in FEATURES], 1).astype(float)


def train(documents: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> boosted_trees.Trees:
    """Fit the trees on the labelled documents with the lowest id hashes, ``max_labels`` at most."""
    usable = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labels)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=BLOCK_BYTES):
            values = pa.array(list(_features(statistics(block))), pa.list_(pa.float64()))
            yield pa.record_batch({"quality": block.column("quality").cast(pa.int32()), "features": values})

    rows = labelled.mapInArrow(describe, "quality int, features array<double>").toArrow()
    x = np.array(rows["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    return boosted_trees.fit(x, rows["quality"].to_numpy().astype(float), np.array(list(FEATURES.values())))


def judge(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, max_labels: int = 20_000) -> DataFrame:
    """The rows of ``documents`` with their statistics and verdict in one column, ``quality``.

    Its fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``score``.
    """
    model = documents.sparkSession.sparkContext.broadcast(train(documents, labels, max_labels))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=BLOCK_BYTES):
            s = statistics(block)
            failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > 50 * s["n_words"])
            score = model.value.probability(_features(s))
            fields = {c: pa.array(s[c].astype(np.int64)) for c in counts}
            fields |= {"base_failed": pa.array(failed), "kept": pa.array(~failed & (score >= threshold)), "score": pa.array(score)}
            quality = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            kept = [c for c in block.rows.schema.names if c != "quality"]
            yield pa.record_batch([*(block.column(c) for c in kept), quality], [*kept, "quality"])

    verdict = T.StructType([T.StructField(c, T.LongType()) for c in counts])
    verdict.add("base_failed", "boolean").add("kept", "boolean").add("score", "double")
    return documents.mapInArrow(verdicts, T.StructType([*documents.drop("quality").schema, T.StructField("quality", verdict)]))
