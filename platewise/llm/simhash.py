"""SimHash near-duplicates: fingerprints that differ in a few bits link their texts.

The fingerprint of a text is the bitwise majority of the XXH64 hashes of its
word shingles.  To find fingerprints that differ in at most three bits, they are
cut into two halves: one half then differs in at most one bit.  Equal halves
meet by an equality join; halves one bit apart meet after that bit is deleted
from both.  Every pair found this way is verified on all 64 bits, and linked
fingerprints form components.

Defined results: a text without words has fingerprint zero, a shorter text than
a shingle is one shingle, and rows that share a ``doc_id`` count separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.blocks import Words, split_words, text_blocks
from platewise.llm.components import components
from platewise.sources.store import store_and_read

SEED = 42
BLOCK_BYTES = 1 << 20  # the bits of all hashes take a hundred times the bytes of a block


def _shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of all shingles, and how many of them each row has."""
    counts = np.diff(words.bounds)
    letters, lengths = words.letters, words.end - words.start
    text = np.full(len(letters) + len(words), ord(" "), np.uint8)
    text[np.arange(len(letters)) + np.repeat(np.arange(len(words)), lengths)] = letters
    end = np.cumsum(lengths + 1) - 1
    start = end - lengths
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.repeat(words.bounds[:-1] - np.cumsum(shingles) + shingles, shingles) + np.arange(shingles.sum())
    last = first + np.repeat(np.minimum(width, counts), shingles) - 1
    joined = text.tobytes()
    pieces = (joined[a:b] for a, b in zip(start[first].tolist(), end[last].tolist(), strict=True))
    return np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(first)), shingles


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each row, the 64 bits that are set in over half of its hashes."""
    out, rows = np.zeros(len(counts), np.uint64), np.flatnonzero(counts)
    if len(rows):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = (np.cumsum(counts) - counts)[rows]
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
        out[rows] = np.packbits(2 * ones > counts[rows, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out.view(np.int64)


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the 64-bit fingerprint as a signed number, of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=BLOCK_BYTES):
            bits = _majority(*_shingle_hashes(split_words(block), shingle))
            yield pa.record_batch({"doc_id": block.column("doc_id"), "bits": bits})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, bits long")


def _keys(fingerprints_: DataFrame, max_bits: int) -> DataFrame:
    """The segment variants of each fingerprint: whole segments, and each bit deleted in turn.

    ``max_bits // 2 + 1`` segments are the fewest of which one must differ in at
    most one bit.
    """
    segments = max_bits // 2 + 1
    variants, signed = [], lambda x: x - (1 << 64) if x >> 63 else x
    for k in range(segments):
        bits = range(64 * k // segments, 64 * (k + 1) // segments)
        whole = sum(1 << b for b in bits)
        for bit in (0, *(1 << b for b in bits)):
            variants.append(F.struct(
                F.lit(len(variants)).alias("variant"),
                F.lit(signed(whole & ~bit)).cast("long").alias("mask"),
                F.lit(signed(bit)).cast("long").alias("bit"),
            ))
    return fingerprints_.select("bits", F.explode(F.array(*variants)).alias("v")).select(
        "bits",
        "v.variant",
        F.col("bits").bitwiseAND(F.col("v.mask")).alias("part"),
        (F.col("v.bit") == 0).alias("whole"),
        (F.col("bits").bitwiseAND(F.col("v.bit")) != 0).alias("is_set"),
    )


def similar_fingerprints(fingerprints_: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``bits``, ``other`` of distinct fingerprints at most ``max_bits`` apart.

    Spark estimates the size of the variants by that of the fingerprints, dozens of times
    too small, and might broadcast them.  The hint has them shuffled at any size.
    """
    keys = _keys(fingerprints_.select("bits").distinct(), max_bits)
    left = keys.where("whole OR NOT is_set").select("variant", "part", "whole", "bits")
    right = keys.where("whole OR is_set").select("variant", "part", F.col("bits").alias("other"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_bits
    pairs = left.join(right.hint("merge"), ["variant", "part"]).where(near & (~F.col("whole") | (F.col("bits") < F.col("other"))))
    return pairs.select("bits", "other")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hex and ``component_id``, the least linked ``doc_id``, per row.

    All tables here grow with the documents and take many times their stored size in memory.  The
    hints keep Spark from sending them through the driver.
    """
    signed = store_and_read(fingerprints(documents, shingle), name="fingerprints")
    linked = components(similar_fingerprints(signed, max_bits))
    first = signed.groupBy("bits").agg(F.min("doc_id").alias("least"))
    rooted = first.join(linked.withColumnRenamed("node", "bits").hint("merge"), "bits", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "bits"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    names = rooted.join(named.hint("merge"), "root").select("bits", "component_id")
    return signed.join(names.hint("merge"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
