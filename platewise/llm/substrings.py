"""Remove long byte strings that occur more than once, by prefix doubling.

Doubling names the string of ``2 n`` bytes at a position by the pair of names of
``n`` bytes there and ``n`` bytes on.  Names are 64-bit hashes of such pairs, so
equal strings get equal names in every task without sorting all positions.

Most positions are settled by few rows.  Every string of ``length`` bytes has an
anchor: the place of the smallest 200-byte name inside it.  Neighbouring strings
share an anchor, and equal strings have equal anchors, so:

1. an anchor whose 200-byte name is unique ends the search for all its strings;
2. if the whole stretch of strings around an anchor occurs again, all of them do;
3. only where the same anchor stands in different surroundings, at the edges of
   repeats, are the strings compared one position at a time.

Defined results: a null text has no bytes; strings never span two texts; rows
that agree in ``doc_id`` and ``text`` repeat each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.llm.blocks import Block, text_blocks
from platewise.sources.store import store_and_read

ANCHOR = 200
BLOCK_BYTES = 1 << 17  # names and anchors take up to a hundred times the bytes of a block, which should fit a core's cache
PACK_ROWS = 1000
_PRIMES = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A name for each pair of names."""
    x = a * _PRIMES[0]
    x += b
    x ^= x >> np.uint64(32)
    x *= _PRIMES[1]
    x ^= x >> np.uint64(29)
    return x


def _names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the ``ANCHOR`` bytes and of the ``length`` bytes from each position.

    Names near the end take in zeros; callers use only strings that fit.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    octets = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    names, size, found = _pair(octets, octets), 8, []
    for wanted in (ANCHOR, length):
        while 2 * size <= wanted:
            names = _pair(names[:-size], names[size:])
            size *= 2
        found.append(_pair(names[: len(data)], names[wanted - size :][: len(data)]))
    return found[0], found[1]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: size - width], values[width - size :]) if size < width else values


def _anchors(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its row, the first and last string that share it, and two names."""
    none = np.zeros(0, np.int64)
    if len(block.data) < length:
        return none, none, none, none, none
    short, names = _names(block.data, length)
    places = np.uint64(len(block.data)).item().bit_length()
    mask = np.uint64((1 << places) - 1)
    keyed = (short & ~mask) | np.arange(len(short), dtype=np.uint64)
    anchor = (_smallest(keyed, length - ANCHOR + 1) & mask).astype(np.int64)
    fits = np.maximum(0, np.diff(block.bounds) - length + 1)
    row = np.repeat(np.arange(len(block)), fits)
    start = np.arange(len(row)) + np.repeat(block.bounds[:-1] - np.cumsum(fits) + fits, fits)
    if not len(start):
        return none, none, none, none, none
    own = anchor[start]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (row[1:] != row[:-1])]))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    shape = ((last - first) << 20 | (own[new] - first)).astype(np.uint64)
    around = _pair(_pair(names[first], names[last]), shape)
    base = block.bounds[row[new]]
    return row[new], first - base, last - base, short[own[new]].view(np.int64), around.view(np.int64)


def find_anchors(documents: DataFrame, length: int) -> DataFrame:
    """``row``, ``first``, ``last``, ``name`` and ``around`` of every anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=BLOCK_BYTES):
            row, *rest = _anchors(block, length)
            columns = dict(zip(("first", "last", "name", "around"), rest, strict=True))
            yield pa.record_batch({"row": block.column("row").take(pa.array(row)), **columns})

    return documents.select("row", "text").mapInArrow(find, "row long, first long, last long, name long, around long")


def _edge_strings(documents: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """``row``, ``start``, ``name`` and ``alone`` of each string in the stretches of ``edges``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(_unpack(batches), size=BLOCK_BYTES):
            _, names = _names(block.data, length)
            spans = block.column("spans")
            row = np.repeat(np.arange(len(block)), np.diff(spans.offsets.to_numpy()))
            first, last, alone = (f.to_numpy(zero_copy_only=False) for f in spans.flatten().flatten())
            n = last - first + 1
            start = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            row, alone = np.repeat(row, n), np.repeat(alone, n)
            yield pa.record_batch({
                "row": block.column("row").take(pa.array(row)),
                "start": start,
                "name": names[start + block.bounds[row]].view(np.int64),
                "alone": alone,
            })

    spans = edges.groupBy("row").agg(F.collect_list(F.struct("first", "last", "alone")).alias("spans"))
    texts = documents.join(spans, "row")  # the same shuffle of the texts serves the removal
    return texts.mapInArrow(cut, "row long, start long, name long, alone boolean")


def repeated_spans(documents: DataFrame, packed: DataFrame, length: int) -> DataFrame:
    """``row`` and ``spans``: the first and last start of strings that occur again."""
    anchors = find_anchors(documents, length)
    one = F.min(F.struct("row", "first", "last")).alias("one")
    stretches = anchors.groupBy("around").agg(F.count("*").alias("n"), F.min("name").alias("name"), one)
    repeated = stretches.where("n > 1").select("around")
    again = anchors.drop("name").join(repeated, "around").select("row", "first", "last")
    mixed = stretches.groupBy("name").agg(F.count("*").alias("kinds")).where("kinds > 1").select("name")
    edges = stretches.join(mixed, "name").select("one.*", (F.col("n") == 1).alias("alone"))
    strings = _edge_strings(packed, store_and_read(edges, name="edges"), length)
    shared = strings.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    found = strings.where("alone").join(shared, "name").select("row", F.col("start").alias("first"), F.col("start").alias("last"))
    return again.union(found).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _pack(documents: DataFrame) -> DataFrame:
    """Compress the texts, which are shuffled once, to spare the disks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            for first in range(0, batch.num_rows, PACK_ROWS):
                doc_id, row, text = batch.slice(first, PACK_ROWS).columns
                texts = [compress(t or b"") for t in text.cast(pa.large_binary()).to_pylist()]
                yield pa.record_batch([doc_id, row, pa.array(texts, pa.binary())], ["doc_id", "row", "text"])

    schema = T.StructType([documents.schema["doc_id"]]).add("row", "long").add("text", "binary")
    return documents.select("doc_id", "row", "text").mapInArrow(pack, schema)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for first in range(0, batch.num_rows, PACK_ROWS):
            part = batch.slice(first, PACK_ROWS)
            texts = pa.array(map(decompress, part.column(at).to_pylist()), pa.large_binary())
            yield part.set_column(at, "text", texts)


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Every row with the bytes that no repeated string of ``length`` bytes covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept``
    (the remaining bytes) and ``kept_sha256``.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(_unpack(batches), size=BLOCK_BYTES):
            edge = np.zeros(len(block.data) + 1, np.int64)
            spans = block.column("spans").fill_null([])
            row = np.repeat(np.arange(len(block)), np.diff(spans.offsets.to_numpy()))
            first, last = (f.to_numpy(zero_copy_only=False) for f in spans.flatten().flatten())
            np.add.at(edge, first + block.bounds[row], 1)
            np.add.at(edge, last + block.bounds[row] + length, -1)
            gone = np.cumsum(edge[:-1]) > 0
            before = np.concatenate([[False], gone])
            before[block.bounds] = False
            sums = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[block.bounds])
            ends = np.concatenate([[0], np.cumsum(~gone)])[block.bounds]
            rest = block.data[~gone].tobytes()
            kept = [rest[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.record_batch({
                "doc_id": block.column("doc_id"),
                "n_bytes": np.diff(block.bounds),
                "n_removed": sums(gone),
                "n_spans": sums(gone & ~before[:-1]),
                "kept": pa.array(kept, pa.binary()),
                "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
            })

    packed = _pack(documents)
    marked = packed.join(repeated_spans(documents, packed, length), "row", "left")
    schema = T.StructType([documents.schema["doc_id"]]).add("n_bytes", "long").add("n_removed", "long")
    return marked.mapInArrow(remove, schema.add("n_spans", "long").add("kept", "binary").add("kept_sha256", "string"))
