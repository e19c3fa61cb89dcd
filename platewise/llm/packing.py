"""Pack tokenised texts into sequences of a fixed length, as few as possible.

Only the number of pieces of each length matters for the plan, so it is made
from a histogram with at most one count per possible length.  Patterns of one to
three lengths that fill a sequence exactly are fitted to the histogram by
non-negative least squares, and the repeat counts are rounded down.  What
remains is packed by best fit, longest first.  Spark then ranks the pieces of
each length and looks up their places in the plan.

Defined results: a null text is empty and holds only its end token; texts longer
than a sequence are cut, and only the last piece may be shorter; rows that
share a ``doc_id`` are packed separately.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.blocks import split_words, text_blocks
from platewise.sources.store import store_and_read

END_TOKEN = 0
BLOCK_BYTES = 4 << 20  # the tokens of a block take dozens of times its bytes

#: Words whose ids are remembered at most, besides those of one block of texts.
KNOWN_WORDS = 500_000


class _Encoder:
    """The token ids of words, remembered from one block of texts to the next."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.words, self.ids, self.sizes = pa.array([], pa.large_binary()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _new(self, words: list[str], step: int = 1000) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each of them has; one call for many words spares overhead."""
        ids, sizes = [self.ids[:0]], [self.sizes[:0]]
        for first in range(0, len(words), step):
            part = words[first : first + step]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
            start = np.array([a for a, _ in found.offsets], np.int64)
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.searchsorted(ends, start, "right"), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each of the distinct ``words`` and one end token where its ids start and how many they are."""
        known = pc.index_in(words, self.words)
        at, is_new = known.fill_null(0).to_numpy(), known.is_null().to_numpy(zero_copy_only=False)
        new = words.filter(pa.array(is_new))
        at = np.where(is_new, len(self.words) + np.cumsum(is_new) - 1, at)
        ids, sizes = self._new(new.cast(pa.large_string()).to_pylist())
        self.words = pa.concat_arrays([self.words, new])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        first, sizes = (np.cumsum(self.sizes) - self.sizes)[at], self.sizes[at]
        ids, end = np.append(self.ids, np.uint32(END_TOKEN)), len(self.ids)
        if len(self.words) > KNOWN_WORDS:  # go on with those of this block
            self.words, self.ids, self.sizes = words, self.ids[_ranges(first, sizes)], sizes
        return ids, np.append(first, end), np.append(sizes, 1)


@cache
def _encoder(tokenizer: str) -> _Encoder:
    """One for each Python process, which Spark uses for many tasks."""
    return _Encoder(tokenizer)


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as ``sizes`` says, one range after another."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def tokenize(documents: DataFrame, tokenizer: str, length: int = 2048, with_ids: bool = True) -> DataFrame:
    """The pieces of every text: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked, ``ids``.

    ``tokenizer`` is the path of a vocabulary file whose tokens never span white
    space; each distinct word is therefore encoded once and remembered.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        encoder = _encoder(tokenizer)
        for block in text_blocks(batches, size=BLOCK_BYTES):
            words = split_words(block, lower=False)
            codes, distinct = words.encode()
            ids, first, sizes = encoder.encode(distinct)
            codes = np.insert(codes, words.bounds[1:], len(distinct))
            n = sizes[codes]
            tokens = ids[_ranges(first[codes], n)]
            ends = np.concatenate([[0], np.cumsum(n)])[words.bounds + np.arange(len(block) + 1)]
            pieces = -(-np.diff(ends) // length)
            row = np.repeat(np.arange(len(block)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            edges = np.append(ends[row] + piece * length, ends[-1])
            sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in pairwise(edges.tolist())]
            columns = {
                "doc_id": block.column("doc_id").take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": piece * length,
                "length": np.diff(edges),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(tokens.astype(np.int32)))
            yield pa.record_batch(columns)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def fit_patterns(histogram: np.ndarray, sweeps: int = 4) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of up to three lengths that fill a sequence, and how often to use each.

    ``histogram[n]`` counts the pieces of length ``n``; the last entry is a full
    sequence.  Coordinate descent solves the least-squares fit, pairs and common
    patterns first.  That keeps most repeat counts at zero and leaves short pieces to
    fill the gaps.
    """
    full, lengths = len(histogram) - 1, np.flatnonzero(histogram)
    a, b = (x.ravel() for x in np.meshgrid(lengths, lengths, indexing="ij"))
    c = full - a - b
    ok = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[ok], b[ok], c[ok]
    ok = (c == 0) | (histogram[c] > 0)
    patterns = np.stack([a[ok], b[ok], c[ok]], 1)
    left = histogram.astype(float)
    left[0] = np.inf
    common = np.where(patterns[:, 2] > 0, left[patterns].min(1), left[patterns[:, :2]].min(1))
    patterns = patterns[np.lexsort((-common, patterns[:, 2] > 0))]
    left, repeats = histogram.astype(float).tolist(), {}
    left[0] = 0.0
    active = [tuple(n for n in p if n) for p in patterns.tolist()]
    for _ in range(sweeps):
        for p in active:
            gradient = sum(left[n] for n in p)
            before = repeats.get(p, 0.0)
            if gradient <= 0.5 and not before:
                continue
            norm = sum(p.count(n) for n in p)
            step = max(-before, gradient / norm)
            repeats[p] = before + step
            for n in p:
                left[n] -= step
        active = [p for p in active if repeats.get(p, 0.0) > 0]
    plan, left = [], histogram.tolist()
    if left[full]:
        plan.append(((full,), left[full]))
        left[full] = 0
    for p, times in sorted(repeats.items(), key=lambda x: -x[1]):
        n = min(int(times), *(left[m] // p.count(m) for m in p))
        if n > 0:
            plan.append((p, n))
            for m in p:
                left[m] -= n
    return plan


def pack_lengths(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """A full plan: which lengths share a sequence, and how many sequences look like that."""
    full, plan, left = len(histogram) - 1, fit_patterns(histogram), histogram.tolist()
    for p, n in plan:
        for m in p:
            left[m] -= n
    space: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(full + 1)]
    for size in range(full, 0, -1):
        todo, free = left[size], size
        while todo:
            while free <= full and not space[free]:
                free += 1
            if free <= full:
                pattern, n = space[free].pop()
                each = free // size
                used, rest = (min(n, todo // each), each) if todo >= each else (1, todo)
                if used < n:
                    space[free].append((pattern, n - used))
                each = rest
            else:
                pattern, free = (), full
                each = min(todo, full // size)
                used = todo // each
            space[free - each * size].append((pattern + (size,) * each, used))
            todo -= used * each
            free = size
    return plan + [entry for entries in space for entry in entries]


class Places:
    """Looks up the sequence and offset of the k-th piece of a length."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        rows, sequence, seen = [], 0, {}
        for pattern, n in plan:
            offset = 0
            for size in pattern:
                rank = seen.get(size, 0)
                rows.append((size << 40 | rank, rank, sequence, offset))
                seen[size] = rank + n
                offset += size
            sequence += n
        self.key, self.rank, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    def find(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, size << 40 | rank, "right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``length``.

    Pieces of one length are ranked in many groups at once, so a length that very
    many pieces share does not end up in one task.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = [c for c in pieces.columns if c not in ("ids", "sequence_id", "offset")]
    pieces = pieces.drop("sequence_id", "offset").withColumn("part", F.pmod(F.xxhash64(*spread), F.lit(groups)))
    counts = store_and_read(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), name="piece-lengths")
    histogram = np.zeros(length + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    places = spark.sparkContext.broadcast(Places(pack_lengths(histogram)))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    before = counts.select("length", "part", earlier.alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy(*spread)) - 1
    ranked = pieces.withColumn("own", own).join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("own"))
    ranked = ranked.select(*(c for c in pieces.columns if c != "part"), "rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            rank = columns.pop("rank").to_numpy()
            columns["sequence_id"], columns["offset"] = map(pa.array, places.value.find(columns["length"].to_numpy(), rank))
            yield pa.record_batch(columns)

    return ranked.mapInArrow(place, ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long"))


def pack_texts(documents: DataFrame, tokenizer: str, length: int = 2048, with_ids: bool = True) -> DataFrame:
    """Tokenise all texts and give every piece its ``sequence_id`` and ``offset``."""
    pieces = store_and_read(tokenize(documents, tokenizer, length, with_ids), name="pieces")
    return pack(pieces, length)
