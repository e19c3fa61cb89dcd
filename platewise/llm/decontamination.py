"""Find passages of benchmark items in texts by Wu-Manber multi-pattern search.

Every run of ``window`` consecutive words of an item is a pattern; a shorter item
is one pattern.  A table says for each block of two words how far the search may
move on when it meets that block, so most words are never looked at.  Where it
may not move, the patterns that end in this block are compared word by word.

Patterns reach the tasks as broadcasts of at most ``block_chars`` characters of
benchmark text (or one longer item).  A larger benchmark takes several
broadcasts, and the texts flow through one search after the other.

Defined results: null texts have no words and never match; repeated items count
once by ``item_id``; an item without an id marks words but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.llm.blocks import NON_ALPHANUMERIC, Block, split_words, text_blocks

#: Stretches of text that are searched side by side, in words.
STRETCH = 256


class Patterns:
    """All patterns of one length, ready to search; words are numbers from 0, unknown ones -1."""

    def __init__(self, patterns: np.ndarray, items: np.ndarray, kinds: int):
        self.length, self.kinds = patterns.shape[1], kinds + 1
        self.block = min(2, self.length)
        farthest = self.length - self.block
        self.shift = np.full(1 << 16, farthest + 1, np.int64)
        for at in range(farthest + 1):  # a later block allows less
            np.minimum.at(self.shift, self._blocks(patterns, at + self.block - 1) & 0xFFFF, farthest - at)
        suffix = self._blocks(patterns, self.length - 1)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.patterns, self.items = suffix[order], patterns[order], items[order]

    def _blocks(self, words: np.ndarray, last: int | np.ndarray) -> np.ndarray:
        """A number for the block of words that ends at ``last``."""
        at = words[..., last] + 1
        return at if self.block == 1 else at + self.kinds * (words[..., last - 1] + 1)

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and item of every occurrence within the rows that ``bounds`` delimits."""
        first, last = bounds[:-1] + self.length - 1, bounds[1:]
        stretches = np.maximum(0, -(-(last - first) // STRETCH))
        row = np.repeat(np.arange(len(first)), stretches)
        part = np.arange(len(row)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = first[row] + part * STRETCH
        end, stops = np.minimum(at + STRETCH, last[row]), []
        while len(at):
            shift = self.shift[self._blocks(words, at) & 0xFFFF]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, end = at[at < end], end[at < end]
        stop = np.concatenate(stops) if stops else np.zeros(0, np.int64)
        block = self._blocks(words, stop)
        low, high = np.searchsorted(self.suffix, block), np.searchsorted(self.suffix, block, "right")
        start = np.repeat(stop - self.length + 1, high - low)
        which = np.arange(len(start)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)
        same = np.ones(len(start), bool)
        for k in range(self.length):
            same[same] = words[start[same] + k] == self.patterns[which[same], k]
        return start[same], self.items[which[same]]


class Index:
    """The patterns of some benchmark items, by length."""

    def __init__(self, items: pa.RecordBatch, window: int):
        words = split_words(Block(items, "text"), NON_ALPHANUMERIC)
        codes, self.vocabulary = words.encode()
        self.ids = items.column(0)
        sizes, self.searches = np.diff(words.bounds), []
        for length in range(1, window + 1):
            own = np.flatnonzero(sizes >= window if length == window else sizes == length)
            count = sizes[own] - length + 1
            item = np.repeat(own, count)
            start = words.bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
            if len(item):
                patterns = codes[start[:, None] + np.arange(length)]
                self.searches.append(Patterns(patterns, item, len(self.vocabulary)))


def _search(documents: DataFrame, index, keep: list[str]) -> DataFrame:
    """Add what one index finds to the columns ``spans`` and ``items``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_index: Index = index.value
        for block in text_blocks(batches):
            words = split_words(block, NON_ALPHANUMERIC)
            codes, distinct = words.encode()
            known = pc.fill_null(pc.index_in(distinct, found_index.vocabulary), -1).to_numpy().astype(np.int64)
            codes, edge = known[codes], np.zeros(len(words) + 1, np.int64)
            hits = []
            for search in found_index.searches:
                start, item = search.search(codes, words.bounds)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + search.length, -1)
                hits.append(np.stack([np.searchsorted(words.bounds, start, "right") - 1, item], 1))
            pairs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *hits]), axis=0)
            hit = np.cumsum(edge[:-1]) > 0
            items = [set(x or ()) for x in block.column("items").to_pylist()]
            for row, item in pairs.tolist():
                items[row].add(found_index.ids[item].as_py())
            rows = words.rows()
            marked = block.column("marked").to_pylist()
            for row in np.unique(rows[hit]).tolist():
                own = np.flatnonzero(hit[words.bounds[row] : words.bounds[row + 1]])
                marked[row] = np.union1d(marked[row] or [], own).astype(np.int64).tolist()
            columns = {c: block.column(c) for c in keep}
            columns["n_words"] = pa.array(np.diff(words.bounds))
            columns["marked"] = pa.array(marked, pa.list_(pa.int64()))
            columns["items"] = pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))
            yield pa.record_batch(columns)

    fields = [documents.schema[c] for c in keep]
    added = T.StructType().add("n_words", "long").add("marked", T.ArrayType(T.LongType())).add("items", T.ArrayType(T.StringType()))
    return documents.mapInArrow(find, T.StructType([*fields, *added]))


def find_benchmarks(
    documents: DataFrame,
    benchmark: DataFrame,
    keep: list[str] | None = None,
    window: int = 10,
    block_chars: int = 16 << 20,
) -> DataFrame:
    """The columns ``keep`` of all rows (default: all), and what benchmark text they hold.

    Adds ``n_words``, ``marked`` (the numbers of the words inside any occurrence)
    and ``items`` (the ids, as strings, of the items that occur).
    """
    added = {"n_words", "marked", "items"}
    keep = [c for c in (keep or documents.columns) if c not in added]
    texts = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = documents.drop(*added).withColumns(
        {"marked": F.lit(None).cast("array<long>"), "items": F.lit(None).cast("array<string>")}
    )
    for k in range(blocks):
        items = texts.where(part == k).distinct().toArrow().combine_chunks()
        batch = (items.to_batches() or [pa.record_batch({"item_id": pa.array([], "string"), "text": pa.array([], "string")})])[0]
        index = documents.sparkSession.sparkContext.broadcast(Index(batch, window))
        found = _search(found, index, keep if k == blocks - 1 else list(dict.fromkeys([*keep, "text"])))
    return found
