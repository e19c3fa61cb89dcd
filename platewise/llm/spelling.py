"""Spelling variants: words one edit away from a much more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
The letters around that edit are common to both: a prefix and a suffix that together
have all letters of the longer word but one.  One of the two therefore has at least half
of its letters, so words meet by an equal first or last half and by length, not each
with every other.

Words that meet are compared in dense tiles: their code points stand in a padded matrix,
and a row is compared with the rows after it, all pairs of a distance at once, for the length of
their common prefix and common suffix.  Halves that very many words share are
cut into blocks, and each pair of blocks is a tile of its own, so that a tile's size is
bounded and tiles spread over all tasks.

Defined results: null and empty texts have no words, and rows count separately whatever
their other columns hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.blocks import LOWER, SPACES, Block, Words, text_blocks
from platewise.sources.store import store_and_read

#: Code points in the matrix of one tile's block, and the most words in it.
TILE_LETTERS, TILE_WORDS = 1 << 20, 1024


def latin_words(block: Block) -> Words:
    """The runs of A-Z, a-z and U+00C0 to U+00FF of every text, with A-Z lower-cased.

    In UTF-8 the latter are exactly the characters that start with the byte C3.
    """
    data = LOWER[block.data]
    inside = (data >= ord("a")) & (data <= ord("z")) | (data == 0xC3)
    inside[1:] |= data[:-1] == 0xC3
    return Words(np.where(inside, data, np.uint8(ord(" "))), block.bounds, SPACES)


def word_counts(texts: DataFrame, min_length: int = 7) -> DataFrame:
    """``word`` and ``n``, its occurrences, for the words of at least ``min_length`` letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            codes, distinct = latin_words(block).encode()
            counts = pa.array(np.bincount(codes, minlength=len(distinct)))
            distinct = distinct.cast(pa.string())
            long = pc.greater_equal(pc.utf8_length(distinct), min_length)
            yield pa.record_batch({"word": distinct.filter(long), "n": counts.filter(long)})

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _tiles(words: DataFrame, tile_words: int) -> DataFrame:
    """Each word once per tile in which it may meet a near word.

    ``longer`` is the length of the longer word of the pairs looked for, so a word
    stands in for its own length and for the next one.
    """
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    halves = words.select("word", "n", longer).select(
        "*", F.explode(F.array(F.lit(True), F.lit(False))).alias("is_prefix")
    )
    half = F.floor(F.col("longer") / 2).cast("int")
    halves = halves.withColumn("half", F.when(F.col("is_prefix"), F.left("word", half)).otherwise(F.right("word", half)))
    keys = ["longer", "is_prefix", "half"]
    room = F.least(F.lit(tile_words), F.greatest(F.lit(1), F.floor(TILE_LETTERS / F.col("longer"))))
    shared = halves.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1")
    shared = shared.select(*keys, F.ceil(F.col("size") / room).alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = halves.join(shared, keys).select("*", own.alias("own"), other)
    return met.select(
        *keys, F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), "own", "word", "n"
    )


def _matrix(words: pa.Array, width: int) -> np.ndarray:
    """The code points of each word, padded with zeros to ``width``."""
    return np.array(words.to_pylist(), dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The number of equal leading columns in each row; no two rows are equal throughout."""
    return np.argmax(left != right, axis=1)


def _near_pairs(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the near words among sorted rows of whole tiles with one ``longer``."""
    longer, words = tiles["longer"][0].as_py(), tiles["word"].combine_chunks()
    forward = _matrix(words, longer)
    backward = _matrix(pc.utf8_reverse(words), longer)
    lengths = pc.utf8_length(words).to_numpy()
    is_prefix = tiles["is_prefix"].to_numpy()
    own, row, column = (tiles[c].to_numpy() for c in ("own", "row", "column"))
    tile = np.cumsum(_starts(tiles))
    after = np.searchsorted(tile, tile, "right") - np.arange(len(tile))
    found = [np.zeros((2, 0), np.int64)]
    for distance in range(1, int(after.max(initial=0))):
        a = np.flatnonzero(after > distance)
        b = a + distance
        # Two blocks meet in one tile; pairs inside a block belong to the block's own tile.
        apart = (own[a] != own[b]) | (row[a] == column[a])
        fits = apart & (np.maximum(lengths[a], lengths[b]) == longer)
        a, b = a[fits], b[fits]
        prefix = _common(forward[a], forward[b])
        near = prefix + _common(backward[a], backward[b]) >= longer - 1
        # A pair with both halves in common is reported by the first half alone.
        near &= is_prefix[a] | (prefix < longer // 2)
        found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1)
    return a, b


def _starts(tiles: pa.Table) -> np.ndarray:
    """Whether each sorted row begins a new tile."""
    new = np.ones(len(tiles), bool)
    if len(tiles) > 1:
        same = [pc.equal(tiles[c].slice(1), tiles[c].slice(0, len(tiles) - 1)) for c in ("longer", "is_prefix", "half", "row", "column")]
        new[1:] = ~np.logical_and.reduce([s.to_numpy() for s in same])
    return new


def near_words(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of near words, in both directions.

    ``words`` holds distinct words and their ``n``.  A block of a tile has about ``tile_words``.
    """
    tile = ["longer", "is_prefix", "half", "row", "column"]
    tiles = _tiles(words, tile_words)
    tiles = tiles.repartition(*tile).sortWithinPartitions(*tile)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_tiles(batches):
            a, b = _near_pairs(rows)
            one, other = np.concatenate([a, b]), np.concatenate([b, a])
            word, n = rows["word"].combine_chunks(), rows["n"].combine_chunks()
            yield pa.record_batch({"word": word.take(one), "near": word.take(other), "near_n": n.take(other)})

    return tiles.mapInArrow(compare, "word string, near string, near_n long")


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted rows into tables of whole tiles, all with one ``longer`` and of bounded size."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
        starts = np.flatnonzero(_starts(waiting))
        yield from _cut(waiting.slice(0, starts[-1]), starts)
        waiting = waiting.slice(starts[-1])
    if waiting is not None:
        yield from _cut(waiting, np.zeros(1, np.int64))


def _cut(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.Table]:
    first, longer = 0, rows["longer"].to_numpy()
    while first < len(rows):
        last = int(np.searchsorted(longer, longer[first], "right"))
        room = first + max(1, TILE_LETTERS // int(longer[first]))
        if last > room:  # the last whole tile that fits, or else the first one
            fitting = starts[(starts > first) & (starts <= last)]
            last = int(fitting[max(0, np.searchsorted(fitting, room, "right") - 1)]) if len(fitting) else last
        yield rows.slice(first, last - first)
        first = last


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following forms from ``word`` ends.

    Each pass doubles the steps taken, and frequencies grow tenfold with each step or so, which
    keeps the passes few.
    """
    roots = forms
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        stepped = store_and_read(stepped, name="spelling-roots")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(texts: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of every word of ``texts``, if it looks like a variant of one.

    Words have at least ``min_length`` letters and ``min_count`` occurrences ``n``.  A
    word's ``form`` is the most frequent of its ``n_near`` near words (of equals the first in code-point
    order), if that occurs at least ``ratio`` times as often.  ``root`` is where forms lead.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    words = store_and_read(word_counts(texts, min_length).where(F.col("n") >= min_count), name="words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    formed = store_and_read(formed, name="spelling-forms")
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
