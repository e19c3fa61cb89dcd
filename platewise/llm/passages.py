"""Find passages that near-repeat in other texts, by samples of what they share.

A text is a row of word shingles.  If two passages are similar enough, few places
can break what they share, so they have a run of equal shingles of a known least
length (:func:`_least_run`).  From every run of that length the sequence of shingles
with the least hash is sampled.  Equal runs give equal samples, so similar passages
always have one in common.

Samples of one value meet by a sort.  Its range partitions split even a value that a
third of all texts share, and every sample is paired with the first one of its
value, so the pairs grow with the samples, not with their square.  A sample also
meets others together with the two after it: where a common phrase leads to a text
that is otherwise different, the longer sequence leads to one that goes on alike.
Around the common samples, two texts are compared shingle by shingle, and further
out as long as they agree.

The first text of a sample may be similar to none of the others that have it.  Texts that were
compared with the same first one therefore meet again by each shingle that they have near the
sample and the first one lacks, until all that may be similar are compared or linked by others.

Defined results: null texts and texts shorter than a passage have none; rows that
agree in ``doc_id`` and ``text`` are one text; a passage counts as similar if the
shingle sets have a Jaccard similarity of ``similarity`` or more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.blocks import Block, hashes, sequence_hashes, split_words, text_blocks
from platewise.llm.components import components
from platewise.sources.store import store_and_read

#: Stretches of the texts that others are paired with start and end at multiples of
#: this many shingles, so that many partners share one.
GRID = 32

#: Texts with samples of one value that are not linked so far are compared each with each, if that
#: takes no more than so many comparisons a sample.
FEW = 50

STRETCH = ("row", "start", "n", "first_row", "first_start", "first_n")
PASSAGE = ("first_word", "n_words", "other_first_word", "other_n_words", "similarity")


def _shingles(block: Block, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the shingle at each word, whether or not it fits into its row, and word bounds."""
    words = split_words(block)
    codes, distinct = words.encode()
    found = sequence_hashes(hashes(distinct)[codes] if len(codes) else codes, shingle)
    return np.pad(found, (0, len(words) - len(found))), words.bounds


def _least_common(width: int, similarity: float) -> int:
    """How many distinct shingles two similar passages of ``width`` shingles share at least."""
    return math.ceil(2 * width * similarity / (1 + similarity) - 1e-9)


def _least_run(width: int, similarity: float, shingle: int) -> int:
    """The length of the longest run of equal shingles that similar passages have at least.

    Each break between two runs costs both texts the shingles that span it.
    """
    least = _least_common(width, similarity)
    common = np.arange(least, least + 100 * shingle * width)
    breaks = np.floor(common * (1 - similarity) / similarity / max(1, 2 * (shingle - 1)) + 1e-9)
    return max(1, int(np.ceil(common / (breaks + 1)).min()))


def _sampled(values: np.ndarray, left: np.ndarray, width: int) -> np.ndarray:
    """The places of the least of each ``width`` values; ``left`` is how many their row has from a place on."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    mask = np.uint64((1 << len(values).bit_length()) - 1)
    least, reach = values & ~mask | np.arange(len(values), dtype=np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return np.unique(least[left[: len(least)] >= width] & mask).astype(np.int64)


def _samples(texts: DataFrame, shingle: int, run: int) -> DataFrame:
    """``value``, ``row`` and ``place`` of the samples, each alone and with the two after it."""
    length = (run + 1) // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=4 << 20):
            found, bounds = _shingles(block, shingle)
            values = sequence_hashes(found.view(np.int64), length)
            left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(found)) - (length + shingle - 2)
            at = _sampled(values, left, run - length + 1)
            row = np.searchsorted(bounds, at, "right") - 1
            value = values[at]
            longer = np.flatnonzero(row[:-2] == row[2:])
            joined = sequence_hashes(value.view(np.int64), 3)[longer] if len(longer) else value[:0]
            at, row = np.concatenate([at, at[longer]]), np.concatenate([row, row[longer]])
            yield pa.record_batch({
                "value": np.concatenate([value, joined]).view(np.int64),
                "row": block.column("row").take(pa.array(row)),
                "place": (at - bounds[row]).astype(np.int32),
            })

    return texts.select("row", "text").mapInArrow(find, "value long, row long, place int")


def _pairs(samples: DataFrame) -> DataFrame:
    """Each sample with the first one of its value: ``row``, ``place``, ``first_row``, ``first_place``.

    A value may go on over several partitions.  The first and last value of each are
    listed with the partition's first sample of them, and the least of these is the first of all.
    """
    fields = ("row", "place")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            own = {c: batch.column(k).to_numpy() for k, c in enumerate(batch.schema.names)}
            at = np.arange(batch.num_rows)
            new = np.concatenate([[True], own["value"][1:] != own["value"][:-1]])
            lead = np.maximum.accumulate(np.where(new, at, 0))
            first = {c: own[c][lead] for c in fields}
            if last is not None and last["value"] == own["value"][0]:
                for c in fields:
                    first[c][lead == 0] = last[c]
            # samples of the partition's first value may have an earlier partner than the one seen here
            opening = own["value"][0] if last is None else opening
            keep = (own["row"] != first["row"]) | (own["value"] == opening)
            last = {"value": own["value"][-1]} | {c: first[c][-1] for c in fields}
            columns = {"value": own["value"]} | {c: own[c] for c in fields} | {f"first_{c}": first[c] for c in fields}
            yield pa.record_batch({c: v[keep] for c, v in columns.items()})
        if last is not None:
            columns = {"value": last["value"]} | {c: last[c] for c in fields} | {f"first_{c}": last[c] for c in fields}
            yield pa.record_batch({c: np.array([v]) for c, v in columns.items()})

    schema = "value long, row long, place int, first_row long, first_place int"
    ordered = samples.repartitionByRange("value", "row", "place").sortWithinPartitions("value", "row", "place")
    found = store_and_read(ordered.mapInArrow(pair, schema), name="sample-pairs")
    alone = found.where("row = first_row AND place = first_place")
    heads = alone.groupBy("value").agg(F.min(F.struct(*fields)).alias("head"))
    led = found.join(F.broadcast(heads), "value", "left")
    return led.select(*fields, *(F.coalesce(f"head.{c}", f"first_{c}").alias(f"first_{c}") for c in fields)).where("row != first_row")


def _stretches(pairs: DataFrame, length: int, margin: int, similarity: float) -> DataFrame:
    """Where to compare two texts: common samples that may lie in one passage, with a margin.

    Returns ``row``, ``start`` and ``n``, and the same of the other text with ``first_``.
    """
    drift = (1 - similarity) / similarity

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row, first_row, lists = batch.columns
            group = np.repeat(np.arange(len(row)), np.diff(lists.offsets.to_numpy()))
            a, b = (f.to_numpy().astype(np.int64) for f in lists.flatten().flatten())
            order = np.lexsort((b, a, group))
            group, a, b = group[order], a[order], b[order]
            apart = np.abs(np.diff(a - b)) > drift * (np.diff(a) + margin)
            begin = np.flatnonzero(np.concatenate([[True], apart | (np.diff(group) > 0)]))
            low, high = np.maximum(0, np.minimum.reduceat(a, begin) - margin), np.maximum.reduceat(a, begin) + length + margin
            first_low = np.maximum(0, np.minimum.reduceat(b, begin) - margin) // GRID * GRID
            first_high = -(-(np.maximum.reduceat(b, begin) + length + margin) // GRID) * GRID
            columns = (row.take(pa.array(group[begin])), low, high - low, first_row.take(pa.array(group[begin])), first_low, first_high - first_low)
            yield pa.record_batch(dict(zip(STRETCH, columns, strict=True)))

    grouped = pairs.groupBy("row", "first_row").agg(F.collect_set(F.struct("place", "first_place")).alias("places"))
    return grouped.mapInArrow(merge, ", ".join(f"{c} long" for c in STRETCH))


def _cut(texts: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The shingles of each distinct stretch ``row``, ``start``, ``n``; fewer than ``n`` at the end of a text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=4 << 20):
            found, bounds = _shingles(block, shingle)
            short = (found >> np.uint64(32)).astype(np.uint32).view(np.int32)
            lists = block.column("wanted")
            row = np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))
            start, n = (f.to_numpy() for f in lists.flatten().flatten())
            size = np.clip(np.diff(bounds)[row] - shingle + 1 - start, 0, n)
            for a in range(0, len(row), 5_000):
                part = slice(a, a + 5_000)
                ends = np.concatenate([[0], np.cumsum(size[part])])
                at = np.repeat(bounds[row[part]] + start[part] - ends[:-1], size[part]) + np.arange(ends[-1])
                shingles = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(short[at]))
                yield pa.record_batch({"row": block.column("row").take(pa.array(row[part])), "start": start[part], "n": n[part], "shingles": shingles})

    lists = wanted.distinct().groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("wanted"))
    joined = texts.select("row", "text").dropDuplicates(["row"]).join(lists, "row")
    return joined.mapInArrow(cut, "row long, start long, n long, shingles array<int>")


def _longest(hits: np.ndarray, share: float) -> tuple[int, int]:
    """The longest stretch of which at least ``share`` are hits, without other places at its ends."""
    score = np.concatenate([[0], np.cumsum(hits - share)])
    start = np.searchsorted(-np.minimum.accumulate(score), -score)
    end = int(np.argmax(np.arange(len(score)) - start))
    inner = np.flatnonzero(hits[start[end] : end])
    return (int(start[end] + inner[0]), int(start[end] + inner[-1]) + 1) if len(inner) else (0, 0)


def _widest(a: np.ndarray, b: np.ndarray, similarity: float) -> tuple[int, int, int, int, float]:
    """The longest stretch of ``a`` that mostly occurs in ``b``, its place there, and their similarity."""
    for share in np.linspace(2 * similarity / (1 + similarity), 1, 5):  # stricter until the sets agree well enough
        first, end = _longest(np.isin(a, b), share)
        low, high = _longest(np.isin(b, a[first:end]), share)
        x, y = np.unique(a[first:end]), np.unique(b[low:high])
        both = len(np.intersect1d(x, y, True))
        same = both / max(1, len(x) + len(y) - both)
        if same >= similarity:
            break
    return first, end, low, high, same


def _similar(a: np.ndarray, b: np.ndarray, similarity: float, width: int) -> Iterator[tuple[int, int, int, int, float]]:
    """All separate stretches of ``a``, longest first, that are similar to one of ``b``."""
    least, parts = _least_common(width, similarity), [(0, len(a))]
    while parts:
        low, high = parts.pop()
        if high - low < width or len(np.intersect1d(a[low:high], b)) < least:
            continue
        first, end, other, other_end, same = _widest(a[low:high], b, similarity)
        if end <= first:
            continue
        if same >= similarity and end - first >= width:
            yield low + first, low + end, other, other_end, same
        parts += [(low, low + first), (low + end, high)]


def _wider(stretches: DataFrame) -> DataFrame:
    """The stretches with as much again on both sides."""
    sides = []
    for start, n in (STRETCH[1:3], STRETCH[4:]):
        low = F.greatest(F.col(start) - F.col(n), F.lit(0))
        sides += [low.alias(start), (F.col(start) + 2 * F.col(n) - low).alias(n)]
    return stretches.select("row", *sides[:2], "first_row", *sides[2:]).distinct()


def _compare(texts: DataFrame, wanted: DataFrame, shingle: int, width: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The passages in the stretches of ``wanted``, and what the ``open`` ones hold beside the first text.

    The latter has a row for each stretch: ``row``, ``first_row`` and, as ``rest``, the places and
    shingles that are not near the common samples in the first text.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            places = zip(*(batch.column(k).to_pylist() for k in range(7)), strict=True)
            for (*stretch, is_open), a, b in zip(places, batch.column(7), batch.column(8), strict=True):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                _, start, n, _, first_start, first_n = stretch
                for first, end, low, high, same in _similar(a, b, similarity, width):
                    before = (first == 0 and start > 0) or (low == 0 and first_start > 0)
                    after = (end == len(a) == n) or (high == len(b) == first_n)
                    ends = (start + first, end - first + shingle - 1, first_start + low, high - low + shingle - 1)
                    rows.append((*stretch, *ends, same, before or after, None))
                if is_open:
                    other = np.flatnonzero(~np.isin(a, b))
                    rest = (start + other) << 32 | a[other].view(np.uint32).astype(np.int64)
                    rows.append((*stretch, *[None] * 5, False, rest))
            columns = list(zip(*rows)) or [[]] * 13
            types = [pa.int64()] * 6 + [pa.int32()] * 4 + [pa.float64(), pa.bool_(), pa.list_(pa.int64())]
            names = [*STRETCH, *PASSAGE, "goes_on", "rest"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = ", ".join([*(f"{c} long" for c in STRETCH), *(f"{c} int" for c in PASSAGE[:4])])
    schema += ", similarity double, goes_on boolean, rest array<long>"
    done = beside = None
    while True:
        other = wanted.select(*(F.col(f"first_{c}").alias(c) for c in STRETCH[:3]))
        cuts = store_and_read(_cut(texts, wanted.select(*STRETCH[:3]).union(other), shingle), name="cuts")
        others = cuts.select(*(F.col(c).alias(f"first_{c}") for c in STRETCH[:3]), F.col("shingles").alias("other_shingles"))
        both = wanted.join(cuts, [*STRETCH[:3]]).join(others, [*STRETCH[3:]])
        both = both.select(*STRETCH, "open", "shingles", "other_shingles")
        found = store_and_read(both.mapInArrow(verify, schema), name="passages")
        beside = beside or found.where("rest IS NOT NULL").select("row", "first_row", "rest")
        ended = found.where("NOT goes_on AND rest IS NULL").select("row", "first_row", *PASSAGE)
        done = done.union(ended) if done else ended
        further = found.where("goes_on").select(*STRETCH).distinct()
        if further.isEmpty():
            return done, beside
        wanted = store_and_read(_wider(further).withColumn("open", F.lit(False)), name="stretches")


def _samples_beside(beside: DataFrame, done: DataFrame) -> DataFrame:
    """Samples of what texts compared with the same first text may share beside it.

    Similar texts are both similar to the first one or share a shingle that it lacks.  Only samples
    whose texts are not all linked yet, directly or by others, are returned, with the
    ``root`` of the texts linked with each and how many ``others`` are not linked with one on average.
    """
    linked = components(done.select("row", "first_row")).withColumnRenamed("node", "row")
    each = beside.join(linked.hint("merge"), "row", "left").select(
        "row", F.coalesce("root", "row").alias("root"), "first_row", F.explode("rest").alias("one")
    )
    samples = each.select(
        F.xxhash64("first_row", F.col("one").bitwiseAND(0xFFFFFFFF)).alias("value"),
        "row",
        F.shiftright("one", 32).cast("int").alias("place"),
        "root",
    )
    groups = samples.groupBy("value", "root").agg(F.count("*").cast("double").alias("n")).groupBy("value")
    others = groups.agg((F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("others"), F.count("*").alias("roots"))
    return samples.join(others.where("roots > 1").drop("roots").hint("merge"), "value")


def _each_with_each(samples: DataFrame) -> DataFrame:
    """All pairs of samples of one value from texts not linked yet, in the form of :func:`_pairs`."""
    first = samples.select("value", *(F.col(c).alias(f"first_{c}") for c in ("row", "place", "root")))
    groups, others = samples.select("value", "root").distinct(), first.select("value", "first_root").distinct()
    apart = groups.join(others.hint("merge"), "value").where("first_root <> root")
    pairs = samples.join(apart.hint("merge"), ["value", "root"]).join(first.hint("merge"), ["value", "first_root"])
    return pairs.where("first_row < row").select("row", "place", "first_row", "first_place")


def near_passages(documents: DataFrame, min_words: int = 50, similarity: float = 0.8, shingle: int = 5) -> DataFrame:
    """Near-duplicate passages of at least ``min_words`` words, each as long as the texts agree.

    Returns ``doc_id``, ``first_word``, ``n_words``, the same of the other text as
    ``other_id``, ``other_first_word``, ``other_n_words``, and ``similarity``.  Texts
    that share a passage are paired with one another or with a common third text;
    texts without such a passage do not appear.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    width = min_words - shingle + 1
    run = _least_run(width, similarity, shingle)

    def stretches(pairs: DataFrame) -> DataFrame:
        return _stretches(pairs, (run + 1) // 2, width, similarity)

    def led(samples: DataFrame) -> DataFrame:
        """Stretches of texts and the first ones of their samples, open if others are compared with the same one."""
        found = store_and_read(stretches(_pairs(samples)), name="stretches")
        several = found.groupBy("first_row").agg((F.min("row") < F.max("row")).alias("open"))
        return found.join(several, "first_row")

    wanted, done = led(_samples(texts, shingle, run)), None
    while True:
        found, beside = _compare(texts, store_and_read(wanted, name="stretches"), shingle, width, similarity)
        if done:  # a pair may meet again at a passage that is known
            known = done.select(*(F.col(c).alias(f"known_{c}") for c in ("row", "first_row", "first_word", "n_words")))
            same = (F.col("row") == F.col("known_row")) & (F.col("first_row") == F.col("known_first_row"))
            apart = (F.col("first_word") >= F.col("known_first_word") + F.col("known_n_words")) | (
                F.col("known_first_word") >= F.col("first_word") + F.col("n_words")
            )
            found = found.join(known, same & ~apart, "left_anti")
        done = store_and_read(done.union(found) if done else found, name="found-passages")
        samples = store_and_read(_samples_beside(beside, done), name="samples-beside")
        if samples.isEmpty():
            break
        few = stretches(_each_with_each(samples.where(F.col("others") <= FEW))).withColumn("open", F.lit(False))
        wanted = few.unionByName(led(samples.where(F.col("others") > FEW).select("value", "row", "place")))
    ids = texts.select("row", "doc_id").distinct()
    others = ids.select(F.col("row").alias("first_row"), F.col("doc_id").alias("other_id"))
    return done.distinct().join(ids, "row").join(others, "first_row").select("doc_id", *PASSAGE[:2], "other_id", *PASSAGE[2:])
