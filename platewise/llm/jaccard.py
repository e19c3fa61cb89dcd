"""Documents whose sets of word n-grams are similar, found by prefixes under several token orders.

Two sets with a Jaccard similarity of at least ``percent`` share most of their members.  However
all n-grams are ordered, as long as both sets use the same order, the first member they
share then stands in a short prefix of both.  Documents that share a prefix member under the first
order are candidates; they must also share one under each further order, and what is left
is compared whole.  All orders put rare n-grams first and differ in how they order n-grams of like
frequency, so a passage that very many documents hold rarely makes candidates.

Large groups of near copies are not compared pair by pair:

1. Documents with equal sets are one from the start.
2. A document is compared with one leader for each of a few smallest hashes of its set.  Near copies mostly
   share these, so this links nearly all of a group at a cost of a few comparisons each.
3. Only pairs from different groups are then taken from the prefixes.  None is left out, so
   the groups are exact.

Defined results: a text with fewer words than an n-gram is one n-gram, and one without words has none and is
linked with nothing.  Rows that share a ``doc_id`` are one document, linked by any of its texts, and each gets a
result row.  A row without an id is linked with nothing.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.blocks import Block, hashes, mix, sequence_hashes, split_words, text_blocks
from platewise.llm.components import components
from platewise.sources.store import store_and_read

#: Token orders beside the first one, and smallest hashes by which leaders are found.
MORE_ORDERS, LEADERS = 2, 4

#: Most n-grams whose frequency every task knows (16 bytes each).
MAX_FREQUENT = 1 << 20

#: An n-gram's hash has 50 bits, which leaves 14 of a number for its row in a block.
ROW_BITS = 14
MEMBER = np.uint64((1 << 64 - ROW_BITS) - 1)

#: Bits of the filter that tells tasks which documents to look at again: 8 MB at any number of documents.
FILTER_BITS = 1 << 26

#: An n-gram is counted as frequent if it occurs so often among so many n-grams of a task.
FREQUENT, WITHIN = 4, 1 << 22


def _ngrams(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of all n-grams of a block, repeats included."""
    words = split_words(block)
    codes, distinct = words.encode()
    each = hashes(distinct)[codes]
    counts, first = np.diff(words.bounds), words.bounds[:-1]
    rows, found = [], []
    for n in range(1, width + 1):
        of_row = np.flatnonzero(counts == n if n < width else counts >= n)
        starts = counts[of_row] - n + 1
        row = np.repeat(of_row, starts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
        rows.append(row)
        found.append(mix(sequence_hashes(each, n)[first[row] + place] + np.uint64(n)))
    return np.concatenate(rows), np.concatenate(found) & MEMBER


class Sets:
    """The n-gram sets of the rows of a block: ``values``, sorted within each row."""

    def __init__(self, block: Block, width: int):
        rows, values = _ngrams(block, width)
        keys = np.sort(rows.astype(np.uint64) << np.uint64(64 - ROW_BITS) | values)
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        self.rows, self.values = (keys >> np.uint64(64 - ROW_BITS)).astype(np.int64), keys & MEMBER
        self.sizes = np.bincount(self.rows, minlength=len(block))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One signed number for each row; 0 for an empty set."""
        out, filled = np.zeros(len(self.sizes), np.uint64), self.sizes > 0
        if filled.any():
            out[filled] = operation.reduceat(values, (np.cumsum(self.sizes) - self.sizes)[filled])
        return out.view(np.int64)

    def prefixes(self, order: int, frequent: Frequent, lengths: np.ndarray) -> pa.Array:
        """The first ``lengths`` members of each set under token order number ``order``."""
        key = _shuffled(self.values, order) >> np.uint64(ROW_BITS + 6) | frequent.ranks(self.values) << np.uint64(58 - ROW_BITS)
        key |= self.rows.astype(np.uint64) << np.uint64(64 - ROW_BITS)
        members = self.values[np.argsort(key, kind="stable")]
        number = np.arange(len(members)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        return _lists(members[number < lengths[self.rows]], lengths)


class Frequent:
    """Frequent n-grams and a rank from 1 to 63 by their frequency."""

    def __init__(self, ngrams: np.ndarray, ranks: np.ndarray):
        order = np.argsort(ngrams)
        self.known, self.rank = ngrams[order], ranks[order].astype(np.uint64)
        self.may_be = np.zeros(1 << 22, bool)
        self.may_be[self.known & np.uint64(len(self.may_be) - 1)] = True

    def ranks(self, values: np.ndarray) -> np.ndarray:
        """The rank of each n-gram; 0 if it is not frequent."""
        out = np.zeros(len(values), np.uint64)
        asked = np.flatnonzero(self.may_be[values & np.uint64(len(self.may_be) - 1)])
        if len(asked):
            place = np.minimum(np.searchsorted(self.known, values[asked]), len(self.known) - 1)
            out[asked] = np.where(self.known[place] == values[asked], self.rank[place], 0)
        return out


def _shuffled(values: np.ndarray, number: int) -> np.ndarray:
    return mix(values + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, values.view(np.int64))


def _by_block(make: Callable[[Block], dict], wanted: Broadcast | None = None) -> Callable:
    """A function for mapInArrow that turns each block of texts into columns.

    ``wanted`` is a filter from :func:`_filter`, for documents that have their ``bit``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(rows for batch in batches for rows in cut(batch)):
            yield pa.record_batch(make(block))

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if wanted is not None:
            bit = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((wanted.value[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)) == 1))
        for first in range(0, batch.num_rows, 1 << ROW_BITS):
            yield batch.slice(first, 1 << ROW_BITS)

    return run


def _bit() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))


def _filter(ids: DataFrame) -> Broadcast:
    """A bit for each ``doc_id``, in a table of fixed size; now and then other documents share a bit."""
    bits = ids.select(_bit().alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
    words = bits.agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS >> 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return ids.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def frequent_ngrams(documents: DataFrame, width: int) -> Frequent:
    """The most frequent n-grams.

    Each task reports the n-grams that repeat among some millions of its own, which no n-gram of
    a high overall frequency can escape everywhere.  At most :data:`MAX_FREQUENT` are kept.  They only
    serve to order n-grams, for which a lower bound of the counts will do.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def report() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(waiting), return_counts=True)
            often = counts >= FREQUENT
            return pa.record_batch({"ngram": values[often].view(np.int64), "n": counts[often]})

        for block in text_blocks(batches):
            waiting.append(_ngrams(block, width)[1])
            size += len(waiting[-1])
            if size >= WITHIN:
                yield report()
                waiting, size = [], 0
        if waiting:
            yield report()

    counted = documents.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    counted = store_and_read(counted.withColumn("rank", F.floor(F.log2("n")).cast("int")), name="frequent-ngrams")
    per_rank = sorted(counted.groupBy("rank").count().collect(), reverse=True)
    totals = np.cumsum([r["count"] for r in per_rank])
    kept = [r["rank"] for r, total in zip(per_rank, totals, strict=True) if total <= MAX_FREQUENT]
    table = counted.where(F.col("rank") >= min(kept, default=99)).select("ngram", "rank").toArrow()
    return Frequent(table["ngram"].to_numpy().view(np.uint64), table["rank"].to_numpy())


def _prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """So many members that a similar set cannot have all it shares behind them."""
    return np.where(sizes > 0, sizes + sizes * -percent // 100 + 1, 0)


def _signatures(documents: DataFrame, width: int, percent: int, frequent: Broadcast) -> DataFrame:
    """``size``, a digest in two halves, smallest hashes and first-order prefix of each row's set."""

    def sign(block: Block) -> dict:
        sets = Sets(block, width)
        least = [sets.reduce(np.minimum, _shuffled(sets.values, -2 - k)) for k in range(LEADERS)]
        return {
            "doc_id": block.column("doc_id"),
            "size": sets.sizes.astype(np.int32),
            "digest": sets.reduce(np.add, _shuffled(sets.values, 100)),
            "digest2": sets.reduce(np.add, _shuffled(sets.values, 101)),
            "least": _lists(np.stack(least, axis=1).reshape(-1), np.full(len(block), LEADERS)),
            "prefix": sets.prefixes(0, frequent.value, _prefix_lengths(sets.sizes, percent)),
        }

    columns = "size int, digest long, digest2 long, least array<long>, prefix array<long>"
    return documents.mapInArrow(_by_block(sign), f"{_id_column(documents)}, {columns}")


def _of_documents(documents: DataFrame, pairs: DataFrame, make: Callable[[Block], dict], columns: str) -> DataFrame:
    """Columns of the documents in ``pairs``, stored. The texts are read again, but not shuffled."""
    wanted = _filter(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    run = _by_block(lambda block: {"doc_id": block.column("doc_id"), **make(block)}, wanted)
    made = documents.withColumn("bit", _bit()).mapInArrow(run, f"{_id_column(documents)}, {columns}")
    return store_and_read(made, name="ngram-sets")


def _id_column(documents: DataFrame) -> str:
    return f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Pairs ``a``, ``b`` with columns of both documents, named ``a_`` and ``b_``."""
    for side in ("a", "b"):
        own = sets.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns])
        pairs = pairs.join(own, side)
    return pairs


def _share_prefixes(pairs: DataFrame, documents: DataFrame, width: int, percent: int, frequent: Broadcast) -> DataFrame:
    """The pairs that share enough of their prefixes under every further order too.

    Of two prefixes, one ends first.  What the sets share up to there is in both prefixes, and what they
    share behind it is at most the rest of that set.
    """
    names = [f"prefix{k}" for k in range(1, MORE_ORDERS + 1)]

    def prefixes(block: Block) -> dict:
        sets = Sets(block, width)
        lengths = _prefix_lengths(sets.sizes, percent)
        made = {name: sets.prefixes(k, frequent.value, lengths) for k, name in enumerate(names, 1)}
        return {"size": sets.sizes, **made}

    columns = ", ".join(["size long", *(f"{name} array<long>" for name in names)])
    of_documents = _of_documents(documents, pairs, prefixes, columns)
    for name in names:
        both = _with_both(pairs, of_documents, "size", name)
        rest = F.greatest(*[F.col(f"{side}_size") - F.size(f"{side}_{name}") for side in "ab"])
        most = F.size(F.array_intersect(f"a_{name}", f"b_{name}")) + rest
        enough = most * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent
        pairs = both.where(enough).select("a", "b").distinct()
    return store_and_read(pairs, name="ngram-candidates")


def _similar(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar."""

    def members(block: Block) -> dict:
        sets = Sets(block, width)
        return {"members": _lists(sets.values, sets.sizes)}

    whole = _with_both(pairs, _of_documents(documents, pairs, members, "members array<long>"), "members")
    shared = F.size(F.array_intersect("a_members", "b_members")).cast("long")
    union = F.size("a_members") + F.size("b_members") - shared
    return store_and_read(whole.where(shared * 100 >= union * percent).select("a", "b").distinct(), name="ngram-links")


def _leader_pairs(signed: DataFrame) -> DataFrame:
    """Each document with the least one that has the same smallest hash, if a second one agrees too."""
    least = signed.select("doc_id", F.posexplode("least").alias("number", "hash"))
    leaders = least.groupBy("number", "hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
    leaders = leaders.where("a < last").drop("last")
    pairs = least.join(leaders, ["number", "hash"]).where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    equal = F.zip_with("a_least", "b_least", lambda one, other: F.when(one == other, 1).otherwise(0))
    agreeing = F.aggregate(equal, F.lit(0), lambda total, one: total + one) >= 2
    return _with_both(pairs, signed, "least").where(agreeing).select("a", "b").distinct()


def _prefix_pairs(entries: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs from different groups that share a prefix member.

    The members behind the shared one limit how many two sets can have in common, and so the size of the
    other set: its ``reach``.  Groups that share a member are paired first, by the bounds of their documents,
    so a large group meets only what is not in it yet.
    """
    reach = F.floor((F.col("size") - F.col("place")) * (100 + percent) / percent) - F.col("size")
    grouped = entries.join(groups, "doc_id", "left").select(
        "member", "doc_id", "size", reach.alias("reach"), F.coalesce("root", "doc_id").alias("group")
    )
    smaller = grouped.where("reach >= size")

    def bounds(side: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy("member", F.col("group").alias(side)).agg(
            F.min("size").alias(f"{side}_low"), F.max("size").alias(f"{side}_high"), F.max("reach").alias(f"{side}_reach")
        )

    def fits(low: str, high: str, reach: str, other_low: str, other_high: str, other_reach: str) -> Column:
        """Whether a set within the first bounds may be similar to one within the others, which is not smaller."""
        low, high, other_low = F.col(low), F.col(high), F.col(other_low)
        sizes = (low <= F.col(other_high)) & (high * 100 >= other_low * percent)
        return sizes & (other_low <= F.col(reach)) & (low <= F.col(other_reach))

    two = ("two_low", "two_high", "two_reach")
    met = bounds("one", smaller).join(bounds("two", grouped), "member").where("one <> two")
    met = met.where(fits("one_low", "one_high", "one_reach", *two)).select("member", "one", "two", *two)

    def own(group: str, side: str, rows: DataFrame) -> DataFrame:
        named = [F.col(c).alias(f"{side}_{c}") for c in ("size", "reach")]
        return rows.select("member", F.col("group").alias(group), F.col("doc_id").alias(side), *named)

    a = ("a_size", "a_size", "a_reach")
    pairs = met.join(own("one", "a", smaller), ["member", "one"]).where(fits(*a, *two))
    pairs = pairs.join(own("two", "b", grouped), ["member", "two"]).where(fits(*a, "b_size", "b_size", "b_reach"))
    return pairs.select("a", "b").distinct()


def similar_documents(documents: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least linked ``doc_id``, of every row.

    Two documents are linked if the sets of their ``width``-word n-grams have a Jaccard similarity of at
    least ``percent`` in a hundred.
    """
    documents = documents.select("doc_id", "text")
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_ngrams(documents, width))
    signed = store_and_read(_signatures(documents, width, percent, frequent), name="ngram-signatures")

    digest = ["size", "digest", "digest2"]
    named = signed.where("doc_id IS NOT NULL AND size > 0")
    equal = named.groupBy(*digest).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
    copies = named.select("doc_id", *digest).join(equal.where("a < last").drop("last"), digest).where("a < doc_id")
    copies = store_and_read(copies, name="equal-sets")

    def distinct_sets(column: str) -> DataFrame:
        """One row for each set, with the least ``doc_id`` that has it."""
        first = named.groupBy(*digest).agg(F.min(F.struct("doc_id", column)).alias("first"))
        return first.select("size", "first.*")

    entries = distinct_sets("prefix").select("doc_id", "size", F.posexplode("prefix").alias("place", "member"))
    together = Window.partitionBy("member")
    entries = entries.withColumn("other", F.min("doc_id").over(together) < F.max("doc_id").over(together))
    entries = store_and_read(entries.where("other").drop("other"), name="shared-prefixes")

    leaders = store_and_read(_leader_pairs(distinct_sets("least")), name="leaders")
    links = _similar(leaders, documents, width, percent)
    groups = components(links).select(F.col("node").alias("doc_id"), "root")
    candidates = store_and_read(_prefix_pairs(entries, groups, percent), name="ngram-candidates")
    candidates = _share_prefixes(candidates, documents, width, percent, frequent)
    further = _similar(candidates, documents, width, percent)
    every = links.unionAll(further).unionAll(copies.select("a", F.col("doc_id").alias("b")))
    linked = components(every).select(F.col("node").alias("doc_id"), F.col("root").alias("component_id"))
    return signed.join(linked, "doc_id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
