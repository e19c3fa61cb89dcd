"""Score whole texts with an n-gram language model trained on the same corpus.

The model is a set of compact tries, one for each shard of contexts, so it grows with
the corpus and leaves out no n-gram.  An n-gram of three words belongs to the shard of
its middle word: that shard sees all continuations of the contexts that end in the
word.  A very frequent word has several shards, told apart by the word before it.

Blocks of texts send their distinct n-grams to the shards.  Each shard counts those
from training texts, builds its trie, looks up every n-gram that it was sent and
answers each block, which adds up the scores of its texts.

A text is its lower-cased words and one end mark.  Defined results: a null or empty
text is a single end mark; rows that share a ``doc_id`` are scored separately; with no
training text every word is unknown.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.blocks import Block, hashes, mix, split_words, text_blocks
from platewise.llm.ngram_trie import STEP, Trie, build
from platewise.sources.store import store_and_read

END = int(hashes(pa.array([b""], pa.large_binary()))[0])

#: How many sightings of a context the next shorter context counts for.
PRIOR = 2.0

#: Symbols from here on are hashes of rare words; those below are places in the vocabulary.
RARE = 1 << 62

#: Several workers share an executor; their n-grams take some fifteen times the bytes of a block.
BLOCK_BYTES = 4 << 20

#: So many n-grams are looked up at once.
QUERIES = 100_000


def _stream(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all tokens, ends included; the hash of each code; token bounds by row."""
    words = split_words(block)
    codes, distinct = words.encode()
    bounds = words.bounds + np.arange(len(words.bounds))
    return np.insert(codes, words.bounds[1:], len(distinct)), np.append(hashes(distinct), END), bounds


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token, given by its hash, occurs: ``word``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=BLOCK_BYTES):
            codes, words, _ = _stream(block)
            yield pa.record_batch({"word": words, "n": np.bincount(codes, minlength=len(words))})

    parts = texts.select("text").mapInArrow(count, "word long, n long")
    return parts.where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The frequent words, most frequent first, with their counts, and the shard of every context."""

    def __init__(self, word: np.ndarray, n: np.ndarray, shards: int, tokens: int):
        if END not in word:
            word, n = np.append(word, END), np.append(n, 0)
        order = np.argsort(-n, kind="stable")
        self.n, self.shards = n[order], shards
        self.place = np.argsort(word[order])
        self.word = word[order][self.place]
        self.parts = 1 + 2 * self.n * shards // max(1, tokens)

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """A number for each word hash: its place among the frequent words, or a number from RARE on."""
        at = np.minimum(np.searchsorted(self.word, words), len(self.word) - 1)
        return np.where(self.word[at] == words, self.place[at], words & (RARE - 1) | RARE)

    def of_frequent(self, values: np.ndarray, symbols: np.ndarray, otherwise: int) -> np.ndarray:
        """The value of each frequent word among ``symbols``; the others get ``otherwise``."""
        return np.where(symbols < RARE, values[np.where(symbols < RARE, symbols, 0)], otherwise)

    def shard(self, middle: np.ndarray, first: np.ndarray) -> np.ndarray:
        part = mix(first) % self.of_frequent(self.parts, middle, 1).astype(np.uint64)
        return (mix(mix(middle) + part) % np.uint64(self.shards)).astype(np.int32)


class Ngrams:
    """The distinct n-grams of three words in a block, by shard, and where they occur.

    ``words`` has a row for the middle, the first and the last word.  ``which`` is the
    n-gram that ends at each token; two end marks precede a text.
    """

    def __init__(self, block: Block, vocabulary: Vocabulary):
        codes, distinct, self.bounds = _stream(block)
        symbols, place = np.unique(vocabulary.symbols(distinct), return_inverse=True)
        last, end, size = place[codes], place[-1], len(symbols)
        del codes, distinct
        contexts = np.concatenate([[end], last[:-1]])
        contexts[self.bounds[:-1]] = end
        first = np.concatenate([[end], contexts[:-1]])
        first[self.bounds[:-1]] = end
        contexts *= size
        contexts += first
        del first
        if size <= 1 << 21:  # three words fit into one number
            contexts *= size
            contexts += last
            grams, which = np.unique(contexts, return_inverse=True)
            contexts = grams // size
        else:
            contexts, context = np.unique(contexts, return_inverse=True)
            grams, which = np.unique(context * size + last, return_inverse=True)
            contexts = contexts[grams // size]
        self.tokens = symbols[last]
        del last
        middle = contexts // size
        shard = vocabulary.shard(symbols[middle], symbols[contexts % size])
        order = np.argsort(shard, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.shard, self.which = shard[order], rank[which]
        del shard, rank, which
        self.words = np.empty((3, len(order)), np.int64)
        for k, word in enumerate((middle, contexts % size, grams % size)):
            self.words[k] = symbols[word[order]]
        training = block.column("is_training").to_numpy(zero_copy_only=False)
        self.n = np.bincount(self.which, np.repeat(training, np.diff(self.bounds)), len(order)).astype(np.int64)


def _name(block: Block) -> int:
    """A number that follows from the texts of a block, so that a repeated task gives the same."""
    digest = hashlib.blake2b(block.data, digest_size=8)
    digest.update(block.bounds.tobytes())
    return int.from_bytes(digest.digest(), "little", signed=True)


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed; bytes of equal weight stand together."""
    octets = np.stack(columns).astype("<i8").view(np.uint8).reshape(len(columns), -1, 8)
    return zstandard.compress(octets.transpose(0, 2, 1).tobytes(), 1)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    octets = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(octets.transpose(0, 2, 1)).view("<i8")[..., 0]


def build_shard(
    words: np.ndarray, n: np.ndarray, times: np.ndarray, known_pairs: tuple[np.ndarray, np.ndarray], n_middle: np.ndarray, total: float
) -> Trie:
    """The trie of one shard.

    ``words`` are n-grams (middle, first and last word, as places in ``times``) with
    their training counts ``n``.  ``times`` counts each word in the whole training and
    ``n_middle`` each one as a context.  ``known_pairs`` are pairs of a middle and a last
    word, as ``middle * len(times) + last``, whose whole counts other shards share.

    The probability of a word after a context counts the next shorter context's
    probability as PRIOR sightings more; single words get half a count more, of ``total``.
    """
    (middle, first, last), size = words, len(times)
    one = (times + 0.5) / total
    pairs, pair = np.unique(middle * size + last, return_inverse=True)
    n_pair = np.bincount(pair, n, len(pairs))
    n_pair[np.searchsorted(pairs, known_pairs[0])] = known_pairs[1]
    two = (n_pair + PRIOR * one[pairs % size]) / (n_middle[pairs // size] + PRIOR)
    contexts, context = np.unique(first * size + middle, return_inverse=True)
    n_context = np.bincount(context, n, len(contexts))

    nodes = np.sort(np.concatenate([pairs[n_pair > 0], contexts[n_context > 0]]))
    nodes = nodes[np.diff(nodes, prepend=-1) > 0]
    probability, backoff = np.zeros(len(nodes)), np.zeros(len(nodes))
    node = np.searchsorted(nodes, pairs)
    stored = np.append(nodes, -1)[node] == pairs
    probability[node[stored]] = np.log10(two[stored])
    seen = n_context > 0
    backoff[np.searchsorted(nodes, contexts[seen])] = np.log10(PRIOR / (n_context[seen] + PRIOR))

    levels = [
        (np.zeros(size, np.int64), np.arange(size), np.log10(one), np.log10(PRIOR / (n_middle + PRIOR))),
        (nodes // size, nodes % size, probability, backoff),
    ]
    del node, stored, seen, probability, backoff, pairs
    grams, at, gram = np.unique(context * size + last, return_index=True, return_inverse=True)
    n_gram = np.bincount(gram, n, len(grams))
    del grams, gram
    at, n_gram = at[n_gram > 0], n_gram[n_gram > 0]
    pair, context, last = pair[at], context[at], last[at]
    del at
    three = (n_gram + PRIOR * two[pair]) / (n_context[context] + PRIOR)
    del pair, n_gram, two, n_context
    levels.append((np.searchsorted(nodes, contexts[context]), last, np.log10(three), np.zeros(len(last))))
    del nodes, contexts, context, three
    return Trie(build(size, levels))


def answer_blocks(sent: pa.Table, shared: pa.Table, vocabulary: Vocabulary, total: float) -> pa.Table:
    """For each block, the scores of its n-grams in steps, and one more than the count of rare last words.

    ``sent`` are the n-grams that blocks sent to one shard, ``shared`` the counts that it cannot take from them.
    """
    blocks = [_unpack(grams, 4) for grams in sent["grams"].to_pylist()]
    ends = np.cumsum([0, *(b.shape[1] for b in blocks)])[1:-1]
    both = np.concatenate([np.zeros((4, 0), np.int64), *blocks], axis=1)
    both[0] = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(block[0]) for block in blocks)])
    del blocks
    symbols, words = np.unique(both[:3], return_inverse=True)
    words, n = words.reshape(3, -1), both[3].copy()
    is_rare = both[2] >= RARE
    del both
    before, word, times = (shared[name].to_numpy() for name in ("before", "word", "n"))
    word, alone = np.searchsorted(symbols, word), before < 0
    all_times = vocabulary.of_frequent(vocabulary.n, symbols, 0)
    n_middle = np.where(symbols < RARE, all_times, np.bincount(words[0], n, len(symbols)))
    all_times[word[alone]] = times[alone]
    pairs = np.searchsorted(symbols, before[~alone]) * len(symbols) + word[~alone]
    scores, rare = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(n):
        trie = build_shard(words, n, all_times, (pairs, times[~alone]), n_middle, total)
        scores = np.concatenate([
            np.round(trie.log10(words[[1, 0, 2], i : i + QUERIES]) / -STEP).astype(np.int64) for i in range(0, len(n), QUERIES)
        ])
        rare = np.where(is_rare, all_times[words[2]] + 1, 0)
    answers = [_pack(s, r) for s, r in zip(np.split(scores, ends), np.split(rare, ends))] if len(sent) else []
    return pa.table({"block": sent["block"], "shard": sent["shard"], "scores": pa.array(answers, pa.binary())})


def score_texts(
    documents: DataFrame, training: Column, min_share: float = 3e-7, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Log10 probabilities of all texts under a model of the rows where ``training`` holds.

    Returns, for each row, ``doc_id``, ``is_training``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (words counted
    alone, half a count added to each) and ``score`` (the n-gram model).

    The counts of words that make up at least ``min_share`` of all tokens are
    broadcast, so at most ``1 / min_share`` words; all other counts stay in Spark.  There is one shard for each
    ``shard_bytes`` of text; larger shards suit larger executors and corpora.
    ``documents`` are read several times and must come in the same order each time,
    as stored tables do.
    """
    spark: SparkSession = documents.sparkSession
    texts = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("is_training"))
    counts = store_and_read(count_words(texts.where("is_training")), name="word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = int(totals[0]), int(totals[1])
    total = tokens + 0.5 * (distinct + 1)
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    found = counts.where(F.col("n") >= max(1.0, min_share * tokens)).toArrow()
    vocabulary = spark.sparkContext.broadcast(
        Vocabulary(found["word"].to_numpy(), found["n"].to_numpy(), 1 + size // shard_bytes, tokens)
    )

    def shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts that a shard cannot take from its own n-grams: rare words, and pairs after a split word."""
        for block in text_blocks(batches, size=BLOCK_BYTES):
            grams = Ngrams(block, vocabulary.value)
            middle, _, last = grams.words
            split = vocabulary.value.of_frequent(vocabulary.value.parts, middle, 1) > 1
            for chosen, before in ((last >= RARE, np.full(len(last), -1)), (split, middle)):
                rows = pa.table({"before": before[chosen], "word": last[chosen], "shard": grams.shard[chosen], "n": grams.n[chosen]})
                rows = rows.group_by(["before", "word", "shard"]).aggregate([("n", "sum")])
                yield from rows.rename_columns(["before", "word", "shard", "n"]).to_batches()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=BLOCK_BYTES):
            grams = Ngrams(block, vocabulary.value)
            cuts = np.flatnonzero(np.diff(grams.shard, prepend=-1))
            parts = zip(cuts, np.append(cuts[1:], len(grams.shard)))
            middle, first, last = grams.words  # the middle words of a shard are sorted
            yield pa.record_batch({
                "shard": grams.shard[cuts],
                "block": np.full(len(cuts), _name(block)),
                "grams": pa.array(
                    [_pack(np.diff(middle[i:j], prepend=0), first[i:j], last[i:j], grams.n[i:j]) for i, j in parts], pa.binary()
                ),
            })

    def answer(sent: pa.Table, shared: pa.Table) -> pa.Table:
        return answer_blocks(sent, shared, vocabulary.value, total)

    def keep_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of each block, and which n-grams each one has: sorted numbers, as differences."""
        frequent = np.log10(vocabulary.value.n + 0.5)
        for block in text_blocks(batches, size=BLOCK_BYTES):
            grams = Ngrams(block, vocabulary.value)
            row = np.repeat(np.arange(len(block)), np.diff(grams.bounds))
            known = vocabulary.value.of_frequent(vocabulary.value.n, grams.tokens, 0) > 0
            rows = pa.StructArray.from_arrays(
                [
                    block.column("doc_id"),
                    block.column("is_training"),
                    pa.array(np.diff(grams.bounds)),
                    pa.array(np.bincount(row, known, len(block)).astype(np.int64)),
                    pa.array(np.bincount(row, vocabulary.value.of_frequent(frequent, grams.tokens, 0), len(block))),
                ],
                ["doc_id", "is_training", "n_tokens", "n_known", "base_score"],
            )
            places = np.sort(row * len(grams.n) + grams.which)
            yield pa.record_batch({
                "block": [_name(block)],
                "n_grams": [len(grams.n)],
                "rows": pa.ListArray.from_arrays([0, len(block)], rows),
                "places": pa.array([_pack(np.diff(places, prepend=0))], pa.binary()),
            })

    def add_up(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        by_shard = dict(zip(answers["shard"].to_pylist(), answers["scores"].to_pylist()))
        found = [_unpack(by_shard[shard], 2) for shard in sorted(by_shard)]
        scores, rare = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        results = []
        for i, size in enumerate(blocks["n_grams"].to_pylist()):
            if size != len(scores):
                raise ValueError("the texts came in another order when they were read again; store them first")
            row, gram = np.divmod(np.cumsum(_unpack(blocks["places"][i].as_py(), 1)[0]), size)
            columns = dict(zip(("doc_id", "is_training", "n_tokens", "n_known", "base_score"), blocks["rows"][i].values.flatten()))
            sums = lambda values: np.bincount(row, values[gram], len(columns["n_tokens"]))
            n_tokens = columns["n_tokens"].to_numpy()
            alone = np.where(rare > 0, np.log10(np.maximum(rare, 1) - 0.5), 0)
            columns["n_known"] = columns["n_known"].to_numpy() + sums(rare > 1).astype(np.int64)
            columns["base_score"] = columns["base_score"].to_numpy() + sums(alone) - n_tokens * np.log10(total)
            results.append(pa.table(columns | {"score": -STEP * sums(scores)}))
        return pa.concat_tables(results)

    shared = texts.mapInArrow(shared_counts, "before long, word long, shard int, n long").groupBy("before", "word")
    shared = shared.agg(F.sum("n").alias("n"), F.collect_set("shard").alias("shards")).where("n > 0")
    shared = shared.select(F.explode("shards").alias("shard"), "before", "word", "n")
    sent = texts.mapInArrow(send, "shard int, block long, grams binary")
    answers = sent.groupBy("shard").cogroup(shared.groupBy("shard")).applyInArrow(answer, "block long, shard int, scores binary")
    columns = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, is_training boolean, n_tokens long, n_known long, base_score double"
    row = ", ".join(column.replace(" ", ": ") for column in columns.split(", "))
    blocks = texts.mapInArrow(keep_places, f"block long, n_grams long, rows array<struct<{row}>>, places binary")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, f"{columns}, score double")
    return scored.select(
        "doc_id", "is_training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
