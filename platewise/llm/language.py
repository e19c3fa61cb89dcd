"""Tell the language of whole texts from their words, then from character n-grams.

A word seen in training counts by its logarithmic frequency in each language.  An
unseen word is cut into character n-grams; the longest length at which any of
its n-grams is known decides.

The model is fitted on at most ``max_documents`` labelled texts and knows each of their
words, rare ones too.  Every row is predicted from its whole text.
Defined results: ``und`` with score 0 for a null text, a text without letters,
or when nothing is labelled; equal scores go to the first language in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.blocks import hashes, mix, sequence_hashes, split_words, text_blocks

NO_LETTERS = np.zeros(256, bool)
NO_LETTERS[:0x80] = [not chr(c).isalpha() or chr(c).isupper() for c in range(0x80)]
LENGTHS = (5, 4, 3, 2, 1)
UNKNOWN = "und"


@dataclass
class Table:
    """Log frequencies by key (sorted) and language."""

    key: np.ndarray
    log: np.ndarray

    @classmethod
    def of(cls, key: np.ndarray, counts: np.ndarray) -> Table:
        distinct, group = np.unique(key, return_inverse=True)
        sums = np.zeros((len(distinct), counts.shape[1]))
        np.add.at(sums, group, counts)
        return cls(distinct, np.log((sums + 0.1) / (sums.sum(0) + 0.1 * len(distinct))))

    def find(self, key: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if not len(self.key):
            return np.full(len(key), -1)
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[at] == key, at, -1)


def _ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The character n-grams of all words: keys, and the word of each."""
    text = words.cast(pa.large_string(), safe=False)
    sizes = pc.utf8_length(text).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = "".join(text.to_pylist()).encode("utf-32-le")
    word = np.repeat(np.arange(len(words)), sizes)
    keys = sequence_hashes(np.frombuffer(joined, np.uint32).astype(np.int64), length)
    inside = np.flatnonzero(word[: len(keys)] == word[len(word) - len(keys) :])
    return mix(keys[inside]), word[inside]


class Model:
    def __init__(self, languages: list[str], words: pa.Array, counts: np.ndarray):
        self.languages = languages
        self.words = Table.of(hashes(words), counts)
        self.ngrams = []
        for length in LENGTHS:
            key, word = _ngrams(words, length)
            self.ngrams.append(Table.of(key, counts[word]))

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Log weights of each distinct word by language."""
        scores = np.zeros((len(words), len(self.languages)))
        at = self.words.find(hashes(words))
        scores[at >= 0] = self.words.log[at[at >= 0]]
        unseen = np.flatnonzero(at < 0)
        for length, table in zip(LENGTHS, self.ngrams, strict=True):
            if not len(unseen):
                break
            key, word = _ngrams(words.take(pa.array(unseen)), length)
            at = table.find(key)
            word, at = word[at >= 0], at[at >= 0]
            known = np.bincount(word, minlength=len(unseen))
            for k in range(len(self.languages)):
                total = np.bincount(word, table.log[at, k], len(unseen))
                scores[unseen, k] = total / np.maximum(1, known)
            unseen = unseen[known == 0]
        return scores


def train(labelled: DataFrame, max_documents: int = 10_000) -> Model:
    """Fit on the ``text`` and non-null ``lang`` of the rows with the lowest id hashes."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents).distinct()
    sample = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block, NO_LETTERS)
            codes, distinct = words.encode()
            langs = block.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.int64)[words.rows()]
            pairs, n = np.unique(lang * max(1, len(distinct)) + codes, return_counts=True)
            yield pa.record_batch({
                "lang": langs.dictionary.take(pa.array(pairs // max(1, len(distinct)))),
                "word": distinct.take(pa.array(pairs % max(1, len(distinct)))).cast(pa.binary()),
                "n": n,
            })

    counts = sample.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    langs, words = (found[c].combine_chunks().dictionary_encode() for c in ("lang", "word"))
    order = sorted(range(len(langs.dictionary)), key=lambda k: langs.dictionary[k].as_py())
    place = np.argsort(order) if order else np.zeros(0, np.int64)
    table = np.zeros((len(words.dictionary), len(order)))
    table[words.indices.to_numpy(), place[langs.indices.to_numpy()]] = found["n"].to_numpy()
    return Model([langs.dictionary[k].as_py() for k in order], words.dictionary.cast(pa.large_binary()), table)


def predict(documents: DataFrame, training: Column, max_documents: int = 10_000) -> DataFrame:
    """``doc_id``, ``is_training``, ``lang_pred`` and ``score`` (0 to 1) for every row."""
    training = F.coalesce(training, F.lit(False))
    model = documents.sparkSession.sparkContext.broadcast(train(documents.where(training), max_documents))

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.value.languages
        for block in text_blocks(batches):
            words = split_words(block, NO_LETTERS)
            codes, distinct = words.encode()
            scores, row = model.value.word_scores(distinct), words.rows()
            sums = [np.bincount(row, scores[codes, k], len(block)) for k in range(len(languages))]
            sums = np.stack(sums, 1) if sums else np.zeros((len(block), 1))
            share = np.exp(sums - sums.max(1, keepdims=True))
            known = pc.fill_null(block.column("has_letter"), False).to_numpy(zero_copy_only=False) & bool(languages)
            best = np.where(known, sums.argmax(1), len(languages))
            yield pa.record_batch({
                "doc_id": block.column("doc_id"),
                "is_training": block.column("is_training"),
                "lang_pred": pa.array([*languages, UNKNOWN]).take(pa.array(best)),
                "score": np.where(known, share.max(1) / share.sum(1), 0.0),
            })

    texts = documents.select(
        "doc_id", training.alias("is_training"), "text", F.col("text").rlike(r"\p{L}").alias("has_letter")
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(guess, f"doc_id {id_type}, is_training boolean, lang_pred string, score double")
