"""Similar n-gram sets against a comparison of every document with every other. All texts are made up."""

from __future__ import annotations

import random
import re

from platewise.llm.jaccard import similar_documents

SCHEMA = "doc_id long, text string, size string, root long"


def shingles(text, width=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, percent=85):
    sets = [(doc, shingles(text)) for doc, text in rows]
    root = {doc: doc for doc, _ in rows}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for i, (a, one) in enumerate(sets):
        for b, two in sets[:i]:
            if None not in (a, b) and one and two and 100 * len(one & two) >= percent * len(one | two):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted(((doc, len(s), doc if doc is None else find(doc)) for doc, s in sets), key=str)


def check(spark, rows, parts=5):
    made = [(doc, text, "a clashing column", 1) for doc, text in rows]
    got = similar_documents(spark.createDataFrame(made, SCHEMA).repartition(parts)).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(rows)


def sentence(pick, n):
    return [f"w{pick.randrange(3000)}" for _ in range(n)]


def test_components_match_brute_force(spark):
    pick = random.Random(11)
    passage, texts = sentence(pick, 40), []
    for _ in range(40):
        words = sentence(pick, pick.choice([3, 8, 30, 120, 300]))
        if pick.random() < 0.5:
            words[len(words) // 2 : len(words) // 2] = passage
        for _ in range(pick.choice([1, 2, 6])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(pick.choice([0, 1, 1, 2, 5])):
                words[pick.randrange(len(words))] = f"x{pick.randrange(10**6)}"
    texts += [None, "", " \n", "one", "ONE", "two  words", "Two\twords", "É é", "é É", texts[5].upper()]
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    rows += [(None, texts[0]), (1000, texts[0]), (1000, texts[20]), (1000, texts[60])]
    check(spark, rows)


def test_similarity_of_exactly_the_threshold_links(spark):
    words = [f"w{i}" for i in range(40)]  # 37 n-grams
    one, two = [*words, "a", "b", "c"], [*words, "d", "e", "f"]  # 37 of 43 shared: over 85 in a hundred
    exact = [f"v{i}" for i in range(20)]  # 17 n-grams
    check(spark, [(1, " ".join(one)), (2, " ".join(two)), (3, " ".join(exact)), (4, " ".join([*exact, "a", "b", "c"]))])


def test_short_texts_around_one_common_line(spark):
    pick = random.Random(12)
    line = " ".join(sentence(pick, 50))
    rows = [(i, " ".join([line, *sentence(pick, pick.randrange(12))])) for i in range(150)]
    check(spark, rows, parts=3)


def test_chains_of_near_copies_and_no_documents(spark):
    words, rows = [f"w{i}" for i in range(120)], []
    for i in range(60):
        rows.append((i * 7 % 60, " ".join(words)))
        words[i * 2] = f"x{i}"
    check(spark, rows)
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
