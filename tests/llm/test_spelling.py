"""Spelling variants against a comparison of every word with every other. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from platewise.llm.spelling import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n string"


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def brute_force(texts, min_length=7, min_count=2, ratio=10):
    runs = (
        "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
        for text in texts
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    n = {w: c for w, c in Counter(runs).items() if len(w) >= min_length and c >= min_count}
    near = {w: [o for o in n if is_near(w, o)] for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[word] = best if best is not None and n[best] >= ratio * n[word] else None
    out = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return out


def made_up_words(seed, count, letters="abé÷"):
    pick = random.Random(seed)
    words = ["".join(pick.choice(letters) for _ in range(pick.randrange(6, 10))) for _ in range(count)]
    for word in words[:count]:
        at = pick.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "ÿ" + word[at + 1 :]]
    return words


def test_variants_match_brute_force(spark):
    pick = random.Random(8)
    words = made_up_words(9, 60)
    counts = [pick.choice([1, 2, 3, 20, 200, 2000]) for _ in words]
    tokens = [word for word, n in zip(words, counts) for _ in range(n)]
    pick.shuffle(tokens)
    texts = [" ".join(tokens[i : i + 50]) + "1Zürich-ÀBĀàbabab" for i in range(0, len(tokens), 50)]
    texts += [None, "", " ", "x" * 3000, "x" * 2999, "x" * 3000, "x" * 2999, texts[0], texts[0].upper()]
    rows = [(i % 7 or None, text, "a clashing", "column") for i, text in enumerate(texts)]
    got = spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {tuple(r) for r in got} == brute_force(texts)
    assert len(got) == len({r.word for r in got})


def test_halves_that_many_words_share_are_split_without_losing_pairs(spark):
    pick = random.Random(10)
    words = sorted({"common" + "".join(pick.choice("abc") for _ in range(pick.choice([5, 6]))) for _ in range(700)})
    counted = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = Counter((r.word, r.near, r.near_n) for r in near_words(counted, tile_words=16).collect())
    assert got == Counter((a, b, i) for a in words for i, b in enumerate(words) if is_near(a, b))


def test_no_texts_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
