"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from platewise.llm import (
    blocks,
    boosted_trees,
    decontamination,
    language,
    licenses,
    line_dedup,
    lm_scoring,
    ngram_trie,
    packing,
    passages,
    quality,
    simhash,
    substrings,
)

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdeé", k=RNG.randint(2, 6))) for _ in range(400)]


def words(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts():
    shared = words(90, 1)
    made = [
        None, "", " \n\t", "a", "A a", "ßé ñ", shared, shared, words(120, 2) + " " + shared, shared + "\n" + words(60, 3),
        shared.replace(" ", "  ", 3), words(3000, 4), "same line of text\n" * 30, "x" * 900, "the MIT  License, apache\nlicense",
    ]
    return [(i, t) for i, t in enumerate(made)] + [(3, "a"), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", "en") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, lang string").repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def same(df, expected):
    got = Counter(map(tuple, df.collect()))
    assert got == Counter(expected)


def test_trie_finds_exactly_the_stored_ngrams():
    rng = np.random.default_rng(1)
    parent, symbol = np.unravel_index(np.unique(rng.integers(0, 50 * 50, 700)), (50, 50))
    flat = np.full(50, math.log10(1 / 50))
    levels = [(np.zeros(50, int), np.arange(50), flat, np.full(50, -1.0)), (parent, symbol, np.full(len(parent), -0.5), np.zeros(len(parent)))]
    trie = ngram_trie.Trie(ngram_trie.build(50, levels))
    a, b = (x.ravel() for x in np.meshgrid(range(50), range(50), indexing="ij"))
    known = {(int(p), int(s)): k for k, (p, s) in enumerate(zip(parent, symbol))}
    assert trie.child(1, a, b).tolist() == [known.get((x, y), -1) for x, y in zip(a.tolist(), b.tolist())]


def test_scores_match_counts_and_add_up(docs, texts):
    scored = lm_scoring.score_texts(docs, F.col("doc_id") != 11, min_share=0.003).collect()
    tokens = [(i, re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + ["\n"]) for i, t in texts]
    counts = Counter(w for i, ws in tokens if i is not None and i != 11 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted(
        (len(ws), sum(w in counts for w in ws), round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws), 4))
        for _, ws in tokens
    )
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in scored) == expected
    assert all(r.score < 0 and r.train_tokens == total for r in scored)


def test_scores_use_every_ngram_however_rare(docs, texts):
    tokens = [(i, re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + ["\n"]) for i, t in texts]
    seen = [["\n", "\n", *ws] for i, ws in tokens if i is not None and i != 11]
    grams = Counter(tuple(ws[k - n + 1 : k + 1]) for ws in seen for n in (1, 2, 3) for k in range(2, len(ws)))
    times = Counter()
    for g, n in grams.items():
        times[g[:-1]] += n
    total = times[()] + 0.5 * (sum(len(g) == 1 for g in grams) + 1)

    def share(g):
        if len(g) == 1:
            return (grams[g] + 0.5) / total
        return (grams[g] + lm_scoring.PRIOR * share(g[1:])) / (times[g[:-1]] + lm_scoring.PRIOR)

    expected = []
    for _, ws in tokens:
        padded = ["\n", "\n", *ws]
        expected.append((len(ws), sum(math.log10(share(tuple(padded[k : k + 3]))) for k in range(len(ws)))))
    # frequent words broadcast or not; one shard or many, with the contexts of frequent words split
    for min_share, shard_bytes in ((1e-6, 8 << 20), (0.003, 8 << 20), (1e-6, 500), (0.003, 500)):
        scored = lm_scoring.score_texts(docs, F.col("doc_id") != 11, min_share=min_share, shard_bytes=shard_bytes).collect()
        for (n, score), (n_expected, score_expected) in zip(sorted((r.n_tokens, r.score) for r in scored), sorted(expected), strict=True):
            assert n == n_expected
            assert score == pytest.approx(score_expected, abs=1.5 * ngram_trie.STEP * n)


def test_license_phrases_and_notices(docs, spark):
    found = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert (found[14].n_base, found[14].base_labels, found[14].first_word, found[14].last_word) == (2, "apache,mit", 1, 3)
    notice = "Redistribution and use in source and binary forms with or without modification are permitted"
    row = licenses.scan(spark.createDataFrame([(1, "intro\n" + notice)], "doc_id long, text string")).first()
    assert (row.labels, row.n_base) == ("bsd", 0) and 0.9 <= row.score <= 1


def test_license_notices_wrapped_over_lines(spark):
    made = {
        "bsd": " * Redistribution and use in source and binary forms, with or\n * without modification, are permitted provided",
        "isc": "x\n\nPermission to use, copy,\nmodify, and/or distribute this\n\nsoftware for any purpose with\nor without fee is hereby granted",
        "mpl": "(c) us. This Source Code Form is subject to the terms of the Mozilla\nPublic License, v. 2.0. If",
        "": "Redistribution and use in source " + "and then some other words " * 9 + "\nbinary forms, with or without modification, are permitted",
    }
    rows = licenses.scan(spark.createDataFrame([(k, t) for k, t in made.items()], "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {k: k for k in made}


def test_license_labels_match_brute_force(spark):
    """Made-up texts of template words and others, some of them whole notices with words changed."""
    pick, made = random.Random(31), []
    templates = [(label, re.findall("[a-z0-9]+", lower(text))) for label, text in licenses.TEMPLATES]
    for n in range(120):
        _, notice = templates[n % len(templates)]
        notice = [w for w in notice if pick.random() > 0.06]
        for _ in range(pick.randrange(4)):
            notice.insert(pick.randrange(len(notice) + 1), pick.choice(["so", "the", "license"]))
        around = pick.choices(notice + VOCABULARY[:30], k=pick.randrange(150))
        cut = pick.randrange(len(around) + 1)
        made.append((n, pick.choice([" ", "\n"]).join([*around[:cut], *notice, *around[cut:]])))
    scattered = " ".join(w + " other words" * 20 for w in ("the", "MIT", "license", "released", "under"))
    made += [(120, scattered), (121, ""), (122, None), (123, "\n\n")]

    def labels(text):
        held = re.findall("[a-z0-9é]+", lower(text))
        found = {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in f" {' '.join(held)} "}
        for label, template in templates:
            distinct, longest = set(template), int(len(template) / 0.9) + 2
            if any(len(distinct & set(held[i : i + longest])) >= 0.9 * len(distinct) for i in range(len(held))):
                found.add(label)
        return ",".join(sorted(found))

    got = licenses.scan(spark.createDataFrame(made, "doc_id long, text string").repartition(4)).collect()
    expected = {i: labels(text) for i, text in made}
    assert {r.doc_id: r.labels for r in got} == expected
    assert expected[120] == "" and len({*expected.values()}) > 8


def test_simhash_components(docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    bits = [int(r.fingerprint, 16) for r in rows]
    group = [r.doc_id if r.doc_id is not None else math.inf for r in rows]
    while True:
        new = [min(group[j] for j in range(len(bits)) if (bits[i] ^ bits[j]).bit_count() <= 3) for i in range(len(bits))]
        if new == group:
            break
        group = new
    assert [r.component_id if r.component_id is not None else math.inf for r in rows] == group


def test_fingerprint_variants_are_never_broadcast(spark):
    made = spark.range(1000).select(F.xxhash64("id").alias("bits"))
    plan = simhash.similar_fingerprints(made)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_dropping_near_duplicates_broadcasts_no_table_that_grows(spark):
    made = spark.range(200).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("text"), "id").alias("text"))
    plan = corpus_pipeline.drop_near_duplicates(spark, made, "")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_keep_texts_without_an_id_of_their_own(spark):
    made = [(None, words(80, 21)), (None, words(80, 22)), (7, words(80, 23)), (7, words(80, 24)), (7, words(80, 24)), (8, words(80, 21)), (9, None)]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    same(corpus_pipeline.drop_near_duplicates(spark, frame, ""), [*made[1:4], *made[5:]])


def test_language_of_odd_texts(spark):
    made = [(i, words(40, i), "xx") for i in range(20)] + [(i, "0 1 uvw wvu vuw uuv " * 9, "yy") for i in range(20, 40)]
    odd = [(50, None, None), (51, "12 !?", None), (52, words(30, 99), None), (53, "uvvw wuvv", None)]
    frame = spark.createDataFrame(made + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predict(frame, F.col("doc_id") < 40).collect()}
    assert [got[i].lang_pred for i in (50, 51, 52, 53)] == ["und", "und", "xx", "yy"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_languages_of_unseen_texts(spark):
    """Made-up languages share their letters and a third of their words, and differ in the endings of the others."""
    pick = random.Random(41)
    stems = ["".join(pick.choices("abdeilmnorstu", k=pick.randint(2, 5))) for _ in range(900)]
    own = {lang: [s + pick.choice(ends) for s in stems[:600]] + stems[600:] for lang, ends in
           {"aa": ["en", "st", ""], "bb": ["o", "are", "i"], "cc": ["u", "um", "tet"]}.items()}
    made = [(i, " ".join(pick.choices(own[lang], k=12)), lang)
            for i in range(600) for lang in [pick.choice(["aa", "aa", "bb", "cc"])]]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.predict(frame, F.col("doc_id") < 300).collect()}
    assert sum(got[i] == lang for i, _, lang in made[300:]) >= 0.95 * 300


def test_a_word_seen_once_among_millions_tells_the_language(spark):
    made = [(i, "on in at " * 100_000, lang) for i, lang in enumerate(["xx", "yy"] * 4)] + [(8, "nita", "yy"), (9, "nito", "xx")]
    asked = [(20, "nita", None), (21, "nito", None)]
    frame = spark.createDataFrame(made + asked, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.predict(frame, F.col("doc_id") < 10).collect()}
    assert (got[20], got[21]) == ("yy", "xx")


def test_trees_learn_and_respect_directions():
    rng = np.random.default_rng(3)
    x = rng.uniform(size=(3000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) > 0.5).astype(float)
    model = boosted_trees.fit(x[:2000], y[:2000], np.array([1, 0]))
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], 1)
    assert (np.diff(model.log_odds(line)) >= -1e-12).all()


def test_quality_of_odd_texts_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r.doc_id: r.quality for r in quality.judge(docs, labels).collect()}
    assert (rows[12].n_dup_lines, rows[12].n_repeat_words, rows[12].kept) == (29, 120, False)
    assert rows[11].kept and not rows[0].kept


def test_repeated_strings_match_brute_force(docs, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[k : k + 400] for _, b in data for k in range(len(b) - 399))
    expected = []
    for i, b in data:
        gone = {q for k in range(len(b) - 399) if seen[b[k : k + 400]] > 1 for q in range(k, k + 400)}
        expected.append((i, len(b), len(gone), bytes(x for q, x in enumerate(b) if q not in gone)))
    got = substrings.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "kept").collect()
    assert Counter((r[0], r[1], r[2], bytes(r[3])) for r in got) == Counter(expected)


def test_packing_plan_uses_every_piece_once():
    histogram = np.random.default_rng(2).integers(0, 9, 257)
    histogram[0] = 0
    plan, used = packing.pack_lengths(histogram), Counter()
    for pattern, n in plan:
        assert n > 0 and sum(pattern) <= 256
        used.update({m: n * pattern.count(m) for m in set(pattern)})
    assert [used[m] for m in range(257)] == histogram.tolist()
    assert sum(n for _, n in plan) <= 1.04 * (histogram * np.arange(257)).sum() / 256


def test_lines_go_if_an_earlier_one_is_near(spark):
    line = "one two three four five six seven eight nine ten eleven"
    made = [(1, line + "\n\nshort"), (2, line.replace("six", "6") + "\nshort\nnew"), (3, line.replace(" six", "")), (4, line.replace("six", "6 7")), (5, None)]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    same(
        line_dedup.drop_repeated_lines(frame).select("doc_id", "text"),
        [(1, line + "\n\nshort"), (2, "new"), (3, ""), (4, ""), (5, None)],
    )


def test_near_passages_name_the_texts_that_share_one(docs, spark):
    found = passages.near_passages(docs.where("doc_id > 3")).collect()
    assert {6, 8, 9, 10} <= {i for r in found for i in (r.doc_id, r.other_id)} | {6, 7}
    assert not {11, 13, 14} & {i for r in found for i in (r.doc_id, r.other_id)}


def found_passages(spark, made):
    frame = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)
    return [r.asDict() for r in passages.near_passages(frame).collect()]


def test_every_text_with_a_very_common_passage_is_found(spark):
    made = [f"{words(30, 1000 + i)} {words(60, 31)} {words(30, 5000 + i)}" for i in range(300)]
    found = found_passages(spark, made)
    assert {i for r in found for i in (r["doc_id"], r["other_id"])} == set(range(300))
    assert all(60 <= r["n_words"] <= 75 and 15 <= r["first_word"] <= 30 for r in found)


def test_separate_passages_of_two_texts_are_all_found(spark):
    a, b, phrase = words(60, 41), words(70, 42), words(16, 43)
    made = [f"{a} {words(300, 44)} {phrase} {words(200, 45)} {b}", f"{words(90, 46)} {b} {words(200, 47)} {phrase} {words(250, 48)} {a}"]
    found = found_passages(spark, made)
    assert len(found) == 2 and all(r["n_words"] < 90 for r in found)


def test_passages_have_no_greatest_length(spark):
    whole = words(9000, 51).split()
    copy = [w if k % 90 else "other" for k, w in enumerate(whole)]
    (row,) = found_passages(spark, [" ".join(whole), " ".join(copy)])
    assert row["n_words"] >= 8990 and row["other_n_words"] >= 8990


def test_every_passage_at_the_least_similarity_is_found(spark):
    made = []
    for i in range(150):  # one word of 50 differs: 41 of 51 shingles are common
        shared = words(50, 7000 + i).split()
        changed = shared[: 5 + i % 40] + ["other"] + shared[6 + i % 40 :]
        made += [f"{words(40, 8000 + i)} {' '.join(shared)} {words(40, 9000 + i)}", f"{words(50, 10000 + i)} {' '.join(changed)} {words(20, 11000 + i)}"]
    found = found_passages(spark, made)
    assert {frozenset((r["doc_id"], r["other_id"])) for r in found} == {frozenset((2 * i, 2 * i + 1)) for i in range(150)}


def test_passages_are_found_beside_a_third_text_with_their_parts(spark):
    made = []
    for i in range(40):  # the third text has both halves, but not together
        left, right = words(30, 20000 + i), words(29, 21000 + i)
        made += [f"{words(40, 22000 + i)} {left} {middle} {right} {words(40, 23000 + i + k)}" for k, middle in enumerate(["one", "other"])]
        made.append(f"{left} {words(200, 24000 + i)} {right}")
    found = found_passages(spark, made)
    assert {frozenset((r["doc_id"], r["other_id"])) for r in found} == {frozenset((3 * i, 3 * i + 1)) for i in range(40)}


def test_passages_are_found_if_most_of_them_is_a_very_common_phrase(spark):
    phrase, made = words(35, 61), []
    for i in range(80):
        own = words(16, 30000 + i)
        made += [f"{words(60, 31000 + 2 * i + k)} {phrase} {middle} {own} {words(60, 32000 + 2 * i + k)}" for k, middle in enumerate(["one", "other"])]
    found = found_passages(spark, made)
    assert {frozenset((r["doc_id"], r["other_id"])) for r in found} == {frozenset((2 * i, 2 * i + 1)) for i in range(80)}


def test_benchmark_passages_match_brute_force(docs, spark, texts):
    items = [(1, words(90, 1)), (2, "ßé"), (3, None), (4, ""), (2, "ßé"), (5, "apache license")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    patterns = {(i, tuple(w[k : k + 10])) for i, t in items for w in [split(t)] if w for k in range(max(1, len(w) - 9))}
    expected = []
    for i, t in texts:
        w, hit, ids = split(t), set(), set()
        for item, p in patterns:
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k : k + len(p)]) == p:
                    hit |= set(range(k, k + len(p)))
                    ids.add(str(item))
        expected.append((i, len(w), len(hit), ",".join(sorted(ids))))
    for block_chars in (1 << 20, 300):  # one block of patterns, then several
        found = decontamination.find_benchmarks(docs, benchmark, block_chars=block_chars)
        marked = F.greatest(F.size("marked"), F.lit(0))
        same(found.select("doc_id", "n_words", marked, F.array_join(F.array_sort("items"), ",")), expected)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert lm_scoring.score_texts(none, F.lit(True)).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert passages.near_passages(none).count() == 0
    assert licenses.scan(none).count() == 0
    assert language.predict(none, F.lit(True)).count() == 0


def test_blocks_of_text_need_little_memory():
    text = pa.record_batch({"text": [words(200_000, 61)] + [words(300, i) for i in range(8000)]})
    steps = (quality.statistics, quality.BLOCK_BYTES), (lambda block: substrings._anchors(block, 400), substrings.BLOCK_BYTES)
    for step, size in steps:
        tracemalloc.start()
        for block in blocks.text_blocks([text], size=size):
            step(block)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 160 << 20


def test_fingerprints_of_a_block_need_little_memory():
    text = pa.record_batch({"text": [words(300, i) for i in range(8000)]})
    tracemalloc.start()
    for block in blocks.text_blocks([text], size=simhash.BLOCK_BYTES):
        simhash._majority(*simhash._shingle_hashes(blocks.split_words(block), 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 160 << 20


def test_anchors_of_a_block_need_less_memory_than_a_few_megabytes_of_text():
    text = pa.record_batch({"text": [words(300, i) for i in range(4000)]})
    tracemalloc.start()
    for block in blocks.text_blocks([text], size=substrings.BLOCK_BYTES):
        substrings._anchors(block, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 << 20


def test_ngrams_need_little_memory():
    """Executors run several Python workers beside their own heap."""
    texts = pa.record_batch({"text": [words(300, i) for i in range(5000)], "is_training": [True] * 5000})
    vocabulary = lm_scoring.Vocabulary(np.arange(5), np.ones(5, np.int64), 1, 5)
    (block, *_) = blocks.text_blocks([texts], size=lm_scoring.BLOCK_BYTES)
    steps = (lambda: lm_scoring.Ngrams(block, vocabulary), 90), (lambda: ngram_trie.elias_fano(np.arange(0, 1 << 39, 1 << 20), 1 << 39), 60)
    for step, most in steps:
        tracemalloc.start()
        step()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < most << 20


def test_remembered_words_keep_their_tokens(monkeypatch):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    made = [f"{words(80, i)} It's 3.14, É e\u0301 \U0001f600! {words(5, 1)}" for i in range(40)]
    monkeypatch.setattr(packing, "KNOWN_WORDS", 150)
    encoder, asked = packing._Encoder(path), []
    new = encoder._new
    monkeypatch.setattr(encoder, "_new", lambda some: asked.append(len(some)) or new(some))
    for text in made:
        codes, distinct = blocks.split_words(blocks.Block(pa.record_batch({"text": [text]}), "text"), lower=False).encode()
        ids, first, sizes = encoder.encode(distinct)
        got = [ids[first[c] : first[c] + sizes[c]].tolist() for c in [*codes, len(distinct)]]
        assert sum(got, []) == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert sum(asked) < 0.9 * sum(len(set(t.split())) for t in made)
