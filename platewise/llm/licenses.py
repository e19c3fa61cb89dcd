"""Find license notices in texts by an exact set-similarity join.

A stretch of consecutive words matches a notice template if it holds at least
``threshold`` of the template's distinct words and is not much longer than the template:
at most ``1 / threshold`` times as many words, and two more.  Line ends do not matter,
as notices are wrapped.  Texts are cut into overlapping blocks, so that every such
stretch lies whole in one.  Template words are ordered by how many documents hold
them, rarest first.  A matching block must then hold one of the first few words of
the template (prefix filter), enough template words in all (length filter) and
enough of them from the first shared word on (positional filter).  Only in pairs that
pass are the stretches compared word by word.

Fixed phrases are found besides, word by word, whatever the templates say.
Only built-in functions run.  Defined results: a null text has no words; rows
that share a ``doc_id`` count separately; texts are lower-cased from A to Z only.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.sources.store import store_and_read

#: Phrases that name a license wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices in common use, with the license each one stands for.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "Released under the MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(_WORD), 0), F.array().cast("array<string>"))


def _array(items: list[str]) -> Column:
    return F.array(*map(F.lit, items))


def _places_of(phrase: str, label: str) -> Column:
    parts = phrase.split()
    firsts = F.transform("words", lambda word, i: F.when(word == parts[0], i))
    starts = F.filter(firsts, lambda i: i.isNotNull() & (F.slice("words", i + 1, len(parts)) == _array(parts)))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))


def _places(phrases: dict[str, str]) -> Column:
    """Start and label of every place in the column ``words`` where a phrase stands."""
    return F.concat(*(_places_of(phrase, label) for phrase, label in phrases.items()))


def _blocks(words: Column, step: int) -> Column:
    """Blocks of twice ``step`` words, one from every ``step`` words on.

    Any ``step + 1`` consecutive words lie in one of them.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - step, F.lit(1)), F.lit(step))
    return F.transform(starts, lambda i: F.slice(words, i, 2 * step))


def _most_shared(template: Column, block: Column, length: Column) -> Column:
    """The most distinct template words in any ``length`` consecutive words of ``block``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(block) - length + 1, F.lit(1)))
    return F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(template, F.slice(block, i, length)))))


def _longest(template: list[str], threshold: float) -> int:
    """The most words that a stretch matching ``template`` may have."""
    return int(len(template) / threshold) + 2


def _index(present: DataFrame, templates: list[tuple[str, list[str]]], threshold: float) -> tuple[DataFrame, list[str]]:
    """Each template under its prefix words, and all template words, rarest first."""
    counts = dict(present.select(F.explode("present").alias("word")).groupBy("word").count().collect())
    order = sorted({w for _, t in templates for w in t}, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for label, template in templates:
        ranked = sorted(set(template), key=order.index)
        needed = math.ceil(threshold * len(ranked))
        longest = _longest(template, threshold)
        rows += [(w, k, label, ranked, needed, longest) for k, w in enumerate(ranked[: len(ranked) - needed + 1])]
    schema = "word string, place int, template_label string, template array<string>, needed int, longest int"
    return present.sparkSession.createDataFrame(rows, schema), order


def scan(
    documents: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """License phrases and notices in every row of ``documents``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word``
    and ``last_word`` (the smallest and largest word number at which one starts),
    ``base_labels``, ``labels`` (those of matching stretches too) and ``score``: 1 with a
    phrase, else the best share of a template in one stretch, 0 if none matches.
    """
    notices = [(label, re.findall("[a-z0-9]+", text.lower())) for label, text in templates]
    vocabulary = sorted({w for _, t in notices for w in t} | {w for p in phrases for w in p.split()})
    enough = [(set(t), math.ceil(threshold * len(set(t)))) for _, t in notices] + [(set(p.split()), len(set(p.split()))) for p in phrases]
    promising = F.lit(False)
    for template, needed in enough:
        promising |= F.size(F.array_intersect(_array(sorted(template)), "present")) >= needed
    counted = documents.select("doc_id", "text", words(F.col("text")).alias("words")).select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"), F.array_intersect(_array(vocabulary), "words").alias("present")
    )
    counted = counted.withColumn("text", F.when(promising, F.col("text")))
    stored = store_and_read(counted.withColumn("row", F.monotonically_increasing_id()), name="license-words")

    index, order = _index(stored, notices, threshold)
    some = stored.where("text IS NOT NULL")
    step = max((_longest(t, threshold) for _, t in notices), default=2) - 1
    blocks = some.select("row", words(F.col("text")).alias("words")).select(
        "row", F.explode(_blocks(F.col("words"), step)).alias("block")
    )
    held = blocks.select("row", "block", F.array_intersect(_array(order), "block").alias("held"))
    entries = held.select("row", "block", "held", F.posexplode("held").alias("at", "word"))
    matches = (
        entries.join(F.broadcast(index), "word")
        .where((F.size("held") >= F.col("needed")) & (F.size("held") - F.col("at") + F.col("place") >= F.col("needed")))
        .where(F.size(F.array_intersect("template", "held")) >= F.col("needed"))
        .withColumn("shared", _most_shared(F.col("template"), F.col("block"), F.col("longest")))
        .where("shared >= needed")
        .groupBy("row")
        .agg(F.collect_set("template_label").alias("found"), F.max(F.col("shared") / F.size("template")).alias("best"))
    )
    placed = some.select("row", words(F.col("text")).alias("words")).select("row", _places(phrases).alias("places"))
    none = F.array().cast("array<string>")
    result = stored.drop("text", "present").join(placed, "row", "left").join(matches, "row", "left")
    base = F.coalesce(F.array_distinct("places.label"), none)
    join = lambda labels: F.array_join(F.array_sort(labels), ",")
    n_base = F.coalesce(F.array_size("places"), F.lit(0)).cast("long")
    return result.select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        join(base).alias("base_labels"),
        join(F.array_union(base, F.coalesce("found", none))).alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
