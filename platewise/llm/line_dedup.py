"""Drop lines that repeat an earlier line, exactly or but for one word.

Two lines are near if one word inserted, deleted or replaced makes them equal.
Every line is then found under the texts it leaves when any one word is deleted:
near lines share such a variant, so an equality join on hashed variants finds
them, and the words are compared to verify it.  Variants are made only for lines
that share one half with another line, which all near lines do.

The earliest line, by ``doc_id`` and line number, stays; a line goes if any
earlier line in the corpus equals it or is near it.  Each line is compared with
the earliest one of its variant only, so a template with very many fillings
makes no pairs among them.

Only built-in functions run.  Defined results: a null text stays null; blank lines
always stay; lines of fewer than ``min_words`` words only go for exact repeats;
rows that agree in ``doc_id`` and ``text`` are treated as one document; a column
named ``n_lines`` or ``n_removed`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.sources.store import new_location, remove_own_folders, store_and_read

_ID = ["line_a", "line_b"]


def _row() -> Column:
    return F.xxhash64("doc_id", "text").alias("row")


def _line() -> list[Column]:
    """Two hashes that together name a line."""
    return [F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit(1), "line").alias("line_b")]


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that is not blank, with its place."""
    named = documents.select("doc_id", "text", _row())  # once for each text, not for each line
    split = named.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return split.where(F.trim("line") != "")


def _halves(words: Column, min_words: int) -> Column:
    """Hashes of the first and second half of a line, for partners as long and one word longer."""
    n, keys = F.size(words), []
    for length in (n, n - 1):
        half = F.floor(length / 2).cast("int")
        rest = length - half
        keys.append(F.xxhash64(length, F.lit(0), F.slice(words, F.lit(1), half)))
        keys.append(F.xxhash64(length, F.lit(1), F.slice(words, n - rest + 1, rest)))
    return F.when(n >= min_words, F.array(*keys))


def _without(words: Column, at: Column) -> Column:
    return F.concat(F.slice(words, F.lit(1), at), F.slice(words, at + 2, F.size(words)))


def _is_near(a: Column, b: Column) -> Column:
    """Whether one edit of a word turns ``a`` into ``b``: what follows the common start must fit."""
    differ = F.filter(F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p, i: F.when(p["a"].eqNullSafe(p["b"]), None).otherwise(i)), lambda i: i.isNotNull())
    first = F.coalesce(F.get(differ, F.lit(0)), F.lit(0))
    cut_a = F.when(F.size(a) >= F.size(b), _without(a, first)).otherwise(a)
    cut_b = F.when(F.size(b) >= F.size(a), _without(b, first)).otherwise(b)
    return cut_a == cut_b


def _near_lines(documents: DataFrame, distinct: DataFrame, folder: str) -> DataFrame:
    """The distinct lines that are near an earlier one; ``folder`` takes the tables on the way."""
    halves = distinct.where("halves IS NOT NULL").select(*_ID, F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    some = distinct.select(*_ID, "first", "first.row", "first.number").join(
        halves.join(shared, "half").select(*_ID).distinct(), _ID
    )
    some = store_and_read(some, f"{folder}/places")  # stored, its size is known, and Spark picks the join by it
    found = _lines(documents).select("row", "number", "line").join(some, ["row", "number"])
    found = found.select(*_ID, "first", "line").dropDuplicates(_ID)
    candidates = store_and_read(found.withColumn("words", F.split("line", " ")).drop("line"), f"{folder}/candidates")

    variants = candidates.select(*_ID, "first", "words", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("deleted"))
    left = F.when(F.col("deleted") < 0, F.col("words")).otherwise(_without(F.col("words"), F.col("deleted")))
    variants = store_and_read(variants.select(*_ID, "first", "deleted", F.xxhash64(left).alias("variant")), f"{folder}/variants")
    earliest = variants.groupBy("variant", "deleted").agg(F.min("first").alias("near"), F.count("*").alias("n"))
    earliest = store_and_read(earliest, f"{folder}/earliest")
    variants = variants.drop("first")  # the joins carry only hashes; places come back for what they find
    replaced = variants.join(earliest.where("n > 1 AND deleted >= 0"), ["variant", "deleted"])
    whole = earliest.where("deleted < 0").select("variant", "near")
    shorter = variants.where("deleted >= 0").join(whole, "variant")
    longer = earliest.where("deleted >= 0").groupBy("variant").agg(F.min("near").alias("near"))
    longer = variants.where("deleted < 0").join(longer, "variant")
    found = replaced.select(*_ID, "near").union(shorter.select(*_ID, "near")).union(longer.select(*_ID, "near"))
    found = found.groupBy(*_ID).agg(F.min("near").alias("near"))

    other = candidates.select(F.col("first").alias("near"), F.col("words").alias("near_words"))
    pairs = found.join(candidates, _ID).where("near < first").join(other, "near")
    return pairs.where(_is_near(F.col("words"), F.col("near_words"))).select(*_ID, F.lit(True).alias("is_near"))


def drop_repeated_lines(documents: DataFrame, min_words: int = 10) -> DataFrame:
    """All rows with their remaining lines as ``text``, and ``n_lines`` and ``n_removed``."""
    lines = _lines(documents).select(
        F.struct("doc_id", "row", "number").alias("place"), *_line(), F.split("line", " ").alias("words")
    )
    lines = lines.select("place", *_ID, _halves(F.col("words"), min_words).alias("halves"))
    folder = new_location(documents.sparkSession, "lines")
    lines = store_and_read(lines, f"{folder}/all")
    distinct = lines.groupBy(*_ID).agg(F.min("place").alias("first"), F.first("halves").alias("halves"))
    distinct = store_and_read(distinct, f"{folder}/distinct")
    fate = distinct.select(*_ID, "first").join(_near_lines(documents, distinct, folder), _ID, "left")
    removed = (
        lines.select("place", *_ID)
        .join(fate, _ID)
        .where("is_near OR place > first")
        .groupBy("place.row")
        .agg(F.sort_array(F.collect_set("place.number")).alias("removed"))
    )
    removed = store_and_read(removed, name="removed-lines")
    remove_own_folders(documents.sparkSession, [folder])  # room for the shuffle of the texts
    before = lambda i: F.when(i > 0, F.get("removed", i - 1)).otherwise(-1)
    flags = F.flatten(F.transform("removed", lambda n, i: F.concat(F.array_repeat(F.lit(False), n - before(i) - 1), F.array(F.lit(True)))))
    document = F.struct(*documents.columns).alias("document")  # keeps its columns apart from those added here
    marked = documents.select(document, _row()).join(removed, "row", "left").withColumn("flags", flags)
    text, split = F.col("document.text"), F.split("document.text", "\n")
    kept = F.filter(split, lambda line, i: ~F.coalesce(F.get("flags", i), F.lit(False)))
    text = F.when(F.col("removed").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text")
    columns = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    return marked.select(
        *(text if c == "text" else F.col("document")[c].alias(c) for c in columns),
        F.coalesce(F.array_size(split), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).alias("n_removed"),
    )
