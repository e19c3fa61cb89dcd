"""Ingredient analytics: recipes, extras, exclusions and order-line labels.

Topping ids are parsed from text with :func:`platewise.functions.text.id_list`
(split at commas, trimmed, non-numeric pieces dropped).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import text
from platewise.operators.orders import delivered_lines
from platewise.operators.skew import join_kinds, number_units


def _names_in_id_order(pairs: Column) -> Column:
    """``array<struct<topping_id, topping_name>>`` to names by ascending id."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda p: p["topping_name"]), ", ")


def standard_ingredients(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each pizza type's standard toppings as one ', ' separated list of names.

    Names are in ascending topping id; unknown ids drop out; an id listed
    twice appears twice.
    """
    ids = (
        recipes.join(names, "pizza_id")
        .select("pizza_name", F.explode(text.id_list(F.col("toppings"))).alias("topping_id"))
    )
    named = ids.join(toppings, "topping_id")
    return named.groupBy("pizza_name").agg(
        _names_in_id_order(F.collect_list(F.struct("topping_id", "topping_name"))).alias(
            "ingredients"
        )
    )


def top_toppings(lines: DataFrame, toppings: DataFrame, column: str, k: int = 1) -> DataFrame:
    """The ``k`` toppings most often listed in ``column`` ('extras' or 'exclusions').

    All lines count, cancelled or not.  Ties go to the smaller name.
    """
    ids = lines.select(F.explode(text.id_list(F.col(column))).alias("topping_id"))
    per_id = ids.groupBy("topping_id").agg(F.count("*").alias("n"))
    counts = (
        per_id.join(toppings, "topping_id")
        .groupBy("topping_name")
        .agg(F.sum("n").cast("bigint").alias("count"))
    )
    return counts.orderBy(F.desc("count"), F.asc("topping_name")).limit(k)


def top_extras(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The topping most often added as an extra."""
    return top_toppings(lines, toppings, "extras", k)


def top_exclusions(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The topping most often removed."""
    return top_toppings(lines, toppings, "exclusions", k)


def _counted_kinds(lines: DataFrame) -> DataFrame:
    """Identical lines collapsed to one row per kind of pizza in an order."""
    return lines.groupBy("order_id", "pizza_id", "exclusions", "extras").agg(
        F.count("*").alias("n")
    )


def _numbered_lines(
    kinds: DataFrame, per_kind: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """One row per line of the counted kinds, numbered 1..n within its order.

    Pizzas are numbered by pizza id, then exclusions text, then extras text
    (code-point order, nulls last); identical lines get consecutive numbers.
    The window sees one row per kind, and a huge count is expanded across
    tasks by :func:`platewise.operators.skew.number_units`.  ``per_kind``
    adds columns after the window and before the expansion, so they are
    computed once per kind of pizza.
    """
    order = Window.partitionBy("order_id").orderBy(
        F.asc_nulls_last("pizza_id"),
        F.asc_nulls_last("exclusions"),
        F.asc_nulls_last("extras"),
    )
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    kinds = kinds.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    if per_kind is not None:
        kinds = per_kind(kinds)
    numbered = number_units(kinds, "n", "start", "pizza_number_in_order")
    return numbered.withColumn(
        "pizza_number_in_order", F.col("pizza_number_in_order").cast("bigint")
    )


def order_line_arrays(lines: DataFrame) -> DataFrame:
    """Number the pizzas of each order and split their change lists.

    See :func:`_numbered_lines` for the numbering; the lists become arrays of
    the trimmed id texts, null staying null, split once per kind of pizza.
    """
    def split_lists(kinds: DataFrame) -> DataFrame:
        return kinds.select(
            "order_id", "n", "start",
            text.id_texts(F.col("exclusions")).alias("exclusions"),
            text.id_texts(F.col("extras")).alias("extras"),
        )

    return _numbered_lines(_counted_kinds(lines), split_lists).select(
        "order_id", "pizza_number_in_order", "exclusions", "extras"
    )


def order_line_labels(lines: DataFrame, names: DataFrame) -> DataFrame:
    """The draft label: pizza name plus bare ' - Exclude ' / ' - Extra ' markers."""
    labelled = lines.join(names, "pizza_id")
    return labelled.select(
        "order_id",
        F.concat_ws(
            "",
            F.col("pizza_name"),
            F.when(F.col("exclusions").isNotNull(), F.lit(" - Exclude ")),
            F.when(F.col("extras").isNotNull(), F.lit(" - Extra ")),
        ).alias("order_item"),
    )


def _label(name: Column, exclude: Column, extra: Column,
           exclusions: Column, extras: Column) -> Column:
    return F.concat_ws(
        "",
        name,
        F.when(exclusions.isNotNull(), F.concat(F.lit(" - Exclude "), exclude)),
        F.when(extras.isNotNull(), F.concat(F.lit(" - Extra "), extra)),
    )


def _kind_labels(kinds: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """``order_item``, the label, for every distinct pizza and change lists of a known type."""
    keys = ["pizza_id", "exclusions", "extras"]

    def listed(column: str) -> Column:
        return F.transform(_ids(F.col(column)), lambda i: F.struct(F.lit(column).alias("list"), i.alias("topping_id")))

    def names_in(column: str) -> Column:
        known = (F.col("list") == column) & F.col("topping_name").isNotNull()
        return _names_in_id_order(F.collect_list(F.when(known, F.struct("topping_id", "topping_name"))))

    ids = kinds.select(*keys, F.explode_outer(F.concat(listed("exclusions"), listed("extras"))).alias("id"))
    named = ids.select(*keys, "id.*").join(toppings.select("topping_id", "topping_name"), "topping_id", "left")
    texts = named.groupBy(*keys).agg(names_in("exclusions").alias("exc"), names_in("extras").alias("ext"))
    item = _label(F.col("pizza_name"), F.col("exc"), F.col("ext"), F.col("exclusions"), F.col("extras"))
    return texts.join(names, "pizza_id").select(*keys, item.alias("order_item"))


def order_line_labels_corrected(
    lines: DataFrame, names: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Label per pizza: type, then ' - Exclude ' and ' - Extra ' with topping names.

    For example 'Meatlovers - Exclude Cheese - Extra Bacon, Olives'.  Names
    are in ascending id, repeats kept, unknown ids left out.  Each distinct
    pizza with its change lists is labelled once and joined back to the lines.
    """
    keys = ["pizza_id", "exclusions", "extras"]
    kinds = lines.groupBy(*keys).agg(F.count("*").alias("n"))
    labels = _kind_labels(kinds, names, toppings)
    return join_kinds(lines.select("order_id", *keys), kinds, labels, keys).select("order_id", "order_item")


def topping_uses(delivered: DataFrame, recipes: DataFrame, *keys: str) -> DataFrame:
    """How often each topping id went into ``delivered`` pizzas of known recipes, per ``keys``.

    Per pizza, every recipe entry counts unless its topping is excluded, and
    every extra counts.  Identical pizzas are counted once and weighted, so the
    explode runs over distinct kinds of pizza only.
    """
    kinds = delivered.groupBy(*keys, "pizza_id", "exclusions", "extras").agg(F.count("*").alias("n"))
    excluded = _ids(F.col("exclusions"))
    parsed = kinds.join(recipes, "pizza_id").select(
        *keys,
        "n",
        _ids(F.col("toppings")).alias("recipe"),
        excluded.alias("excluded"),
        _ids(F.col("extras")).alias("extra"),
    )
    kept = F.filter("recipe", lambda i: ~F.array_contains("excluded", i))
    used = parsed.select(*keys, "n", F.explode(F.concat(kept, F.col("extra"))).alias("topping_id"))
    return used.groupBy(*keys, "topping_id").agg(F.sum("n").cast("bigint").alias("times_used"))


def topping_usage_delivered(
    lines: DataFrame, records: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """How often each topping went into delivered pizzas; see :func:`topping_uses`."""
    totals = topping_uses(delivered_lines(lines, records), recipes)
    return totals.join(toppings, "topping_id").select("topping_id", "topping_name", "times_used")


def topping_usage_ranked(
    lines: DataFrame, records: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """All toppings by use in delivered pizzas, most used first; equal use shares a rank."""
    used = topping_usage_delivered(lines, records, recipes, toppings).select("topping_id", "times_used")
    times = F.coalesce("times_used", F.lit(0)).cast("bigint")
    every = toppings.join(used.distinct(), "topping_id", "left").withColumn("times_used", times)
    counts = every.select(F.sort_array(F.collect_set("times_used"), asc=False)).scalar()
    return (
        every.select("topping_id", "topping_name", "times_used", counts.alias("counts"))
        .select(
            F.array_position("counts", F.col("times_used")).cast("bigint").alias("rank"),
            "topping_id",
            "topping_name",
            "times_used",
        )
        .orderBy("rank", "topping_name", "topping_id")
    )


def _ids(c: Column) -> Column:
    """The ids of an id-list text, or an empty array for null."""
    return F.coalesce(text.id_list(c), F.array().cast("array<bigint>"))


def _topping_counts(kinds: DataFrame, keys: list[str]) -> DataFrame:
    """Per kind of pizza and topping id, how often the topping goes in.

    ``kinds`` carries the recipe text as ``toppings``.  A topping goes in as
    often as the recipe lists it minus the times it is excluded (never below
    zero), plus the times it is added as an extra.
    """

    def tagged(c: Column, source: str) -> Column:
        return F.transform(_ids(c), lambda i: F.struct(i.alias("topping_id"),
                                                       F.lit(source).alias("src")))

    uses = F.concat(
        tagged(F.col("toppings"), "recipe"),
        tagged(F.col("exclusions"), "exclude"),
        tagged(F.col("extras"), "extra"),
    )
    exploded = kinds.select(*keys, F.explode(uses).alias("use")).select(
        *keys, "use.topping_id", "use.src"
    )
    counts = exploded.groupBy(*keys, "topping_id").agg(
        F.count(F.when(F.col("src") == "recipe", 1)).alias("r"),
        F.count(F.when(F.col("src") == "exclude", 1)).alias("x"),
        F.count(F.when(F.col("src") == "extra", 1)).alias("e"),
    )
    return counts.select(
        *keys, "topping_id",
        (F.greatest(F.col("r") - F.col("x"), F.lit(0)) + F.col("e")).alias("uses"),
    )


def _ingredient_item(name: Column, uses: Column) -> Column:
    """'Bacon' for one use, '2xBacon' for two."""
    return F.when(uses > 1, F.concat(uses.cast("string"), F.lit("x"), name)).otherwise(name)


def _in_name_order(pairs: Column) -> Column:
    """``array<struct<name, item>>`` to the items joined by ', ' in name order."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda p: p["item"]), ", ")


def _ingredient_dictionary(kinds: DataFrame, recipes: DataFrame,
                           toppings: DataFrame) -> DataFrame:
    """Ingredient text per distinct (pizza_id, exclusions, extras)."""
    keys = ["pizza_id", "exclusions", "extras"]
    # Keeping the count lets Spark reuse the shuffle that counted the kinds.
    distinct = kinds.groupBy(*keys).agg(F.max("n").alias("n")).where("n > 0")
    combos = distinct.join(recipes, "pizza_id", "left")
    counts = _topping_counts(combos, keys).where(F.col("uses") > 0)
    named = counts.join(toppings.select("topping_id", "topping_name"), "topping_id")
    item = _ingredient_item(F.col("topping_name"), F.col("uses"))
    return named.groupBy(*keys).agg(
        _in_name_order(
            F.collect_list(F.struct(F.col("topping_name").alias("name"), item.alias("item")))
        ).alias("ingredients")
    )


def order_line_ingredients(
    lines: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Each ordered pizza's ingredients, alphabetically, with '2x' for doubles.

    A topping counts as often as the recipe lists it minus its exclusions
    (never below zero) plus its extras.  Toppings used twice or more are
    written '2xBacon'; unused and unknown ones are left out.  Names sort in
    code-point order.  Lines are numbered as in :func:`order_line_arrays`, so
    the two reports line up; every line is listed, repeats included.

    The text is built once per distinct pizza and change lists, and joined
    back to the counted kinds null-safely.
    """
    kinds = _counted_kinds(lines)
    dictionary = _ingredient_dictionary(kinds, recipes, toppings).select(
        F.col("pizza_id").alias("_p"), F.col("exclusions").alias("_x"),
        F.col("extras").alias("_e"), "ingredients",
    )
    same = (
        kinds.pizza_id.eqNullSafe(dictionary._p)
        & kinds.exclusions.eqNullSafe(dictionary._x)
        & kinds.extras.eqNullSafe(dictionary._e)
    )
    texts = kinds.join(dictionary, same, "left").select(
        *kinds.columns, F.coalesce("ingredients", F.lit("")).alias("ingredients")
    )
    numbered = _numbered_lines(texts).join(names, "pizza_id", "left")
    return numbered.select("order_id", "pizza_number_in_order", "pizza_name", "ingredients")


def popular_custom_pizzas(lines: DataFrame, per_mille: int = 1) -> DataFrame:
    """Changed pizzas that make up at least ``per_mille`` thousandths of all changed lines.

    A custom pizza is a type with its removed and added toppings in any order; a topping
    listed twice differs from one listed once.  Equal texts are counted first, so ids are
    parsed once per spelling of a change and not once per line.  The counts are exact.
    """
    spelled = lines.groupBy("pizza_id", "exclusions", "extras").agg(F.count("*").alias("n"))

    def ids(column: str) -> Column:
        listed = F.array_join(F.array_sort(text.id_list(F.col(column))).cast("array<string>"), ", ")
        return F.coalesce(listed, F.lit("")).alias(column)

    changed = spelled.select("pizza_id", ids("exclusions"), ids("extras"), "n").where("exclusions <> '' OR extras <> ''")
    counts = changed.groupBy("pizza_id", "exclusions", "extras").agg(F.sum("n").alias("lines_estimate"))
    all_changed = counts.select(F.sum("lines_estimate")).scalar()
    return counts.where(F.col("lines_estimate") * 1000 >= all_changed * per_mille)
