"""Column expressions that read the free-text fields of the delivery tables.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path, and none of them raises on
malformed text: a value that cannot be read becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number with an optional sign, and a plain decimal number.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
UNSIGNED_WHOLE = r"^[0-9]+$"


def no_change_to_null(c: Column) -> Column:
    """Null for the three spellings of 'nothing': null, '' and 'null'."""
    return F.when(c.isin("", "null"), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column) -> Column:
    """Remove white space around a text."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def id_texts(c: Column) -> Column:
    """Pieces of a comma separated list, trimmed, empty pieces dropped.

    ``'2, 6'`` gives ``['2', '6']``, ``' '`` gives ``[]`` and null stays null.
    """
    pieces = F.transform(F.split(c, ","), strip_space)
    return F.filter(pieces, lambda p: p != "")


def id_list(c: Column) -> Column:
    """Ids of a comma separated list as ``array<bigint>``, in text order.

    Pieces that are not whole numbers are dropped; repeats are kept.
    """
    numeric = F.filter(id_texts(c), lambda p: p.rlike(UNSIGNED_WHOLE))
    ids = F.transform(numeric, lambda p: p.try_cast("bigint"))
    return F.filter(ids, lambda i: i.isNotNull())


def distance_km(c: Column) -> Column:
    """Kilometres from texts such as '12.3km', '12.3 km' or '12'."""
    rest = F.trim(F.replace(c, F.lit("km"), F.lit("")))
    readable = (rest != "null") & rest.rlike(DECIMAL_NUMBER)
    return F.when(readable, rest.try_cast("decimal(12,3)"))


def duration_two_chars(c: Column) -> Column:
    """Minutes read from the first two characters only: '120' gives 12.

    This is how the original reports read durations; see
    :func:`duration_minutes` for the whole leading number.
    """
    head = F.trim(F.left(c, F.lit(2)))
    return F.when(head.rlike(WHOLE_NUMBER), head.try_cast("int"))


def duration_minutes(c: Column) -> Column:
    """Minutes as the whole leading number: '120' is 120, '7min' is 7."""
    digits = F.regexp_extract(c, r"^\s*([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def named_cancellation(c: Column) -> Column:
    """The cancellation text if it names one, else null (delivered)."""
    return F.when(c.endswith(F.lit("Cancellation")), c)
