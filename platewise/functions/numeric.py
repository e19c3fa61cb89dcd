"""Exact rounding and price rules.

Means are rounded from their exact value: the numerator and denominator are
kept as integers (sums of scaled decimals and row counts) and only the final
quotient is rounded, half away from zero.  Rounding a floating-point mean, or
rounding a mean that Spark already rounded to a fixed scale, can move a value
that sits on a .005 boundary.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int(c: Column | int) -> Column:
    c = c if isinstance(c, Column) else F.lit(c)
    return c.cast("decimal(38,0)")


def exact_quotient(num: Column, den: Column | int) -> Column:
    """``num`` divided by ``den``, truncated toward zero, computed exactly.

    Both sides are integers; the result is ``decimal(38,0)``, so it never
    overflows a ``long`` for large scaled sums.
    """
    n, d = _int(num), _int(den)
    return ((n - n % d) / d).cast("decimal(38,0)")


def round_half_away(num: Column, den: Column | int) -> Column:
    """``num / den`` rounded half away from zero to an integer, exactly.

    ``num`` and ``den`` are integer-valued columns; null if ``den`` is 0.
    """
    n, d = _int(num), _int(den)
    sign = F.signum(n) * F.signum(d)
    a, b = F.abs(n), F.abs(d)
    q = exact_quotient(a * 2 + b, b * 2)
    return F.when(d != 0, (q * sign).cast("decimal(38,0)"))


def scaled_units(value: Column, scale: int) -> Column:
    """A decimal with at most ``scale`` places as an integer count of units."""
    return (value * (10**scale)).cast("decimal(38,0)")


def from_units(units: Column, scale: int, precision: int = 12) -> Column:
    """Integer units of ``10**-scale`` as ``decimal(precision, scale)``."""
    return (_int(units) / (10**scale)).cast(f"decimal({precision},{scale})")


def rounded_mean(total_units: Column, count: Column, in_scale: int, out_scale: int = 2,
                 precision: int = 12) -> Column:
    """Mean of values summed as integer units of ``10**-in_scale``.

    The mean is ``total_units / (count * 10**in_scale)``; it is rounded half
    away from zero to ``out_scale`` places and returned as a decimal.
    """
    shift = in_scale - out_scale
    units = round_half_away(total_units, _int(count) * (10**shift))
    return from_units(units, out_scale, precision)


def price_of(name: Column, prices: Mapping[str, int]) -> Column:
    """The fixed price of a pizza type; null for an unpriced type."""
    price = None
    for pizza, amount in prices.items():
        cond = name == F.lit(pizza)
        price = F.when(cond, F.lit(amount)) if price is None else price.when(cond, F.lit(amount))
    return price if price is not None else F.lit(None).cast("int")
