"""What the delivery kitchen should buy, and what drives customers' ratings.

Inputs are clean ``lines`` and ``records`` (see :mod:`platewise.operators.cleaning`).
Spark reduces the history to a few sums; only these enter the formulas.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.timeparts import elapsed_seconds, pickup_timestamp
from platewise.operators.cleaning import delivered_records
from platewise.operators.ingredients import topping_uses
from platewise.operators.orders import delivered_lines


def topping_demand_forecast(
    lines: DataFrame,
    records: DataFrame,
    recipes: DataFrame,
    toppings: DataFrame,
    cutoff: dt.date = dt.date(2021, 12, 1),
    horizon: int = 28,
) -> DataFrame:
    """Expected uses of each topping on each of the ``horizon`` days from ``cutoff`` on.

    Learned from the orders placed before ``cutoff``.  The forecast lies between the
    topping's mean daily use and its mean use on that weekday.  It leans to the weekday
    as far as weekdays differ by more than chance: by ``1 - 1 / F``, where ``F`` compares
    the variance between weekdays with that within them.  A day without uses counts as 0.

    ``phase`` is a day's distance from ``cutoff`` in days modulo 7, so it names a weekday.
    """
    start = F.lit(cutoff)
    past = lines.where(F.col("order_time") < start.cast("timestamp_ntz"))
    history = past.select(F.date_diff(start, F.min(F.to_date("order_time")))).scalar()
    dated = delivered_lines(past, records).withColumn("day", F.to_date("order_time"))
    daily = topping_uses(dated, recipes, "day")

    def days_of(phase):
        return F.floor((F.col("history") + phase) / 7)

    uses = F.col("times_used").cast("double")
    weekdays = (
        daily.groupBy("topping_id", F.pmod(F.date_diff("day", start), F.lit(7)).alias("phase"))
        .agg(F.sum("times_used").alias("used"), F.sum(uses * uses).alias("squares"))
        .withColumn("history", history)
    )
    used = F.col("used").cast("double")
    learned = weekdays.groupBy("topping_id", "history").agg(
        F.sum(used).alias("total"),
        F.sum("squares").alias("squares"),
        F.sum(used * used / days_of(F.col("phase"))).alias("explained"),
        F.map_from_entries(F.collect_list(F.struct("phase", "used"))).alias("used_on"),
    )
    seen = F.least(F.col("history"), F.lit(7))
    mean = F.col("total") / F.col("history")
    between = (F.col("explained") - F.col("total") * mean) * (F.col("history") - seen)
    within = (F.col("squares") - F.col("explained")) * (seen - 1)
    trust = F.when((F.col("history") > 7) & (between > within), 1 - F.greatest(within, F.lit(0.0)) / between)
    models = learned.select(
        "topping_id", "history", "used_on", mean.alias("mean"), F.coalesce(trust, F.lit(0.0)).alias("trust")
    )
    ahead = toppings.select("topping_id", "topping_name", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("ahead"))
    phase = F.col("ahead") % 7
    on_weekday = F.coalesce(F.try_element_at("used_on", phase), F.lit(0)) / F.greatest(days_of(phase), F.lit(1))
    expected = F.col("mean") * (1 - F.col("trust")) + on_weekday * F.col("trust")
    return ahead.join(models, "topping_id", "left").select(
        F.date_add(start, F.col("ahead")).alias("forecast_date"),
        "topping_id",
        "topping_name",
        F.coalesce(expected, F.lit(0.0)).alias("expected_uses"),
    )


def _inverse(matrix: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """Inverse of a small square matrix by exact elimination; None if it has none."""
    n = len(matrix)
    rows = [[*row, *(Fraction(i == j) for j in range(n))] for i, row in enumerate(matrix)]
    for i in range(n):
        pivot = next((r for r in range(i, n) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def rating_drivers(ratings: DataFrame, records: DataFrame, lines: DataFrame) -> DataFrame:
    """How a rating changes with each factor while the others stay equal, by least squares.

    Expects corrected records.  Each distinct rating of a delivered order is one
    observation.  Factors are whole numbers in small units (seconds, metres), so Spark adds
    up their products exactly.  These 21 sums come to the driver, where the fit is solved in
    fractions: whether it has one best solution is then certain.  Without one, or with too
    few observations for a standard error, the figures are null.
    """
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("ordered"), F.count("*").alias("num_pizzas"))
    rated = ratings.where(F.col("rating").isNotNull()).select("order_id", "rating").distinct()
    observed = (
        rated.join(delivered_records(records), "order_id")
        .join(orders, "order_id")
        .withColumn("wait", elapsed_seconds(F.col("ordered"), pickup_timestamp(F.col("pickup_time"))))
        .where("wait IS NOT NULL AND distance_km IS NOT NULL AND duration_min IS NOT NULL")
    )
    # Each factor in whole small units, and how many of these make one unit of the report.
    factors = {
        "constant": (F.lit(1), 1),
        "wait_minutes": (F.col("wait"), 60),
        "distance_km": (F.col("distance_km") * 1000, 1000),
        "duration_min": (F.col("duration_min"), 1),
        "num_pizzas": (F.col("num_pizzas"), 1),
    }
    values = [value.cast("decimal(14,0)") for value, _ in factors.values()] + [F.col("rating").cast("decimal(14,0)")]
    places = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    sums = observed.agg(*(F.sum(values[i] * values[j]).alias(f"s{i}_{j}") for i, j in places)).first()
    product = {}
    for (i, j), total in zip(places, sums):
        product[i, j] = product[j, i] = Fraction(int(total or 0))

    n, k = int(product[0, 0]), len(factors)
    inverse = _inverse([[product[i, j] for j in range(k)] for i in range(k)])
    fitted = [(None, None)] * k
    if inverse:
        slopes = [sum(inverse[i][j] * product[j, k] for j in range(k)) for i in range(k)]
        unexplained = product[k, k] - sum(slope * product[i, k] for i, slope in enumerate(slopes))
        error = lambda i: sqrt(unexplained / (n - k) * inverse[i][i]) if n > k else None
        fitted = [(float(slope), error(i)) for i, slope in enumerate(slopes)]
    rows = [
        (name, *(None if figure is None else figure * units for figure in figures), n)
        for (name, (_, units)), figures in zip(factors.items(), fitted)
    ]
    return ratings.sparkSession.createDataFrame(
        rows, "factor string, coefficient double, std_error double, observations bigint"
    )
