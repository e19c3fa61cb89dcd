"""Courier and customer experience: pickup waits, distances, speeds, rates.

Inputs are clean ``lines`` and clean ``records`` (see
:mod:`platewise.operators.cleaning`), ``runners`` and ``ratings``.

Rounded values are computed exactly: distances and speeds are summed as
integer units and only the final mean is rounded half away from zero (see
:mod:`platewise.functions.numeric`).  Lines are reduced to one row per order
(and order time) before they are joined to records, so the shuffle on
``order_id`` carries orders, not pizzas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.numeric import (
    exact_quotient,
    from_units,
    round_half_away,
    rounded_mean,
    scaled_units,
)
from platewise.functions.timeparts import (
    elapsed_seconds,
    minute_field,
    pickup_timestamp,
    week_block,
    whole_minutes,
)
from platewise.operators.cleaning import delivered_records

# Speeds are summed as integer units of 1e-18 km per minute.
SPEED_SCALE = 18


def speed_units(distance_km: Column, duration_min: Column) -> Column:
    """Distance over duration in units of 1e-18 km/min, rounded up.

    Rounding up keeps a mean that is exactly half a cent from falling below it.

    Null when either side is null or the duration is 0.
    """
    ok = distance_km.isNotNull() & duration_min.isNotNull() & (duration_min != 0)
    numerator = scaled_units(distance_km, 3) * (10 ** (SPEED_SCALE - 3))
    return F.when(ok, exact_quotient(numerator + duration_min - 1, duration_min))


def rounded_speed(distance_km: Column, duration_min: Column) -> Column:
    """One trip's km per minute, rounded half away from zero to 2 places."""
    ok = distance_km.isNotNull() & duration_min.isNotNull() & (duration_min != 0)
    hundredths = round_half_away(scaled_units(distance_km, 3), duration_min * 10)
    return F.when(ok, from_units(hundredths, 2, 12))


def mean_speed(units: Column) -> Column:
    """Aggregate: exact mean of :func:`speed_units`, rounded to 2 places."""
    n = F.count(units)
    return F.when(n > 0, rounded_mean(F.sum(units), n, SPEED_SCALE, 2, 12))


def share_hundredths(part: Column, whole: Column, percent: bool) -> Column:
    """``part / whole`` (times 100 if ``percent``) rounded to 2 places."""
    factor = 10_000 if percent else 100
    return from_units(round_half_away(part * factor, whole), 2, 5)


def runner_signups_by_week(runners: DataFrame) -> DataFrame:
    """Sign-ups per seven-day block of the year counted from 1 January."""
    return runners.groupBy(week_block(F.col("registration_date")).alias("week")).agg(
        F.count("*").alias("signups")
    )


def _pickups(records: DataFrame) -> DataFrame:
    """Records with a readable pickup time."""
    pickup = pickup_timestamp(F.col("pickup_time"))
    return records.select("order_id", "runner_id", pickup.alias("pickup")).where(
        F.col("pickup").isNotNull()
    )


def _order_times(lines: DataFrame) -> DataFrame:
    """Line counts per (order, order time)."""
    return lines.groupBy("order_id", "order_time").agg(F.count("*").alias("n"))


def avg_pickup_minutes(lines: DataFrame, records: DataFrame, corrected: bool = False) -> DataFrame:
    """Mean minutes from order to pickup per courier, each order counted once.

    The minutes are the minutes field of the elapsed time as originally
    written (75 min 40 s gives 15), or with ``corrected`` the whole minutes
    elapsed (75).  Cancellation is not checked.
    """
    to_minutes = whole_minutes if corrected else minute_field
    joined = _order_times(lines).join(_pickups(records), "order_id")
    minutes = to_minutes(elapsed_seconds(F.col("order_time"), F.col("pickup")))
    triples = joined.select("order_id", "runner_id", minutes.alias("minutes")).distinct()
    return triples.groupBy("runner_id").agg(F.avg("minutes").alias("avg_minutes"))


def prep_time_by_order_size(
    lines: DataFrame, records: DataFrame, corrected: bool = False
) -> DataFrame:
    """Mean minutes to pickup per number of pizzas in the order.

    Each picked-up order's mean over its lines weighs once.  All orders of one
    size have the same number of lines, so the mean of their means is the sum
    of their line minutes over (size x orders), computed from exact integers.
    """
    to_minutes = whole_minutes if corrected else minute_field
    joined = _order_times(lines).join(_pickups(records).drop("runner_id"), "order_id")
    minutes = to_minutes(elapsed_seconds(F.col("order_time"), F.col("pickup")))
    per_order = joined.groupBy("order_id").agg(
        F.sum("n").alias("num_pizzas"), F.sum(F.col("n") * minutes).alias("total")
    )
    return per_order.groupBy(F.col("num_pizzas").cast("bigint").alias("num_pizzas")).agg(
        (
            F.sum("total").cast("double")
            / (F.first("num_pizzas") * F.count("*")).cast("double")
        ).alias("avg_minutes")
    )


def avg_distance_per_customer(
    lines: DataFrame, records: DataFrame, corrected: bool = False
) -> DataFrame:
    """Mean known delivery distance per customer, rounded to 2 places.

    As originally written each line weighs once, so an order of three pizzas
    counts its distance three times; with ``corrected`` each order weighs once.
    """
    per_order = lines.groupBy("customer_id", "order_id").agg(F.count("*").alias("n"))
    known = records.where(F.col("distance_km").isNotNull()).select("order_id", "distance_km")
    joined = per_order.join(known, "order_id")
    weight = F.lit(1) if corrected else F.col("n")
    return joined.groupBy("customer_id").agg(
        rounded_mean(
            F.sum(scaled_units(F.col("distance_km"), 3) * weight), F.sum(weight), 3, 2, 12
        ).alias("avg_distance_km")
    )


def delivery_duration_range(records: DataFrame) -> DataFrame:
    """Longest minus shortest known duration over all records."""
    return records.agg(
        (F.max("duration_min") - F.min("duration_min")).cast("int").alias("difference")
    )


def avg_runner_speed(records: DataFrame) -> DataFrame:
    """Each courier's mean trip speed in km per minute, rounded to 2 places.

    Every record counts, cancelled or not; a trip has a speed when distance
    and a non-zero duration are known.  Null for a courier with no such trip.
    """
    units = speed_units(F.col("distance_km"), F.col("duration_min"))
    return records.groupBy("runner_id").agg(mean_speed(units).alias("avg_speed"))


def runner_weekly_activity(records: DataFrame) -> DataFrame:
    """Deliveries, kilometres and minutes per courier, year and seven-day block.

    ``records`` should be the corrected records.  Blocks count from 1 January of
    the pickup's year; a delivery without a readable pickup time has neither
    year nor week.
    """
    pickup = pickup_timestamp(F.col("pickup_time"))
    trips = delivered_records(records).select(
        "runner_id", F.year(pickup).alias("year"), week_block(pickup).alias("week"), "distance_km", "duration_min"
    )
    return trips.groupBy("runner_id", "year", "week").agg(
        F.count("*").alias("deliveries"),
        F.coalesce(F.sum("distance_km"), F.lit(0)).cast("decimal(22,3)").alias("distance_km"),
        F.coalesce(F.sum("duration_min"), F.lit(0)).cast("bigint").alias("minutes"),
    )


def runner_delivery_rate(records: DataFrame, corrected: bool = False) -> DataFrame:
    """Per courier, ``delivered_percent`` as originally computed or corrected.

    As originally written the column holds the cancelled share from 0 to 1;
    with ``corrected`` it is the delivered percentage from 0 to 100.
    """
    cancelled = F.count(F.col("cancellation"))
    total = F.count("*")
    value = (
        share_hundredths(total - cancelled, total, percent=True)
        if corrected
        else share_hundredths(cancelled, total, percent=False)
    )
    return records.groupBy("runner_id").agg(value.alias("delivered_percent"))


def cancellation_breakdown(records: DataFrame) -> DataFrame:
    """Records per named cancellation and their share of all records."""
    per_text = records.groupBy("cancellation").agg(F.count("*").alias("orders"))
    # The total is a scalar subquery over the few per-text rows, bound once.
    total = per_text.select(F.sum("orders")).scalar()
    named = per_text.where(F.col("cancellation").isNotNull())
    return named.select("cancellation", "orders", total.alias("_total")).select(
        "cancellation",
        "orders",
        share_hundredths(F.col("orders"), F.col("_total"), percent=True).alias("share_percent"),
    )


def ratings_by_runner(ratings: DataFrame, records: DataFrame) -> DataFrame:
    """Mean rating of each courier's delivered orders.

    Identical rating rows count once and null ratings are ignored; an order
    with several different ratings keeps each of them.
    """
    rated = ratings.where(F.col("rating").isNotNull()).distinct()
    delivered = delivered_records(records).select("order_id", "runner_id")
    per_order = (
        rated.join(delivered, "order_id")
        .groupBy("runner_id", "order_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    return per_order.groupBy("runner_id").agg(
        F.count("*").alias("rated_orders"),
        F.sum("n").cast("bigint").alias("ratings"),
        (F.sum("total").cast("double") / F.sum("n").cast("double")).alias("avg_rating"),
    )


def runner_scorecard(runners: DataFrame, records: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per registered courier: workload, delivery rate, speed, wait, distance.

    ``records`` should be the corrected records.  Records of unknown or null
    couriers are ignored; idle couriers get zero counts.
    """
    delivered = F.col("cancellation").isNull()
    units = speed_units(F.col("distance_km"), F.col("duration_min"))
    stats = (
        records.where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(
            F.count("*").alias("assigned_orders"),
            F.count(F.when(delivered, 1)).alias("delivered_orders"),
            F.count(F.col("cancellation")).alias("cancelled_orders"),
            mean_speed(units).alias("avg_speed"),
            F.sum(F.when(delivered, F.col("distance_km"))).alias("total_distance_km"),
        )
    )
    first_time = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    waits = (
        _pickups(delivered_records(records))
        .join(first_time, "order_id")
        .groupBy("runner_id")
        .agg(
            F.avg(whole_minutes(elapsed_seconds(F.col("order_time"), F.col("pickup")))).alias(
                "avg_pickup_minutes"
            )
        )
    )
    card = runners.select("runner_id", "registration_date").join(stats, "runner_id", "left")
    card = card.join(waits, "runner_id", "left")
    assigned = F.coalesce(F.col("assigned_orders"), F.lit(0))
    delivered_n = F.coalesce(F.col("delivered_orders"), F.lit(0))
    return card.select(
        "runner_id",
        "registration_date",
        assigned.cast("bigint").alias("assigned_orders"),
        delivered_n.cast("bigint").alias("delivered_orders"),
        F.coalesce(F.col("cancelled_orders"), F.lit(0)).cast("bigint").alias("cancelled_orders"),
        F.when(assigned > 0, share_hundredths(delivered_n, assigned, percent=True)).alias(
            "delivered_percent"
        ),
        F.col("avg_speed").cast("decimal(12,2)").alias("avg_speed"),
        F.col("avg_pickup_minutes").cast("double").alias("avg_pickup_minutes"),
        F.coalesce(F.col("total_distance_km"), F.lit(0))
        .cast("decimal(22,3)")
        .alias("total_distance_km"),
    )
