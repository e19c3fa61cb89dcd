"""Couriers on the road: trips under way at once, shifts, and waits for pickup.

Inputs are corrected clean ``records`` and clean ``lines`` (see
:mod:`platewise.operators.cleaning`).  Pickups are whole seconds, so rows are first
reduced to one per second, and every ordered pass runs over one calendar day at a
time.  No window therefore sees more than a day's 86,400 seconds, however many
trips a day or a courier has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.timeparts import elapsed_seconds, pickup_timestamp, whole_minutes
from platewise.operators.cleaning import delivered_records

SHIFT_GAP_MINUTES = 180

# Size of a quantile sketch. The rank error falls with it: 0.1% at 4096, where a
# sketch takes at most some 100 KB. A courier with fewer waits is counted exactly.
SKETCH_SIZE = 4096


def _picked_up(records: DataFrame) -> DataFrame:
    """Delivered records with a readable pickup time, as ``pickup``."""
    pickup = pickup_timestamp(F.col("pickup_time"))
    return delivered_records(records).withColumn("pickup", pickup).where(F.col("pickup").isNotNull())


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def peak_trips_by_day(records: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each day, and the earliest such moment.

    A trip is under way from its pickup until its duration has passed, end excluded.
    The number under way changes by +1 at a pickup and by -1 at an end.  A trip that
    runs past midnight enters each later day at 00:00:00, so that days can be swept
    independently of each other.
    """
    trips = _picked_up(records).where("duration_min > 0").select(
        F.col("pickup").alias("start"),
        F.timestamp_add("MINUTE", F.col("duration_min"), F.col("pickup")).alias("end"),
    )
    first_day = F.to_date("start")
    last_day = F.to_date(F.timestamp_add("SECOND", F.lit(-1), F.col("end")))
    change = lambda moment, by: F.struct(moment.alias("moment"), F.lit(by).cast("long").alias("change"))
    later_days = F.when(last_day > first_day, F.sequence(F.date_add(first_day, 1), last_day))
    entries = F.transform(F.coalesce(later_days, F.array().cast("array<date>")), lambda d: change(_midnight(d), 1))
    own = F.array(change(F.col("start"), 1))
    ends = F.when(F.to_date("end") == last_day, F.array(change(F.col("end"), -1)))
    steps = F.concat(own, entries, F.coalesce(ends, F.filter(own, lambda _: F.lit(False))))
    changes = (
        trips.select(F.inline(steps))
        .groupBy(F.to_date("moment").alias("trip_date"), "moment")
        .agg(F.sum("change").alias("change"))
    )
    under_way = changes.withColumn(
        "trips", F.sum("change").over(Window.partitionBy("trip_date").orderBy("moment"))
    )
    into_day = elapsed_seconds(_midnight(F.col("trip_date")), F.col("moment"))
    return under_way.groupBy("trip_date").agg(
        F.max("trips").alias("peak_trips"),
        F.max_by("moment", F.struct("trips", -into_day)).alias("peak_time"),
    )


def _joined_shifts(pieces: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Join pieces of work of one key that lie at most ``gap_minutes`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("shift_start")
    pause = elapsed_seconds(F.lag("last_pickup").over(in_order), F.col("shift_start"))
    is_new = F.coalesce(pause > gap_minutes * 60, F.lit(True)).cast("int")
    numbered = pieces.withColumn("_new", is_new).withColumn("_shift", F.sum("_new").over(in_order))
    return numbered.groupBy(*keys, "_shift").agg(
        F.min("shift_start").alias("shift_start"),
        F.max("last_pickup").alias("last_pickup"),
        F.max("shift_end").alias("shift_end"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("distance_km").cast("decimal(22,3)").alias("distance_km"),
    )


def courier_shifts(records: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES) -> DataFrame:
    """Each courier's deliveries grouped into shifts.

    A new shift begins when more than ``gap_minutes`` passed since the courier's last
    pickup.  Pickups are joined within each day first; a courier has only a few pieces
    of work a day, which are then joined across days.
    """
    back = F.timestamp_add("MINUTE", F.coalesce("duration_min", F.lit(0)), F.col("pickup"))
    pickups = _picked_up(records).where(F.col("runner_id").isNotNull()).groupBy(
        "runner_id", F.to_date("pickup").alias("day"), F.col("pickup").alias("shift_start")
    ).agg(
        F.max("pickup").alias("last_pickup"),
        F.max(back).alias("shift_end"),
        F.count("*").alias("deliveries"),
        F.coalesce(F.sum("distance_km"), F.lit(0)).alias("distance_km"),
    )
    of_day = _joined_shifts(pickups, ["runner_id", "day"], gap_minutes)
    return _joined_shifts(of_day, ["runner_id"], gap_minutes).select(
        "runner_id", "shift_start", "shift_end", "deliveries", "distance_km"
    )


def pickup_wait_percentiles(lines: DataFrame, records: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated median, 90th and 99th percentile of each courier's waits for pickup.

    A wait is the whole minutes from an order's first line to its pickup.  Each task
    sketches the waits it sees, and the sketches of a courier are merged, so a courier
    with very many trips costs no more to shuffle than any other.
    """
    ordered = lines.groupBy("order_id").agg(F.min("order_time").alias("ordered"))
    wait = whole_minutes(elapsed_seconds(F.col("ordered"), F.col("pickup")))
    waits = _picked_up(records).join(ordered, "order_id").select("runner_id", wait.alias("wait"))
    sketched = waits.groupBy("runner_id").agg(
        F.count("wait").alias("waits"), F.kll_sketch_agg_bigint("wait", size).alias("sketch")
    )
    percentile = lambda share: F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("double")
    return sketched.select(
        "runner_id",
        "waits",
        percentile(0.5).alias("p50_minutes"),
        percentile(0.9).alias("p90_minutes"),
        percentile(0.99).alias("p99_minutes"),
    )
