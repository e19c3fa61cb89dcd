"""Checking a load of order lines and dispatch records before it is reported on.

Each row gets the list of its faults.  A table is stored once, in two parts: its sound
rows and its quarantined rows, both as received, the latter with their reasons.  The two
parts add up to the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions import text
from platewise.functions.timeparts import pickup_timestamp
from platewise.operators.cleaning import clean_runner_orders
from platewise.sources.store import new_location

LINES, RECORDS = "customer_orders", "runner_orders"


def _reasons(**faults: Column) -> Column:
    """The names of the faults that hold, with spaces for underscores."""
    named = [F.when(holds, F.lit(name.replace("_", " "))) for name, holds in faults.items()]
    return F.array_compact(F.array(*named)).alias("reasons")


def _topping_ids(listed: Column) -> Column:
    """The ids of a change list; a piece that is no whole number gives null."""
    pieces = F.coalesce(text.id_texts(text.no_change_to_null(listed)), F.array().cast("array<string>"))
    return F.transform(pieces, lambda p: F.when(p.rlike(text.UNSIGNED_WHOLE), p.try_cast("bigint")))


def check_lines(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Raw order lines with ``reasons``: unknown pizza, unknown topping.

    The known toppings enter as one list: a kitchen has a few dozen, whatever its orders.
    """
    known = toppings.select(F.collect_set("topping_id")).scalar()
    listed = F.concat(_topping_ids(F.col("exclusions")), _topping_ids(F.col("extras")))
    pizzas = names.select("pizza_id", F.lit(True).alias("_known")).distinct()
    return lines.join(pizzas, "pizza_id", "left").select(
        *[lines[c] for c in lines.columns],
        _reasons(
            unknown_pizza=F.col("_known").isNull(),
            unknown_topping=F.size(F.array_except(listed, known)) > 0,
        ),
    )


def check_records(records: DataFrame, runners: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw dispatch records with ``reasons``: unknown courier, incomplete trip, no order lines.

    The first two apply to orders that were not cancelled.
    """
    raw = F.struct(*records.columns).alias("_raw")
    clean = clean_runner_orders(records.withColumn("_raw", raw), corrected=True, keep=["_raw"])
    couriers = runners.select("runner_id", F.lit(True).alias("_registered")).distinct()
    ordered = lines.select("order_id", F.lit(True).alias("_ordered")).distinct()
    delivered = F.col("cancellation").isNull()
    unread = pickup_timestamp(F.col("pickup_time")).isNull() | F.col("distance_km").isNull()
    no_trip = F.coalesce(F.col("duration_min") == 0, F.lit(True))
    return clean.join(couriers, "runner_id", "left").join(ordered, "order_id", "left").select(
        "_raw.*",
        _reasons(
            unknown_courier=delivered & F.col("_registered").isNull(),
            incomplete_trip=delivered & (unread | no_trip),
            no_order_lines=F.col("_ordered").isNull(),
        ),
    )


def _store(checked: DataFrame, path: str) -> None:
    """Write sound and quarantined rows in one pass, each to a folder of its own."""
    checked.withColumn("sound", F.size("reasons") == 0).write.partitionBy("sound").parquet(path)


def _read(spark: SparkSession, location: str, table: str, sound: bool) -> DataFrame:
    stored = spark.read.parquet(f"{location}/{table}")
    return stored.where(F.col("sound") == sound).drop("sound")


def sound_rows(spark: SparkSession, location: str, table: str) -> DataFrame:
    """The stored sound rows of ``customer_orders`` or ``runner_orders``, as received."""
    return _read(spark, location, table, True).drop("reasons")


def quarantined_rows(spark: SparkSession, location: str, table: str) -> DataFrame:
    """The stored faulty rows of a table, as received, with their ``reasons``."""
    return _read(spark, location, table, False)


def take_in(lines: DataFrame, records: DataFrame, runners: DataFrame, names: DataFrame,
            toppings: DataFrame, location: str | None = None) -> DataFrame:
    """Store a load under ``location``, and return one row per quarantined row and reason.

    ``location`` must be new; by default it lies in the shared folder.
    """
    spark = lines.sparkSession
    location = location or new_location(spark, "delivery_intake")
    _store(check_lines(lines, names, toppings), f"{location}/{LINES}")
    _store(check_records(records, runners, lines), f"{location}/{RECORDS}")
    faults = [
        quarantined_rows(spark, location, table).select(
            F.lit(table).alias("source"), "order_id", F.explode("reasons").alias("reason")
        )
        for table in (LINES, RECORDS)
    ]
    return faults[0].unionAll(faults[1])
