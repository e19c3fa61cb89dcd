"""Cleaning the raw delivery facts.

``customer_orders`` spells "no change" three ways (null, '' and 'null') and
``runner_orders`` keeps pickup, distance, duration and cancellation as free
text.  These operators turn them into typed "clean lines" and "clean records".
Each is a single projection, so it fuses into the scan stage of whatever job
uses it and costs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions import text


def clean_customer_orders(customer_orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean lines: one row per input row, 'no change' made null.

    Ids and order time are copied; exclusions and extras become null when
    null, '' or exactly 'null', anything else is kept as it is.  Columns named
    in ``keep`` are passed through unchanged.
    """
    return customer_orders.select(
        F.col("order_id").cast("bigint"),
        F.col("customer_id").cast("bigint"),
        F.col("pizza_id").cast("bigint"),
        text.no_change_to_null(F.col("exclusions")).alias("exclusions"),
        text.no_change_to_null(F.col("extras")).alias("extras"),
        F.col("order_time").cast("timestamp_ntz"),
        *keep,
    )


def clean_runner_orders(
    runner_orders: DataFrame, corrected: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean records: typed pickup, distance, duration and cancellation.

    The duration is read from its first two characters, as the original
    reports do ('120' gives 12).  With ``corrected`` it is the whole leading
    number of the text instead.  A cancellation survives only if it ends with
    'Cancellation'; every other text means the order was delivered.
    """
    duration = text.duration_minutes if corrected else text.duration_two_chars
    return runner_orders.select(
        F.col("order_id").cast("bigint"),
        F.col("runner_id").cast("bigint"),
        F.when(F.col("pickup_time") != "null", F.col("pickup_time")).alias("pickup_time"),
        text.distance_km(F.col("distance")).alias("distance_km"),
        duration(F.col("duration")).alias("duration_min"),
        text.named_cancellation(F.col("cancellation")).alias("cancellation"),
        *keep,
    )


def delivered_records(records: DataFrame) -> DataFrame:
    """Clean records of delivered orders (no named cancellation)."""
    return records.where(F.col("cancellation").isNull())


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that occur more than once (at most one is returned)."""
    return df.groupBy(key).count().where(F.col("count") > 1).select(key).limit(1)


def require_unique(df: DataFrame, key: str) -> None:
    """Raise if any value of ``key`` occurs twice in ``df``."""
    dup = duplicate_keys(df, key).collect()
    if dup:
        raise ValueError(f"{key} {dup[0][0]!r} occurs more than once")
