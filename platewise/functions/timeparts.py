"""Calendar and elapsed-time expressions on zone-less timestamps.

Order times are ``timestamp_ntz``: the hour and weekday of a line are read as
stored, never shifted by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def pickup_timestamp(c: Column) -> Column:
    """A 'YYYY-MM-DD HH:MM:SS' text as ``timestamp_ntz``; null otherwise."""
    return F.when(c.rlike(PICKUP_PATTERN), c.try_cast("timestamp_ntz"))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.timestamp_diff("SECOND", start, end)


def minute_field(seconds: Column) -> Column:
    """The minutes field of an elapsed time: 75 min 40 s gives 15.

    Hours and seconds are ignored and the sign follows the elapsed time,
    as when the minute is extracted from an interval.
    """
    return F.signum(seconds).cast("long") * ((F.abs(seconds) / 60).cast("long") % 60)


def whole_minutes(seconds: Column) -> Column:
    """Elapsed seconds divided by 60, truncated toward zero: 80 s gives 1."""
    return F.signum(seconds).cast("long") * (F.abs(seconds) / 60).cast("long")


def week_block(d: Column) -> Column:
    """Seven-day block of the year counted from 1 January, as '01' to '53'.

    Not an ISO week: days 1-7 of any year are '01', days 8-14 are '02'.
    """
    block = F.floor((F.dayofyear(d) - 1) / 7) + 1
    return F.lpad(block.cast("string"), 2, "0")


def weekday_sunday0(ts: Column) -> Column:
    """Day of the week, Sunday 0 through Saturday 6."""
    return F.dayofweek(ts) - 1

