"""Check SQL (DuckDB dialect) for the cleaning rules, used to check the jobs.

The source tables are expected as views under their own names.  The
``*_CTE`` constants are common table expressions that the other check
queries start from; the helpers below spell out in SQL the same text, time
and rounding rules that :mod:`platewise.functions` implements as Spark
expressions.
"""

from __future__ import annotations


def id_texts(col: str) -> str:
    """SQL for the trimmed, non-empty pieces of a comma separated list."""
    pieces = f"list_transform(string_split({col}, ','), lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g'))"
    return f"list_filter({pieces}, lambda p: p <> '')"


def id_list(col: str) -> str:
    """SQL for the whole-number ids of a comma separated list, as BIGINT[]."""
    numeric = f"list_filter({id_texts(col)}, lambda p: regexp_full_match(p, '[0-9]+'))"
    return f"list_filter(list_transform({numeric}, lambda p: TRY_CAST(p AS BIGINT)), lambda i: i IS NOT NULL)"


def pickup(col: str) -> str:
    """SQL reading a 'YYYY-MM-DD HH:MM:SS' text as TIMESTAMP, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
        f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({col} AS TIMESTAMP) END"
    )


def seconds(start: str, end: str) -> str:
    return f"date_diff('second', {start}, {end})"


def minute_field(secs: str) -> str:
    return f"(sign({secs}) * ((abs({secs}) // 60) % 60))"


def whole_minutes(secs: str) -> str:
    return f"(sign({secs}) * (abs({secs}) // 60))"


def round_half(num: str, den: str) -> str:
    """SQL for num / den rounded half away from zero, on HUGEINT integers."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
    )


def hundredths(units: str, decimal: str = "DECIMAL(12,2)") -> str:
    return f"CAST(CAST({units} AS DOUBLE) / 100 AS {decimal})"


def milli(col: str) -> str:
    return f"CAST({col} * 1000 AS HUGEINT)"


def speed_units(distance: str, duration: str) -> str:
    """Distance over duration in units of 1e-18 km/min, rounded up."""
    num = f"({milli(distance)} * CAST(1000000000000000 AS HUGEINT))"
    return (
        f"(CASE WHEN {distance} IS NOT NULL AND {duration} IS NOT NULL AND {duration} <> 0 "
        f"THEN sign({num}) * sign({duration}) * ((abs({num}) + abs({duration}) - 1) // abs(CAST({duration} AS HUGEINT))) END)"
    )


def mean_speed(units: str) -> str:
    return hundredths(round_half(f"SUM({units})", f"COUNT({units}) * CAST(10000000000000000 AS HUGEINT)"))


def rounded_speed(distance: str, duration: str) -> str:
    ok = f"{distance} IS NOT NULL AND {duration} IS NOT NULL AND {duration} <> 0"
    return f"(CASE WHEN {ok} THEN {hundredths(round_half(milli(distance), f'{duration} * 10'))} END)"


def price(name: str) -> str:
    return f"(CASE WHEN {name} = 'Meatlovers' THEN 12 WHEN {name} = 'Vegetarian' THEN 10 END)"


CLEAN_LINES_CTE = """clean_lines AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
           CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
           order_time
    FROM customer_orders)"""


def _records_cte(name: str, duration: str) -> str:
    rest = "trim(replace(distance, 'km', ''))"
    return f"""{name} AS (
    SELECT order_id, runner_id,
           CASE WHEN pickup_time = 'null' THEN NULL ELSE pickup_time END AS pickup_time,
           CASE WHEN {rest} <> 'null'
                 AND regexp_full_match({rest}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST({rest} AS DECIMAL(12,3)) END AS distance_km,
           {duration} AS duration_min,
           CASE WHEN ends_with(cancellation, 'Cancellation') THEN cancellation END AS cancellation
    FROM runner_orders)"""


_TWO_CHARS = "trim(left(duration, 2))"
CLEAN_RECORDS_CTE = _records_cte(
    "clean_records",
    f"CASE WHEN regexp_full_match({_TWO_CHARS}, '[+-]?[0-9]+') THEN CAST({_TWO_CHARS} AS INTEGER) END",
)
_DIGITS = "regexp_extract(duration, '^\\s*([0-9]+)', 1)"
CORRECTED_RECORDS_CTE = _records_cte(
    "clean_records",
    f"CASE WHEN {_DIGITS} <> '' THEN TRY_CAST({_DIGITS} AS INTEGER) END",
)

DELIVERED_CTE = """delivered AS (
    SELECT l.* FROM clean_lines l JOIN clean_records r USING (order_id)
    WHERE r.cancellation IS NULL)"""

# Cleaned order lines, one per input row.
CLEAN_CUSTOMER_ORDERS = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean_lines"

# Cleaned dispatch records, duration from the first two characters.
CLEAN_RUNNER_ORDERS = f"WITH {CLEAN_RECORDS_CTE} SELECT * FROM clean_records"

# Cleaned dispatch records, duration as the whole leading number.
CLEAN_RUNNER_ORDERS_CORRECTED = f"WITH {CORRECTED_RECORDS_CTE} SELECT * FROM clean_records"
