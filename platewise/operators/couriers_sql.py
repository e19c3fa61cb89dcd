"""Check SQL (DuckDB dialect) for the courier jobs, used to check them."""

from __future__ import annotations

from platewise.operators.cleaning_sql import (
    CLEAN_LINES_CTE,
    CLEAN_RECORDS_CTE,
    CORRECTED_RECORDS_CTE,
    hundredths,
    mean_speed,
    milli,
    minute_field,
    pickup,
    round_half,
    seconds,
    speed_units,
    whole_minutes,
)

# Sign-ups per seven-day block from 1 January.
RUNNER_SIGNUPS_BY_WEEK = """SELECT lpad(CAST((dayofyear(registration_date) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS week,
       COUNT(*) AS signups
FROM runners GROUP BY 1"""


def _pickup_minutes(records_cte: str, minutes) -> str:
    return f"""WITH {CLEAN_LINES_CTE}, {records_cte},
picked AS (SELECT order_id, runner_id, {pickup('pickup_time')} AS pickup FROM clean_records),
timed AS (SELECT DISTINCT l.order_id, p.runner_id,
                 {minutes(seconds('l.order_time', 'p.pickup'))} AS minutes
          FROM clean_lines l JOIN picked p ON l.order_id = p.order_id
          WHERE p.pickup IS NOT NULL)
SELECT runner_id, AVG(minutes) AS avg_minutes FROM timed GROUP BY runner_id"""


# Mean minutes field from order to pickup per courier.
AVG_PICKUP_MINUTES = _pickup_minutes(CLEAN_RECORDS_CTE, minute_field)

# Mean whole minutes from order to pickup per courier.
AVG_PICKUP_MINUTES_CORRECTED = _pickup_minutes(CLEAN_RECORDS_CTE, whole_minutes)


def _prep_time(minutes) -> str:
    return f"""WITH {CLEAN_LINES_CTE}, {CLEAN_RECORDS_CTE},
picked AS (SELECT order_id, {pickup('pickup_time')} AS pickup FROM clean_records),
per_order AS (
    SELECT l.order_id, COUNT(*) AS num_pizzas,
           SUM({minutes(seconds('l.order_time', 'p.pickup'))}) AS total
    FROM clean_lines l JOIN picked p ON l.order_id = p.order_id
    WHERE p.pickup IS NOT NULL GROUP BY l.order_id)
SELECT num_pizzas, CAST(SUM(total) AS DOUBLE) / CAST(num_pizzas * COUNT(*) AS DOUBLE) AS avg_minutes
FROM per_order GROUP BY num_pizzas"""


# Mean of order means of the minutes field, per order size.
PREP_TIME_BY_ORDER_SIZE = _prep_time(minute_field)

# Mean of order means of whole minutes, per order size.
PREP_TIME_BY_ORDER_SIZE_CORRECTED = _prep_time(whole_minutes)

# Mean known distance per customer, each line weighing once.
AVG_DISTANCE_PER_CUSTOMER = f"""WITH {CLEAN_LINES_CTE}, {CLEAN_RECORDS_CTE}
SELECT l.customer_id,
       {hundredths(round_half(f"SUM({milli('r.distance_km')})", "COUNT(*) * 10"))} AS avg_distance_km
FROM clean_lines l JOIN clean_records r ON l.order_id = r.order_id
WHERE r.distance_km IS NOT NULL GROUP BY l.customer_id"""

# Mean known distance per customer, each order weighing once.
AVG_DISTANCE_PER_CUSTOMER_CORRECTED = f"""WITH {CLEAN_LINES_CTE}, {CLEAN_RECORDS_CTE},
orders AS (SELECT DISTINCT l.customer_id, l.order_id, r.distance_km
           FROM clean_lines l JOIN clean_records r ON l.order_id = r.order_id
           WHERE r.distance_km IS NOT NULL)
SELECT customer_id,
       {hundredths(round_half(f"SUM({milli('distance_km')})", "COUNT(*) * 10"))} AS avg_distance_km
FROM orders GROUP BY customer_id"""

_RANGE = "SELECT CAST(MAX(duration_min) - MIN(duration_min) AS INTEGER) AS difference FROM clean_records"

# Longest minus shortest two-character duration.
DELIVERY_DURATION_RANGE = f"WITH {CLEAN_RECORDS_CTE} {_RANGE}"

# Longest minus shortest whole duration.
DELIVERY_DURATION_RANGE_CORRECTED = f"WITH {CORRECTED_RECORDS_CTE} {_RANGE}"

_SPEED = f"""SELECT runner_id, {mean_speed(speed_units('distance_km', 'duration_min'))} AS avg_speed
FROM clean_records GROUP BY runner_id"""

# Mean trip speed per courier, two-character durations.
AVG_RUNNER_SPEED = f"WITH {CLEAN_RECORDS_CTE} {_SPEED}"

# Mean trip speed per courier, whole durations.
AVG_RUNNER_SPEED_CORRECTED = f"WITH {CORRECTED_RECORDS_CTE} {_SPEED}"

# Cancelled share per courier, 0 to 1.
RUNNER_DELIVERY_RATE = f"""WITH {CLEAN_RECORDS_CTE}
SELECT runner_id,
       {hundredths(round_half("COUNT(cancellation) * 100", "COUNT(*)"), "DECIMAL(5,2)")} AS delivered_percent
FROM clean_records GROUP BY runner_id"""

# Delivered percentage per courier.
RUNNER_DELIVERY_RATE_CORRECTED = f"""WITH {CLEAN_RECORDS_CTE}
SELECT runner_id,
       {hundredths(round_half("(COUNT(*) - COUNT(cancellation)) * 10000", "COUNT(*)"), "DECIMAL(5,2)")}
           AS delivered_percent
FROM clean_records GROUP BY runner_id"""

# Records per named cancellation and their share of all records.
CANCELLATION_BREAKDOWN = f"""WITH {CLEAN_RECORDS_CTE}
SELECT cancellation, COUNT(*) AS orders,
       {hundredths(round_half("COUNT(*) * 10000", "(SELECT COUNT(*) FROM clean_records)"), "DECIMAL(5,2)")}
           AS share_percent
FROM clean_records WHERE cancellation IS NOT NULL GROUP BY cancellation"""

# Mean rating of each courier's delivered orders.
RATINGS_BY_RUNNER = f"""WITH {CLEAN_RECORDS_CTE},
rated AS (SELECT DISTINCT order_id, rating FROM ratings WHERE rating IS NOT NULL)
SELECT r.runner_id, COUNT(DISTINCT a.order_id) AS rated_orders, COUNT(*) AS ratings,
       AVG(a.rating) AS avg_rating
FROM rated a JOIN clean_records r ON a.order_id = r.order_id
WHERE r.cancellation IS NULL GROUP BY r.runner_id"""

# One row per registered courier.
RUNNER_SCORECARD = f"""WITH {CLEAN_LINES_CTE}, {CORRECTED_RECORDS_CTE},
stats AS (
    SELECT runner_id, COUNT(*) AS assigned,
           COUNT(*) FILTER (WHERE cancellation IS NULL) AS delivered,
           COUNT(cancellation) AS cancelled,
           {mean_speed(speed_units('distance_km', 'duration_min'))} AS avg_speed,
           SUM(distance_km) FILTER (WHERE cancellation IS NULL) AS distance
    FROM clean_records WHERE runner_id IS NOT NULL GROUP BY runner_id),
first_time AS (SELECT order_id, MIN(order_time) AS order_time FROM clean_lines GROUP BY order_id),
waits AS (
    SELECT r.runner_id,
           AVG({whole_minutes(seconds('f.order_time', pickup('r.pickup_time')))}) AS avg_pickup_minutes
    FROM clean_records r JOIN first_time f ON r.order_id = f.order_id
    WHERE r.cancellation IS NULL AND {pickup('r.pickup_time')} IS NOT NULL
    GROUP BY r.runner_id)
SELECT u.runner_id, u.registration_date,
       COALESCE(s.assigned, 0) AS assigned_orders,
       COALESCE(s.delivered, 0) AS delivered_orders,
       COALESCE(s.cancelled, 0) AS cancelled_orders,
       CASE WHEN s.assigned > 0
            THEN {hundredths(round_half("s.delivered * 10000", "s.assigned"), "DECIMAL(5,2)")} END
           AS delivered_percent,
       s.avg_speed,
       w.avg_pickup_minutes,
       CAST(COALESCE(s.distance, 0) AS DECIMAL(22,3)) AS total_distance_km
FROM runners u
LEFT JOIN stats s ON s.runner_id = u.runner_id
LEFT JOIN waits w ON w.runner_id = u.runner_id"""

# Delivered and cancelled record counts per courier.
RUNNER_DELIVERY_COUNTS = f"""WITH {CLEAN_RECORDS_CTE}
SELECT runner_id, COUNT(*) FILTER (WHERE cancellation IS NULL) AS delivered,
       COUNT(cancellation) AS cancelled
FROM clean_records GROUP BY runner_id"""
