"""Check SQL (DuckDB dialect) for the trip reports, used to check them."""

from __future__ import annotations

from platewise.operators.cleaning_sql import CORRECTED_RECORDS_CTE, pickup

_PICKED_UP = f"""WITH {CORRECTED_RECORDS_CTE},
picked_up AS (
    SELECT *, {pickup('pickup_time')} AS pickup FROM clean_records
    WHERE cancellation IS NULL AND {pickup('pickup_time')} IS NOT NULL)"""

# Trips under way at each pickup and each midnight, counted one by one.
PEAK_TRIPS_BY_DAY = f"""{_PICKED_UP},
trips AS (
    SELECT pickup AS a, pickup + to_minutes(duration_min) AS b FROM picked_up WHERE duration_min > 0),
days AS (
    SELECT DISTINCT CAST(unnest(generate_series(
        date_trunc('day', a), date_trunc('day', b - INTERVAL 1 SECOND), INTERVAL 1 DAY)) AS TIMESTAMP) AS moment
    FROM trips),
moments AS (SELECT a AS moment FROM trips UNION SELECT moment FROM days),
counts AS (
    SELECT moment, COUNT(*) AS n FROM moments JOIN trips ON a <= moment AND moment < b GROUP BY moment)
SELECT CAST(moment AS DATE) AS trip_date, n AS peak_trips, moment AS peak_time FROM counts
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1"""

# Each pickup belongs to the latest shift start of its courier up to it.
COURIER_SHIFTS = f"""{_PICKED_UP},
work AS (SELECT * FROM picked_up WHERE runner_id IS NOT NULL),
starts AS (
    SELECT DISTINCT runner_id, pickup AS shift_start FROM work w WHERE NOT EXISTS (
        SELECT 1 FROM work p WHERE p.runner_id = w.runner_id
        AND p.pickup < w.pickup AND p.pickup >= w.pickup - INTERVAL 180 MINUTE)),
placed AS (
    SELECT w.*, s.shift_start FROM work w ASOF JOIN starts s
      ON w.runner_id = s.runner_id AND w.pickup >= s.shift_start)
SELECT runner_id, shift_start, MAX(pickup + to_minutes(COALESCE(duration_min, 0))) AS shift_end,
       COUNT(*) AS deliveries, CAST(COALESCE(SUM(distance_km), 0) AS DECIMAL(22,3)) AS distance_km
FROM placed GROUP BY runner_id, shift_start"""
