"""Check SQL (DuckDB dialect) for the intake report, used to check it."""

from __future__ import annotations

from platewise.operators.cleaning_sql import CLEAN_LINES_CTE, CORRECTED_RECORDS_CTE, id_texts, pickup


# One branch per reason.
DELIVERY_INTAKE = f"""WITH {CLEAN_LINES_CTE}, {CORRECTED_RECORDS_CTE},
delivered AS (SELECT * FROM clean_records WHERE cancellation IS NULL),
change_lists AS (SELECT exclusions AS listed FROM clean_lines UNION SELECT extras FROM clean_lines),
pieces AS (SELECT listed, unnest({id_texts('listed')}) AS piece FROM change_lists),
faulty AS (
    SELECT listed FROM pieces WHERE TRY_CAST(piece AS BIGINT) IS NULL
    OR TRY_CAST(piece AS BIGINT) NOT IN (SELECT topping_id FROM pizza_toppings))
SELECT 'customer_orders' AS source, order_id, 'unknown pizza' AS reason FROM clean_lines
WHERE pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
UNION ALL SELECT 'customer_orders', order_id, 'unknown topping' FROM clean_lines
WHERE exclusions IN (FROM faulty) OR extras IN (FROM faulty)
UNION ALL SELECT 'runner_orders', order_id, 'unknown courier' FROM delivered
WHERE runner_id IS NULL OR runner_id NOT IN (SELECT runner_id FROM runners)
UNION ALL SELECT 'runner_orders', order_id, 'incomplete trip' FROM delivered
WHERE {pickup('pickup_time')} IS NULL OR distance_km IS NULL OR duration_min IS NULL OR duration_min = 0
UNION ALL SELECT 'runner_orders', order_id, 'no order lines' FROM clean_records
WHERE order_id NOT IN (SELECT order_id FROM customer_orders)"""
