"""Check SQL (DuckDB dialect) for the order metrics, used to check them."""

from __future__ import annotations

from platewise.operators.cleaning_sql import CLEAN_LINES_CTE, CLEAN_RECORDS_CTE, DELIVERED_CTE

_BOTH = f"WITH {CLEAN_LINES_CTE}, {CLEAN_RECORDS_CTE}, {DELIVERED_CTE}"

# Lines with a pizza id.
PIZZAS_ORDERED = f"WITH {CLEAN_LINES_CTE} SELECT COUNT(pizza_id) AS pizzas FROM clean_lines"

# Distinct order ids.
UNIQUE_ORDERS = f"WITH {CLEAN_LINES_CTE} SELECT COUNT(DISTINCT order_id) AS orders FROM clean_lines"

# Delivered records per courier.
DELIVERIES_PER_RUNNER = f"""WITH {CLEAN_RECORDS_CTE}
SELECT runner_id, COUNT(*) AS deliveries FROM clean_records
WHERE cancellation IS NULL GROUP BY runner_id"""

# Delivered pizzas per type name.
DELIVERED_BY_TYPE = f"""{_BOTH}
SELECT n.pizza_name, COUNT(*) AS pizzas
FROM delivered d JOIN pizza_names n ON d.pizza_id = n.pizza_id GROUP BY n.pizza_name"""

# Delivered pizzas per customer and type name.
DELIVERED_BY_CUSTOMER_TYPE = f"""{_BOTH}
SELECT d.customer_id, n.pizza_name, COUNT(*) AS pizzas
FROM delivered d JOIN pizza_names n ON d.pizza_id = n.pizza_id
GROUP BY d.customer_id, n.pizza_name"""

# The delivered order with the most lines.
LARGEST_DELIVERED_ORDER = f"""{_BOTH}
SELECT order_id, COUNT(*) AS num_pizzas_ordered FROM delivered
GROUP BY order_id ORDER BY num_pizzas_ordered DESC, order_id LIMIT 1"""

# Delivered pizzas per customer with and without changes.
MODIFICATION_COUNTS = f"""{_BOTH}
SELECT customer_id,
       CASE WHEN exclusions IS NULL AND extras IS NULL THEN 'unmodified' ELSE 'modified' END
           AS modification_status,
       COUNT(*) AS pizzas
FROM delivered GROUP BY customer_id, modification_status"""

# Delivered pizzas with both exclusions and extras.
FULLY_MODIFIED_COUNT = f"""{_BOTH}
SELECT 'exclusions and extras' AS modification_status, COUNT(*) AS pizzas
FROM delivered WHERE exclusions IS NOT NULL AND extras IS NOT NULL
HAVING COUNT(*) > 0"""

# Lines per hour of day.
PIZZAS_BY_HOUR = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(hour(order_time) AS INTEGER) AS hour, COUNT(*) AS pizzas
FROM clean_lines GROUP BY 1"""

# Lines per weekday, Sunday 0.
PIZZAS_BY_WEEKDAY = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(dayofweek(order_time) AS INTEGER) AS dow, COUNT(*) AS pizzas
FROM clean_lines GROUP BY 1"""

# Lines per weekday and hour.
HOURLY_WEEKDAY_MATRIX = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(dayofweek(order_time) AS INTEGER) AS dow, CAST(hour(order_time) AS INTEGER) AS hour,
       COUNT(*) AS pizzas
FROM clean_lines GROUP BY 1, 2"""

# Lines per clock hour.
HOURLY_LINE_COUNTS = f"""WITH {CLEAN_LINES_CTE}
SELECT date_trunc('hour', order_time) AS window_start,
       date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end, COUNT(*) AS pizzas
FROM clean_lines GROUP BY 1, 2"""

# Orders with lines but no dispatch record.
UNDISPATCHED_ORDERS = f"""WITH {CLEAN_LINES_CTE}
SELECT order_id, MIN(order_time) AS first_order_time, COUNT(*) AS pizzas
FROM clean_lines l
WHERE NOT EXISTS (SELECT 1 FROM runner_orders r WHERE r.order_id = l.order_id)
GROUP BY order_id"""
