"""Check SQL (DuckDB dialect) for the kitchen's forecast, used to check it."""

from __future__ import annotations

from platewise.operators.cleaning_sql import CLEAN_LINES_CTE, CLEAN_RECORDS_CTE, DELIVERED_CTE, id_list

# Every topping and past day on its own row, days without uses included.
TOPPING_DEMAND_FORECAST = f"""WITH {CLEAN_LINES_CTE}, {CLEAN_RECORDS_CTE}, {DELIVERED_CTE},
uses AS (
    SELECT CAST(d.order_time AS DATE) AS day,
           unnest(list_concat(list_filter({id_list('r.toppings')},
                                          lambda i: NOT COALESCE(list_contains({id_list('d.exclusions')}, i), false)),
                              COALESCE({id_list('d.extras')}, []))) AS topping_id
    FROM delivered d JOIN pizza_recipes r ON d.pizza_id = r.pizza_id),
calendar AS (
    SELECT CAST(unnest(generate_series(MIN(order_time)::DATE, DATE '2021-11-30', INTERVAL 1 DAY)) AS DATE) AS day
    FROM clean_lines WHERE order_time < DATE '2021-12-01'),
daily AS (
    SELECT t.topping_id, c.day, dayofweek(c.day) AS weekday, COUNT(u.day) AS n
    FROM pizza_toppings t CROSS JOIN calendar c
    LEFT JOIN uses u ON u.topping_id = t.topping_id AND u.day = c.day GROUP BY ALL),
centred AS (
    SELECT *, AVG(n) OVER (PARTITION BY topping_id) AS mean,
           AVG(n) OVER (PARTITION BY topping_id, weekday) AS weekday_mean FROM daily),
variances AS (
    SELECT topping_id, ANY_VALUE(mean) AS mean,
           SUM((weekday_mean - mean) ** 2) / (COUNT(DISTINCT weekday) - 1) AS between_days,
           SUM((n - weekday_mean) ** 2) / (COUNT(*) - COUNT(DISTINCT weekday)) AS within_days
    FROM centred GROUP BY topping_id),
models AS (
    SELECT topping_id, mean,
           CASE WHEN between_days > within_days THEN 1 - within_days / between_days ELSE 0 END AS trust
    FROM variances),
ahead AS (SELECT DATE '2021-12-01' + CAST(unnest(range(28)) AS INTEGER) AS forecast_date)
SELECT a.forecast_date, t.topping_id, t.topping_name,
       COALESCE(m.mean + m.trust * (w.weekday_mean - m.mean), 0) AS expected_uses
FROM pizza_toppings t CROSS JOIN ahead a
LEFT JOIN models m ON m.topping_id = t.topping_id
LEFT JOIN (SELECT DISTINCT topping_id, weekday, weekday_mean FROM centred) w
  ON w.topping_id = t.topping_id AND w.weekday = dayofweek(a.forecast_date)"""
