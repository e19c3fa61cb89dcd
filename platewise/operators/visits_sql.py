"""Check SQL (DuckDB dialect) for the visit reports, used to check them."""

from __future__ import annotations

# Pairs of items by joining every visit's items with themselves.
ITEMS_BOUGHT_TOGETHER = """WITH bought AS (
    SELECT DISTINCT s.customer_id, s.order_date, m.product_name
    FROM restaurant_sales s JOIN menu m USING (product_id) WHERE s.customer_id IS NOT NULL),
total AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM bought)),
single AS (SELECT product_name, COUNT(*) AS n FROM bought GROUP BY 1),
pairs AS (
    SELECT a.product_name AS item_a, b.product_name AS item_b, COUNT(*) AS n
    FROM bought a JOIN bought b
      ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_name < b.product_name
    GROUP BY 1, 2)
SELECT item_a, item_b, p.n AS visits_together,
       CAST(p.n AS DOUBLE) * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN single a ON a.product_name = item_a JOIN single b ON b.product_name = item_b, total"""

# Distinct active members per cohort and month, from every single sale.
MEMBER_RETENTION = """WITH cohorts AS (
    SELECT date_trunc('month', join_date) AS cohort, COUNT(*) AS n
    FROM members WHERE join_date IS NOT NULL GROUP BY 1),
active AS (
    SELECT date_trunc('month', m.join_date) AS cohort,
           date_diff('month', date_trunc('month', m.join_date), date_trunc('month', s.order_date)) AS month_number,
           COUNT(DISTINCT m.customer_id) AS n
    FROM members m JOIN restaurant_sales s ON s.customer_id = m.customer_id AND s.order_date >= m.join_date
    GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(month_number AS INTEGER) AS month_number,
       c.n AS cohort_members, a.n AS active_members,
       CAST(((20000 * a.n + c.n) // (2 * c.n)) / 100.0 AS DECIMAL(5,2)) AS retained_percent
FROM active a JOIN cohorts c USING (cohort)"""

# Runs start at weeks without a visit in the week before and end likewise.
WEEKLY_VISIT_STREAKS = """WITH weeks AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('week', order_date) AS DATE) AS week
    FROM restaurant_sales WHERE customer_id IS NOT NULL),
firsts AS (
    SELECT * FROM weeks w WHERE NOT EXISTS (
        SELECT 1 FROM weeks p WHERE p.customer_id = w.customer_id AND p.week = w.week - 7)),
lasts AS (
    SELECT * FROM weeks w WHERE NOT EXISTS (
        SELECT 1 FROM weeks n WHERE n.customer_id = w.customer_id AND n.week = w.week + 7)),
runs AS (
    SELECT f.customer_id, f.week AS first_week, (MIN(l.week) - f.week) // 7 + 1 AS weeks
    FROM firsts f JOIN lasts l ON l.customer_id = f.customer_id AND l.week >= f.week
    GROUP BY f.customer_id, f.week)
SELECT customer_id, weeks, first_week FROM runs
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY weeks DESC, first_week DESC) = 1"""
