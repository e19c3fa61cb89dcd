"""Check SQL (DuckDB dialect) for the customer reports, used to check them."""

from __future__ import annotations

from platewise.operators.cleaning_sql import hundredths, round_half

# Every subtotal straight from the single sales.
MONTHLY_SALES_TOTALS = """WITH flagged AS (
    SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS sales_month, p.product_name,
           CASE WHEN m.join_date <= s.order_date THEN 'Y' ELSE 'N' END AS member, s.customer_id, p.price
    FROM restaurant_sales s JOIN menu p USING (product_id)
    LEFT JOIN members m ON m.customer_id = s.customer_id)
SELECT sales_month, product_name, member, COUNT(*) AS items_sold,
       CAST(SUM(price) AS DECIMAL(22,2)) AS revenue, COUNT(DISTINCT customer_id) AS buyers
FROM flagged GROUP BY CUBE (sales_month, product_name, member)"""

# A customer's rank less one is the number of customers with a lower value.
CUSTOMER_RFM_SCORES = """WITH profile AS (
    SELECT customer_id, MAX(order_date) AS last_visit, COUNT(DISTINCT order_date) AS visit_days,
           CAST(SUM(price) AS DECIMAL(22,2)) AS total_spent
    FROM restaurant_sales JOIN menu USING (product_id) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_visit) - 1) // COUNT(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // COUNT(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // COUNT(*) OVER () AS spend_score
FROM profile"""

# All periods any member could have, each checked for lying within the till history.
SPEND_AROUND_JOINING = f"""WITH history AS (
    SELECT MIN(order_date) AS first_day, MAX(order_date) AS last_day FROM restaurant_sales),
own_periods AS (
    SELECT customer_id, period, join_date + 30 * period AS starts
    FROM members, history, (SELECT CAST(unnest(range(-100, 100)) AS INTEGER) AS period)
    WHERE join_date + 30 * period >= first_day AND join_date + 30 * period + 29 <= last_day),
bought AS (
    SELECT o.period, o.customer_id, p.price
    FROM own_periods o JOIN restaurant_sales s
      ON s.customer_id = o.customer_id AND s.order_date BETWEEN o.starts AND o.starts + 29
    JOIN menu p USING (product_id)),
totals AS (
    SELECT period, COUNT(DISTINCT customer_id) AS buyers, SUM(price) AS spent FROM bought GROUP BY period)
SELECT period, COUNT(*) AS members, COALESCE(ANY_VALUE(buyers), 0) AS buyers,
       CAST(COALESCE(ANY_VALUE(spent), 0) AS DECIMAL(22,2)) AS total_spent,
       {hundredths(round_half('CAST(COALESCE(ANY_VALUE(spent), 0) * 100 AS HUGEINT)', 'COUNT(*)'), 'DECIMAL(22,2)')} AS avg_spent
FROM own_periods LEFT JOIN totals USING (period) GROUP BY period"""
