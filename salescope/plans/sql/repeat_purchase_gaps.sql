-- Distinct order days per buyer and the gaps between consecutive days.
WITH sales AS ({{sales_enriched}}),
d AS (SELECT DISTINCT customer_id, order_date FROM sales WHERE order_date IS NOT NULL),
g AS (SELECT customer_id, order_date,
             date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
      FROM d)
SELECT customer_id, count(*) AS order_days, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id
