-- Monthly retention of first-month buyer cohorts.
WITH sales AS ({{sales_enriched}}),
d AS (SELECT DISTINCT customer_id, order_month FROM sales WHERE order_month IS NOT NULL),
c AS (SELECT customer_id, min(order_month) AS cohort_month FROM d GROUP BY customer_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
a AS (
  SELECT c.cohort_month,
         CAST((year(d.order_month) - year(c.cohort_month)) * 12 + month(d.order_month) - month(c.cohort_month) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM d JOIN c USING (customer_id) GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, sz.cohort_size, a.active_customers,
       {{ratio:a.active_customers * 100|sz.cohort_size}} AS retention_pct
FROM a JOIN sz USING (cohort_month)
