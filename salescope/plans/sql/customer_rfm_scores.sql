-- Recency, frequency and monetary scores 5..1 per buyer.
WITH sales AS ({{sales_enriched}}),
per AS (
  SELECT customer_id, max(order_date) AS last_date, count(DISTINCT order_id) AS frequency,
         sum(net_revenue) AS monetary
  FROM sales WHERE order_date IS NOT NULL GROUP BY customer_id
),
lat AS (SELECT max(order_date) AS m FROM sales WHERE order_date IS NOT NULL),
r AS (SELECT per.*, CAST(date_diff('day', last_date, lat.m) AS INTEGER) AS recency_days FROM per, lat)
SELECT customer_id, recency_days, frequency, monetary,
       6 - NTILE(5) OVER (ORDER BY recency_days ASC, customer_id) AS r_score,
       6 - NTILE(5) OVER (ORDER BY frequency DESC, customer_id) AS f_score,
       6 - NTILE(5) OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS m_score
FROM r
