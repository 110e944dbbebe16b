-- Buyers overdue against three times their mean gap between order days.
WITH sales AS ({{sales_enriched}}),
d AS (SELECT * FROM sales WHERE order_date IS NOT NULL),
lat AS (SELECT max(order_date) AS m FROM d),
p AS (SELECT customer_id, count(DISTINCT order_date) AS order_days, min(order_date) AS f,
             max(order_date) AS last_order, sum(net_revenue) AS lifetime_revenue FROM d GROUP BY customer_id)
SELECT customer_id, order_days,
       date_diff('day', f, last_order) / (order_days - 1) AS mean_gap_days,
       CAST(date_diff('day', last_order, lat.m) AS INTEGER) AS days_since_last, last_order, lifetime_revenue
FROM p, lat WHERE order_days >= 3 AND date_diff('day', last_order, lat.m) * (order_days - 1) > 3 * date_diff('day', f, last_order)
