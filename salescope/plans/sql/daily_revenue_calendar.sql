-- Gap-free daily revenue, lines and orders.
WITH sales AS ({{sales_enriched}}),
d AS (SELECT order_date AS day, sum(net_revenue) AS rev, count(*) AS lines, count(DISTINCT order_id) AS orders
      FROM sales WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT cal.day, coalesce(d.rev, 0) AS total_revenue, coalesce(d.lines, 0) AS line_count,
       coalesce(d.orders, 0) AS order_count
FROM cal LEFT JOIN d USING (day)
