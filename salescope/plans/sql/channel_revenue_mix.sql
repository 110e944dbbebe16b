-- Revenue per fulfilment channel and year with share of the year.
WITH sales AS ({{sales_enriched}}),
m AS (SELECT order_year, ship_mode, sum(net_revenue) AS total_revenue, count(*) AS line_count
      FROM sales WHERE order_year IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(total_revenue) OVER (PARTITION BY order_year) AS yt FROM m)
SELECT order_year, ship_mode, total_revenue, line_count, {{ratio:total_revenue * 100|yt}} AS share_pct FROM t
