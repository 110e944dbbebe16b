-- Yearly revenue, share of the year and rank per manufacturer.
WITH sales AS ({{sales_enriched}}),
p AS (SELECT order_year, manufacturer, sum(net_revenue) AS total_revenue FROM sales
      WHERE order_year IS NOT NULL GROUP BY 1, 2),
y AS (SELECT *, sum(total_revenue) OVER (PARTITION BY order_year) AS yt,
             CAST(dense_rank() OVER (PARTITION BY order_year ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS year_rank
      FROM p)
SELECT order_year, manufacturer, total_revenue, {{ratio:total_revenue * 100|yt}} AS share_pct, year_rank FROM y
