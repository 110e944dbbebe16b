-- Segment shares of monthly revenue.
WITH sales AS ({{sales_enriched}}),
m AS (SELECT order_month, market_segment, sum(net_revenue) AS total_revenue FROM sales
      WHERE order_month IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(total_revenue) OVER (PARTITION BY order_month) AS mt FROM m)
SELECT order_month, market_segment, total_revenue, {{ratio:total_revenue * 100|mt}} AS share_pct FROM t
