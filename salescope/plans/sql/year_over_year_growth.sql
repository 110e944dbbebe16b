-- Monthly revenue per segment against the same month a year earlier.
WITH sales AS ({{sales_enriched}}),
m AS (SELECT market_segment, order_month, sum(net_revenue) AS total_revenue FROM sales
      WHERE order_month IS NOT NULL GROUP BY 1, 2)
SELECT a.market_segment, a.order_month, a.total_revenue, b.total_revenue AS last_year_revenue,
       {{ratio:(a.total_revenue - b.total_revenue) * 100|b.total_revenue}} AS yoy_growth_pct
FROM m a LEFT JOIN m b ON a.market_segment IS NOT DISTINCT FROM b.market_segment
 AND b.order_month = CAST(a.order_month - INTERVAL 12 MONTH AS DATE)
