-- Trailing three-calendar-month revenue per segment.
WITH sales AS ({{sales_enriched}}),
m AS (SELECT market_segment, order_month, sum(net_revenue) AS total_revenue FROM sales
      WHERE order_month IS NOT NULL GROUP BY 1, 2)
SELECT a.market_segment, a.order_month, a.total_revenue, sum(b.total_revenue) AS rolling_3m_revenue
FROM m a JOIN m b ON a.market_segment IS NOT DISTINCT FROM b.market_segment
 AND b.order_month BETWEEN a.order_month - INTERVAL 2 MONTH AND a.order_month
GROUP BY 1, 2, 3
