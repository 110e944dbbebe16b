-- Month-over-month growth of net revenue per segment (previous month with sales).
WITH sales AS ({{sales_enriched}}),
monthly AS (
  SELECT order_month, market_segment, SUM(net_revenue) AS total_revenue
  FROM sales GROUP BY order_month, market_segment
),
lagged AS (
  SELECT *, LAG(total_revenue) OVER (PARTITION BY market_segment ORDER BY order_month NULLS LAST) AS prev_month_revenue
  FROM monthly
)
SELECT order_month, market_segment, total_revenue, prev_month_revenue,
       {{ratio:(total_revenue - prev_month_revenue) * 100|prev_month_revenue}} AS mom_growth_pct
FROM lagged
ORDER BY market_segment NULLS LAST, order_month NULLS LAST
