-- Dashboard month-over-month trend per segment over the star model.
WITH star AS ({{star}}),
monthly AS (
  SELECT month_start AS order_month, market_segment, SUM(net_revenue) AS total_revenue
  FROM star GROUP BY month_start, market_segment
),
lagged AS (
  SELECT *, LAG(total_revenue) OVER (PARTITION BY market_segment ORDER BY order_month NULLS LAST) AS prev_month_revenue
  FROM monthly
)
SELECT order_month, market_segment, total_revenue, prev_month_revenue,
       {{ratio:(total_revenue - prev_month_revenue) * 100|prev_month_revenue}} AS mom_growth_pct
FROM lagged ORDER BY market_segment NULLS LAST, order_month NULLS LAST
