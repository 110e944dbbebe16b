-- Dashboard buyers and headline measures per segment.
WITH star AS ({{star}})
SELECT market_segment, COUNT(DISTINCT customer_id) AS customer_count,
       SUM(net_revenue) AS total_net_revenue, COUNT(DISTINCT order_id) AS total_orders,
       {{ratio:SUM(discount_rate) * 100|COUNT(discount_rate)}} AS avg_discount_pct
FROM star GROUP BY market_segment ORDER BY market_segment NULLS LAST
