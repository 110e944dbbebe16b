-- Dashboard headline measures per promotion tier.
WITH star AS ({{star}})
SELECT promotion_tier, SUM(net_revenue) AS total_net_revenue, COUNT(DISTINCT order_id) AS total_orders,
       {{ratio:SUM(discount_rate) * 100|COUNT(discount_rate)}} AS avg_discount_pct
FROM star GROUP BY promotion_tier ORDER BY total_net_revenue DESC NULLS LAST
