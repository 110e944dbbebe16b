-- Promotion tiers compared: orders, mean quantity, revenue sums, discount share of gross.
WITH sales AS ({{sales_enriched}})
SELECT promotion_tier,
       COUNT(DISTINCT order_id) AS total_orders,
       {{ratio:SUM(quantity)|COUNT(quantity)}} AS avg_quantity,
       SUM(gross_revenue) AS total_gross_revenue,
       SUM(discount_amount) AS total_discount_given,
       SUM(net_revenue) AS total_net_revenue,
       {{ratio:SUM(discount_amount) * 100|SUM(gross_revenue)}} AS discount_pct_of_revenue
FROM sales GROUP BY promotion_tier
ORDER BY total_net_revenue DESC NULLS LAST
