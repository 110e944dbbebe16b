-- Revenue, units and unweighted mean discount rate per product and tier.
WITH sales AS ({{sales_enriched}})
SELECT product_id, product_name, manufacturer, product_type, promotion_tier,
       SUM(net_revenue) AS total_revenue, SUM(quantity) AS total_units,
       {{ratio:SUM(discount_rate) * 100|COUNT(discount_rate)}} AS avg_discount_pct
FROM sales GROUP BY product_id, product_name, manufacturer, product_type, promotion_tier
