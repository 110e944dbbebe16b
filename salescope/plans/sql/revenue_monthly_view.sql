-- Monthly revenue per segment and promotion tier.
WITH sales AS ({{sales_enriched}})
SELECT order_month, order_year, market_segment, promotion_tier,
       SUM(net_revenue) AS total_revenue, SUM(discount_amount) AS total_discount,
       COUNT(DISTINCT order_id) AS order_count, SUM(quantity) AS total_units
FROM sales GROUP BY ALL
