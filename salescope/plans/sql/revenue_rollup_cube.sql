-- Revenue and distinct orders rolled up over year, segment and tier.
WITH sales AS ({{sales_enriched}})
SELECT order_year, market_segment, promotion_tier,
       CAST(grouping(order_year) + grouping(market_segment) + grouping(promotion_tier) AS INTEGER) AS level,
       sum(net_revenue) AS total_revenue, count(DISTINCT order_id) AS order_count
FROM sales GROUP BY ROLLUP (order_year, market_segment, promotion_tier)
