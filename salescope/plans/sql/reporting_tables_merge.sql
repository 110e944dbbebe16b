-- Monthly revenue over the latest headers and distinct lines.
WITH sales AS ({{incremental_sales_merge}})
SELECT order_month, order_year, market_segment, promotion_tier, sum(net_revenue) AS total_revenue, sum(discount_amount) AS total_discount,
       count(DISTINCT order_id) AS order_count, sum(quantity) AS total_units
FROM sales GROUP BY ALL
