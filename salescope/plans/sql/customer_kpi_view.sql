-- Per-buyer revenue, orders, mean line value and last order date.
WITH sales AS ({{sales_enriched}})
SELECT customer_id, customer_name, market_segment, SUM(net_revenue) AS lifetime_revenue,
       COUNT(DISTINCT order_id) AS total_orders,
       {{ratio:SUM(net_revenue)|COUNT(net_revenue)}} AS avg_order_value,
       MAX(order_date) AS last_order_date
FROM sales GROUP BY customer_id, customer_name, market_segment
